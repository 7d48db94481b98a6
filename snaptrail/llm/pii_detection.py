"""Find personal data and secrets in one text, by their shapes and by lists of names."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from snaptrail.llm.person_names import FAMILY_ENDINGS, GENDER_BY_NAME, TITLES

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
MASK_CHAR = "\0"


class Mention(NamedTuple):
    """The half-open character span of a detected value. ``gender`` is set only for given names."""

    start: int
    end: int
    kind: str
    gender: str = ""


class PiiPattern(NamedTuple):
    """A regex whose ``value`` group captures PII. Runs only on texts containing a character from ``signs``."""

    kind: str
    signs: str
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool] = bool


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in iban[4:] + iban[:4]
                if character != " "
            )
        )
        % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        return value.count(":") > 2 and bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


DIGITS = "0123456789"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
SECRET_NAME = r"(?:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_ -]?key)"

# In order of precedence: each pattern's matches are masked before the next pattern runs.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        regex.compile(
            r"(?<![\w.%+-])[.%+-]*+(?P<value>\w[\w.%+-]*+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})"
        ),
    ),
    PiiPattern(
        "secret",
        "=:",
        regex.compile(
            rf"""(?i)[:=](?<={SECRET_NAME}["']?[ \t]{{0,8}}.)[ \t]*"""
            r"""(?:["'](?P<value>[^\s"'\x00]{6,})["']|(?=[a-z_+/-]*[0-9])(?P<value>[a-z0-9_+/-]{8,}))"""
        ),
    ),
    PiiPattern(
        "secret",
        DIGITS,
        regex.compile(
            r"\b(?:AKIA|gh[opsu]_|sk[_-](?:live_|test_)?|xox[abp]-|Bearer )(?P<value>[A-Za-z0-9_-]{16,})"
        ),
        lambda value: any(map(str.isdigit, value)),
    ),
    PiiPattern(
        "iban",
        DIGITS,
        regex.compile(
            r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        lambda value: iban_remainder(value) == 1,
    ),
    PiiPattern(
        "ipv4",
        DIGITS,
        regex.compile(
            rf"(?=[0-9])(?<!\w|[0-9]\.)(?P<value>{OCTET}(?:\.{OCTET}){{3}})(?!\.?[0-9])"
        ),
    ),
    PiiPattern(
        "ipv6",
        ":",
        regex.compile(
            r"(?i)(?<![\w:])(?P<value>[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})(?!:?\w)"
        ),
        _is_ipv6,
    ),
    PiiPattern(
        "card",
        DIGITS,
        regex.compile(
            r"(?=[0-9])(?<![\w+]|[0-9]\.)"
            r"(?P<value>[0-9]{14,19}|[0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?![a-f]*[0-9])"
        ),
    ),
    PiiPattern(
        "ssn",
        DIGITS,
        regex.compile(
            r"(?=[0-9])(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?[0-9])"
        ),
    ),
    # The value excludes the country code, so a number maps to the same entity with or without it.
    PiiPattern(
        "phone",
        DIGITS,
        regex.compile(
            r"(?=[0-9(])(?<!\w)(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?![.-]?[0-9])"
        ),
    ),
    PiiPattern(
        "phone",
        "+",
        regex.compile(
            r"\+(?<!\w.)(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(?P<value>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})(?![0-9])"
        ),
    ),
)

CAPITALIZED = regex.compile(r"\p{Lu}(?<!\w.)[\p{L}\p{M}]+(?:[-'’]\p{Lu}[\p{L}\p{M}]+)*")
NEXT_NAME = regex.compile(rf" ((?:[OD]['’])?{CAPITALIZED.pattern})\b")
# A much faster prefilter that matches a superset of the words that can start a name.
MAYBE_CAPITALIZED = re.compile(r"[A-ZΑ-ΩА-Я]\w+")
NAME_STARTS = frozenset(
    convert_case(word)
    for word in [*GENDER_BY_NAME, *TITLES]
    for convert_case in (str.title, str.upper)
)


def find_mentions(text: str) -> list[Mention]:
    """Return all non-overlapping PII mentions in the text, sorted by position."""
    mentions: list[Mention] = []
    has_trigger = {
        chars: any(char in text for char in chars)
        for chars in {detector.signs for detector in PII_PATTERNS}
    }
    for detector in PII_PATTERNS:
        if has_trigger[detector.signs]:
            spans = [
                match.span("value")
                for match in detector.pattern.finditer(text)
                if detector.is_valid(match["value"])
            ]
            mentions += [Mention(start, end, detector.kind) for start, end in spans]
            text = replace_spans(
                text, [(start, end, MASK_CHAR * (end - start)) for start, end in spans]
            )
    return sorted([*mentions, *_find_names(text)])


def replace_spans(text: str, replacements: list[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits, which must be sorted by position."""
    parts, prev_end = [], 0
    for start, end, replacement in replacements:
        parts += [text[prev_end:start], replacement]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def _find_names(text: str) -> Iterator[Mention]:
    """Find person names: a title or known given name followed by a family name.

    Standalone occurrences of a detected given or family name also count as mentions.
    """
    if NAME_STARTS.isdisjoint(MAYBE_CAPITALIZED.findall(text)):
        return
    words = list(CAPITALIZED.finditer(text))
    role_by_name: dict[str, tuple[str, str]] = {}
    for word in words:
        for name, role in _parse_name_parts(word):
            role_by_name.setdefault(
                _normalize_family_name(name) if role[0] == FAMILY_NAME else name, role
            )
    for word in words:
        name = word[0].lower()
        stem = _normalize_family_name(name)
        if role := role_by_name.get(name) or role_by_name.get(stem):
            suffix_length = (
                0 if name in role_by_name else len(name) - len(stem.rstrip("-"))
            )
            yield Mention(word.start(), word.end() - suffix_length, *role)


def _parse_name_parts(word: "regex.Match") -> list[tuple[str, tuple[str, str]]]:
    """Parse the name starting at ``word`` into ``(part, (kind, gender))`` pairs. Empty if no name starts there."""
    first, text = word[0].lower(), word.string
    if first not in TITLES and first not in GENDER_BY_NAME:
        return []
    names, end = (
        ([], word.end() + text.startswith(".", word.end()))
        if first in TITLES
        else ([first], word.end())
    )
    while (len(names) < 2 or len(names) < 3 and names[-1] in GENDER_BY_NAME) and (
        next_match := NEXT_NAME.match(text, end)
    ):
        name, end = CAPITALIZED.search(next_match[1])[0].lower(), next_match.end()
        if name in TITLES or name in names:
            break
        names.append(name)
    if len(names) < (1 if first in TITLES else 2):
        return []
    given_names = [
        (name, (GIVEN_NAME, GENDER_BY_NAME.get(name) or TITLES[first]))
        for name in names[:-1]
    ]
    return [*given_names, (names[-1], (FAMILY_NAME, ""))]


def _normalize_family_name(name: str) -> str:
    """Replace any gendered suffix with a hyphen so masculine and feminine forms of a family name match."""
    stems = (
        name.removesuffix(suffix)
        for suffix in FAMILY_ENDINGS
        if name[2:].endswith(suffix)
    )
    return next((f"{stem}-" for stem in stems), name)
