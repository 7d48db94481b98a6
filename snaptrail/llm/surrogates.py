"""Generate a surrogate for a PII entity, preserving its type, script, gender and format.

An entity has a *normalized value*, shared by all of its mentions, and a *format*, which describes
what a surrogate must look like without revealing the value. A surrogate is generated from the
format alone and then given the case and separators of each mention.
"""

import hmac
import ipaddress
import random
import string
import unicodedata
from typing import NamedTuple

from snaptrail.llm.person_names import (
    CONSONANTS,
    FAMILY_STEMS,
    GIVEN_ENDINGS,
    GIVEN_NAMES,
    VOWELS,
)
from snaptrail.llm.pii_detection import FAMILY_NAME, GIVEN_NAME, Mention, iban_remainder

# After this many collisions a surrogate may get longer, since its format may have no unused values left.
ATTEMPTS_PER_SIZE = 3
GROUPED_KINDS = ("card", "iban", "phone", "ssn")
NAME_KINDS = (GIVEN_NAME, FAMILY_NAME)

_LETTER_CLASSES = [*VOWELS.values(), *CONSONANTS.values()]
ALPHABET_BY_CHAR = {
    char: alphabet
    for alphabet in [string.digits, *_LETTER_CLASSES, *map(str.upper, _LETTER_CLASSES)]
    for char in alphabet
}


class SurrogateFormat(NamedTuple):
    kind: str
    # Kind-specific properties to preserve: gender, script, checksum or network type.
    traits: str = ""
    # Literal prefix, mask and literal suffix. Each mask character is a placeholder for any character in its alphabet.
    head: str = ""
    mask: str = ""
    tail: str = ""


class Entity(NamedTuple):
    """The only data emitted by the task that detects a mention. It does not reveal the value without the key."""

    tag: bytes
    # HMAC of the normalized value alone, used to check surrogates for collisions.
    value_tag: bytes
    form: SurrogateFormat


def keyed_tag(key: bytes, *parts: str) -> bytes:
    return hmac.digest(key, "\0".join(parts).encode(), "sha256")[:16]


def build_entity(mention: Mention, raw_value: str, key: bytes) -> Entity:
    normalized = _normalize_value(mention.kind, raw_value)
    tag = keyed_tag(key, mention.kind, mention.gender, normalized)
    return Entity(
        tag, keyed_tag(key, normalized), _infer_format(mention, normalized, key)
    )


def generate_surrogate(tag: bytes, fmt: SurrogateFormat, attempt: int) -> str:
    """Generate an entity's normalized surrogate value for the given attempt."""
    rng = random.Random(tag + bytes([attempt]))
    extra_length = attempt // ATTEMPTS_PER_SIZE
    if fmt.kind in NAME_KINDS:
        return _generate_name(rng, fmt, extra_length)
    if fmt.kind == "ipv4":
        return _generate_ipv4(rng, fmt, extra_length)
    if fmt.kind == "ipv6":
        return str(ipaddress.IPv6Network("2001:db8::/32")[rng.getrandbits(96)])
    mask = fmt.mask + ("0" if fmt.kind in GROUPED_KINDS else "b") * extra_length
    body = (
        "".join(rng.choices("0123456789abcdef", k=len(mask)))
        if fmt.traits == "hex"
        else _fill_mask(rng, mask)
    )
    if fmt.kind == "iban":
        return f"{fmt.head}{98 - iban_remainder(f'{fmt.head}00{body}'):02}{body}"
    if fmt.kind == "card":
        candidates = [fmt.head + body + digit for digit in string.digits]
        return rng.choice(
            [
                number
                for number in candidates
                if passes_luhn(number) == (fmt.traits == "luhn")
            ]
        )
    return fmt.head + body + fmt.tail


def format_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Apply the case and separators of the original mention to a surrogate."""
    if kind in GROUPED_KINDS:
        replacements = iter(surrogate)
        return "".join(
            next(replacements) if char.isalnum() else char for char in original
        ) + "".join(replacements)
    if kind == "secret" and not _is_hex(original):
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.title()
    case_template = original.ljust(len(surrogate))
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(case_template, surrogate)
    )


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind in GROUPED_KINDS:
        return "".join(filter(str.isalnum, raw_value))
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(raw_value))
    return (
        raw_value if kind == "secret" and not _is_hex(raw_value) else raw_value.lower()
    )


def _infer_format(mention: Mention, normalized: str, key: bytes) -> SurrogateFormat:
    kind = mention.kind
    if kind in NAME_KINDS:
        script = _get_script(normalized[0])
        return SurrogateFormat(
            kind,
            f"{script} {mention.gender}",
            mask="" if script in VOWELS else _build_mask(normalized),
        )
    if kind == "email":
        # Replace each domain label independently of the mailbox, so addresses that share a host still do.
        mailbox, host = normalized.split("@")
        *labels, tld = host.split(".")
        surrogate_labels = [
            _fill_mask(random.Random(keyed_tag(key, "host", label)), _build_mask(label))
            for label in labels
        ]
        return SurrogateFormat(
            kind,
            mask=_build_mask(mailbox),
            tail="@" + ".".join([*surrogate_labels, tld]),
        )
    if kind == "ipv4":
        network = next(
            (
                prefix
                for prefix in ("10.", "127.", "192.168.")
                if normalized.startswith(prefix)
            ),
            "",
        )
        return SurrogateFormat(
            kind, head=network, mask=_build_mask(normalized.removeprefix(network))
        )
    if kind == "card":
        return SurrogateFormat(
            kind,
            "luhn" if passes_luhn(normalized) else "",
            normalized[0],
            _build_mask(normalized[1:-1]),
        )
    if kind == "iban":
        return SurrogateFormat(
            kind, head=normalized[:2], mask=_build_mask(normalized[4:])
        )
    return SurrogateFormat(
        kind,
        "hex" if kind == "secret" and _is_hex(normalized) else "",
        mask=_build_mask(normalized),
    )


def _generate_name(rng: random.Random, fmt: SurrogateFormat, extra_length: int) -> str:
    """Pick a predefined name, falling back to increasingly long synthetic names after repeated collisions."""
    script, _, gender = fmt.traits.partition(" ")
    if fmt.mask:
        return _fill_mask(rng, fmt.mask + fmt.mask[0] * extra_length)
    candidates = GIVEN_NAMES.get((script, gender)) if gender else FAMILY_STEMS[script]
    if candidates and not extra_length:
        return rng.choice(candidates)
    consonant = CONSONANTS[script][0]
    vowel = VOWELS[script][0]
    stem = _fill_mask(rng, (consonant + vowel) * (1 + extra_length) + consonant)
    return stem + (rng.choice(GIVEN_ENDINGS[script][gender]) if gender else "")


def _generate_ipv4(
    rng: random.Random, fmt: SurrogateFormat, fallback_level: int
) -> str:
    """Generate an IPv4 address. Fallbacks stop preserving octet digit counts first, then the network prefix."""
    prefix = fmt.head if fallback_level < 2 else ""
    if fallback_level:
        return prefix + ".".join(
            str(rng.randrange(256)) for _ in range(4 - prefix.count("."))
        )
    bounds = {1: (1, 10), 2: (11, 100), 3: (100, 224)}
    return prefix + ".".join(
        str(rng.randrange(*bounds[len(octet)])) for octet in fmt.mask.split(".")
    )


def _is_hex(value: str) -> bool:
    return set(value) <= set(string.hexdigits) and (value.islower() or value.isupper())


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _get_replacement_alphabet(char: str) -> str:
    """Return a character's class (digits, vowels or consonants), or else nearby code points of its script and case."""
    if char in ALPHABET_BY_CHAR or not char.isalnum():
        return ALPHABET_BY_CHAR.get(char, char)
    block_start = ord(char) & ~0x7F
    traits = (_get_script(char), unicodedata.category(char))
    block_chars = map(chr, range(block_start, block_start + 0x80))
    candidates = [
        other
        for other in block_chars
        if (_get_script(other), unicodedata.category(other)) == traits
    ]
    return (
        "".join(other for other in candidates if other.swapcase().swapcase() == other)
        or char
    )


def _build_mask(value: str) -> str:
    return "".join(_get_replacement_alphabet(char)[0] for char in value)


def _fill_mask(rng: random.Random, mask: str) -> str:
    return "".join(rng.choice(_get_replacement_alphabet(char)) for char in mask)
