"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection.

Rule order affects cost but not which documents pass. The order is planned by profiling each rule's
runtime and rejections on a sample, then greedily picking the rule that rejects the most remaining
documents per second, as in Babu et al., "Adaptive Ordering of Pipelined Stream Filters" (2004).
"""

import operator
import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from snaptrail.llm.blocks import map_values
from snaptrail.llm.columns import text_bytes, with_struct_fields

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WORD_WITHOUT_LETTER = re.compile(rb"\s[^A-Za-z\x80-\xff\s]+(?!\S)")
REPEAT_WINDOW = 8
SAMPLE_DOCUMENTS = 2000


class TextMetrics:
    """Lazy metrics for one text. Each attribute is computed by its ``_<name>`` method on first access and cached.

    Words are delimited by ASCII whitespace.
    """

    def __init__(self, text: bytes):
        self.text = text

    def __getattr__(self, name: str):
        value = self.__dict__[name] = getattr(type(self), f"_{name}")(self)
        return value

    def _words(self) -> list[bytes]:
        return self.text.split()

    def _lines(self) -> list[bytes]:
        """Return the non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    def _n_words(self) -> int:
        return len(self.words)

    def _word_chars(self) -> int:
        """Count code points, excluding ASCII whitespace."""
        return len(self.text.translate(None, WHITE_SPACE + UTF8_CONTINUATION_BYTES))

    def _n_symbols(self) -> int:
        return self.count(SYMBOLS)

    def _n_letterless_words(self) -> int:
        return len(WORD_WITHOUT_LETTER.findall(b" " + self.text))

    def _n_doubled_words(self) -> int:
        """Count words that are identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    def _n_dup_lines(self) -> int:
        """Count lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    def _n_cut_off_lines(self) -> int:
        return sum(line.endswith((b"...", "…".encode())) for line in self.lines)

    def _dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    def _n_repeat_words(self) -> int:
        """Count words covered by a repeated 8-gram, including its first occurrence."""
        words = self.words
        hashes = np.fromiter(
            map(
                hash,
                zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW))),
            ),
            np.int64,
        )
        sorted_hashes = np.sort(hashes)
        if not len(
            duplicate_hashes := sorted_hashes[1:][
                sorted_hashes[1:] == sorted_hashes[:-1]
            ]
        ):
            return 0
        # Materialize and compare only windows with a duplicate hash, to limit memory use on long texts.
        starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
        ngram_counts = Counter(
            tuple(words[start : start + REPEAT_WINDOW]) for start in starts
        )
        total = 0
        prev_end = 0
        for start in starts:
            if ngram_counts[tuple(words[start : start + REPEAT_WINDOW])] > 1:
                total = total + start + REPEAT_WINDOW - max(start, prev_end)
                prev_end = start + REPEAT_WINDOW
        return total

    def count(self, characters: bytes) -> int:
        """Count occurrences of the given ASCII characters in the text."""
        return len(self.text) - len(self.text.translate(None, characters))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], bool]


class CascadeStep(NamedTuple):
    """A cascade rule and its profiling statistics on the sampled documents that reached it."""

    rule: Rule
    reached: int
    rejected: int
    seconds: float


TOO_SHORT = Rule("too_short", lambda text: text.n_words < 20)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda text: 100 * text.n_repeat_words > 30 * text.n_words
)
# The last five use thresholds from Rae et al., "Scaling Language Models" (2021), relaxed for non-English text.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("doubled_words", lambda text: 100 * text.n_doubled_words > 30 * text.n_words),
    Rule("mostly_capitals", lambda text: 2 * text.count(CAPITALS) > text.word_chars),
    Rule("many_symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule(
        "odd_word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule(
        "few_real_words", lambda text: 100 * text.n_letterless_words > 30 * text.n_words
    ),
    Rule(
        "repeated_lines", lambda text: 100 * text.dup_line_bytes > 30 * len(text.text)
    ),
    Rule(
        "cut_off_lines", lambda text: 2 * text.n_cut_off_lines > max(len(text.lines), 4)
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_size: int = SAMPLE_DOCUMENTS,
) -> list[CascadeStep]:
    """Order the rules by rejections per second on a sample of at most ``sample_size`` documents.

    Rules with no additional rejections come last, cheapest first. An empty sample preserves the input order.
    """
    sample_df = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    return_type = "struct<rejects: array<boolean>, seconds: array<double>>"
    profile_expr = map_values(
        text_bytes(text), partial(_profile_rules, rules=rules), return_type
    )
    remaining = [
        row.trial
        for row in sample_df.select(profile_expr.alias("trial"))
        .repartition(1)
        .limit(sample_size)
        .collect()
    ]

    def build_step(index: int) -> CascadeStep:
        rejected = sum(profile.rejects[index] for profile in remaining)
        return CascadeStep(
            rules[index],
            len(remaining),
            rejected,
            sum(profile.seconds[index] for profile in remaining),
        )

    cascade = []
    pending_indices = list(range(len(rules)))
    while pending_indices:
        steps = {index: build_step(index) for index in pending_indices}
        best_index = max(
            steps,
            key=lambda i: (
                steps[i].rejected / max(steps[i].seconds, 1e-9),
                -steps[i].seconds,
            ),
        )
        cascade.append(steps[best_index])
        pending_indices.remove(best_index)
        remaining = [
            profile for profile in remaining if not profile.rejects[best_index]
        ]
    return cascade


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule to reject the document (null if kept).

    Null and empty texts have zero words. ``report`` lists :class:`TextMetrics` counts to add as
    columns; other metrics are computed only when an evaluated rule needs them. Requires no shuffle.
    """
    rules = [step.rule for step in cascade]

    def evaluate_rules(raw: bytes) -> tuple:
        metrics = TextMetrics(raw)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in report),
        )

    fields = ", ".join(
        [
            "kept: boolean",
            "rejected_by: string",
            *(f"{name}: bigint" for name in report),
        ]
    )
    return with_struct_fields(
        docs, map_values(text_bytes(text), evaluate_rules, f"struct<{fields}>")
    )


def _profile_rules(raw: bytes, rules: Sequence[Rule]) -> tuple[list[bool], list[float]]:
    """Return each rule's rejection flag and runtime on one text, without sharing cached metrics between rules."""
    rejections, seconds = [], []
    for rule in rules:
        start_time = time.perf_counter()
        rejections.append(bool(rule.rejects(TextMetrics(raw))))
        seconds.append(time.perf_counter() - start_time)
    return rejections, seconds
