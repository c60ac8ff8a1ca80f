"""Text quality filtering with a rule cascade that short-circuits on the first rejection.

Rule order affects runtime but not which texts are kept. Each rule's cost and rejection rate are
profiled on a sample, and the rules with the most rejections per unit of time run first.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm import characters
from logwarden.llm.rows import annotate, sanitize_text

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(marker.encode() for marker in ("-", "*", "•"))
_ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
_WINDOW_WORDS = 8


class TextMetrics:
    """Lazily computed quality metrics for a single text."""

    def __init__(self, text: str):
        self.text = text
        self._data = text.encode()

    def _count(self, chars: bytes) -> int:
        return len(self._data) - len(self._data.translate(None, chars))

    @cached_property
    def words(self) -> list[bytes]:
        """The words, split on ASCII whitespace."""
        return self._data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self._data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points in words."""
        return len(self.text) - self._count(_WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup and spam."""
        return self._count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by 8-grams that occur more than once."""
        ngrams = list(
            zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS)), strict=False)
        )
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        n_covered = prev_end = 0
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_covered += start + _WINDOW_WORDS - max(start, prev_end)
                prev_end = start + _WINDOW_WORDS
        return n_covered


class Rule(NamedTuple):
    """A named predicate that returns true if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


class CascadeStep(NamedTuple):
    """A rule with its mean time per text and its rejection rate among the texts that reach it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def _is_mostly_uppercase(text: TextMetrics) -> bool:
    _, char_classes = characters.read(text.text)
    return (char_classes == characters.CAPITAL).sum() > (
        char_classes == characters.SMALL
    ).sum()


def _has_low_letter_ratio(text: TextMetrics) -> bool:
    _, char_classes = characters.read(text.text)
    return 2 * ((char_classes & characters.LETTER) > 0).sum() < text.word_chars


def _has_dominant_word(text: TextMetrics) -> bool:
    return max(Counter(text.words).values(), default=0) > 0.4 * text.n_words


def _is_mostly_bullets(text: TextMetrics) -> bool:
    return sum(line.lstrip().startswith(_BULLETS) for line in text.lines) > 0.9 * len(
        text.lines
    )


def _has_many_truncated_lines(text: TextMetrics) -> bool:
    n_truncated = sum(line.rstrip().endswith(_ELLIPSES) for line in text.lines)
    return n_truncated > max(1, 0.3 * len(text.lines))


RULES = (
    Rule("few_words", lambda t: t.n_words < MIN_WORDS),
    Rule(
        "repeated_words",
        lambda t: 100 * t.n_repeat_words > MAX_REPEATED_PERCENT * t.n_words,
    ),
    Rule("repeated_lines", lambda t: t.n_dup_lines > max(1, 0.3 * len(t.lines))),
    Rule("many_symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    Rule(
        "odd_word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words
    ),
    Rule("many_exclamations", lambda t: t.text.count("!") > 0.3 * t.n_words),
    Rule("mostly_capitals", _is_mostly_uppercase),
    Rule("few_letters", _has_low_letter_ratio),
    Rule("one_word_dominates", _has_dominant_word),
    Rule("mostly_bullets", _is_mostly_bullets),
    Rule("many_cut_off_lines", _has_many_truncated_lines),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2_000
) -> list[CascadeStep]:
    """Profile ``rules`` on about ``sample_size`` documents and order them by rejections per cost.

    Each rule is timed in isolation, including the metrics it computes. If there are no documents,
    the original order is preserved.
    """

    def profile_rules(text: str) -> tuple[list[bool], list[int]]:
        flags, times = [], []
        for rule in rules:
            metrics = TextMetrics(text)
            start_ns = time.thread_time_ns()
            flags.append(bool(rule.rejects(metrics)))
            times.append(time.thread_time_ns() - start_ns)
        return flags, times

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=1
    )
    profiled = annotate(
        sample,
        profile_rules,
        "verdicts array<boolean>, times array<bigint>",
        sanitize_text(),
    )
    total_times = F.array(*(F.sum(F.col("times")[i]) for i in range(len(rules))))
    outcomes = profiled.groupBy("verdicts").agg(F.count("*"), total_times).collect()

    counts = {tuple(flags): count for flags, count, _ in outcomes}
    n_texts = max(sum(counts.values()), 1)
    costs = [
        sum(times[i] for _, _, times in outcomes) / n_texts for i in range(len(rules))
    ]
    return order_rules(rules, costs, counts)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order rules by how many of the remaining texts they reject per unit of cost.

    ``outcomes`` maps each tuple of per-rule rejection flags to a text count, so texts rejected by
    an earlier rule do not count towards later ones. Ties go to the cheaper rule.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        rejections = {
            i: sum(n for flags, n in outcomes.items() if flags[i]) for i in pending
        }
        _, _, best = min(
            (-rejections[i] / max(costs[i], 1), costs[i], i) for i in pending
        )
        n_remaining = max(sum(outcomes.values()), 1)
        steps.append(
            CascadeStep(rules[best], costs[best], rejections[best] / n_remaining)
        )
        outcomes = {flags: n for flags, n in outcomes.items() if not flags[best]}
        pending.remove(best)
    return steps


def apply_cascade(
    docs: DataFrame, cascade: Sequence[CascadeStep], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule to reject) and any requested :data:`METRICS`.

    ``kept`` does not depend on the order of the cascade; ``rejected_by`` does. A null or empty
    text has no words, so its metrics are 0 and the default rules reject it. Each row is evaluated
    independently on its full text, without a shuffle.
    """

    def evaluate_rules(text: str) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (step.rule.name for step in cascade if step.rule.rejects(metrics)), None
        )
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in metric_names),
        )

    fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} bigint" for name in metric_names),
    ]
    return annotate(docs, evaluate_rules, ", ".join(fields), sanitize_text())
