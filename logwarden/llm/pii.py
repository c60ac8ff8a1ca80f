"""PII detection and redaction using regex patterns and a skip-chain model.

Patterns match email addresses, IP addresses, card numbers and international phone numbers. The
model adds context-dependent PII such as names, street addresses and secrets, and labels all
case-insensitive occurrences of a value in a document jointly. It never removes or modifies a span
matched by a pattern.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm import pii_patterns, skip_chain
from logwarden.llm.pii_examples import Span, make_example
from logwarden.llm.rows import annotate, annotate_texts, bounded_sample, sanitize_text

_SPAN_FIELDS = "kind: string, start: int, end: int"


class PiiModel(NamedTuple):
    """Skip-chain model potentials. Label 0 means no PII; the other labels map to ``kinds``."""

    kinds: Sequence[str]
    potentials: skip_chain.Potentials

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return ``(kind, start, end, by_pattern)`` spans, sorted by start, then pattern order."""
        return self.spans_of_each([text])[0]

    def spans_of_each(
        self, texts: Sequence[str]
    ) -> list[list[tuple[str, int, int, bool]]]:
        """Return :meth:`spans` for a batch of texts, which is faster than one call per text."""
        matched = [pii_patterns.find_matches(text) for text in texts]
        return list(map(_merged, texts, matched, self._infer(texts, matched)))

    def _infer(
        self, texts: Sequence[str], matched: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        graph = _build_graph(texts, matched)
        labels = skip_chain.decode(graph, self.potentials)
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[graph.chain[1]] = (
            labels[graph.chain[0]] == labels[graph.chain[1]]
        )
        first_tokens = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        inferred = [[] for _ in texts]
        for first, last in zip(first_tokens, last_tokens, strict=True):
            span = (
                self.kinds[labels[first] - 1],
                int(graph.starts[first]),
                int(graph.ends[last]),
            )
            inferred[graph.owners[first]].append(span)
        return inferred


def _merged(
    text: str, matched: Sequence[Span], inferred: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    """Merge all ``matched`` spans with the ``inferred`` spans that do not overlap them."""
    matched_mask = bytearray(len(text))
    for _, start, end in matched:
        matched_mask[start:end] = b"\1" * (end - start)
    non_overlapping = [
        span for span in inferred if 1 not in matched_mask[span[1] : span[2]]
    ]
    merged = [(*span, True) for span in matched] + [
        (*span, False) for span in non_overlapping
    ]
    return sorted(merged, key=lambda span: span[1])


def _build_graph(
    texts: Sequence[str], matched: Sequence[Sequence[Span]]
) -> skip_chain.Graph:
    matched_offsets = [[(start, end) for _, start, end in spans] for spans in matched]
    return skip_chain.build_graph(texts, matched_offsets)


def generate_synthetic_examples(docs: DataFrame, size: int = 600) -> DataFrame:
    """Generate ``size`` examples for :func:`fit`, mixing synthetic PII with ``docs`` sentences."""
    sampled = bounded_sample(docs.select(sanitize_text().alias("text")), size)
    padding = docs.sparkSession.range(size - sampled.count(), numPartitions=1)
    seeded = sampled.select("text", F.xxhash64("text").alias("seed")).union(
        padding.select(F.lit(""), "id")
    )
    schema = f"text string, spans array<struct<{_SPAN_FIELDS}>>"
    return annotate(seeded, make_example, schema, sanitize_text(), F.col("seed")).drop(
        "seed"
    )


def fit(examples: DataFrame, max_examples: int = 5_000, epochs: int = 3) -> PiiModel:
    """Train on at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    Null spans are ignored. With no examples, the model returns only pattern matches.
    """
    valid_spans = F.filter(
        F.transform(
            F.coalesce("spans", F.array()),
            lambda s: F.struct(s["kind"], s["start"], s["end"]),
        ),
        lambda span: span["kind"].isNotNull() & (span["start"] < span["end"]),
    )
    cleaned = examples.select(sanitize_text().alias("text"), valid_spans.alias("spans"))
    rows = sorted(bounded_sample(cleaned, max_examples).collect())
    kinds = sorted({kind for _, spans in rows for kind, _, _ in spans})

    labeled_graphs = []
    for text, spans in rows:
        graph = _build_graph([text], [pii_patterns.find_matches(text)])
        labels = np.zeros(len(graph.starts), int)
        for kind, start, end in spans:
            labels[slice(*graph.starts.searchsorted([start, end]))] = (
                kinds.index(kind) + 1
            )
        labeled_graphs.append((graph, labels))
    return PiiModel(
        kinds, skip_chain.fit_potentials(labeled_graphs, len(kinds) + 1, epochs)
    )


def find_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII in each document's full text, without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` code point offsets, and ``by_pattern``.
    Spans from different patterns may overlap. Null or empty text has no spans.
    """
    schema = f"spans array<struct<{_SPAN_FIELDS}, by_pattern: boolean>>"
    return annotate_texts(docs, lambda texts: zip(model.spans_of_each(texts)), schema)


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``. Null text becomes empty."""

    def redact_text(
        text: str, spans: Sequence[tuple[str, int, int, bool]]
    ) -> tuple[str]:
        parts, offset = [], 0
        for kind, start, end, _ in spans:
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return ("".join(parts) + text[offset:],)

    return annotate_texts(
        docs,
        lambda texts: map(redact_text, texts, model.spans_of_each(texts)),
        "text string",
    )
