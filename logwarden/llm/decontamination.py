"""Detect benchmark passages in documents, including reformatted or lightly edited copies.

A passage of ``m`` characters that occurs with at most ``k`` edits keeps ``m + 1 - q * (k + 1)`` of
its q-grams, and these lie on ``k + 1`` adjacent diagonals of the alignment matrix. Shared q-grams
are therefore counted in overlapping diagonal bands, and only bands that reach this threshold are
aligned (Rasmussen et al., "Efficient q-Gram Filters for Finding All ε-Matches over a Given
Length", 2006). The filter has no false negatives.

A passage starts at every offset of a benchmark item. Adjacent passages share their diagonals, so
q-grams are counted per section of the item, and all of a section's passages are aligned in each
band that reaches the threshold.

Texts are lowercased for comparison, with non-alphanumeric runs collapsed to a single space. The
benchmark is shipped to the executors in bounded-size blocks to avoid shuffling the documents.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm import characters
from logwarden.llm.rows import (
    annotate,
    join_results,
    document_key,
    sanitize_text,
    temp_column_name,
)
from logwarden.operators.frames import materialize, materialize_and_measure

_MATCH_CHAR_CLASSES = characters.LETTER | characters.DIGIT
# q is chosen small enough that a match retains at least this fraction of a passage's q-grams.
_MIN_SHARED_FRACTION = 0.125
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12
_SECTION_SHIFT = 32
_ANY, _NOTHING = -1, -2


class MatchConfig(NamedTuple):
    """Matching thresholds, and the size of the benchmark block that a task holds in memory.

    A passage is any ``passage_chars`` consecutive characters of an item, or the whole item if it is
    shorter, and may have up to ``error_rate`` edits per character. Items that are null or shorter
    than ``min_chars`` are skipped because they would match by chance. The documents are scanned
    once per ``block_passages`` sections, each with up to ``passage_chars`` adjacent passages.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    min_chars: int = 30
    block_passages: int = 5_000


DEFAULT_MATCH_CONFIG = MatchConfig()


class PassageIndex:
    """A q-gram index over a block of already normalised sections.

    Every window of ``passage_chars`` characters in a section is a passage. If ``passage_chars`` is
    omitted or the section is shorter, the whole section is one passage. Passage ids are consecutive
    across sections, and ``first_passages`` holds the first id of each section.
    """

    def __init__(
        self,
        sections: Sequence[str],
        error_rate: float,
        passage_chars: int | None = None,
    ):
        section_lengths = np.array([len(section) for section in sections])
        self._lengths = np.minimum(section_lengths, passage_chars or section_lengths)
        self._passages = section_lengths - self._lengths + 1
        self.first_passages = (self._passages.cumsum() - self._passages).tolist()
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(int)
        max_lost = (
            self._lengths
            + 1
            - np.ceil(self._lengths * _MIN_SHARED_FRACTION).astype(int)
        )
        self._q = max(1, int((max_lost // (self._budgets + 1)).min()))
        self._needed = self._lengths + 1 - self._q * (self._budgets + 1)
        self._longest, self._slack = int(section_lengths.max()), int(
            self._budgets.max()
        )
        self._least_needed, self._most_passages = int(self._needed.min()), int(
            self._passages.max()
        )

        self._points = np.full((len(sections), self._longest), _ANY, np.int32)
        qgrams, postings = [], []
        for section_id, section in enumerate(sections):
            code_points = np.array([ord(char) for char in section], np.uint64)
            self._points[section_id, : len(code_points)] = code_points
            qgrams.append(characters.RollingHash(code_points).grams(self._q))
            # Adding a text position to a posting gives a packed (section, diagonal) key.
            postings.append(
                (section_id << _SECTION_SHIFT)
                + self._longest
                - np.arange(len(qgrams[-1]))
            )

        self._bits = sum(map(len, qgrams)).bit_length() + 3
        buckets = characters.hash_to_bucket(np.concatenate(qgrams), self._bits)
        self._cells = np.concatenate(postings)[buckets.argsort()]
        self._counts = np.bincount(buckets, minlength=1 << self._bits).astype(np.int32)
        self._ends = self._counts.cumsum(dtype=np.int32)

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return the best match of each passage found, as ``(passage_id, edits, start, end)``."""
        code_points, text_offsets = characters.normalize_text(text, _MATCH_CHAR_CLASSES)
        best_matches = {}
        batch_size = max(1, _ALIGNMENT_BATCH_SIZE // self._most_passages)
        for bands in self.candidate_bands(code_points):
            for start in range(0, len(bands), batch_size):
                for passage_id, *match in self._align(
                    code_points, text_offsets, bands[start:][:batch_size]
                ):
                    best_matches[passage_id] = min(
                        best_matches.get(passage_id, match), match
                    )
        return [(passage_id, *match) for passage_id, match in best_matches.items()]

    def candidate_bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the (section, diagonal) keys with enough shared q-grams, per chunk of text."""
        buckets = characters.hash_to_bucket(
            characters.RollingHash(code_points).grams(self._q), self._bits
        )
        counts = self._counts.take(buckets)
        positions = counts.astype(bool).nonzero()[0]
        counts = counts[positions]
        cum_counts = counts.cumsum()
        overlap, start = self._longest + self._slack, 0
        while start < len(positions):
            stop = max(
                cum_counts.searchsorted(cum_counts[start] + _HITS_AT_ONCE),
                start + 2 * overlap,
            )
            chunk_positions = positions[start:stop]
            hits = self._hits(
                chunk_positions, buckets[chunk_positions], counts[start:stop]
            )
            if len(bands := self._full_bands(hits)):
                yield bands
            start = stop - overlap if stop < len(positions) else stop

    def _hits(
        self, positions: np.ndarray, buckets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        cum_counts = counts.cumsum()
        posting_idx = (self._ends[buckets] - cum_counts).repeat(counts) + np.arange(
            cum_counts[-1]
        )
        return np.sort(self._cells[posting_idx] + positions.repeat(counts))

    def _full_bands(self, hits: np.ndarray) -> np.ndarray:
        """Start a band at each hit and return those meeting the threshold, floored to a grid."""
        shifted_hits = hits[self._least_needed - 1 :]
        starts = (shifted_hits - hits[: len(shifted_hits)] <= self._slack).nonzero()[0]
        if not len(starts):
            return starts
        sections = hits[starts] >> _SECTION_SHIFT
        hit_counts = (
            hits.searchsorted(hits[starts] + self._budgets[sections], "right") - starts
        )
        bands = hits[starts[hit_counts >= self._needed[sections]]]
        return np.unique(bands - bands % (1 << _SECTION_SHIFT) % (self._slack + 1))

    def _align(
        self, code_points: np.ndarray, text_offsets: np.ndarray, bands: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield passage matches by banded edit distance, with a free start and end in the text."""
        sections, diagonals = np.divmod(bands, 1 << _SECTION_SHIFT)
        window_starts = diagonals - self._longest - self._slack
        shifts = np.arange(3 * self._slack + 1, dtype=np.int32)[:, None]
        window_idx = window_starts[:, None] + np.arange(self._longest + len(shifts))
        in_bounds = (window_idx >= 0) & (window_idx < len(code_points))
        windows = np.where(
            in_bounds,
            code_points.take(window_idx, mode="clip").astype(np.int32),
            _NOTHING,
        )

        band_idx, offsets = (
            np.arange(self._most_passages) < self._passages[sections, None]
        ).nonzero()
        lengths = self._lengths[sections[band_idx]]
        max_edits = self._budgets[sections[band_idx]]
        rows = offsets + np.arange(lengths.max() + len(shifts))[:, None]
        text = windows[band_idx, rows]
        passages = self._points[sections[band_idx], rows[: -len(shifts)]]

        costs = np.zeros((len(shifts), len(band_idx)), np.int32)
        min_length = lengths.min()
        for row, expected in enumerate(passages):
            next_costs = costs + (text[row : row + len(shifts)] != expected)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - shifts) + shifts
            costs = (
                next_costs
                if row < min_length
                else np.where(expected == _ANY, costs, next_costs)
            )
            if costs.min() > self._slack:
                break
        edits = costs.min(axis=0)
        starts = window_starts[band_idx] + offsets + costs.argmin(axis=0)
        passage_ids = (
            np.array([self.first_passages[section] for section in sections])[band_idx]
            + offsets
        )
        first_pos, last_pos = text_offsets.take(
            [starts, starts + lengths - 1], mode="clip"
        )
        columns = (
            col[edits <= max_edits].tolist()
            for col in (passage_ids, edits, first_pos, last_pos + 1)
        )
        return zip(*columns, strict=True)


def split_into_sections(
    text: str, passage_chars: int, min_chars: int
) -> tuple[list[str], int]:
    """Normalise a benchmark item and return its sections and passage count.

    The sections overlap so that every passage is contained in exactly one.
    """
    normalized = "".join(
        map(chr, characters.normalize_text(text, _MATCH_CHAR_CLASSES)[0].tolist())
    )
    num_passages = (
        max(len(normalized) - passage_chars, 0) + 1
        if len(normalized) >= min_chars
        else 0
    )
    starts = range(0, num_passages, passage_chars)
    return [
        normalized[start : start + 2 * passage_chars - 1] for start in starts
    ], num_passages


def _iter_matchers(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Callable[[str], tuple]]:
    """Yield a text-matching function per benchmark block. There is always at least one block."""
    passage_chars, error_rate, min_chars, block_size = config
    if not (0 <= error_rate < 0.5 and 0 < min_chars <= passage_chars):
        raise ValueError(
            "expected 0 <= error_rate < 0.5 and 0 < min_chars <= passage_chars"
        )
    items_df = annotate(
        benchmark.select("item_id", "text").distinct(),
        lambda text: split_into_sections(text, passage_chars, min_chars),
        "sections array<string>, passages int",
        sanitize_text(),
    )
    exploded_sections = F.posexplode("sections").alias("part", "section")
    sections_df, metrics = materialize_and_measure(
        items_df.select("item_id", "passages", exploded_sections), count=F.count("*")
    )
    num_blocks = max(1, math.ceil(metrics["count"] / block_size))
    block_col = F.pmod(F.xxhash64("item_id", "part", "section"), F.lit(num_blocks))
    for block_idx in range(num_blocks):
        rows = sections_df.filter(block_col == block_idx).collect()
        texts = [row.section for row in rows]
        index = PassageIndex(texts, error_rate, passage_chars) if rows else None
        yield partial(
            _find_matches,
            index,
            [(row.item_id, row.part, row.passages) for row in rows],
        )


def _find_matches(
    index: PassageIndex | None, items: Sequence[tuple], text: str
) -> tuple[list[tuple]]:
    """Return the match count, minimum edit distance and span of each section found in ``text``."""
    matches_by_section = defaultdict(list)
    results = []
    for passage_id, *match in index.search(text) if index else ():
        matches_by_section[bisect_right(index.first_passages, passage_id) - 1].append(
            match
        )
    for section_id, matches in matches_by_section.items():
        edits, starts, ends = zip(*matches, strict=True)
        results.append(
            (*items[section_id], len(matches), min(edits), min(starts), max(ends))
        )
    return (results,)


def _build_match_schema(benchmark: DataFrame) -> str:
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    fields = "part int, passages int, matched int, edits int, start int, end int"
    return f"array<struct<item_id {item_id_type}, {fields}>>"


def find_leaks(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) sharing a passage.

    ``doc`` is the document key. ``coverage`` is the fraction of the item's passages that matched,
    and ``edits`` is the edit distance of the closest match. ``start`` and ``end`` span the matches
    in the original text, in code points, accurate to within their edit distance.
    """
    keyed_df = docs_df.select(document_key().alias("doc"), "text")
    schema = f"found {_build_match_schema(benchmark)}"
    match_dfs = (
        annotate(keyed_df, matcher, schema, sanitize_text()).select(
            "doc", F.inline("found")
        )
        for matcher in _iter_matchers(benchmark, config)
    )
    match_aggs = (
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    # Items with the same id share section numbers, so use only the highest match count for each.
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc", "item_id", "part")
        .agg(
            F.max("matched").alias("matched"),
            F.max("passages").alias("passages"),
            *match_aggs,
        )
        .groupBy("doc", "item_id")
        .agg((F.sum("matched") / F.max("passages")).alias("coverage"), *match_aggs)
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``leaks`` from :func:`find_leaks`, sorted by item.

    All rows are kept. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    """
    leaks_df = find_leaks(docs_df, benchmark, config)
    leak_struct = F.struct(*leaks_df.drop("doc").columns)
    doc_leaks_df = leaks_df.groupBy("doc").agg(
        F.sort_array(F.collect_list(leak_struct)).alias("leaks")
    )
    return join_results(docs_df, doc_leaks_df).withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return the rows of ``docs_df`` for which :func:`find_leaks` would find no match, unchanged.

    Rows are filtered without a shuffle, and materialized between the blocks of a large benchmark.
    """
    matches_col = temp_column_name()
    for block_idx, matcher in enumerate(_iter_matchers(benchmark, config)):
        remaining_df = materialize(docs_df) if block_idx else docs_df
        annotated_df = annotate(
            remaining_df,
            matcher,
            f"{matches_col} {_build_match_schema(benchmark)}",
            sanitize_text(),
        )
        docs_df = annotated_df.filter(F.size(matches_col) == 0).drop(matches_col)
    return docs_df
