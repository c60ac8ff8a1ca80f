"""Deduplicate runs of lines across a corpus using winnowing.

A window is a sequence of consecutive lines long enough to count as a run, and its fingerprint is
its minimum line hash (Schleimer et al., "Winnowing", 2003). Identical windows have the same
minimum, so every duplicate run is guaranteed to share a fingerprint with its first occurrence.
Positions that share a fingerprint are expanded to their surrounding windows, and any window that
also occurs earlier is deleted. Overlapping windows cover runs of any length.

Each position is compared only with the earliest match rather than pairwise, so a footer in a third
of all documents costs no more than any other line. The search operates on hashes only.

A line that is too short to be a run, such as a header or footer, still counts as one if it appears
in many documents.

A passage that begins or ends mid-line changes that line's hash, so a second search in
``word_runs`` handles such passages. Both searches read the original texts, since removing whole
lines first could leave a passage too short to detect. The texts are hashed once for all searches,
and all deletions are applied in a single step.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.characters import RollingHash
from logwarden.llm.rows import (
    annotate_batches,
    bind,
    select_keyed_texts,
    split_by_result,
    sanitize_text,
    temp_column_name,
)
from logwarden.llm.word_runs import (
    MIN_WORDS,
    SEGMENTS_SCHEMA,
    count_list_values,
    delete_ranges,
    entries,
    hash_strings,
    join_repeats,
    group_values_by_row,
    find_repeated_windows,
    stretches,
)
from logwarden.operators import bloom
from logwarden.operators.frames import materialize, ensure_rereadable

MIN_LINES = 3
MIN_CHARS = 100
MIN_DOCUMENTS = 10

_WHITESPACE = " \t\v\f\r"
_POSITIONS_SCHEMA = (
    "fingerprint array<bigint>, line array<int>,"
    " content array<array<bigint>>, first array<array<int>>, last array<array<int>>"
)
_SHORT_LINES_SCHEMA = "first array<int>, content array<bigint>"


def deduplicate(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
    report: bool = False,
) -> DataFrame:
    """Delete duplicate line runs, and passages of at least ``min_words`` seen in earlier texts.

    A line of any length counts as a run if it appears in at least ``min_documents`` documents.

    All rows are preserved: fully duplicated text becomes empty and null text stays null. ``report``
    adds ``deleted_lines`` (zero-based line numbers) and ``n_passage_words`` (the number of words
    deleted outside those lines).
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run has at least one line, and a passage at least one word")
    if min_documents < 2:
        raise ValueError("boilerplate is in at least two documents")
    report_cols = (
        ("deleted_lines", "n_passage_words")
        if report
        else (temp_column_name(), temp_column_name())
    )
    docs, (lines_col, words_col) = (
        ensure_rereadable(docs.drop(*report_cols)),
        report_cols,
    )
    positions_df, short_lines_df, segments_df = _fingerprint_documents(
        docs, min_lines, min_chars, min_words
    )
    deleted_df = _collect_line_numbers(
        _find_repeated_runs(positions_df).unionByName(
            _find_boilerplate_lines(short_lines_df, min_documents)
        )
    )
    duplicates_df = deleted_df.join(
        find_repeated_windows(docs, segments_df, min_words), "doc", "full"
    ).select("doc", F.struct("lines", "windows"))
    result_col = temp_column_name()
    empty_array = F.array().cast("array<int>")
    affected_df, unaffected_df = split_by_result(docs, duplicates_df, result_col)
    affected_df = affected_df.withColumn(
        lines_col, F.coalesce(F.col(result_col)["lines"], empty_array)
    )
    deduped_df = delete_ranges(
        affected_df,
        F.col(result_col)["windows"],
        F.col(lines_col),
        min_words,
        words_col,
    ).drop(result_col)
    result_df = unaffected_df.withColumns(
        {lines_col: empty_array, words_col: F.lit(0).cast("bigint")}
    ).union(deduped_df)
    return result_df if report else result_df.drop(*report_cols)


def delete_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    report: str | None = None,
) -> DataFrame:
    """Delete from ``text`` every run of lines that also occurs earlier in the corpus.

    A run has at least ``min_lines`` lines or ``min_chars`` characters. Occurrences are ordered by
    ``doc_id`` (nulls last), then by line number, so one occurrence is always kept. Lines are
    trimmed before comparison. Blank lines neither count towards nor interrupt a run, and are
    deleted with the run that contains them.

    All rows are preserved: fully duplicated text becomes empty and null text stays null. Rows with
    the same id and text are treated as one document and are not deduplicated against each other.
    ``report`` names an optional output column for the zero-based numbers of the deleted lines.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    docs = ensure_rereadable(docs.drop(report) if report else docs)
    lines_col = report or temp_column_name()
    deleted_df = _collect_line_numbers(
        _find_repeated_runs(_build_position_lists(docs, min_lines, min_chars))
    )
    affected_df, unaffected_df = split_by_result(docs, deleted_df, lines_col)
    deleted_indices = F.col(lines_col)

    def drop_deleted_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), deleted_indices
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    deduped_text = bind(F.split(sanitize_text(), "\n"), drop_deleted_lines)
    empty_array = F.array().cast("array<int>")
    deduped_df = affected_df.withColumns(
        {
            "text": F.when(deleted_indices.isNull(), F.col("text")).otherwise(
                deduped_text
            ),
            lines_col: F.coalesce(deleted_indices, empty_array),
        }
    )
    result_df = unaffected_df.withColumn(lines_col, empty_array).union(deduped_df)
    return result_df if report else result_df.drop(lines_col)


def _fingerprint_documents(
    docs: DataFrame, min_lines: int, min_chars: int, min_words: int
) -> list[DataFrame]:
    """Materialize each document's winnowed positions, short lines and word segments in one pass."""
    schemas = {
        "positions": _POSITIONS_SCHEMA,
        "short": _SHORT_LINES_SCHEMA,
        "stretches": SEGMENTS_SCHEMA,
    }

    def fingerprint_batch(texts: pa.Array) -> pa.StructArray:
        row_ids, line_numbers, hashes, lengths = lines = _hash_nonblank_lines(texts)
        is_short = lengths < min_chars
        signed_hashes = hashes.view(np.int64)
        short_lines = group_values_by_row(
            len(texts),
            row_ids[is_short],
            first=line_numbers[is_short],
            content=signed_hashes[is_short],
        )
        positions = _select_positions(len(texts), lines, min_lines, min_chars)
        return pa.StructArray.from_arrays(
            [positions, short_lines, stretches(texts, min_words)], [*schemas]
        )

    output_schema = ", ".join(
        f"{name} struct<{fields}>" for name, fields in schemas.items()
    )
    fingerprints_df = annotate_batches(
        select_keyed_texts(docs), fingerprint_batch, output_schema, sanitize_text()
    )
    materialized_df = materialize(fingerprints_df.drop("text"))
    return [materialized_df.select("doc", f"{name}.*") for name in schemas]


def _find_repeated_runs(position_lists_df: DataFrame) -> DataFrame:
    """Return the ``doc`` and the ``first`` and ``last`` line of each window seen earlier."""
    positions_df = entries(position_lists_df)
    counts_df = count_list_values(position_lists_df, "fingerprint")
    matched_df = join_repeats(
        positions_df, counts_df, ["fingerprint"], spread_by=["doc", "line"]
    )

    runs_df = materialize(_expand_to_windows(matched_df))
    join_keys = ["fingerprint", "content"]
    location = F.struct("doc", "first")
    first_seen_df = runs_df.groupBy(join_keys).agg(
        F.min(location).alias("origin"), F.count("*").alias("count")
    )
    duplicates_df = join_repeats(
        runs_df, first_seen_df, join_keys, spread_by=["doc", "first"]
    )
    return duplicates_df.filter(location > F.col("origin")).select(
        "doc", "first", "last"
    )


def _find_boilerplate_lines(short_lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Find short lines that appear in at least ``min_documents`` documents.

    Every occurrence after the first is returned as a single-line run.
    """
    location = F.struct("doc", "first")
    # Prefilter on occurrence count: it is cheaper than counting distinct documents and rules out
    # nearly every line.
    frequent_df = count_list_values(short_lines_df, "content").filter(
        F.col("count") >= min_documents
    )
    candidates_df = materialize(
        bloom.split(entries(short_lines_df), "content", frequent_df)[0]
    )
    first_seen_df = candidates_df.groupBy("content").agg(
        F.min(location).alias("origin"), F.count_distinct("doc").alias("count")
    )
    boilerplate_df = first_seen_df.filter(F.col("count") >= min_documents)
    matched_df = join_repeats(
        candidates_df, boilerplate_df, ["content"], spread_by=["doc", "first"]
    )
    duplicates_df = matched_df.filter(location > F.col("origin"))
    return duplicates_df.select("doc", "first", F.col("first").alias("last"))


def _collect_line_numbers(runs_df: DataFrame) -> DataFrame:
    """Collect the line numbers covered by each document's runs into a sorted ``lines`` array."""
    return (
        runs_df.select("doc", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def winnow(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each line whose hash is a window minimum, along with the windows it fingerprints."""
    return entries(_build_position_lists(docs, min_lines, min_chars))


def _build_position_lists(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Materialize the result of :func:`_select_positions` for each ``doc``."""

    def winnow_batch(texts: pa.Array) -> pa.StructArray:
        return _select_positions(
            len(texts), _hash_nonblank_lines(texts), min_lines, min_chars
        )

    position_lists_df = annotate_batches(
        select_keyed_texts(docs), winnow_batch, _POSITIONS_SCHEMA, sanitize_text()
    )
    return materialize(position_lists_df.drop("text"))


def _select_positions(
    num_texts: int, lines: tuple[np.ndarray, ...], min_lines: int, min_chars: int
) -> pa.StructArray:
    """Winnow the non-blank ``lines`` of a batch and group the selected positions by text."""
    row_ids, line_numbers, hashes, lengths = lines
    min_indices, starts, ends = _build_windows(
        row_ids, hashes, lengths, min_lines, min_chars
    )
    selected_indices, inverse_indices = np.unique(min_indices, return_inverse=True)
    window_hashes, first_lines, last_lines = group_values_by_row(
        len(selected_indices),
        inverse_indices,
        content=RollingHash(hashes).between(starts, ends + 1).view(np.int64),
        first=line_numbers[starts],
        last=line_numbers[ends],
    ).flatten()
    return group_values_by_row(
        num_texts,
        row_ids[selected_indices],
        fingerprint=hashes[selected_indices].view(np.int64),
        line=line_numbers[selected_indices],
        content=window_hashes,
        first=first_lines,
        last=last_lines,
    )


def _hash_nonblank_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, line number, hash and length of every non-blank line in a batch."""
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim(lines.flatten(), _WHITESPACE)
    row_ids = pc.list_parent_indices(lines).to_numpy()
    lengths = pc.utf8_length(trimmed).to_numpy()
    nonblank = np.flatnonzero(lengths)
    line_numbers = nonblank - row_ids.searchsorted(row_ids[nonblank])
    return (
        row_ids[nonblank],
        line_numbers.astype(np.int32),
        hash_strings(trimmed.take(nonblank)),
        lengths[nonblank],
    )


def _max_window_lines(min_lines: int) -> int:
    """Return the maximum lines per window, at least two so that the windows of a run overlap."""
    return max(min_lines, 2)


def _build_windows(
    row_ids: np.ndarray,
    hashes: np.ndarray,
    lengths: np.ndarray,
    min_lines: int,
    min_chars: int,
) -> np.ndarray:
    """Build sliding windows of ``min_lines`` lines, plus shorter ones that reach ``min_chars``.

    Returns the indices of each window's minimum-hash line, first line and last line, sorted by the
    minimum-hash index.
    """
    char_offsets = np.append(0, np.cumsum(lengths + 1))
    windows_by_size = []
    min_indices = starts = np.arange(len(row_ids))
    remaining_lines = row_ids.searchsorted(row_ids, side="right") - starts
    for size in range(1, _max_window_lines(min_lines) + 1):
        in_bounds = remaining_lines[starts] >= size
        min_indices = min_indices[in_bounds]
        starts = starts[in_bounds]
        ends = starts + size - 1
        min_indices = np.where(hashes[ends] < hashes[min_indices], ends, min_indices)
        is_run = (size >= min_lines) | (
            char_offsets[ends + 1] - char_offsets[starts] > min_chars
        )
        windows_by_size.append(np.stack([min_indices, starts, ends])[:, is_run])
    windows = np.hstack(windows_by_size)
    return windows[:, windows[0].argsort(kind="stable")]


def _expand_to_windows(positions_df: DataFrame) -> DataFrame:
    """Explode each position into one row per window that it fingerprints."""
    windows = F.arrays_zip("content", "first", "last")
    return positions_df.select("doc", "fingerprint", F.inline(windows))
