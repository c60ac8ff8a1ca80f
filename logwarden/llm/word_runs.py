"""The second pass of line deduplication: long passages that begin or end mid-line.

This applies the same winnowing algorithm to words instead of lines. A window is a sequence of
``min_words`` words, and its fingerprint is the minimum hash of its n-grams of half that length.
Fingerprints shared by several documents are expanded in both directions to all the windows they
cover, and any window that also occurs in an earlier document is deleted. Overlapping windows
combine to cover the whole passage.

A segment is a run of consecutive windows with the same fingerprint. Inside a duplicated passage,
entire segments match, so one comparison resolves all their windows. Individual windows are
enumerated only in the first document containing a segment, and only if a different segment with
that fingerprint first occurs in another document. Each is compared only with its first occurrence,
so a passage found in a third of all documents costs no more than any other.
"""

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.characters import RollingHash, combine_hashes
from logwarden.llm.rows import (
    annotate_batches,
    select_keyed_texts,
    split_by_result,
    sanitize_text,
    temp_column_name,
)
from logwarden.operators import bloom
from logwarden.operators.frames import (
    materialize,
    materialize_and_measure,
    ensure_rereadable,
)
from logwarden.operators.skew import is_hot_key, salted_join, sample_for_hot_keys

MIN_WORDS = 51
SEGMENTS_SCHEMA = "fingerprint array<bigint>, content array<bigint>, first array<int>, last array<int>"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def delete_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, report: str | None = None
) -> DataFrame:
    """Delete from ``text`` every passage of at least ``min_words`` words found in an earlier document.

    Words are split on ASCII whitespace, whose type and amount are ignored. Documents are ordered by
    ``doc_id``, nulls last. No rows are dropped, and null, empty and shorter texts are unchanged.
    Rows with the same id and text count as one document. ``report`` names an optional output column
    for the number of deleted words.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    docs = ensure_rereadable(docs.drop(report) if report else docs)
    texts_df = select_keyed_texts(docs)
    count_col = report or temp_column_name()
    windows_col = temp_column_name()
    segments_df = annotate_batches(
        texts_df,
        lambda batch: stretches(batch, min_words),
        SEGMENTS_SCHEMA,
        sanitize_text(),
    )
    windows_df = find_repeated_windows(
        docs, materialize(segments_df.drop("text")), min_words
    )
    affected_df, unaffected_df = split_by_result(docs, windows_df, windows_col)
    edited_df = delete_ranges(
        affected_df,
        F.col(windows_col),
        F.array().cast("array<int>"),
        min_words,
        count_col,
    ).drop(windows_col)
    result_df = unaffected_df.withColumn(count_col, F.lit(0).cast("bigint")).union(
        edited_df
    )
    return result_df if report else result_df.drop(count_col)


def _encode_utf8(strings: pa.Array) -> np.ndarray:
    """Encode each string as UTF-8 bytes."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, _encode_utf8(strings)), np.uint64, len(strings)
    )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values in ``mask``."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _find_word_bounds(text: bytes) -> np.ndarray:
    """Return the start and exclusive end byte offsets of each word, splitting on ASCII whitespace."""
    codes = np.frombuffer(text, np.uint8)
    return _find_true_runs(
        (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    )


def _hash_words(texts: pa.Array) -> tuple[RollingHash, np.ndarray]:
    """Return a rolling hash over the words of a batch and the word offsets of its text boundaries.

    Words of up to 16 bytes are hashed as two integers, which avoids a function call per word.
    """
    encoded = _encode_utf8(texts)
    buffer = b" ".join([*encoded, b" " * 16])
    starts, ends = _find_word_bounds(buffer).T.copy()

    lengths = ends - starts
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    heads = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    tails = uint64_view[8:][starts] & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
    hashes = combine_hashes(
        combine_hashes(combine_hashes(heads, lengths.view(np.uint64)), tails), 0
    )
    hashes ^= hashes >> 32
    long_word_idx = np.flatnonzero(lengths > 16)
    bounds = zip(
        starts[long_word_idx].tolist(), ends[long_word_idx].tolist(), strict=True
    )
    digests = (xxhash.xxh64_intdigest(buffer[start:end]) for start, end in bounds)
    hashes[long_word_idx] = np.fromiter(digests, np.uint64, len(long_word_idx))
    return RollingHash(hashes), starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )


def _expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group ``sizes``, return each element's group index and zero-based position in its group."""
    group_idx = np.arange(len(sizes)).repeat(sizes)
    return group_idx, np.arange(len(group_idx)) - (sizes.cumsum() - sizes).repeat(sizes)


def group_values_by_row(
    count: int, rows: np.ndarray, **columns: np.ndarray
) -> pa.StructArray:
    """Group each column's values into ``count`` lists, using the sorted row indices in ``rows``."""
    offsets = rows.searchsorted(np.arange(count + 1)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in columns.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(columns))


def _split_values_by_row(list_array: pa.Array, values: np.ndarray) -> list[np.ndarray]:
    """Split the flat ``values`` into rows of the same lengths as those of ``list_array``."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return [
        values[start:end] for start, end in pairwise([0, *lengths.cumsum().tolist()])
    ]


def delete_ranges(
    docs: DataFrame, windows: Column, line_numbers: Column, min_words: int, count: str
) -> DataFrame:
    """Delete the ranges in ``windows`` and the lines in ``line_numbers`` from ``text``.

    ``count`` names an output column for the number of words deleted from the remaining lines.
    """
    edited_col = temp_column_name()

    def delete_from_batch(
        texts: pa.Array, ranges: pa.Array, line_lists: pa.Array
    ) -> pa.StructArray:
        bounds = np.column_stack(
            [bound.to_numpy() for bound in ranges.flatten().flatten()]
        )
        deletions = _split_values_by_row(ranges, bounds), _split_values_by_row(
            line_lists, line_lists.flatten().to_numpy()
        )
        results = [
            (
                _delete_from_text(text, spans, line_idx, min_words)
                if len(spans) or len(line_idx)
                else (None, 0)
            )
            for text, spans, line_idx in zip(
                _encode_utf8(texts), *deletions, strict=True
            )
        ]
        return pa.array(
            results, pa.struct([(edited_col, pa.string()), (count, pa.int64())])
        )

    schema = f"{edited_col} string, `{count}` bigint"
    edited_df = annotate_batches(
        docs, delete_from_batch, schema, sanitize_text(), windows, line_numbers
    )
    return edited_df.withColumn("text", F.coalesce(edited_col, "text")).drop(edited_col)


def _delete_from_text(
    text: bytes, windows: np.ndarray, line_numbers: np.ndarray, min_words: int
) -> tuple[bytes, int]:
    """Delete the given lines and the inclusive ``(first, last)`` ranges in ``windows`` from ``text``.

    Indices are zero-based and refer to the original text. Returns the edited text and the number of
    words deleted from the remaining lines. Of the whitespace on either side of a deleted passage,
    the side with more line breaks is kept; neither is kept at the start or end of the text.
    """
    lines = text.split(b"\n")
    keep_line = np.ones(len(lines), bool)
    keep_line[line_numbers] = False
    remaining = b"\n".join(compress(lines, keep_line))
    if not (len(windows) and remaining):
        return remaining, 0

    keep_word = keep_line.repeat([len(line.split()) for line in lines])
    range_ends = np.zeros(len(keep_word), int)
    range_ends[windows[:, 0]] = windows[:, 1] + min_words
    is_duplicate = (np.maximum.accumulate(range_ends) > np.arange(len(range_ends)))[
        keep_word
    ]
    if not is_duplicate.any():
        return remaining, 0

    whitespace_spans = np.concatenate(
        [[0], _find_word_bounds(remaining).ravel(), [len(remaining)]]
    ).reshape(-1, 2)
    chunks, cursor = [], 0
    for (cut_start, start), (end, cut_end) in whitespace_spans[
        _find_true_runs(is_duplicate)
    ].tolist():
        is_interior = cut_start > 0 and cut_end < len(remaining)
        separator = max(
            remaining[cut_start:start],
            remaining[end:cut_end],
            key=lambda gap: gap.count(b"\n"),
        )
        chunks += [remaining[cursor:cut_start], separator if is_interior else b""]
        cursor = cut_end
    return b"".join([*chunks, remaining[cursor:]]), int(is_duplicate.sum())


def stretches(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Return each text's segments: fingerprint, content hash, and ``first`` and ``last`` window index."""
    rolling_hash, offsets = _hash_words(texts)
    words_covered = (min_words + 1) // 2
    min_hashes = rolling_hash.grams(words_covered).view(np.int64)
    ngrams_covered = 1
    while step := min(ngrams_covered, min_words - words_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        ngrams_covered = ngrams_covered + step
        words_covered = words_covered + step

    row_idx, window_idx = _expand_group_indices(
        np.maximum(np.diff(offsets) - min_words + 1, 0)
    )
    word_idx = offsets[row_idx] + window_idx
    is_segment_start = (np.diff(min_hashes[word_idx], prepend=0) != 0) | (
        window_idx == 0
    )
    boundaries = np.flatnonzero(np.append(is_segment_start, True))
    starts, ends = boundaries[:-1], boundaries[1:] - 1
    return group_values_by_row(
        len(texts),
        row_idx[starts],
        fingerprint=min_hashes[word_idx[starts]],
        content=rolling_hash.between(word_idx[starts], word_idx[ends] + min_words).view(
            np.int64
        ),
        first=window_idx[starts].astype(np.int32),
        last=window_idx[ends].astype(np.int32),
    )


def _hash_windows(docs: DataFrame, ranges_df: DataFrame, min_words: int) -> DataFrame:
    """Return the ``first`` word index and content hash of every window in ``ranges_df``."""

    def hash_batch(texts: pa.Array, ranges: pa.Array) -> pa.StructArray:
        rolling_hash, offsets = _hash_words(texts)
        starts, ends = (bound.to_numpy() for bound in ranges.flatten().flatten())
        range_idx, positions = _expand_group_indices(ends - starts + 1)
        row_idx = pc.list_parent_indices(ranges).to_numpy()[range_idx]
        window_idx = starts[range_idx] + positions
        word_idx = offsets[row_idx] + window_idx
        hashes = rolling_hash.between(word_idx, word_idx + min_words).view(np.int64)
        return group_values_by_row(
            len(texts), row_idx, first=window_idx.astype(np.int32), content=hashes
        )

    doc_ranges_df = _group_ranges_by_document(ranges_df).select(
        "doc", F.struct("doc", "windows")
    )
    matched_df = split_by_result(
        docs.select("doc_id", "text"), doc_ranges_df, "wanted"
    )[0]
    matched_df = matched_df.filter(F.isnotnull("wanted")).select("wanted.*", "text")
    schema = "first array<int>, content array<bigint>"
    hashed_df = annotate_batches(
        matched_df, hash_batch, schema, sanitize_text(), F.col("windows")
    )
    return entries(materialize(hashed_df.select("doc", "first", "content")))


def find_repeated_windows(
    docs: DataFrame, segments_df: DataFrame, min_words: int
) -> DataFrame:
    """Return, per affected document, the ranges of ``windows`` that occur in an earlier document.

    ``segments_df`` holds the materialized output of :func:`stretches` for each ``doc``.
    """
    compared_df = _compare_segments(segments_df)
    windows_df = _hash_windows(docs, compared_df.filter("NOT later"), min_words)
    origins_df = (
        _find_first_occurrences(windows_df, "content").filter("recurs").drop("recurs")
    )
    duplicate_windows = join_repeats(
        windows_df, origins_df, ["content"], ["doc", "first"]
    ).filter("doc > origin")
    duplicate_segments = compared_df.filter("later").drop("later")
    return _group_ranges_by_document(
        duplicate_segments.union(
            duplicate_windows.select("doc", "first", F.col("first").alias("last"))
        )
    )


def _compare_segments(segments_df: DataFrame) -> DataFrame:
    """Return segments that duplicate an earlier one (flagged ``later``) or may share some windows."""
    salt_cols = ["doc", "first"]
    fingerprint_counts = count_list_values(segments_df, "fingerprint")
    shared_df = materialize(
        join_repeats(
            entries(segments_df), fingerprint_counts, ["fingerprint"], salt_cols
        )
    )
    origins_df = materialize(
        _find_first_occurrences(shared_df, "fingerprint", "content").drop("count")
    )
    has_multiple_origins = (F.min("origin") < F.max("origin")).alias("varied")
    fingerprint_flags = materialize(
        origins_df.groupBy("fingerprint").agg(has_multiple_origins)
    )
    flagged_df = salted_join(
        origins_df,
        fingerprint_flags.hint("merge"),
        ["fingerprint"],
        spread_by=["content"],
    )
    candidates_df = materialize(
        flagged_df.filter("recurs OR varied").select("content", "origin", "varied")
    )
    joined_df = salted_join(
        shared_df, candidates_df.hint("merge"), ["content"], spread_by=salt_cols
    )
    result_df = joined_df.withColumn("later", F.col("doc") > F.col("origin")).filter(
        "later OR varied"
    )
    return materialize(result_df.select("doc", "first", "last", "later"))


def _find_first_occurrences(rows: DataFrame, *key: str) -> DataFrame:
    """Return each key's ``count``, its earliest document, and whether it ``recurs`` in another."""
    first_doc = F.min("doc")
    return rows.groupBy(*key).agg(
        F.count("*").alias("count"),
        first_doc.alias("origin"),
        (first_doc < F.max("doc")).alias("recurs"),
    )


def _group_ranges_by_document(ranges_df: DataFrame) -> DataFrame:
    """Collect the distinct ``(first, last)`` ranges of each ``doc`` into a ``windows`` array."""
    bounds = F.collect_set(F.struct("first", "last"))
    return ranges_df.repartition("doc").groupBy("doc").agg(bounds.alias("windows"))


def entries(df: DataFrame) -> DataFrame:
    """Explode the parallel array columns of each ``doc`` into one row per element."""
    array_cols = df.drop("doc").columns
    return df.select("doc", F.inline(F.arrays_zip(*array_cols)).alias(*array_cols))


def count_list_values(df: DataFrame, name: str) -> DataFrame:
    """Count the occurrences of each value in the array column ``name``. Other columns are not read."""
    return df.select(F.explode(name).alias(name)).groupBy(name).count()


def join_repeats(
    rows: DataFrame, groups: DataFrame, key: list[str], spread_by: list[str]
) -> DataFrame:
    """Join materialized ``rows`` to the ``groups`` with a ``count`` above one, salting hot keys.

    A Bloom filter on the last ``key`` column keeps most non-matching rows out of the shuffle.
    """
    repeated_df, metrics = materialize_and_measure(
        groups.filter("count > 1"), largest=F.max("count")
    )
    candidates_df = bloom.split(rows, key[-1], repeated_df)[0]
    lookup_df = repeated_df.drop("count").hint("merge")
    if not is_hot_key(rows.sparkSession, metrics["largest"] or 0):
        return candidates_df.join(lookup_df, key)
    return salted_join(
        candidates_df,
        lookup_df,
        key,
        spread_by=spread_by,
        sample=sample_for_hot_keys(rows),
    )
