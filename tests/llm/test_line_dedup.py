"""Tests for line and passage deduplication, checked against brute-force references."""

import random

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from logwarden.llm import line_dedup, word_runs
from logwarden.llm.rows import select_keyed_texts
from logwarden.operators import bloom
from logwarden.operators.frames import materialize
from tests.llm.support import collect_column, create_documents_df, generate_random_text


def reference_line_dedup(texts, min_lines, min_chars):
    seen, results = set(), []
    for text in texts:
        lines, deleted = text.split("\n"), set()
        non_blank = [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                line_numbers, run = zip(*non_blank[start:stop], strict=True)
                if run in seen and (
                    len(run) >= min_lines or len("\n".join(run)) >= min_chars
                ):
                    deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted)
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 100), (5, 10_000), (1, 1)])
def test_line_dedup_matches_brute_force(spark, as_if_large, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c", "", "\t", "d" * 49, "e" * 50, "f" * 100]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)]
    deduped_df = line_dedup.delete_repeated_runs(
        create_documents_df(spark, texts), min_lines, min_chars
    )
    assert collect_column(deduped_df, "text") == reference_line_dedup(
        texts, min_lines, min_chars
    )


def test_removes_entire_duplicate_runs_and_keeps_first_occurrence(spark):
    run = "one\ntwo\n\nthree\nfour\nfive"
    passage = generate_random_text(1, 51)
    cases = [
        (None, f"late\n{run}", "late", [1, 2, 3, 4, 5, 6]),
        (1, f"{run}\n{passage}", f"{run}\n{passage}", []),
        (1, f"{run}\n{passage}", f"{run}\n{passage}", []),
        (2, f"own\n{passage}\nend", "own\nend", [1]),
        (3, "one\ntwo\nother", "one\ntwo\nother", []),
        (4, run, "", [0, 1, 2, 3, 4, 5]),
        (5, None, None, []),
    ]
    ids, texts, *_ = zip(*cases, strict=True)
    deduped_df = line_dedup.delete_repeated_runs(
        create_documents_df(spark, texts, ids), report="gone"
    )
    assert deduped_df.orderBy("doc_id").collect() == [
        (i, remaining, deleted) for i, _, remaining, deleted in cases
    ]


def test_winnowing_is_sparse_and_covers_every_window(spark):
    docs = create_documents_df(spark, ["\n".join(map(str, range(20_000)))])
    selected = sorted(
        row.line for row in line_dedup.winnow(docs, 7).select("line").collect()
    )
    assert len(selected) < 0.3 * 20_000
    assert (
        max(b - a for a, b in zip([-1, *selected], [*selected, 20_000], strict=True))
        <= 7
    )


def reference_span_dedup(texts, min_words):
    seen, results = set(), []
    for words in map(str.split, texts):
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        deleted = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(min_words)
        }
        seen.update(windows)
        results.append([word for i, word in enumerate(words) if i not in deleted])
    return results


@pytest.mark.parametrize("min_words", [1, 9])
def test_passage_dedup_matches_brute_force(spark, as_if_large, monkeypatch, min_words):
    monkeypatch.setattr(bloom, "CELLS", 2)
    rng = random.Random(min_words)
    fragments = [
        "a ",
        "a\n",
        "é\t ",
        "b ",
        "one hot passage that very many of the texts have ",
    ]
    texts = [
        "".join(rng.choices(fragments, [9, 9, 9, 9, 1], k=n % 60)) for n in range(200)
    ]
    deduped_df = word_runs.delete_repeated_passages(
        create_documents_df(spark, texts), min_words
    )
    assert [
        text.split() for text in collect_column(deduped_df, "text")
    ] == reference_span_dedup(texts, min_words)


def test_removes_duplicate_passage_over_fifty_words_within_line(spark):
    passage = generate_random_text(1, 51)
    fifty_words = generate_random_text(2, 50)
    first = f"to {passage} and {fifty_words} too"
    wrapped = passage.replace(" ", "\n", 1)
    cases = [
        (None, f"late {passage}", "late", 51),
        (1, first, first, 0),
        (1, first, first, 0),
        (2, f"😀 own {passage} end", "😀 own end", 51),
        (3, f"head {wrapped}\ntail", "head\ntail", 51),
        (4, f"just {fifty_words} words", f"just {fifty_words} words", 0),
        (5, None, None, 0),
        (6, "", "", 0),
    ]
    ids, texts, *_ = zip(*cases, strict=True)
    deduped_df = line_dedup.deduplicate(
        create_documents_df(spark, texts, ids), report=True
    )
    rows = deduped_df.drop("deleted_lines").orderBy("doc_id").collect()
    assert rows == [
        (i, remaining, num_deleted) for i, _, remaining, num_deleted in cases
    ]


def test_removes_passage_prefix_and_suffix_around_deleted_lines(spark):
    passage = "\n".join(
        [
            generate_random_text(1, 10),
            generate_random_text(2, 35),
            generate_random_text(3, 10),
        ]
    )
    texts = [f"one {passage} two", f"own {passage} end", passage.replace("\n", " ")]
    deduped_df = line_dedup.deduplicate(create_documents_df(spark, texts), report=True)
    rows = deduped_df.orderBy("doc_id").collect()
    assert rows == [(0, texts[0], [], 0), (1, "own end", [1], 20), (2, "", [], 55)]


def test_detects_duplicate_passage_when_first_occurrence_has_deleted_line(spark):
    head = generate_random_text(1, 10)
    line = generate_random_text(2, 35)
    tail = generate_random_text(3, 10)
    texts = [line, f"{head}\n{line}\n{tail}", f"own {head} {line} {tail}"]
    deduped_df = line_dedup.deduplicate(create_documents_df(spark, texts))
    assert collect_column(deduped_df, "text") == [line, f"{head}\n{tail}", "own"]


def test_deduplicates_short_line_shared_by_ten_documents(spark, as_if_large):
    bodies = [
        f"own {n}" + (f"\nYes.\nmore {n}\nYes." if n < 9 else "") for n in range(10)
    ]
    ids = [0, 0, *range(1, 10)]
    texts = [f"{bodies[n]}\n{' ' * n}Share this page" for n in ids]
    deduped_df = line_dedup.deduplicate(create_documents_df(spark, texts, ids))
    assert collect_column(deduped_df, "text") == [texts[0], texts[0], *bodies[1:]]


def test_pipeline_removes_passages_from_mostly_duplicate_texts(spark):
    first = generate_random_text(1, 200)
    second = generate_random_text(2, 100)
    excerpt = " ".join(first.split()[20:80])
    texts = [first, second, excerpt, f"{second} again", f"{excerpt} {second}"]
    deduped_df = corpus_pipeline.delete_repeated_lines(
        spark, create_documents_df(spark, texts), ""
    )
    rows = deduped_df.orderBy("doc_id").select("text", "n_chars").collect()
    assert rows == [
        (remaining, len(remaining)) for remaining in (first, second, "", "again", "")
    ]


def test_individual_windows_are_emitted_only_at_long_passage_boundaries(
    spark, monkeypatch
):
    passage = generate_random_text(1, 2_000)
    row_counts = []
    join_repeats = word_runs.join_repeats

    def join_repeats_spy(df, *args):
        row_counts.append(df.count())
        return join_repeats(df, *args)

    monkeypatch.setattr(word_runs, "join_repeats", join_repeats_spy)
    texts = [f"head{i} {passage} tail{i}" for i in range(10)]
    deduped_df = word_runs.delete_repeated_passages(create_documents_df(spark, texts))
    assert [
        text.split() for text in collect_column(deduped_df, "text")
    ] == reference_span_dedup(texts, 51)
    assert max(row_counts) < 10 * 2_000 / 5


def test_dedup_searches_share_one_hashing_pass(spark, monkeypatch):
    texts = [f"head{i} {generate_random_text(1, 80)}\nfooter" for i in range(10)]
    docs = materialize(create_documents_df(spark, texts))
    input_files = []
    write_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        input_files.append(set(writer._df.inputFiles()))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    deduped_df = line_dedup.deduplicate(docs)
    assert collect_column(deduped_df, "text") == [
        texts[0],
        *(f"head{i}" for i in range(1, 10)),
    ]
    # The second scan emits individual windows.
    assert sum(not files.isdisjoint(docs.inputFiles()) for files in input_files) == 2


def test_removes_both_copies_of_passage_quoted_twice(spark):
    before = generate_random_text(1, 60)
    passage = generate_random_text(2, 51)
    after = generate_random_text(3, 60)
    texts = [passage, f"{before} {passage} {after} " * 2]
    deduped_df = line_dedup.deduplicate(create_documents_df(spark, texts))
    assert collect_column(deduped_df, "text") == [passage, f"{before} {after} " * 2]


def test_words_differing_by_one_byte_are_not_duplicates(spark):
    words = ["a" * size for size in range(1, 20)] + ["a\0", "a\0\0", "a\x08a", "a\x0ea"]
    words += [
        "a" * i + "b" + "a" * (size - i) for size in range(19) for i in range(size + 1)
    ]
    deduped_df = word_runs.delete_repeated_passages(
        create_documents_df(spark, [*words, "\v".join(words)]), 1
    )
    assert collect_column(deduped_df, "text") == [*words, ""]


@pytest.mark.parametrize(
    ("ids", "bare"), [([2, 1], True), ([1, 1], False), ([None, 1], False)]
)
def test_doc_id_is_used_as_key_only_if_unique_and_non_null(spark, ids, bare):
    keyed_df = select_keyed_texts(create_documents_df(spark, ["one", "two"], ids))
    assert (dict(keyed_df.dtypes)["doc"] == "bigint") == bare
    assert keyed_df.select("doc").dropna().distinct().count() == 2
