"""Tests for all queries and the pipeline: edge-case rows, empty tables and per-stage filtering."""

from collections import Counter

import pytest

import corpus_pipeline
from logwarden.llm.__main__ import main
from logwarden.llm.queries import QUERIES, read_table
from logwarden.operators.frames import materialize
from tests.llm.support import generate_random_text, write_corpus

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """doc score kept fingerprint root ids decoded spans leaks notices license lines line
    number count held_out toxic gram paragraph bucket value seed lang_pred deleted_lines""".split()
IDS = [1, 1, 1, 2, 3, 4, 5, None, None]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    long_text = (
        "\n".join(generate_random_text(seed, 6) for seed in range(8_000))
        + " "
        + "x" * 100_000
    )
    texts = [
        generate_random_text(1, 40),
        generate_random_text(1, 40),
        "other",
        None,
        "",
        " \n\t",
        long_text,
        "\0😀",
        None,
    ]
    pairs = list(zip(IDS, texts, strict=True))
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        CONFLICTING_COLUMNS,
        documents=[(i, text, "en" if text else None, None, None) for i, text in pairs],
        pages=[(i, None, text) for i, text in pairs],
        labels=[
            (1, None, 0),
            (1, 1, 0),
            (2, 0, None),
            (None, 1, 1),
            (3, 0, 1),
            (5, 1, 0),
        ],
        benchmark=[
            (None, None),
            (1, ""),
            (2, generate_random_text(-1, 1) * 30),
            (2, generate_random_text(-1, 1) * 30),
        ],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_preserves_edge_case_rows_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, name
):
    edge_case_df, empty_df = (
        QUERIES[name](spark, corpus_dir) for corpus_dir in (odd_corpus, empty_corpus)
    )
    rows = edge_case_df.collect()
    assert Counter(row[0] for row in rows) == Counter(IDS)
    nullable_columns = {"doc_id", "page_id", "url", "text", "component_id"}
    assert all(
        row[c] not in (None, "extra")
        for row in rows
        for c in {*edge_case_df.columns} - nullable_columns
    )
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.isEmpty()


def test_stages_preserve_columns_of_edge_case_rows(spark, odd_corpus):
    docs = original_df = read_table(spark, odd_corpus, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original_df.dtypes
        assert {
            row[c]
            for row in docs.select(CONFLICTING_COLUMNS).collect()
            for c in CONFLICTING_COLUMNS
        } == {"extra"}
        docs = materialize(stage(spark, docs, odd_corpus))
    assert Counter(row.doc_id for row in docs.collect()) == Counter([1, 1, 2, 5, None])


def test_pipeline_returns_no_rows_for_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_pipeline_removes_toxic_duplicate_and_contaminated_content(spark, tmp_path):
    clean = {n: generate_random_text(n, 30) for n in range(60)}
    # The toxic phrase is synthetic test data.
    toxic = {n: generate_random_text(n, 30) + " you rotten fool" for n in range(60, 80)}
    item = generate_random_text(-500, 20)
    long_text = generate_random_text(-600, 3000)
    injected = {
        100: f"{generate_random_text(100, 10)}\n{clean[0]}",
        101: long_text,
        102: long_text + " again",
        103: f"{generate_random_text(103, 30)} {item}",
        104: long_text.upper() + " again",
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, t, "en", "s", len(t)) for n, t in (clean | toxic | injected).items()
        ],
        labels=[(n, 1, int(n in toxic)) for n in range(75)],
        benchmark=[(1, item)],
    )
    token_counts = dict(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "n_tokens").collect()
    )
    assert token_counts.keys() == {*clean, 100, 101, 102}
    assert 0 < token_counts[100] < token_counts[0]
    assert 0 < token_counts[102] <= len("again")


def test_cli_writes_query_result_to_parquet(spark, odd_corpus, tmp_path):
    main(["page_texts", odd_corpus, str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).count() == len(IDS)
