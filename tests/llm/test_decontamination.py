"""Tests for benchmark leak detection, checking the filtered search against full alignment."""

import random

import numpy as np
import pytest

from logwarden.llm import decontamination, queries
from logwarden.llm.decontamination import MatchConfig, PassageIndex
from logwarden.operators.frames import create_small_df
from tests.llm.support import collect_column, create_documents_df, generate_random_text


def min_edit_distance(passage, text):
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def corrupt_text(rng, text, num_edits, alphabet):
    """Corrupt test input with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos, (inserted, deleted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * inserted + text[pos + deleted :]
    return text


@pytest.mark.parametrize("alphabet", ["ab", "abcdé日"])
@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
@pytest.mark.parametrize("hits_at_once", [1, 1 << 20])
def test_filtered_search_matches_full_alignment(
    monkeypatch, alphabet, error_rate, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(7)

    def noise(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [noise(length) for length in (20, 31, 40, 60)]
    index = PassageIndex(passages, error_rate)
    for _ in range(60):
        corrupted = corrupt_text(rng, rng.choice(passages), rng.randrange(12), alphabet)
        text = (
            noise(rng.choice([0, 3, 300])) + corrupted + noise(rng.choice([0, 3, 100]))
        )
        distances = {
            i: min_edit_distance(passage, text) for i, passage in enumerate(passages)
        }
        expected = {
            i: d for i, d in distances.items() if d <= error_rate * len(passages[i])
        }
        assert {i: edits for i, edits, _, _ in index.search(text)} == expected


@pytest.mark.parametrize("alphabet", ["ab", "abcdé日"])
def test_sliding_window_search_matches_full_alignment(alphabet):
    rng = random.Random(3)
    sections = ["".join(rng.choices(alphabet, k=length)) for length in (59, 22, 41)]
    passages = [s[i : i + 30] for s in sections for i in range(max(len(s) - 30, 0) + 1)]
    index = PassageIndex(sections, 0.1, 30)
    for _ in range(40):
        quote = rng.choice(sections)[rng.randrange(10) :][:45]
        text = alphabet * rng.randrange(3) + corrupt_text(rng, quote, 3, alphabet)
        distances = {
            i: min_edit_distance(passage, text) for i, passage in enumerate(passages)
        }
        expected = {i: d for i, d in distances.items() if d <= len(passages[i]) // 10}
        assert {i: edits for i, edits, _, _ in index.search(text)} == expected


def test_detects_quote_from_any_offset_in_benchmark_item(spark):
    item = generate_random_text(1, 80).replace(" ", "")[:350]
    benchmark = create_small_df(spark, [(1, item)], "item_id bigint, text string")
    docs = create_documents_df(
        spark, [f"0123 {item[i : i + 100]} 4567" for i in range(251)]
    )
    leaks = collect_column(decontamination.flag_contaminated(docs, benchmark), "leaks")
    assert [[leak["edits"] for leak in doc_leaks] for doc_leaks in leaks] == [[0]] * 251
    assert decontamination.drop_contaminated(docs, benchmark).isEmpty()


@pytest.mark.parametrize("block_passages", [5_000, 6])
def test_flags_reformatted_edited_and_partial_items(spark, block_passages):
    short = generate_random_text(1, 12)
    long = generate_random_text(2, 80)
    items = [
        (1, short),
        (1, short),
        (2, long),
        (3, "too short"),
        (4, None),
        (None, generate_random_text(3, 9)),
    ]
    benchmark = create_small_df(spark, items, "item_id bigint, text string")
    texts = [
        f"😀 {short} and more",
        short.upper().replace(" ", ",\n  "),
        corrupt_text(random.Random(1), long, 25, "xyz"),
        f"{generate_random_text(4, 100_000)} {long[100:260]}",
        generate_random_text(3, 9),
        f"too short {short[:40]} {long[:60]}",
        None,
    ]
    docs = create_documents_df(spark, texts)
    config = MatchConfig(block_passages=block_passages)
    flagged_df = decontamination.flag_contaminated(docs, benchmark, config)
    leaks = collect_column(flagged_df, "leaks")
    leaked_ids = [[leak["item_id"] for leak in doc_leaks] for doc_leaks in leaks]
    assert leaked_ids == [[1], [1], [2], [2], [None], [], []]
    assert leaks[0] == [
        dict(item_id=1, coverage=1, edits=0, start=2, end=2 + len(short))
    ]
    assert 0 < leaks[3][0]["coverage"] < 0.5
    clean_df = decontamination.drop_contaminated(docs, benchmark, config)
    assert collect_column(clean_df, "text") == texts[-2:]


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample):
    def read_normalized_texts(table):
        rows = queries.read_table(spark, sample, table).toArrow()
        return [
            " ".join(t.split())
            for t in rows.sort_by(rows.column_names[0])["text"].to_pylist()
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        any(item in text for item in items)
        for text in read_normalized_texts("documents")
    ]
    assert (
        collect_column(queries.benchmark_leaks(spark, sample), "contaminated")
        == expected
    )
    assert any(expected)
