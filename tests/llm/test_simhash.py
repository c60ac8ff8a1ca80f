"""Tests for SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from logwarden.llm import queries, simhash
from logwarden.operators import bloom
from logwarden.operators.frames import materialize, create_small_df
from tests.llm.support import collect_column, create_documents_df, generate_random_text


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return zip(
        *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance),
        strict=True,
    )


def find_connected_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(int(src)), find_root(int(dst))))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


@given(st.text("aAbÉé \t\n\xa0😀", max_size=60))
def test_fingerprint_matches_reference(text):
    assert simhash.compute_fingerprint(text) % (1 << 64) == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert (
        simhash.compute_fingerprint("word " * 200_000)
        == simhash.compute_fingerprint("word " * 4)
        != 0
    )


@pytest.mark.parametrize("distance", [1, 4, 5])
def test_spanning_edge_components_match_brute_force(spark, as_if_large, distance):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = {
        *centres,
        *(flip_bits(c, distance + rng.randrange(2)) for c in centres),
    }
    fingerprints |= {
        flip_bits(centres[2], rng.randrange(7), range(21, 64)) for _ in range(600)
    }
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    df = create_small_df(spark, [(value,) for value in signed], "fingerprint bigint")
    edges = simhash.find_spanning_edges(df, distance, tile_side=64).collect()
    index_pairs = [(signed.index(src), signed.index(dst)) for src, dst in edges]
    expected = find_connected_components(
        len(fingerprints), find_near_duplicate_pairs(fingerprints, distance)
    )
    assert find_connected_components(len(fingerprints), index_pairs) == expected
    assert len(edges) < len(fingerprints)


def test_sample_clusters_match_brute_force(spark, sample):
    docs = queries.read_table(spark, sample, "documents").orderBy("doc_id").collect()
    fingerprints = [simhash.compute_fingerprint(doc.text) % (1 << 64) for doc in docs]
    roots = find_connected_components(
        len(docs), find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[root].doc_id)
        for doc, fingerprint, root in zip(docs, fingerprints, roots, strict=True)
    ]
    assert sorted(queries.simhash_classes(spark, sample).collect()) == expected


def test_keeps_one_row_per_cluster(spark):
    text = generate_random_text(1, 3000)
    other = generate_random_text(2, 50)
    texts = [text, text.upper(), text + " more", other, other, other, None, " "]
    docs = create_documents_df(spark, texts, [None, 7, 5, 3, 3, 4, 9, 8])
    rows = sorted(simhash.drop_near_duplicates(docs).collect())
    assert rows == [(3, other), (5, text + " more"), (8, " ")]


def test_texts_are_shuffled_once_even_if_bloom_filter_is_saturated(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "CELLS", 1)
    texts = [generate_random_text(i % 300, 20) for i in range(500)]
    deduped_df = simhash.drop_near_duplicates(
        materialize(create_documents_df(spark, texts))
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    # One exchange on the temporary key for the texts, and one for the cluster representatives.
    assert (
        len(re.findall(r"Exchange hashpartitioning\((cast\()?_[0-9a-f]{32}", plan)) == 2
    )
    assert collect_column(deduped_df, "text") == texts[:300]
