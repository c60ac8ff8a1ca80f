"""Tests comparing the generic operators with brute-force results on heavily skewed data."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.operators import ranking
from logwarden.operators.components import connected_components
from logwarden.operators.frames import materialize, create_small_df
from logwarden.operators.sequences import (
    with_lags_and_running_sums,
    with_rolling_aggregates,
)
from logwarden.operators.similarity import find_similar_sets
from logwarden.operators.skew import lookup_join, skew_join
from logwarden.plans.movement import lateral_movement
from logwarden.queries.dataset import Dataset
from tests import support
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_sql_query,
    add_row_ids,
    make_syslog_line,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    keys = rng.choices(["hot"] * 40 + [None, *map(str, range(39))], k=2_000)
    return [
        (row_id, key, rng.choice((None, 1, 2, 3))) for row_id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return materialize(
        create_small_df(spark, rows, "id bigint, key string, value bigint")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, frame, how):
    right_df = create_small_df(
        spark, [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "key string, n int"
    )
    joined_df = skew_join(frame, right_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, frame.join(right_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_partitions(spark, frame):
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        joined_df = skew_join(
            frame, frame.select("key").distinct(), ["key"], spread_by=["id"]
        )
        partition_sizes = Counter(
            to_sorted_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


@pytest.mark.parametrize("broadcast_limit", [-1, 20_000, 20_000_000])
def test_lookup_join_matches_left_join_at_any_broadcast_threshold(
    spark, broadcast_limit
):
    lookup_df = materialize(spark.range(100_000).withColumn("double", 2 * F.col("id")))
    keys_df = create_small_df(spark, [(7,), (-1,), (None,)], "id bigint")
    with support.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = to_sorted_tuples(lookup_join(keys_df, lookup_df, ["id"]))
    assert Counter(actual) == Counter([(7, 14), (-1, None), (None, None)])


@pytest.mark.parametrize("large", [False, True])
def test_lags_and_running_sums_span_hot_key_splits(request, frame, rows, large):
    if large:
        request.getfixturevalue("as_if_large")
    expected, last_values, totals = [], {}, Counter()
    for row_id, key, value in rows:
        expected.append((row_id, key, value, last_values.get(key), totals[key]))
        last_values[key] = value
        totals[key] += value or 0
    actual_df = with_lags_and_running_sums(
        frame, ["key"], ["id"], previous={"last": "value"}, sums={"sum": "value"}
    )
    assert Counter(to_sorted_tuples(actual_df)) == Counter(expected)


@pytest.mark.parametrize("include_now", [False, True])
def test_rolling_aggregates_span_time_buckets(spark, include_now):
    rng, window_seconds = random.Random(5), 10
    events = [
        (k, t, rng.randint(1, 99)) for k in "ab" for t in rng.sample(range(-60, 60), 35)
    ]
    offsets = range(window_seconds) if include_now else range(1, window_seconds + 1)
    expected = []
    for key, second, value in events:
        window_values = [v for k, t, v in events if k == key and second - t in offsets]
        expected.append(
            (key, second, value, sum(window_values), min(window_values, default=None))
        )
    actual_df = with_rolling_aggregates(
        create_small_df(spark, events, "key string, second bigint, value bigint"),
        ["key"],
        window_seconds,
        include_now=include_now,
        sums={"sum": F.col("value")},
        minima={"least": F.col("value")},
    )
    assert Counter(to_sorted_tuples(actual_df)) == Counter(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, frame, rows):
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        ranked_df = ranking.add_global_row_number(frame, [F.desc("id")], "position")
    expected = {(row_id, len(rows) - row_id) for row_id, *_ in rows}
    assert set(to_sorted_tuples(ranked_df.select("id", "position"))) == expected


def test_top_n_per_group_is_correct_with_two_level_merge(monkeypatch, frame, rows):
    monkeypatch.setattr(ranking, "_PARTITION_BYTES", 1)
    monkeypatch.setattr(ranking, "_MERGE_FAN_IN", 3)
    key_counts, expected = Counter(), set()
    for row in rows:
        key_counts[row[1]] += 1
        if key_counts[row[1]] <= 5:
            expected.add((*row, key_counts[row[1]]))
    assert (
        set(
            to_sorted_tuples(
                ranking.top_n_per_group(frame, ["key"], ["id"], 5, "place")
            )
        )
        == expected
    )


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    expected = {node: 0 for node in chain} | {
        node: 300 for node in [*range(300, 400), 999]
    }
    actual_df = connected_components(create_small_df(spark, edges * 2, "a int, b int"))
    assert sorted(to_sorted_tuples(actual_df)) == sorted(expected.items())


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(7)
    weights = [1 / rank for rank in range(1, 31)]
    sets = [
        set(rng.choices(range(30), weights, k=rng.randint(2, 16))) for _ in range(300)
    ]
    sets += sets[:20] * 2
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) > 2
        and len(left & right) >= threshold * len(left | right)
    ]
    members = [(owner, str(item)) for owner, items in enumerate(sets) for item in items]
    actual_df = find_similar_sets(
        create_small_df(spark, members, "owner int, item string"), threshold, 2
    )
    assert sorted(to_sorted_tuples(actual_df)) == expected


def test_similarity_search_uses_minhash_for_small_vocabulary(spark, caplog):
    rng = random.Random(8)
    sets = [set(rng.sample(range(150), 20)) for _ in range(2_000)]
    sets += [set(sorted(items)[i % 9 :]) for i, items in enumerate(sets[:450])]
    membership = np.array(
        [[item in items for item in range(150)] for items in sets], float
    )
    intersection_sizes = membership @ membership.T
    similarity = intersection_sizes / (
        membership.sum(1) + membership.sum(1)[:, None] - intersection_sizes
    )
    pairs = zip(*np.nonzero(np.triu(similarity, 1) >= 0.6))
    expected = {(a, b, intersection_sizes[a, b], similarity[a, b]) for a, b in pairs}

    members = [(owner, str(item)) for owner, items in enumerate(sets) for item in items]
    members_df = create_small_df(spark, members, "owner int, item string")
    actual = set(
        to_sorted_tuples(
            find_similar_sets(members_df, Fraction(3, 5), miss_chance=0.02)
        )
    )
    assert "MinHash" in caplog.text
    assert {pair for pair in expected if pair[3] == 1} <= actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def create_overlapping_sets(spark):
    """Return a DataFrame of mostly overlapping sets and the few pairs with Jaccard similarity >= 0.6."""
    rng = random.Random(10)
    sets = [set(rng.sample(range(24), rng.randint(9, 14))) for _ in range(150)]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if 5 * len(left & right) >= 3 * len(left | right)
    ]
    members = [(owner, str(item)) for owner, items in enumerate(sets) for item in items]
    return create_small_df(spark, members, "owner int, item string"), expected


def test_candidate_pairs_are_verified_in_bucket_without_join(spark, monkeypatch):
    members_df, expected = create_overlapping_sets(spark)
    monkeypatch.setattr(
        "logwarden.operators.similarity._overlaps",
        lambda *_: pytest.fail("checked by a join"),
    )
    assert (
        sorted(
            to_sorted_tuples(
                find_similar_sets(members_df, Fraction(3, 5), miss_chance=1e-6)
            )
        )
        == expected
    )


@pytest.mark.parametrize("miss_chance", [0, 1e-6])
def test_finds_all_pairs_with_large_sets_and_oversized_buckets(
    spark, monkeypatch, miss_chance
):
    members_df, expected = create_overlapping_sets(spark)
    monkeypatch.setattr("logwarden.operators.similarity._LONGEST_LIST", 12)
    monkeypatch.setattr("logwarden.operators.similarity._SETS_PER_PIECE", 4)
    assert (
        sorted(
            to_sorted_tuples(
                find_similar_sets(members_df, Fraction(3, 5), miss_chance=miss_chance)
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_lateral_movement_finds_shortest_paths(spark, tmp_path):
    # Synthetic logins for one account across 25 hosts; two logins follow repeated failures.
    rng, lines = random.Random(9), []
    for i, second in enumerate(sorted(rng.choices(range(30_000), k=400))):
        source_host, target_host = (f"m{rng.randrange(25)}" for _ in range(2))
        attempt = f"password for eve from {source_host} port 22"
        lines += (
            [make_syslog_line(timestamp_at(second - 1), f"Failed {attempt}")]
            * 6
            * (i in (3, 90))
        )
        lines.append(
            make_syslog_line(
                timestamp_at(second), f"Accepted {attempt}", sender=target_host
            )
        )
    folder = support.write_folder(tmp_path, ssh_lines=add_row_ids(lines))
    expected = run_sql_query("lateral_movement", folder)
    assert max(expected["hops"].to_pylist()) > 5
    assert_same_rows(lateral_movement(Dataset(spark, folder).attempts()), expected)


def test_lateral_movement_has_no_hop_limit(result, tmp_path):
    # Synthetic intrusion that moves to a new host every hour.
    lines = [
        make_syslog_line(timestamp_at(-1), "Failed password for eve from m0 port 22")
    ] * 6
    for hop in range(2_000):
        message = f"Accepted password for eve from m{hop} port 22"
        lines.append(
            make_syslog_line(timestamp_at(3_600 * hop), message, sender=f"m{hop + 1}")
        )
    actual = result(
        "lateral_movement", support.write_folder(tmp_path, ssh_lines=add_row_ids(lines))
    )
    assert sorted(actual["hops"].to_pylist()) == list(range(2_000))
