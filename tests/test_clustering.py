"""Tests that validate clustering output against NumPy reference calculations."""

import random
from collections import Counter

import numpy as np
import pytest

from logwarden.functions.rules import SEVERITIES
from logwarden.operators.frames import create_small_df
from logwarden.operators.kmeans import WeightedPoints
from logwarden.plans.severity import (
    BEHAVIOUR_COUNTS,
    BLOCK_FEATURES,
    SOURCE_FEATURES,
    SeverityModel,
)
from logwarden.queries.clusters import INITIAL_SOURCE_CENTROIDS
from tests.support import assert_same_rows, run_sql_query, to_records, to_sorted_tuples

GROUP_ORDER = [
    (name, "ascending") for name in ("source_ip", "log_source", "attack_type")
]


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_matrix(table, columns) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(float)


def standardise(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(0)) / values.std(0, ddof=1)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(2)


@pytest.mark.parametrize(
    ("name", "source", "features", "transform"),
    [
        ("source_clusters", "anomaly_candidates", SOURCE_FEATURES, np.asarray),
        ("block_clusters", "block_aggregate", BLOCK_FEATURES, np.asarray),
        ("block_behaviour_clusters", "block_behaviour", BEHAVIOUR_COUNTS, np.log1p),
    ],
)
def test_clusters_converge_and_are_labelled_in_centroid_order(
    result, folder, name, source, features, transform
):
    clustered = result(name, folder)
    expected = run_sql_query(source, folder)
    assert_same_rows(
        clustered.select(expected.column_names).cast(expected.schema), expected
    )

    points = standardise(transform(to_matrix(clustered, features)))
    severity = np.array(
        [SEVERITIES.index(x) for x in clustered["anomaly_label"].to_pylist()]
    )
    assert set(severity) == {0, 1, 2}
    centroids = np.array([points[severity == rank].mean(0) for rank in range(3)])
    assert centroids.round(9).tolist() == sorted(centroids.round(9).tolist())
    assert (squared_distances(points, centroids).argmin(1) == severity).mean() >= 0.98


def test_source_reports_match_cluster_assignments(result, sample):
    clustered = result("source_clusters", sample)
    values = to_matrix(clustered, SOURCE_FEATURES)
    labels = np.array(clustered["anomaly_label"].to_pylist())
    points = standardise(values)
    centroids = {
        row[0]: row[2:]
        for row in to_sorted_tuples(result("source_cluster_centres", sample))
    }
    totals = {
        row[0]: row[1:]
        for row in to_sorted_tuples(result("syslog_detection_run", sample))
    }
    for label in SEVERITIES:
        mask = labels == label
        inertia = points[mask].var(0).sum() * mask.sum()
        assert centroids[label] == pytest.approx(
            (mask.sum(), *values[mask].mean(0), inertia)
        )
        assert totals[label] == (mask.sum(), *values[mask].sum(0)[:2])

    critical = clustered.filter(labels == "CRITIQUE")
    top_sources = critical.sort_by([("suspicious_events", "descending"), *GROUP_ORDER])[
        :10
    ]
    assert to_records(result("critical_sources_top10", sample)) == to_records(
        top_sources
    )


def test_block_reports_match_cluster_assignments(result, sample):
    blocks = to_records(result("block_clusters", sample))
    counts = Counter(
        (block["anomaly_label"], block["is_truly_anomaly"]) for block in blocks
    )
    correct = {
        "NORMAL": counts["NORMAL", 0],
        "SUSPECT": 0,
        "CRITIQUE": counts["CRITIQUE", 1],
    }
    assert to_sorted_tuples(result("block_cluster_report", sample)) == [
        (
            name,
            counts[name, 0] + counts[name, 1],
            counts[name, 1],
            counts[name, 0],
            correct[name],
        )
        for name in sorted(SEVERITIES)
    ]
    num_anomalous = sum(block["is_truly_anomaly"] for block in blocks)
    num_correct = sum(correct.values())
    assert to_sorted_tuples(result("block_detection_run", sample)) == [
        (
            len(blocks),
            num_anomalous,
            num_correct,
            pytest.approx(100 * num_correct / len(blocks), abs=0.005),
        )
    ]

    critical = (block for block in blocks if block["anomaly_label"] == "CRITIQUE")
    ranked = sorted(
        (-b["anomaly_rate"], -b["anomaly_events"], b["block_id"]) for b in critical
    )
    actual_ids = result("critical_blocks_top10", sample)["block_id"].to_pylist()
    assert actual_ids == [block for *_, block in ranked[:10]]


def test_warm_start_matches_lloyds_algorithm(result, folder):
    scaled = run_sql_query("source_features_scaled", folder).sort_by(GROUP_ORDER)
    points = to_matrix(scaled, ["z_total", "z_suspicious", "z_rate"])
    centroids = np.array(INITIAL_SOURCE_CENTROIDS, float)
    for _ in range(20):
        assignments = squared_distances(points, centroids).argmin(1)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(0)

    actual = result("source_clusters_warm_start", folder).sort_by(GROUP_ORDER)
    distances = squared_distances(points, centroids)
    assert actual["cluster_id"].to_pylist() == distances.argmin(1).tolist()
    assert actual["centre_distance"].to_numpy() == pytest.approx(
        distances.min(1) ** 0.5, abs=1e-9
    )


def test_k_sweep_selects_highest_silhouette(result, sample):
    fits = to_records(result("source_cluster_count_sweep", sample).sort_by("k"))
    num_groups = run_sql_query("anomaly_candidates", sample).num_rows
    assert [(fit["k"], fit["group_count"]) for fit in fits] == [
        (k, num_groups) for k in range(2, 9)
    ]
    assert [fit["total_spread"] for fit in fits] == pytest.approx(
        [3 * (num_groups - 1)] * 7
    )
    assert 0 <= fits[-1]["cost"] < fits[0]["cost"] < fits[0]["total_spread"]
    assert [fit for fit in fits if fit["is_best"]] == [
        max(fits, key=lambda f: f["silhouette"])
    ]


def test_cost_and_silhouette_match_brute_force(spark):
    rng = random.Random(8)
    values = np.array(
        [(rng.randint(0, 9), rng.randint(0, 5)) for _ in range(150)] + [(90, 90)]
    )
    df = create_small_df(spark, values.tolist(), "x double, y double")
    points = WeightedPoints(df, [df.x, df.y])
    clusters = points.fit(4)

    assignments = squared_distances(
        values, np.array([c.centre for c in clusters])
    ).argmin(1)
    scores = []
    for cluster, distances in zip(assignments, squared_distances(values, values)):
        num_peers = (assignments == cluster).sum() - 1
        intra_dist = distances[assignments == cluster].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[assignments == other].mean()
            for other in set(assignments) - {cluster}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if num_peers else 0
        )
    assert points.silhouette(clusters) == pytest.approx(np.mean(scores))
    inertias = [
        values[assignments == n].var(0).sum() * (assignments == n).sum()
        for n in range(4)
    ]
    assert [cluster.spread for cluster in clusters] == pytest.approx(inertias)


def test_centroid_initialisation_weights_vectors_by_frequency(spark):
    values = [0] * 20_000 + [50] * 20_000 + [100] * 20_000 + list(range(200, 500, 10))
    df = create_small_df(spark, zip(values), "x double")
    centroids = sorted(cluster.mean[0] for cluster in WeightedPoints(df, [df.x]).fit(3))
    assert centroids == pytest.approx([0, 50, 100], abs=1)


def test_empty_cluster_is_reinitialised(spark):
    df = create_small_df(spark, [(0,), (1,), (10,), (20,)], "x double")
    clusters = WeightedPoints(df, [df.x]).fill_up([(0.0,), (15.0,), (999.0,)], 3)
    assert sorted(cluster.size for cluster in clusters) == [1, 1, 2]


def test_model_is_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(9)
    values = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(800)]
    first_model, second_model = (
        SeverityModel.fit(
            create_small_df(spark, rows, "x int, y int").repartition(num_partitions),
            ["x", "y"],
        )
        for rows, num_partitions in ((values, 1), (sorted(values), 7))
    )
    assert first_model == second_model


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([7], ["NORMAL"]),
        ([7, 7, 7], ["NORMAL"] * 3),
        ([None, 9, 9], ["NORMAL", "SUSPECT", "SUSPECT"]),
        ([1, 2, 2, 900], ["NORMAL", "SUSPECT", "SUSPECT", "CRITIQUE"]),
    ],
)
def test_low_cardinality_input_uses_lowest_severity_labels(spark, values, expected):
    df = create_small_df(
        spark, ((0.1, value) for value in values), "constant double, x int"
    )
    labelled_df = SeverityModel.fit(df, ["constant", "x"]).apply(df).orderBy("x")
    assert [row["anomaly_label"] for row in to_records(labelled_df)] == expected
