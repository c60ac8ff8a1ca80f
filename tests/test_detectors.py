"""Tests that validate ML detectors and sketches against exact results or held-out labels."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.functions.rules import HDFS
from logwarden.jobs import models
from logwarden.operators.frames import materialize, create_small_df
from logwarden.plans import classifier, outliers, sketches
from logwarden.queries.dataset import Dataset
from logwarden.sources import tables
from tests import support
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_sql_query,
    add_row_ids,
    to_records,
    make_syslog_line,
    to_sorted_tuples,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_classifier_detects_held_out_anomalies(spark, warehouse):
    dataset = Dataset(spark, support.get_sample_folder("sf0.1"))
    scores = models.train_classifier(warehouse, dataset.log(HDFS), dataset.labels())
    held_out = scores.where("is_test").toPandas()
    y_true = held_out.is_truly_anomaly == 1
    y_pred = held_out.predicted_anomaly
    f1 = 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
    mean_rank = held_out.anomaly_score.rank()[y_true].mean()
    roc_auc = (mean_rank - (y_true.sum() + 1) / 2) / (~y_true).sum()
    assert f1 >= 0.6 and roc_auc >= 0.8

    metrics = warehouse.load_document(tables.BLOCK_CLASSIFIER)["quality"]
    assert (metrics["f1"], metrics["roc_area"]) == pytest.approx(
        (f1, roc_auc), abs=1e-3
    )
    columns = ("block_id", "anomaly_score")
    reloaded_scores = models.classify_blocks(warehouse, dataset.log(HDFS))
    assert_same_rows(reloaded_scores.select(*columns), scores.select(*columns))


def test_held_out_labels_do_not_leak_into_scores(spark, warehouse, result, odd):
    dataset = Dataset(spark, odd)
    scores = result("block_anomaly_classifier", odd)
    held_out_ids = scores.filter(scores["is_test"])["block_id"].to_pylist()
    assert 0 < len(held_out_ids) < scores.num_rows
    modified_label = F.when(F.col("block_id").isin(held_out_ids), "Anomaly").otherwise(
        F.col("label")
    )
    labels = dataset.labels().withColumn("label", modified_label)
    columns = ["block_id", "anomaly_score"]
    retrained_scores = models.train_classifier(
        warehouse, dataset.lines(HDFS).repartition(5), labels
    )
    assert_same_rows(retrained_scores.select(columns), scores.select(columns))


def test_scores_are_zero_without_labelled_anomalies(spark, warehouse, odd):
    dataset = Dataset(spark, odd)
    scores = models.train_classifier(
        warehouse, dataset.log(HDFS), dataset.labels().limit(0)
    )
    assert set(
        to_sorted_tuples(scores.select("anomaly_score", "predicted_anomaly"))
    ) == {(0.0, False)}


def test_classifier_detects_rare_faults_among_many_common_templates(spark):
    # Each block has four of 600 normal templates; the first 200 also have one of ten faults.
    templates_expr = """array_compact(array_append(
        transform(sequence(1, 4), n -> string(pmod(hash(id, n), 600))),
        if(id < 200, concat('fault ', id % 10), NULL)))"""
    events = spark.range(5_000).selectExpr(
        "id AS block_id, 'INFO' AS log_level, 'a' AS sender_ip, '' AS message".split(
            ", "
        )
        + ["0 AS received_at", f"explode({templates_expr}) AS template"]
    )
    label = (F.col("block_id") < 200).cast("int")
    blocks = materialize(
        classifier.extract_block_tokens(events).withColumn("is_truly_anomaly", label)
    )
    model = classifier.BlockClassifier.fit(blocks.where("block_id BETWEEN 50 AND 4000"))
    metrics = classifier.evaluate(
        model.score(blocks.where("block_id NOT BETWEEN 50 AND 4000"))
    )
    assert metrics.f1 >= 0.6 and metrics.roc_area >= 0.8


def test_residuals_are_exact_with_thousands_of_templates(spark):
    counts = np.random.default_rng(2).poisson(0.03, (200, 4_500))
    rows = [
        (f"{b:03}", f"t{t}")
        for b, t in zip(*counts.nonzero())
        for _ in range(counts[b, t])
    ]
    actual = outliers.subspace_outliers(
        create_small_df(spark, rows, "block_id string, template string")
    )
    actual = actual.toPandas().sort_values("block_id")

    vectors = np.log1p(counts)
    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(0), full_matrices=False
    )
    num_components = 1 + int(
        (np.cumsum(singular_values**2) < 0.95 * (singular_values**2).sum()).sum()
    )
    residuals = ((u * singular_values)[:, num_components:] ** 2).sum(1)
    assert set(actual.component_count) == {num_components}
    assert actual.residual.to_numpy() == pytest.approx(residuals, abs=1e-8)


def test_residuals_match_exact_svd(result, folder):
    counts = run_sql_query("block_template_counts", folder).to_pandas()
    pivoted = counts.pivot(
        index="block_id", columns="template", values="event_count"
    ).fillna(0)
    vectors = np.log1p(
        pivoted.loc[:, 1_000 * (pivoted > 0).sum() >= len(pivoted)].to_numpy()
    )
    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(0), full_matrices=False
    )
    num_components = 1 + int(
        (np.cumsum(singular_values**2) < 0.95 * (singular_values**2).sum()).sum()
    )
    residuals = ((u * singular_values)[:, num_components:] ** 2).sum(1)

    actual = result("block_subspace_outliers", folder).to_pandas().set_index("block_id")
    assert len(actual) == len(pivoted) and set(actual.component_count) == {
        num_components
    }
    assert actual.residual[pivoted.index].to_numpy() == pytest.approx(
        residuals, abs=1e-8
    )
    assert (
        actual.is_outlier[pivoted.index].tolist()
        == (residuals > 5 * residuals.mean()).tolist()
    )


def test_scorecard_metrics_match_detector_predictions(result, sample):
    detectors = {
        "replica_audit": lambda row: row["status"] != "OK",
        "behaviour_clusters": lambda row: row["anomaly_label"] == "CRITIQUE",
        "subspace_outliers": lambda row: row["is_outlier"],
        "sequence_surprise": lambda row: row["max_surprise"] > np.log(100),
    }
    labels = dict(
        to_sorted_tuples(
            run_sql_query("block_label_map", sample).select(["block_id", "label"])
        )
    )
    block_ids = run_sql_query("block_aggregate", sample)["block_id"].to_pylist()
    labelled = {
        block for block in block_ids if labels.get(block) in ("Normal", "Anomaly")
    }
    anomalous = {block for block in labelled if labels[block] == "Anomaly"}

    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(result("block_detector_scorecard", sample))
    }
    assert actual.keys() == detectors.keys()
    for name, is_flagged in detectors.items():
        rows = to_records(result(f"block_{name}", sample))
        flagged = labelled & {row["block_id"] for row in rows if is_flagged(row)}
        true_positives = len(flagged & anomalous)
        denominators = (
            len(flagged),
            len(anomalous),
            (len(flagged) + len(anomalous)) / 2,
        )
        counts = (len(labelled), len(anomalous), len(flagged), true_positives)
        assert actual[name] == pytest.approx(
            (*counts, *(100 * true_positives / n for n in denominators)), abs=0.01
        )


def test_each_line_maps_to_one_template(result, folder):
    templates = to_records(result("syslog_template_mining", folder))
    line_counts = Counter(
        run_sql_query("staged_syslog", folder)["attack_type"].to_pylist()
    )
    assert sum(row["line_count"] for row in templates) == line_counts.total()
    assert sum(row["other_lines"] for row in templates) == line_counts["OTHER"]
    keys = {(row["log_source"], row["template"], row["fit"]) for row in templates}
    assert len(keys) == len(templates)


def test_template_mining_masks_variable_tokens_and_flags_new_message(result, tmp_path):
    names = ("ann", "bob", "cy", "dee", "eve")
    lines = [
        make_syslog_line(timestamp_at(0), f"session opened for user {name} on tty1")
        for name in names
    ]
    lines += [
        make_syslog_line(timestamp_at(0), f"quota of {name} exceeded; owner={name}s")
        for name in names
    ]
    lines += [make_syslog_line(timestamp_at(20 * 86_400), "host key has changed")]
    folder = support.write_folder(tmp_path, ssh_lines=add_row_ids(lines))
    actual = result("syslog_template_mining", folder)
    assert to_sorted_tuples(
        actual.select(["template", "line_count", "is_rare", "is_new"])
    ) == [
        ("host key has changed", 1, True, True),
        ("quota of <*> exceeded; owner=<*>", 5, False, False),
        ("session opened for user <*> on <*>", 5, False, False),
    ]


def test_corrupted_lines_do_not_alter_or_create_templates(result, tmp_path):
    # One synthetic message: intact, uppercased, truncated at five lengths and merged with the next line.
    original = "Peer 10.0.0.1 hung up before login"
    messages = [original] * 50 + [
        original.upper(),
        f"{original}Jan 10",
        *(original[:-n] for n in range(1, 6)),
    ]
    lines = add_row_ids(
        make_syslog_line(timestamp_at(0), message) for message in messages
    )
    actual = result(
        "syslog_template_mining", support.write_folder(tmp_path, ssh_lines=lines)
    )
    assert set(actual["template"].to_pylist()) == {"peer <*> hung up before login"}
    assert to_sorted_tuples(actual.select(["fit", "line_count", "needs_a_look"])) == [
        ("CUT_SHORT", 5, False),
        ("EXACT", 51, True),
        ("RUNS_ON", 1, False),
    ]


def test_new_message_extending_common_message_gets_own_template(result, tmp_path):
    common_message = "Connection closed by 10.0.0.9"
    concatenated = f"{common_message}Jan 10 12:00:00 gate sshd[7]: hello"
    messages = [common_message] * 50 + [
        f"{common_message} after heap corruption",
        concatenated,
    ]
    lines = add_row_ids(
        make_syslog_line(timestamp_at(0), message) for message in messages
    )
    actual = result(
        "syslog_template_mining", support.write_folder(tmp_path, ssh_lines=lines)
    )
    assert set(
        to_sorted_tuples(actual.select(["template", "fit", "needs_a_look"]))
    ) == {
        ("connection closed by <*>", "EXACT", True),
        ("connection closed by <*>", "RUNS_ON", False),
        ("connection closed by <*> after heap corruption", "EXACT", True),
    }


def test_approx_attacker_count_is_exact_at_low_cardinality(result, folder):
    actual = result("distinct_attackers_approx", folder)
    assert_same_rows(actual, run_sql_query("distinct_attackers", folder))


def test_heavy_hitters_are_detected_within_error_bounds(result, folder):
    exact_counts = dict(to_sorted_tuples(run_sql_query("attack_counts", folder)))
    total = sum(exact_counts.values())
    actual = to_sorted_tuples(result("heavy_sources_approx", folder))
    assert {ip for ip, count in exact_counts.items() if count >= total / 1_000} <= {
        r[0] for r in actual
    }
    for ip, estimate, all_events in actual:
        assert all_events == total and exact_counts[ip] >= 0.0008 * total
        assert abs(estimate - exact_counts[ip]) <= 0.0002 * total


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = F.col("id")
    source_ip = F.when(row_id % 3 == 0, "hot").when(row_id % 900 == 1, "warm")
    events = spark.range(900_000).select(
        F.lit("SSH").alias("log_source"),
        F.lit(True).alias("is_suspicious"),
        source_ip.otherwise(row_id.cast("string")).alias("source_ip"),
        F.date_add(F.lit(date(2025, 1, 1)), (row_id % 5).cast("int")).alias(
            "event_time"
        ),
    )
    heavy_hitters = dict(
        to_sorted_tuples(sketches.find_heavy_hitters(events).drop("all_events"))
    )
    assert heavy_hitters == pytest.approx({"hot": 300_000, "warm": 1_000}, abs=180)
    daily_sketches = sketches.build_daily_attacker_sketches(events)
    estimates = sketches.estimate_attackers_between(
        daily_sketches, date(2025, 1, 1), date(2025, 1, 5)
    )
    assert to_sorted_tuples(estimates) == [("SSH", pytest.approx(599_002, rel=0.03))]


def test_latency_quantiles_are_within_rank_error_bound(result, folder):
    durations_by_sender = dict(
        to_sorted_tuples(run_sql_query("write_durations", folder))
    )
    actual = to_records(result("write_latency_quantiles", folder))
    assert {row["sender_ip"] for row in actual} == durations_by_sender.keys()
    for row in actual:
        durations = durations_by_sender[row["sender_ip"]]
        count = len(durations)
        assert (row["write_count"], row["max_seconds"]) == (count, durations[-1])
        for percentile in (50, 95, 99):
            ranks = [
                n
                for n, s in enumerate(durations, 1)
                if s == row[f"p{percentile}_seconds"]
            ]
            assert (
                min(abs(rank - percentile * count / 100) for rank in ranks)
                <= count / 100 + 1
            )
