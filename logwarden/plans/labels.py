"""Resolve ground-truth block labels, join them to log lines, and apply corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions import csv, rules
from logwarden.operators.extract import computed_once
from logwarden.operators.skew import sample_for_hot_keys, skew_join, sparse_join
from logwarden.plans.parsing import HDFS_COLUMNS, parse_hdfs
from logwarden.sources.labels import HEADER_PAIRS

LABELLED_COLUMNS = (*HDFS_COLUMNS, "true_label", "is_anomaly", "log_source")


def label_map(labels: DataFrame) -> DataFrame:
    """Deduplicate to the latest label per block and flag blocks with conflicting labels."""
    resolved_labels = (
        labels.filter(F.col("block_id").isNotNull())
        .groupBy("block_id")
        .agg(
            F.max_by("label", "label_no").alias("label"),
            F.count("*").alias("label_rows"),
            # Wrap the label in a struct so that nulls are included in the comparison.
            (F.min(F.struct("label")) != F.max(F.struct("label"))).alias("conflicting"),
        )
    )
    return resolved_labels.select(
        "block_id",
        "label",
        rules.is_anomaly(F.col("label")).alias("is_anomaly"),
        "label_rows",
        "conflicting",
    )


def filter_anomalous_blocks(resolved_labels: DataFrame) -> DataFrame:
    """Return the small anomalous subset of a label map; unlisted blocks default to normal."""
    return resolved_labels.filter("is_anomaly").select("block_id", "is_anomaly")


def _with_labels(
    df: DataFrame, labels: DataFrame, default: Column, sample: DataFrame | None = None
) -> DataFrame:
    label_lookup = labels.select("block_id", "label", F.lit(True).alias("listed"))
    joined = sparse_join(
        df, label_lookup, "block_id", spread_by=["line_id"], sample=sample
    )
    label = F.when(F.col("listed"), F.col("label")).otherwise(default)
    return joined.withColumns(
        {"true_label": label, "is_anomaly": rules.is_anomaly(label)}
    ).drop("label", "listed")


def parse_and_label(lines: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Parse HDFS lines and join their block labels; unlisted blocks default to normal.

    Most labels match that default, so only the remaining ones are joined.
    """
    non_normal_labels = resolved_labels.filter(
        ~F.col("label").eqNullSafe(rules.NORMAL_LABEL)
    )
    return _with_labels(
        parse_hdfs(lines),
        non_normal_labels,
        default=F.lit(rules.NORMAL_LABEL),
        sample=parse_hdfs(sample_for_hot_keys(lines)),
    )


def relabel(labelled_lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Update labelled HDFS rows whose block has a new ``label`` in ``updates``."""
    return _with_labels(labelled_lines, updates, F.col("true_label")).select(
        *labelled_lines.columns
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``records``, ``header`` and ``wanted`` (block and label column indexes)."""
    header = F.transform(csv.split_fields(F.get("records", 0)), csv.cell_value)
    index_pairs = (
        F.when(
            F.array_contains("header", block) & F.array_contains("header", label),
            F.array(
                *(
                    F.array_position("header", name).cast("int") - 1
                    for name in (block, label)
                )
            ),
        )
        for block, label in HEADER_PAIRS
    )
    with_records = computed_once(
        files.withColumn("records", csv.split_records("csv_text")), "records"
    )
    with_header = with_records.drop("csv_text").withColumn("header", header)
    return computed_once(
        with_header.withColumn("wanted", F.coalesce(*index_pairs)), "wanted"
    )


def parse_label_files(files: DataFrame) -> DataFrame:
    """Parse label CSV files into a common schema, numbering the records within each file."""
    valid_files = _with_header(files).filter(F.col("wanted").isNotNull())
    records = valid_files.select(
        "file_id",
        "received_at",
        "wanted",
        F.posexplode("records").alias("row_no", "record"),
    ).filter(F.col("row_no") > 0)
    block_id, label = (
        csv.cell_value(F.get("cells", F.get("wanted", index))) for index in (0, 1)
    )
    return records.withColumn("cells", csv.split_fields("record")).select(
        "file_id",
        F.col("row_no").cast("bigint"),
        block_id.alias("block_id"),
        label.alias("label"),
        "received_at",
    )


def find_unusable_label_files(files: DataFrame) -> DataFrame:
    """Return the label files that are empty or have an unrecognised header."""
    return (
        _with_header(files)
        .filter(F.col("wanted").isNull())
        .select(
            "file_id",
            "file_name",
            "received_at",
            F.when(F.col("header").isNull(), "EMPTY")
            .otherwise("UNKNOWN_HEADER")
            .alias("reason"),
            "header",
        )
    )


def merge_corrections(current_labels: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert each block's latest correction from :func:`parse_label_files` into a label table."""
    latest_corrections = (
        corrections.filter(F.col("block_id").isNotNull())
        .groupBy("block_id")
        .agg(
            F.max_by("label", F.struct("received_at", "file_id", "row_no")).alias(
                "correction"
            )
        )
        .withColumn("corrected", F.lit(True))
    )
    existing = current_labels.select("block_id", F.col("label").alias("previous_label"))
    merged = existing.withColumn("known", F.lit(True)).join(
        latest_corrections, "block_id", "full"
    )
    label = F.when(F.col("corrected"), F.col("correction")).otherwise(
        F.col("previous_label")
    )
    action = (
        F.when(F.col("known").isNull(), "INSERTED")
        .when(label.eqNullSafe(F.col("previous_label")), "UNCHANGED")
        .otherwise("UPDATED")
    )
    return merged.select(
        "block_id",
        label.alias("label"),
        "previous_label",
        action.alias("merge_action"),
        rules.is_anomaly(label).alias("is_anomaly"),
    )


def with_flipped_row_counts(merged: DataFrame, labelled_lines: DataFrame) -> DataFrame:
    """Add per-block counts of log rows whose ``is_anomaly`` flips in :func:`merge_corrections`."""
    flipped_blocks = merged.filter(
        F.col("is_anomaly") != rules.is_anomaly(F.col("previous_label"))
    )
    row_counts = (
        get_rows_for_blocks(labelled_lines, flipped_blocks).groupBy("block_id").count()
    )
    return (
        merged.join(row_counts, "block_id", "left")
        .withColumn("flipped_rows", F.coalesce("count", F.lit(0)))
        .drop("count")
    )


def get_rows_for_blocks(
    labelled_lines: DataFrame, blocks: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return the IDs and ``extra_cols`` of the log rows that belong to the given blocks."""
    lines = labelled_lines.select("block_id", "line_id", *extra_cols)
    block_ids = blocks.select("block_id")
    sample = sample_for_hot_keys(lines)
    return skew_join(
        lines, block_ids, ["block_id"], "semi", spread_by=["line_id"], sample=sample
    )


def compute_label_coverage(blocks: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Reconcile the log's blocks with the label map and count them by coverage status."""
    coverage = (
        F.when(F.col("total_events").isNull(), "NOT_IN_LOG")
        .when(F.col("label_rows").isNull(), "UNLISTED")
        .when(F.col("label") == rules.ANOMALY_LABEL, "ANOMALY")
        .when(F.col("label") == rules.NORMAL_LABEL, "NORMAL")
        .otherwise("UNUSABLE")
    )
    return (
        blocks.join(resolved_labels, "block_id", "full")
        .groupBy(coverage.alias("coverage"))
        .agg(
            F.count("*").alias("block_count"),
            F.coalesce(F.sum("total_events"), F.lit(0)).alias("log_rows"),
            F.count_if("conflicting").alias("conflicting_blocks"),
        )
    )
