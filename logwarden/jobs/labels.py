"""Jobs that import analyst-supplied label files and apply them to warehouse tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.frames import materialize, ensure_rereadable
from logwarden.plans import labels
from logwarden.sources import tables
from logwarden.sources.files import read_label_files
from logwarden.sources.lines import Input
from logwarden.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def import_label_files(warehouse: Warehouse, files: Input) -> DataFrame:
    """Parse label files into rows, recording any files skipped for lack of a usable header."""
    files = ensure_rereadable(read_label_files(warehouse.spark, files))
    unusable_snapshot = warehouse.replace(
        tables.UNUSABLE_LABEL_FILES, labels.find_unusable_label_files(files)
    )
    if unusable_snapshot.row_count:
        logger.warning(
            "%d label files have no usable header; see %s",
            unusable_snapshot.row_count,
            tables.UNUSABLE_LABEL_FILES,
        )
    return labels.parse_label_files(files)


def apply_corrections(warehouse: Warehouse, files: Input) -> DataFrame:
    """Upsert label corrections into the label and raw HDFS tables, and return the changes.

    Changes are computed against the label table, which is replaced last, so retrying an
    interrupted run produces the same changes. In the HDFS table, only files containing rows of
    changed blocks are rewritten.
    """
    hdfs_df = warehouse.read(tables.RAW_HDFS)
    merged_df = labels.merge_corrections(
        warehouse.read(tables.BLOCK_LABELS), import_label_files(warehouse, files)
    )
    warehouse.replace(
        tables.LABEL_CHANGES,
        labels.with_flipped_row_counts(materialize(merged_df), hdfs_df),
    )
    changes_df = warehouse.read(tables.LABEL_CHANGES)

    upserts_df = changes_df.filter(F.col("merge_action") != "UNCHANGED")
    if not upserts_df.isEmpty():
        affected_df = labels.get_rows_for_blocks(
            hdfs_df, upserts_df, F.col("_metadata.file_name")
        )
        affected_files = {
            name for (name,) in affected_df.select("file_name").distinct().collect()
        }
        warehouse.rewrite(
            tables.RAW_HDFS, affected_files, lambda df: labels.relabel(df, upserts_df)
        )
        warehouse.replace(
            tables.BLOCK_LABELS, changes_df.select("block_id", "label", "is_anomaly")
        )
    return changes_df
