"""Read ground-truth labels for HDFS blocks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.frames import create_small_df
from logwarden.sources.lines import Input, resolve_table

logger = logging.getLogger(__name__)

LABEL_SCHEMA = "label_no bigint, block_id string, label string"

# Accepted CSV header names for the block ID and label columns, in order of preference.
HEADER_PAIRS = (("BlockId", "Label"), ("block_id", "label"))


def read_labels(
    spark: SparkSession, source: Input, multiline: bool = False
) -> DataFrame:
    """Read labels with ``block_id``, ``label`` and a ``label_no`` that sorts in file order.

    A CSV file whose header matches none of :data:`HEADER_PAIRS` yields no rows, so every block is
    treated as normal. Files are split across tasks unless ``multiline`` allows newlines in fields.
    """
    table = resolve_table(spark, source, LABEL_SCHEMA)
    if table is not None:
        return table.select("label_no", "block_id", "label")

    reader = spark.read.options(escape='"', multiLine=multiline)
    header = list(reader.csv(source, header=False).first() or ())
    for block_column, label_column in HEADER_PAIRS:
        if block_column in header and label_column in header:
            # Select by position: Spark is case-insensitive, so "Label" and "label" are ambiguous.
            csv_schema = ", ".join(
                f"cell_{index} string" for index in range(len(header))
            )
            position = F.struct(
                "_metadata.file_path",
                "_metadata.file_block_start",
                F.monotonically_increasing_id(),
            )
            return reader.csv(source, schema=csv_schema, header=True).select(
                position.alias("label_no"),
                F.col(f"cell_{header.index(block_column)}").alias("block_id"),
                F.col(f"cell_{header.index(label_column)}").alias("label"),
            )
    logger.warning("%s has no usable header (%s); no block is labelled", source, header)
    return create_small_df(spark, [], LABEL_SCHEMA)
