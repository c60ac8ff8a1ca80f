"""Helpers for truncating lineage, estimating DataFrame size and creating small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwarden.sources.folders import new_scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back, truncating the lineage.

    The copy survives executor loss. Parquet also enables column pruning for each reader and gives
    the optimizer an actual size instead of an estimate.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_measure(rows: DataFrame, path: str, /, **aggregates: Column) -> dict:
    """Write ``rows`` to a new Parquet directory and return the aggregates observed during the write."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    rows.observe(observation, *metric_exprs).write.parquet(path)
    return observation.get


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute ``aggregates`` over all rows in the same pass."""
    path = new_scratch_path(rows.sparkSession, "stage")
    metrics = write_and_measure(rows, path, **aggregates)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def _is_file_scan(rows: DataFrame, *allowed_nodes: str) -> bool:
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in allowed_nodes:
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def ensure_rereadable(rows: DataFrame) -> DataFrame:
    """Make ``rows`` cheap to reread by materializing them, unless they are already a file scan."""
    return rows if _is_file_scan(rows, "Project", "Filter") else materialize(rows)


def ensure_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if needed so that :func:`estimate_size_bytes` reflects actual file sizes."""
    return rows if _is_file_scan(rows, "Project") else materialize(rows)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Filters do not reduce it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
