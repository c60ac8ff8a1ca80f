"""Backfill a streaming job by replaying unordered historical data in arrival order."""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwarden.functions.times import to_epoch_seconds
from logwarden.sources import folders
from logwarden.sources.lines import read_lines
from logwarden.sources.warehouse import Warehouse
from logwarden.streaming.runner import batch_bytes, stream_lines


def backfill(
    warehouse: Warehouse,
    start_job: Callable[..., StreamingQuery],
    paths: Sequence[str],
    **options,
) -> None:
    """Run ``start_job`` over all lines in the Parquet ``paths``, one path per job input.

    Lines are copied into batches by arrival time and fed to a single running query one batch at a
    time, so it holds no more state than a live run. The copy is deleted at the end. An interrupted
    backfill resumes from its saved progress, but does not delete the earlier run's copy.

    The job can then continue, live or through another backfill, with lines that arrived later.
    Other lines are rejected because the job has already evicted the state for their time range.
    """
    spark = warehouse.spark
    name = f"backfill.{start_job.__name__}"
    inputs = [
        [folders.qualify_path(spark, p), folders.size_in_bytes(spark, p)] for p in paths
    ]
    progress = warehouse.load_document(name) or {
        "inputs": None,
        "done": 0,
        "batches": 0,
    }
    with ExitStack() as cleanup:
        if progress["inputs"] != inputs:
            if progress["done"] < progress["batches"]:
                raise ValueError(f"first finish the backfill from {progress['inputs']}")
            lines = _read_numbered_inputs(spark, paths)
            _validate_first_arrival(lines, after=progress.get("until"))
            folder = cleanup.enter_context(
                folders.work_folder(spark, warehouse.path(name))
            )
            target_batches = math.ceil(
                sum(size for _, size in inputs) / batch_bytes(spark)
            )
            num_batches, last_arrival = _write_batches(
                lines, max(target_batches, 1), f"{folder}/waiting"
            )
            high_water_mark = last_arrival or progress.get("until")
            progress = dict(
                inputs=inputs,
                folder=folder,
                until=high_water_mark,
                batches=num_batches,
                done=0,
            )
            warehouse.save_document(name, progress)
        if progress["done"] == progress["batches"]:
            return

        pending_dir, submitted_dir = (
            f"{progress['folder']}/{subdir}" for subdir in ("waiting", "handed")
        )
        folders.make_folder(spark, submitted_dir)
        source_globs = (
            f"{submitted_dir}/*/input={index}" for index in range(len(paths))
        )
        streams = (stream_lines(spark, path, all_at_once=True) for path in source_globs)
        query = start_job(warehouse, *streams, interval="0 seconds", **options)
        cleanup.callback(query.stop)
        for batch_index in range(progress["done"], progress["batches"]):
            if folders.exists(spark, f"{pending_dir}/batch={batch_index}"):
                folders.move(
                    spark,
                    f"{pending_dir}/batch={batch_index}",
                    f"{submitted_dir}/{batch_index}",
                )
            query.processAllAvailable()
            warehouse.save_document(name, progress | {"done": batch_index + 1})


def _read_numbered_inputs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    numbered_inputs = (
        read_lines(spark, f"parquet:{path}").withColumn("input", F.lit(index))
        for index, path in enumerate(paths)
    )
    return reduce(DataFrame.unionByName, numbered_inputs).withColumn(
        "second", to_epoch_seconds("received_at")
    )


def _validate_first_arrival(lines: DataFrame, after: str | None) -> None:
    """Raise if any line arrived at or before ``after``. A new job passes None to skip the check."""
    if after is None:
        return
    first_arrival = lines.agg(F.min("received_at").cast("string")).first()[0]
    if first_arrival and first_arrival <= after:
        raise ValueError(
            f"these lines begin at {first_arrival}, but the job has been run up to {after}"
        )


def _write_batches(
    lines: DataFrame, target_batches: int, folder: str
) -> tuple[int, str | None]:
    """Write all batches in one pass; return the batch count and the latest arrival time."""
    batched, num_batches = _split_into_batches(lines, target_batches)
    observation = Observation()
    (
        batched.observe(observation, F.max("received_at").cast("string").alias("last"))
        .write.partitionBy("batch", "input")
        .parquet(folder)
    )
    # A job creates its tables in its first batch, so that batch needs a file even for empty input.
    lines.drop("input", "second").limit(0).write.parquet(
        f"{folder}/batch=0/input=0", "append"
    )
    return num_batches, observation.get["last"]


def _split_into_batches(lines: DataFrame, target_batches: int) -> tuple[DataFrame, int]:
    """Return the lines partitioned into ``batch`` by arrival-time quantile, and the batch count.

    A single batch skips both the approximate quantile pass and the shuffle.
    """
    if target_batches == 1:
        return lines.withColumn("batch", F.lit(0)).drop("second"), 1
    lower_bounds = lines.approxQuantile(
        "second",
        [n / target_batches for n in range(target_batches)],
        0.1 / target_batches,
    )
    splits = [-math.inf, *sorted(set(lower_bounds) or {0.0}), math.inf]
    batched = (
        Bucketizer(splits=splits, inputCol="second", outputCol="batch")
        .transform(lines)
        .withColumn("batch", F.greatest(F.col("batch").cast("int") - 1, F.lit(0)))
        .drop("second")
        .hint("rebalance", "batch", "input")
    )
    return batched, len(splits) - 2
