"""Test that warehouse table writes are atomic, regardless of where a job fails."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logwarden.operators.frames import materialize, create_small_df
from logwarden.sources import folders
from logwarden.sources.warehouse import RowCountError, Warehouse
from tests import support
from tests.support import SimulatedCrash, stopping_at, to_sorted_tuples

TABLE = "marts.numbers"
APPEND_TABLE = "live.numbers"


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace(TABLE, spark.range(2))
    original_df = warehouse.read(TABLE)
    for _ in range(3):
        warehouse.replace(
            TABLE, warehouse.read(TABLE).withColumn("id", F.col("id") + 1)
        )
    assert (
        to_sorted_tuples(warehouse.read(TABLE))
        == to_sorted_tuples(spark.table(TABLE))
        == [(3,), (4,)]
    )
    assert to_sorted_tuples(original_df) == [(0,), (1,)]


def test_catalog_reflects_schema_change(spark, warehouse):
    warehouse.replace(TABLE, spark.range(1))
    warehouse.replace(TABLE, spark.range(1).withColumn("name", F.lit("zero")))
    assert to_sorted_tuples(spark.table(TABLE)) == [(0, "zero")]


def test_prefix_isolates_warehouses_in_catalog(spark, warehouse, tmp_path):
    warehouse.replace(TABLE, spark.range(1))
    Warehouse(spark, tmp_path / "trial", prefix="trial_").replace(TABLE, spark.range(5))
    assert (spark.table(TABLE).count(), spark.table(f"trial_{TABLE}").count()) == (1, 5)


def test_failed_write_preserves_previous_snapshot(spark, warehouse, monkeypatch):
    warehouse.replace(TABLE, spark.range(1), notes={"state": "old"})
    with stopping_at(monkeypatch, folders, "create_json"), pytest.raises(
        SimulatedCrash
    ):
        warehouse.replace(TABLE, spark.range(5), notes={"state": "new"})
    assert to_sorted_tuples(warehouse.read(TABLE)) == [(0,)]
    assert warehouse.snapshot(TABLE).notes == {"state": "old"}


def test_verify_raises_on_row_count_mismatch(spark, warehouse):
    (path,) = warehouse.replace(TABLE, spark.range(3), verify=True).paths
    spark.range(1).write.mode("append").parquet(path)
    with pytest.raises(RowCountError, match="wrote 3 rows, found 4"):
        warehouse.verify(TABLE)


def test_read_raises_on_unknown_table(warehouse):
    warehouse.save_document("ml.model", {})
    for name in (TABLE, "ml.model"):
        with pytest.raises(LookupError, match=name):
            warehouse.read(name)


@pytest.mark.parametrize("name", ["numbers", "marts.../numbers", "marts.a b"])
def test_read_raises_on_invalid_table_name(warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.read(name)


def test_only_previous_snapshots_are_superseded(spark, warehouse):
    paths = [warehouse.replace(TABLE, spark.range(1)).paths[0] for _ in range(3)]
    assert warehouse.superseded(TABLE) == paths[:2]
    assert all(to_local_path(path).exists() for path in paths)


def test_load_document_returns_latest_version(warehouse):
    assert warehouse.load_document("ml.model") is None
    for version in range(20):
        warehouse.save_document("ml.model", {"number": version})
        assert warehouse.load_document("ml.model") == {"number": version}


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, warehouse):
    expected, path_counts = {}, []
    for batch in ({1: 1, 2: 1}, {2: 2, 3: 2}, {2: 2, 3: 2}, {}, {1: 5}, {4: 6}):
        warehouse.upsert(
            "live.pairs", create_small_df(spark, batch.items(), "k int, v int"), ["k"]
        )
        expected |= batch
        assert to_sorted_tuples(warehouse.read("live.pairs")) == sorted(
            expected.items()
        )
        path_counts.append(len(warehouse.snapshot("live.pairs").paths))
    assert to_sorted_tuples(spark.table("live.pairs")) == sorted(expected.items())
    assert max(path_counts) > 1 and 1 in path_counts[1:]


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse):
    warehouse.upsert(
        "live.large", spark.range(300_000).withColumn("v", F.hash("id")), ["id"]
    )
    (base_path,) = warehouse.snapshot("live.large").paths
    for batch in range(40):
        warehouse.upsert(
            "live.large", create_small_df(spark, [(batch, 0)], "id long, v int"), ["id"]
        )
        first_path, *upsert_paths = warehouse.snapshot("live.large").paths
        assert first_path == base_path and len(upsert_paths) <= 6
    df = warehouse.read("live.large")
    assert (df.count(), df.filter("v = 0").count()) == (300_000, 40)
    assert not {base_path, *upsert_paths} & set(warehouse.superseded("live.large"))


def test_append_is_atomic_and_idempotent_per_load(spark, warehouse, monkeypatch):
    warehouse.append(APPEND_TABLE, spark.range(1), "first")
    with support.crash_before_commit(monkeypatch), pytest.raises(SimulatedCrash):
        warehouse.append(APPEND_TABLE, spark.range(1), "second")
    assert to_sorted_tuples(warehouse.read(APPEND_TABLE)) == [(0, "first")]
    for _ in range(2):
        warehouse.append(APPEND_TABLE, spark.range(1), "second")
    assert to_sorted_tuples(warehouse.read(APPEND_TABLE)) == [
        (0, "first"),
        (0, "second"),
    ]
    assert to_sorted_tuples(spark.table(APPEND_TABLE)) == [(0, "first"), (0, "second")]


def test_materialize_writes_to_shared_directory(spark, tmp_path):
    shared_dir = spark.conf.get(folders.SHARED_FOLDER_SETTING, None)
    if shared_dir is None:
        spark.sparkContext.setCheckpointDir(shared_dir := str(tmp_path))
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_context_removes_only_its_own_files(spark):
    existing_df = materialize(spark.range(3))
    with folders.short_lived_scratch(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
    assert scratch_files and not any(
        folders.exists(spark, path) for path in scratch_files
    )
    assert existing_df.count() == materialize(spark.range(3)).count() == 3
