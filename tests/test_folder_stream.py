"""Tests for streaming ingestion from log directories with many small files."""

from logwarden.functions.rules import SSH
from logwarden.sources import tables
from logwarden.streaming import ingest
from tests import support


def test_small_files_are_coalesced_in_bounded_micro_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    sc, log_dir = spark.sparkContext, tmp_path / "ssh"
    cores = sc.defaultParallelism
    monkeypatch.setattr(ingest, "_FILES_PER_BATCH", 40 * cores, raising=False)
    log_dir.mkdir()
    messages = [f"note {i}" for i in range(60 * cores)]
    for i, message in enumerate(messages):
        (log_dir / f"{i}.log").write_text(
            support.make_syslog_line(support.timestamp_at(i), message)[2]
        )

    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        query = ingest.ingest_log_folders(warehouse, {SSH: str(log_dir)})
        query.awaitTermination()

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert max(task_counts) <= 2 * cores
    assert [batch.numInputRows for batch in query.recentProgress] == [
        40 * cores,
        20 * cores,
    ]
    stored_rows = warehouse.read(tables.LIVE_FILE_LINES).collect()
    assert sorted(row.message for row in stored_rows) == sorted(messages)
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
