"""Warehouse table names in ``layer.table`` format."""

from logwarden.functions.rules import LINUX, SSH

RAW_SYSLOG = {SSH: "raw.raw_ssh_logs", LINUX: "raw.raw_linux_logs"}
RAW_HDFS = "raw.raw_hdfs_logs"
BLOCK_LABELS = "raw.block_labels"

STAGED_SYSLOG = {SSH: "staging.stg_ssh_logs", LINUX: "staging.stg_linux_logs"}

CANDIDATES = "marts.mart_anomaly_candidates"
DAILY_CANDIDATES = "marts.mart_anomaly_candidates_daily"
ATTACKER_SKETCHES = "marts.daily_attacker_sketches"
RUNNING_ATTACKER_SKETCHES = "marts.running_attacker_sketches"

SOURCE_CLUSTERS = "ml.ml_anomaly_results"
SOURCE_MODEL = "ml.source_model"
BLOCK_CLUSTERS = "ml.ml_hdfs_results"
BLOCK_MODEL = "ml.block_model"
WARM_SOURCE_CLUSTERS = "ml.warm_source_clusters"
WARM_SOURCE_MODEL = "ml.warm_source_model"
BLOCK_CLASSIFIER = "ml.block_classifier"
BLOCK_SCORES = "ml.block_anomaly_scores"
BLOCK_PREDICTIONS = "ml.block_predictions"

REJECTED_LINES = "audit.rejected_lines"
UNUSABLE_LABEL_FILES = "audit.unusable_label_files"
LABEL_CHANGES = "audit.label_changes"

ARCHIVE = "archive.events"

LIVE_SYSLOG = "live.syslog"
LIVE_FILE_LINES = "live.log_file_lines"
LIVE_CANDIDATES = "live.anomaly_candidates"
LIVE_BLOCK_LABELS = "live.block_labels"
LIVE_BLOCKS = "live.block_aggregate"
LIVE_DISTINCT_LINES = "live.distinct_ssh_lines"
LIVE_DISTINCT_LINES_LEFT_OUT = "live.distinct_ssh_lines_left_out"
LIVE_WINDOW_ALERTS = "live.suspicious_windows"
LIVE_WINDOW_ALERTS_LEFT_OUT = "live.suspicious_windows_left_out"
LIVE_LOGIN_ALERTS = "live.login_alerts"
LIVE_ALLOCATIONS = "live.block_allocations"
LIVE_STALLED_WRITES = "live.stalled_writes"
FINAL_STALLED_WRITES = "live.stalled_writes_final"
LIVE_SCORING_BASELINE = "live.scoring_baseline"
LIVE_SCORING_MODEL = "live.scoring_model"
LIVE_SCORED_SOURCES = "live.scored_sources"
