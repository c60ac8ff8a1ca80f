"""Extract SSH login attempts and detect password guessing and break-ins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.times import (
    HOUR,
    MINUTE,
    floor_to_interval,
    from_epoch_seconds,
    to_epoch_seconds,
)
from logwarden.operators.extract import where_present, extract_regex_groups
from logwarden.operators.frames import materialize, ensure_rereadable
from logwarden.operators.sequences import (
    with_lags_and_running_sums,
    with_rolling_aggregates,
)
from logwarden.operators.skew import skew_join

# Match the account greedily so that a name containing " from X port N" cannot spoof the client.
ATTEMPT_PATTERN = (
    r"(?i:(failed|accepted) (\S+) for (invalid user )?(.*) from (\S+) port \d+.*)"
)

ATTEMPT_COLUMNS = (
    "line_id",
    "event_time",
    "host",
    "sender_ip",
    "succeeded",
    "auth_method",
    "invalid_account",
    "account",
    "client",
)
LOGIN_COLUMNS = ("line_id", "event_time", "host", "account", "client")


def _succeeded() -> Column:
    return F.col("succeeded")


def _if_failed(column: str) -> Column:
    return F.when(~_succeeded(), F.col(column))


def login_attempts(ssh_events: DataFrame) -> DataFrame:
    """Filter SSH events to timestamped login attempts and add :data:`ATTEMPT_COLUMNS`."""
    matched = extract_regex_groups(
        ssh_events.filter(F.col("message").rlike("^(?i)(failed|accepted) ")),
        "message",
        ATTEMPT_PATTERN,
        ["outcome", "auth_method", "invalid_account", "account", "client"],
    )
    return where_present(matched, "event_time").withColumns(
        {
            "succeeded": F.lower("outcome") == "accepted",
            "auth_method": F.lower("auth_method"),
            "invalid_account": F.col("invalid_account") != "",
        }
    )


def summarize_targeted_accounts(attempts: DataFrame) -> DataFrame:
    """Summarise failed attempts per account, including how many failing clients later logged in."""
    pair_stats = attempts.groupingSets(
        [["account", "client"], ["account", "host"]], "account", "client", "host"
    ).agg(
        F.count_if(~_succeeded()).alias("failures"),
        F.count_if(~_succeeded() & F.col("invalid_account")).alias("invalid_failures"),
        (
            F.max(F.when(_succeeded(), F.col("event_time")))
            > F.min(_if_failed("event_time"))
        ).alias("got_in"),
    )
    is_client_row = F.col("client").isNotNull()
    return (
        pair_stats.filter(F.col("failures") > 0)
        .groupBy("account")
        .agg(
            F.sum(F.when(is_client_row, F.col("failures"))).alias("failures"),
            F.sum(F.when(is_client_row, F.col("invalid_failures"))).alias(
                "invalid_failures"
            ),
            F.count("client").alias("client_count"),
            F.count("host").alias("host_count"),
            F.count_if(is_client_row & F.col("got_in")).alias("clients_got_in"),
        )
    )


def detect_brute_force_peaks(
    attempts: DataFrame, window_seconds: int = 10 * MINUTE, threshold: int = 20
) -> DataFrame:
    """Return clients with more than ``threshold`` failures in any ``window_seconds`` window."""
    failures_per_second = (
        attempts.filter(~_succeeded())
        .groupBy("client", to_epoch_seconds("event_time").alias("second"))
        .agg(F.count("*").alias("failures"))
    )
    rolling_counts = with_rolling_aggregates(
        failures_per_second,
        ["client"],
        window_seconds,
        include_now=True,
        sums={"recent": F.col("failures")},
    )
    peak_second = F.min_by("second", F.struct(-F.col("recent"), "second"))
    return (
        rolling_counts.groupBy("client")
        .agg(
            F.max("recent").alias("peak_failures"),
            from_epoch_seconds(peak_second).alias("peak_at"),
            F.sum("failures").alias("total_failures"),
        )
        .filter(F.col("peak_failures") > threshold)
    )


def detect_password_spraying(
    attempts: DataFrame, account_threshold: int = 5, max_avg_failures: int = 2
) -> DataFrame:
    """Return the days on which a client tried many accounts with few failures per account."""
    return (
        attempts.groupBy("client", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count_if(~_succeeded()).alias("failures"),
            F.count_distinct(_if_failed("account")).alias("account_count"),
            F.count_distinct(_if_failed("host")).alias("host_count"),
            F.count_if(_succeeded()).alias("successes"),
        )
        .filter(F.col("account_count") > account_threshold)
        .filter(F.col("failures") <= max_avg_failures * F.col("account_count"))
    )


def detect_distributed_account_attacks(
    attempts: DataFrame, client_threshold: int = 5
) -> DataFrame:
    """Return accounts on a host attacked by many clients in one day, and whether any succeeded."""
    target_keys = ["host", "account", "event_date"]
    return (
        attempts.withColumn("event_date", F.to_date("event_time"))
        .groupBy(*target_keys, "client")
        .agg(
            F.count_if(~_succeeded()).alias("tries"),
            F.bool_or(_succeeded()).alias("got_in"),
        )
        .filter(F.col("tries") > 0)
        .groupBy(*target_keys)
        .agg(
            F.count("*").alias("client_count"),
            F.sum("tries").alias("failures"),
            F.max("tries").alias("max_client_failures"),
            F.bool_or("got_in").alias("breached"),
        )
        .filter(F.col("client_count") > client_threshold)
    )


def unfamiliar_logins(attempts: DataFrame, prior_login_threshold: int = 5) -> DataFrame:
    """Return the first login from each new client to an account with an established history."""
    order_cols = ["event_time", "line_id"]
    logins = materialize(attempts.filter(_succeeded()).select(*LOGIN_COLUMNS))
    first_logins = logins.groupBy("account", "client").agg(
        F.min_by("line_id", F.struct(*order_cols)).alias("line_id")
    )
    flagged = logins.join(
        first_logins.select("line_id", F.lit(1).alias("is_first")), "line_id", "left"
    )
    history = with_lags_and_running_sums(
        flagged.withColumn("logins", F.lit(1)),
        ["account"],
        order_cols,
        previous={"previous_client": "client"},
        sums={"earlier_logins": "logins", "earlier_clients": "is_first"},
    )
    return history.filter(
        F.col("is_first").isNotNull()
        & (F.col("earlier_logins") > prior_login_threshold)
    ).select(*LOGIN_COLUMNS, "earlier_logins", "earlier_clients", "previous_client")


def _materialize_timeline(attempts: DataFrame) -> DataFrame:
    """Select and materialize only the columns that the break-in analyses read repeatedly."""
    timeline = ensure_rereadable(
        attempts.select(*LOGIN_COLUMNS, "sender_ip", "succeeded")
    )
    return timeline.withColumn("second", to_epoch_seconds("event_time"))


def _count_recent_failures(
    timeline: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Return the count and earliest time of recent failures per key, for each second with a login.

    Failures are pre-aggregated per second and summed over a rolling window, which avoids joining
    each login to every individual failure.
    """
    per_second_stats = timeline.groupBy(*keys, "second").agg(
        F.count_if(~_succeeded()).alias("failures"),
        F.bool_or(_succeeded()).alias("any_login"),
    )
    return with_rolling_aggregates(
        per_second_stats,
        keys,
        window_seconds,
        include_now=False,
        sums={"recent": F.col("failures")},
        minima={"earliest": F.when(F.col("failures") > 0, F.col("second"))},
    ).filter("any_login")


def flag_break_ins(
    attempts: DataFrame, window_seconds: int = HOUR, threshold: int = 5
) -> DataFrame:
    """Return all successful logins, flagging likely break-ins with ``is_break_in``.

    A login is flagged if its client failed more than ``threshold`` times in the preceding
    ``window_seconds``. Flagged logins also get ``prior_failures`` and ``first_failure_at``.
    """
    timeline = _materialize_timeline(attempts)
    failure_bursts = (
        _count_recent_failures(timeline, ["client"], window_seconds)
        .filter(F.col("recent") > threshold)
        .select(
            "client",
            "second",
            F.col("recent").alias("prior_failures"),
            from_epoch_seconds(F.col("earliest")).alias("first_failure_at"),
        )
    )
    return skew_join(
        timeline.filter(_succeeded()),
        failure_bursts,
        ["client", "second"],
        "left",
        spread_by=["line_id"],
    ).withColumn("is_break_in", F.col("prior_failures").isNotNull())


def logins_after_failures(
    attempts: DataFrame, window_seconds: int = HOUR, threshold: int = 5
) -> DataFrame:
    """Return likely break-ins with the client's number of prior failures on the same account."""
    timeline = _materialize_timeline(attempts)
    break_ins = materialize(
        flag_break_ins(timeline, window_seconds, threshold).filter("is_break_in")
    )
    join_keys = ["client", "account"]
    related_attempts = skew_join(
        timeline,
        break_ins.select(join_keys).distinct(),
        join_keys,
        "left_semi",
        spread_by=["line_id"],
    )
    account_failures = _count_recent_failures(
        related_attempts, join_keys, window_seconds
    ).select(*join_keys, "second", F.col("recent").alias("same_account_failures"))
    return skew_join(
        break_ins, account_failures, [*join_keys, "second"], spread_by=["line_id"]
    ).select(
        *LOGIN_COLUMNS, "prior_failures", "same_account_failures", "first_failure_at"
    )


def find_sudo_after_logins(
    logins: DataFrame, linux_events: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Return sudo commands run by each login's account on that host in the next ``window_seconds``.

    Account names may contain spaces, so the join keys are the host, the name's first word and a
    time bucket. The exact conditions are applied as filters after the join.
    """
    epoch = to_epoch_seconds("event_time")
    commands = where_present(
        linux_events.filter(F.col("process") == "sudo"), "event_time"
    ).select(
        "host",
        F.substring_index("message", " ", 1).alias("first_word"),
        floor_to_interval(epoch, window_seconds).alias("slot"),
        F.col("line_id").alias("sudo_line_id"),
        epoch.alias("ran_at"),
        "message",
    )
    login_buckets = logins.select(
        "host",
        F.substring_index("account", " ", 1).alias("first_word"),
        F.explode(
            F.array(
                floor_to_interval(epoch, window_seconds),
                floor_to_interval(epoch, window_seconds) + window_seconds,
            )
        ).alias("slot"),
        F.col("line_id").alias("login_line_id"),
        epoch.alias("logged_in_at"),
        "account",
        "client",
    )
    return (
        skew_join(
            commands,
            login_buckets,
            ["host", "first_word", "slot"],
            spread_by=["sudo_line_id"],
        )
        .withColumn("seconds_after", F.col("ran_at") - F.col("logged_in_at"))
        .filter(F.col("seconds_after").between(0, window_seconds))
        .filter(F.col("message").startswith(F.concat("account", F.lit(" "))))
        .select(
            "login_line_id",
            "sudo_line_id",
            "host",
            "account",
            "client",
            "message",
            "seconds_after",
        )
    )
