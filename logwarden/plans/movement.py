"""Trace lateral movement after a break-in through later SSH logins with the same account.

A hop is a login whose client is the destination host of an earlier login. A login's ``trail``
describes its shortest attack path: the hop count and the originating break-in. If several paths
reach a login, the minimum ``trail`` is used.

Every login points to its best predecessor. Pointer doubling propagates the paths along these
pointers, so a chain of n hops takes log n joins. Logins that then have a better path available
switch predecessor, and this repeats until convergence, which is usually immediate (Howard's policy
iteration). An account's logins never have to be collected in a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.times import HOUR
from logwarden.operators.frames import materialize, materialize_and_measure
from logwarden.operators.sequences import with_rolling_aggregates
from logwarden.operators.skew import skew_join
from logwarden.plans.logins import LOGIN_COLUMNS, flag_break_ins


def lateral_movement(attempts: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Return likely break-ins and all logins reachable by hops of at most ``window_seconds``."""
    origin_path = F.struct(
        F.lit(0).alias("hops"), F.col("line_id").alias("origin_line_id")
    )
    initial_path = F.when(F.col("is_break_in"), origin_path).alias("trail")
    logins = materialize(
        flag_break_ins(attempts).select(
            *LOGIN_COLUMNS, "sender_ip", "second", initial_path
        )
    )

    path = F.col("trail")
    candidate_path = F.col("before.trail").withField(
        "hops", F.col("before.trail.hops") + 1
    )
    improvable_count = F.count_if(
        candidate_path.isNotNull() & (path.isNull() | (candidate_path < path))
    )
    while True:
        candidates = _with_best_predecessor(logins, window_seconds).filter(
            path.isNotNull() | F.isnotnull("before")
        )
        linked_logins, metrics = materialize_and_measure(
            candidates, improvable=improvable_count
        )
        if not metrics["improvable"]:
            return linked_logins.filter(path.isNotNull()).select(
                *LOGIN_COLUMNS, "trail.*"
            )
        base_logins = linked_logins.drop("trail", "before")
        logins = materialize(
            base_logins.join(_resolve_attack_paths(linked_logins), "line_id", "left")
        )


def _with_best_predecessor(logins: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``before``, each login's predecessor with the minimum ``trail``.

    If no predecessor has a path yet, the earliest is used. Inbound and outbound logins for a host
    are unioned into one timeline, which avoids enumerating login pairs.
    """
    keys = ["account", "client"]
    sort_key = F.struct(
        F.isnull("trail").alias("unreached"), "trail", "second", "line_id"
    )
    inbound = logins.dropna(subset="sender_ip").select(
        "account", "sender_ip", "second", sort_key
    )
    timeline = (
        logins.select(*keys, "second", F.lit(None).alias("arrival"))
        .union(inbound)
        .groupBy(*keys, "second")
        .agg(F.min("arrival").alias("arrival"))
    )
    predecessors = (
        with_rolling_aggregates(
            timeline,
            keys,
            window_seconds,
            include_now=False,
            minima={"before": F.col("arrival")},
        )
        .filter(F.col("before").isNotNull())
        .drop("arrival")
    )
    return skew_join(
        logins, predecessors, [*keys, "second"], "left", spread_by=["line_id"]
    )


def _resolve_attack_paths(linked_logins: DataFrame) -> DataFrame:
    """Compute the ``trail`` of each login whose predecessor chain leads back to a break-in.

    Each row points to an ancestor, ``target``, at distance ``hops``. Every iteration doubles that
    distance and drops logins with dangling pointers. A break-in points to itself.
    """
    is_origin = F.col("trail.hops").eqNullSafe(0)
    pointers = linked_logins.select(
        "line_id",
        F.when(is_origin, F.col("line_id"))
        .otherwise(F.col("before.line_id"))
        .alias("target"),
        (~is_origin).cast("int").alias("hops"),
        is_origin.alias("arrived"),
    )
    unresolved = True
    while unresolved:
        next_pointers = pointers.toDF("target", "next_target", "next_hops", "arrived")
        joined = skew_join(
            pointers.drop("arrived"), next_pointers, ["target"], spread_by=["line_id"]
        )
        pointers, metrics = materialize_and_measure(
            joined.selectExpr(
                "line_id", "next_target target", "hops + next_hops hops", "arrived"
            ),
            under_way=F.count_if(~F.col("arrived")),
        )
        unresolved = metrics["under_way"]
    path = F.struct("hops", F.col("target").alias("origin_line_id"))
    return pointers.select("line_id", path.alias("trail"))
