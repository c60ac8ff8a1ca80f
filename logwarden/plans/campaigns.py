"""Attack campaign detection: correlate clients by the account names they attempt."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.components import connected_components
from logwarden.operators.frames import materialize
from logwarden.operators.similarity import find_similar_sets
from logwarden.operators.skew import skew_join


def find_attack_campaigns(attempts: DataFrame, max_clients: int = 20) -> DataFrame:
    """Find connected components of clients linked by rare invalid account names.

    A name is rare if at least 2 and at most ``max_clients`` clients tried it. An edge from each
    of them to the minimum client gives the same components as edges between all pairs.
    """
    account_clients = materialize(
        attempts.filter(~F.col("succeeded") & F.col("invalid_account"))
        .select("account", "client")
        .distinct()
    )
    rare_accounts = (
        account_clients.groupBy("account")
        .agg(F.count("*").alias("clients"), F.min("client").alias("lowest"))
        .filter(F.col("clients").between(2, max_clients))
    )
    edges = materialize(
        skew_join(
            account_clients, rare_accounts, ["account"], spread_by=["client"]
        ).select("client", "lowest")
    )
    members = connected_components(edges).toDF("client", "campaign_id")
    campaign_sizes = members.groupBy("campaign_id").agg(
        F.count("*").alias("campaign_size")
    )
    rare_account_counts = edges.groupBy("client").agg(
        F.count("*").alias("rare_accounts")
    )
    return (
        skew_join(members, campaign_sizes, ["campaign_id"], spread_by=["client"])
        .join(rare_account_counts, "client")
        .select("client", "campaign_id", "campaign_size", "rare_accounts")
    )


def similar_attackers(
    attempts: DataFrame,
    similarity_threshold: Fraction = Fraction(3, 5),
    account_count_threshold: int = 5,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Find pairs of clients whose failed logins use similar sets of account names.

    Candidates are generated with MinHash regardless of size, then verified exactly. A pair at the
    similarity threshold is missed with probability ``false_negative_rate``; 0 runs an exact search.
    """
    client_accounts = (
        attempts.filter(~F.col("succeeded")).select("client", "account").distinct()
    )
    pairs = find_similar_sets(
        client_accounts.toDF("owner", "item"),
        similarity_threshold,
        account_count_threshold,
        false_negative_rate,
    )
    return pairs.toDF("client_a", "client_b", "shared_accounts", "similarity")
