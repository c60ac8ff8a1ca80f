"""Jaccard similarity self-join with exact verification of every candidate pair.

The caller chooses the blocking strategy; it never depends on the data size. MinHash banding
(Broder, 1997) is cheap on any data and has a configurable false-negative probability. Prefix
filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) has no
false negatives: with items sorted by ascending frequency, the prefixes of two similar sets must
overlap. However, it becomes quadratic when many sets contain only frequent items.

Candidates can far outnumber both the sets and the similar pairs. Each set's items are therefore
attached to its blocking keys as an array, so candidates are verified within a block without being
shuffled. Only sets too large for an array remain as rows, and their candidates are verified with
a join.
"""

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.operators.extract import computed_once
from logwarden.operators.frames import (
    materialize,
    materialize_and_measure,
    ensure_rereadable,
)
from logwarden.operators.sequences import with_lags_and_running_sums
from logwarden.operators.skew import get_shuffle_partitions, skew_join

logger = logging.getLogger(__name__)

# Approximate limit on a join key's left-side rows in each salt bucket.
_ROWS_PER_SALT_BUCKET = 500
_HASHES_PER_BAND = 5
_LONGEST_LIST = 1_000
# Blocks are split into buckets of about this many sets, and a task compares two buckets.
_SETS_PER_PIECE = 2_000
# Preceding blocking keys tracked per set, so a pair is rarely verified again in a later block.
_MAX_TRACKED_BLOCKING_KEYS = 8


def find_similar_sets(
    members_df: DataFrame,
    threshold: Fraction,
    larger_than: int = 0,
    miss_chance: float = 0.0,
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members_df`` has distinct (``owner``, ``item``) rows; only sets ``larger_than`` the given
    size are considered. The result has ``owner_a`` < ``owner_b``, ``shared`` and ``similarity``.
    Identical sets are deduplicated before the search and expanded back to their owners after it.

    A ``miss_chance`` of 0 selects the exact search; any other value selects MinHash and bounds
    the false-negative probability for a pair exactly at the threshold. More similar pairs are
    missed far less often, and identical sets are never missed.
    """
    members_df = ensure_rereadable(members_df)
    fingerprints_df = materialize(
        _compute_fingerprints(members_df).filter(F.col("size") > larger_than)
    )
    distinct_sets_df = materialize(
        fingerprints_df.groupBy("fingerprint", "size").agg(
            F.min("owner").alias("owner"), F.count("*").alias("copies")
        )
    )
    items_df = materialize(
        skew_join(
            members_df,
            distinct_sets_df.select("owner", "size"),
            ["owner"],
            spread_by=["item"],
        )
    )
    pairs_df = materialize(_verify_candidate_pairs(items_df, threshold, miss_chance))
    is_verified = F.col("shared").isNotNull()
    overlaps_df = pairs_df.filter(is_verified)
    unverified_df = pairs_df.filter(~is_verified).drop("shared")
    if not unverified_df.isEmpty():
        overlaps_df = overlaps_df.unionByName(_overlaps(unverified_df, items_df))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    similar_df = overlaps_df.filter(
        _meets_threshold(F.col("shared"), threshold)
    ).select(
        "set_a", "set_b", "shared", (F.col("shared") / union_size).alias("similarity")
    )
    identical_df = distinct_sets_df.filter(F.col("copies") > 1).select(
        F.col("owner").alias("set_a"),
        F.col("owner").alias("set_b"),
        F.col("size").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    set_owners_df = skew_join(
        fingerprints_df.select("fingerprint", "owner"),
        distinct_sets_df.select("fingerprint", F.col("owner").alias("set"), "copies"),
        ["fingerprint"],
        spread_by=["owner"],
    )
    return _expand_to_owner_pairs(
        similar_df.unionByName(identical_df),
        materialize(set_owners_df.drop("fingerprint")),
    )


def _compute_fingerprints(members_df: DataFrame) -> DataFrame:
    """Fingerprint each owner's set using its size and an order-independent 180-bit hash."""
    digest = F.sha2("item", 256)
    hash_words = (
        F.conv(F.substring(digest, pos, 15), 16, 10).cast("bigint")
        for pos in (1, 16, 31)
    )
    return members_df.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.concat_ws(":", F.count("*"), *(F.bit_xor(word) for word in hash_words)).alias(
            "fingerprint"
        ),
    )


def _salted_many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    max_left_rows: Column,
    spread_by: str,
) -> DataFrame:
    """Run a many-to-many join, salting ``left_df`` and replicating ``right_df`` per salt.

    ``max_left_rows`` bounds the left row count per key and must evaluate to the same value on
    both sides. Partitioning is explicit because AQE sizes tasks by input, which is small here.
    """
    num_buckets = F.ceil(max_left_rows / _ROWS_PER_SALT_BUCKET)
    salted_df = left_df.withColumn("piece", F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated_df = right_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    return salted_df.repartition(num_partitions, join_key, "piece").join(
        replicated_df, [join_key, "piece"]
    )


def _filter_shared_items(items_df: DataFrame) -> DataFrame:
    """Keep rows whose item has more than one owner, and add the item's ``frequency``."""
    frequencies_df = items_df.groupBy("item").agg(F.count("*").alias("frequency"))
    return skew_join(
        items_df,
        frequencies_df.filter(F.col("frequency") > 1),
        ["item"],
        spread_by=["owner"],
    )


def _build_prefixes(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix of least frequent items.

    ``reach`` is the suffix length: the item count from this item through the most frequent one.
    """
    # Ranking by descending frequency allows items unique to one set to be dropped first.
    ranked_df = with_lags_and_running_sums(
        _filter_shared_items(items_df).withColumns(
            {"rarity": -F.col("frequency"), "one": F.lit(1)}
        ),
        ["owner"],
        ["rarity", "item"],
        sums={"commoner": "one"},
    ).withColumn("reach", F.col("commoner") + 1)
    in_prefix = (
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return ranked_df.filter(in_prefix).select(
        "item", "frequency", "owner", "size", "reach"
    )


def _build_minhash_bands(
    items_df: DataFrame, threshold: Fraction, miss_chance: float
) -> DataFrame:
    """Return each set's MinHash bands, with the same columns as :func:`_build_prefixes`."""
    num_bands = math.ceil(-math.log(miss_chance) / threshold**_HASHES_PER_BAND)
    minhashes = (
        F.min(F.xxhash64("item", "band", F.lit(n))) for n in range(_HASHES_PER_BAND)
    )
    # Co-locate each set's items so MinHashes are aggregated before the bands are shuffled.
    salt = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / _LONGEST_LIST))
    signatures_df = materialize(
        items_df.repartition(
            get_shuffle_partitions(items_df.sparkSession), "owner", salt
        )
        .withColumn("item", F.xxhash64("item"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("owner", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("item"))
        .drop("band")
    )
    return _filter_shared_items(signatures_df).withColumn("reach", F.col("size"))


def _build_blocking_keys(
    items_df: DataFrame, threshold: Fraction, miss_chance: float
) -> DataFrame:
    """Build blocking keys from MinHash bands, or from prefixes if ``miss_chance`` is 0."""
    if not miss_chance:
        return materialize(_build_prefixes(items_df, threshold))
    logger.warning(
        "searching by MinHash; a pair is missed with a chance of up to %s", miss_chance
    )
    return materialize(_build_minhash_bands(items_df, threshold, miss_chance))


def _meets_threshold(intersection_size: Column, threshold: Fraction) -> Column:
    """Check whether two sets with the given intersection size meet the Jaccard threshold."""
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _with_set_context(blocking_keys_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add each set's ``items`` and ``earlier`` blocking keys; both are null for large sets."""
    fits_in_array = F.col("size") <= _LONGEST_LIST
    item_arrays_df = (
        items_df.filter(fits_in_array)
        .groupBy("owner")
        .agg(F.collect_list("item").alias("items"))
    )
    # Sorting by descending reach puts the keys that two sets share in the same order for both.
    key_struct = F.struct("reach", "item", "frequency")
    sorted_keys_df = (
        blocking_keys_df.filter(fits_in_array)
        .repartition("owner")
        .groupBy("owner", "size")
        .agg(F.sort_array(F.collect_list(key_struct), asc=False).alias("route"))
    )
    num_tracked = F.least("place", F.lit(_MAX_TRACKED_BLOCKING_KEYS))
    preceding_keys = F.slice("passed", F.col("place") - num_tracked + 1, num_tracked)
    enriched_df = (
        sorted_keys_df.join(item_arrays_df, "owner")
        .withColumn("passed", F.col("route.item"))
        .select(
            "owner",
            "size",
            "items",
            "passed",
            F.posexplode("route").alias("place", "stop"),
        )
        .select("owner", "size", "items", "stop.*", preceding_keys.alias("earlier"))
    )
    return enriched_df.unionByName(
        blocking_keys_df.filter(~fits_in_array), allowMissingColumns=True
    )


def _verify_candidate_pairs(
    items_df: DataFrame, threshold: Fraction, miss_chance: float
) -> DataFrame:
    """Return the similar pairs within each block, plus unverified pairs with a null ``shared``."""
    blocks_df = _with_set_context(
        _build_blocking_keys(items_df, threshold, miss_chance), items_df
    )
    num_buckets = F.ceil(F.col("frequency") / _SETS_PER_PIECE)
    join_keys = ["item", "low", "high"]
    bucketed_df = (
        blocks_df.withColumn("piece", F.pmod(F.xxhash64("owner"), num_buckets))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(
            {"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}
        )
        .withColumnRenamed("owner", "set")
        .drop("frequency", "other")
        .repartition(get_shuffle_partitions(items_df.sparkSession), *join_keys)
    )
    left_df, right_df = (
        bucketed_df.withColumnsRenamed(
            {name: f"{name}_{side}" for name in bucketed_df.drop(*join_keys).columns}
        )
        for side in "ab"
    )
    already_compared = F.coalesce(
        F.arrays_overlap("earlier_a", "earlier_b"), F.lit(False)
    )
    intersection_size = F.array_size(F.array_intersect("items_a", "items_b"))
    candidates_df = (
        left_df.join(right_df.hint("merge"), join_keys)
        .filter(F.col("set_a") < F.col("set_b"))
        .filter(F.col("piece_a") + F.col("piece_b") == F.col("low") + F.col("high"))
        .filter(
            _meets_threshold(F.least("reach_a", "reach_b"), threshold)
            & ~already_compared
        )
        .select("set_a", "set_b", "size_a", "size_b", intersection_size.alias("shared"))
    )
    is_possible_match = F.col("shared").isNull() | _meets_threshold(
        F.col("shared"), threshold
    )
    return computed_once(candidates_df, "shared").filter(is_possible_match).distinct()


def _overlaps(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add the exact number of ``shared`` items to each candidate pair."""
    items_a_df, items_b_df = (
        items_df.select(F.col("owner").alias(f"set_{side}"), "item") for side in "ab"
    )
    pair_items_df = skew_join(items_a_df, candidates_df, ["set_a"], spread_by=["item"])
    matched_df = skew_join(
        pair_items_df, items_b_df, ["set_b", "item"], "left_semi", spread_by=["set_a"]
    )
    return matched_df.groupBy(*candidates_df.columns).agg(F.count("*").alias("shared"))


def _expand_to_owner_pairs(pairs_df: DataFrame, set_owners_df: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs; a self-pair yields the owners of identical sets."""
    owner_counts_df = set_owners_df.filter(F.col("owner") == F.col("set")).select(
        F.col("set").alias("set_b"), "copies"
    )
    owners_a_df = set_owners_df.select(
        F.col("set").alias("set_a"), F.col("owner").alias("owner_a")
    )
    owners_b_df = set_owners_df.select(
        F.col("set").alias("set_b"), F.col("owner").alias("owner_b"), "copies"
    )
    pairs_with_counts_df = skew_join(
        pairs_df, owner_counts_df, ["set_b"], spread_by=["set_a"]
    )
    expanded_a_df = skew_join(
        owners_a_df, pairs_with_counts_df, ["set_a"], spread_by=["owner_a"]
    )
    return (
        _salted_many_to_many_join(
            owners_b_df, expanded_a_df, "set_b", F.col("copies"), "owner_b"
        )
        .filter(
            (F.col("set_a") != F.col("set_b")) | (F.col("owner_a") < F.col("owner_b"))
        )
        .select(
            F.least("owner_a", "owner_b").alias("owner_a"),
            F.greatest("owner_a", "owner_b").alias("owner_b"),
            "shared",
            "similarity",
        )
    )
