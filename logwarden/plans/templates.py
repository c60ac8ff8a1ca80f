"""Unsupervised template mining for syslog messages.

Tokens containing digits or slashes are masked first. Other variables are found by frequency,
inspired by Vaarandi's "A Data Clustering Algorithm for Mining Patterns from Event Logs" (2003):
a position is variable when many messages match on all other tokens. Messages are grouped by
context hash to avoid pairwise comparison, and after the first aggregation the cost depends only
on the number of distinct messages.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.rules import OTHER_ATTACK
from logwarden.functions.text import WILDCARD, mask_variables
from logwarden.functions.times import MONTHS, start_of_day
from logwarden.operators.frames import materialize
from logwarden.operators.skew import skew_join

# Each line belongs to exactly one pattern, so a pattern's first line is a unique key for it.
_PATTERN_ID = ["log_source", "example_line_id"]
# Truncation or concatenation of a single token cannot produce this many variants.
_MANY_VARIANTS = 50
# Matches a message's last token followed by another line's timestamp. If that token is variable,
# its wildcard also masks the month.
_NEXT_LINE_PATTERN = (
    rf"^(?:\S* ?(?i:{'|'.join(MONTHS)})|\Q{WILDCARD} {WILDCARD}\E) \Q{WILDCARD}\E"
)


def mine_templates(
    staged: DataFrame,
    fillers: int = 4,
    max_rare_share: float = 0.0005,
    lookback_days: int = 7,
) -> DataFrame:
    """Mine templates, returning one row per log source, lowercase ``template`` and ``fit``.

    Each line is counted in exactly one row. A position is variable once it has ``fillers``
    dissimilar tokens. ``fit`` is EXACT, CUT_SHORT for truncated instances of a frequent template,
    or RUNS_ON for instances concatenated with another line. A message with any other extra
    tokens gets its own template.

    A row is rare if it covers at most ``max_rare_share`` of its log's lines, and new if it was
    first received in the log's last ``lookback_days`` days. ``other_lines`` counts lines with no
    specific attack type. ``needs_a_look`` flags rare or new EXACT templates that have such lines.
    """
    lines = staged.select(
        "log_source",
        _normalize_whitespace(
            mask_variables(_split_key_value_pairs(F.lower("message")))
        ).alias("pattern"),
        F.lit(1).alias("line_count"),
        (F.col("attack_type") == OTHER_ATTACK).cast("int").alias("other_lines"),
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        F.col("line_id").alias("example_line_id"),
    )
    patterns = materialize(_aggregate_patterns(lines))
    for find_positions in (
        _find_variable_positions,
        _find_rare_token_positions,
        _find_variable_positions,
    ):
        patterns = _mask_positions(patterns, find_positions(patterns, fillers))

    is_rare = is_new = F.lit(False)
    log_stats = patterns.groupBy("log_source").agg(
        F.sum("line_count"), F.max("last_received_at").cast("date")
    )
    for log_source, line_count, last_day in log_stats.collect():
        matches_source = F.col("log_source") == log_source
        lookback_start = start_of_day(last_day - timedelta(days=lookback_days - 1))
        is_rare |= matches_source & (
            F.col("line_count") <= max(1, line_count * max_rare_share)
        )
        is_new |= matches_source & (F.col("first_received_at") >= lookback_start)

    is_unclassified = (F.col("fit") == "EXACT") & (F.col("other_lines") > 0)
    return _aggregate_patterns(_match_rare_patterns(patterns, is_rare), "fit").select(
        "log_source",
        F.replace("pattern", F.lit(f"= {WILDCARD}"), F.lit(f"={WILDCARD}")).alias(
            "template"
        ),
        "fit",
        *patterns.drop("log_source", "pattern").columns,
        is_rare.alias("is_rare"),
        is_new.alias("is_new"),
        (is_unclassified & (is_rare | is_new)).alias("needs_a_look"),
    )


def _split_key_value_pairs(message: Column) -> Column:
    """Split ``key=value`` into two tokens so the value can be masked without the key."""
    return F.replace(message, F.lit("="), F.lit("= "))


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s{2,}+|[^\S ]", " "))


def _aggregate_patterns(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("log_source", "pattern", *extra_keys).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("other_lines").alias("other_lines"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.min("example_line_id").alias("example_line_id"),
    )


def _tokenize_patterns(patterns: DataFrame) -> DataFrame:
    """Explode patterns into tokens with a positional hash (``mark``) and pattern hash (``whole``)."""

    def hash_token(token: Column, position: Column) -> Column:
        return F.xxhash64("log_source", "length", position, token)

    tokenized = patterns.withColumn("words", F.split("pattern", " "))
    hashed = tokenized.withColumn("length", F.size("words")).withColumns(
        {
            "whole": F.aggregate(
                F.transform("words", hash_token),
                F.lit(0).cast("bigint"),
                lambda acc, x: acc.bitwiseXOR(x),
            ),
            "constants": F.size(F.array_remove("words", WILDCARD)),
        }
    )
    exploded = hashed.select(
        *_PATTERN_ID,
        "line_count",
        "length",
        "whole",
        "constants",
        F.posexplode("words").alias("place", "word"),
    )
    return exploded.withColumns(
        {
            "mark": hash_token(F.col("word"), F.col("place")),
            "is_wildcard": F.col("word") == WILDCARD,
            "initial_bit": F.expr("shiftleft(1L, ascii(word) % 64)"),
        }
    ).drop("word")


def _find_rare_token_positions(patterns: DataFrame, fillers: int) -> DataFrame:
    """Find rare token positions in patterns that share their frequent tokens with many others.

    This handles messages that differ at several positions. At least half of the non-wildcard
    tokens must remain, to avoid merging unrelated messages. A pattern with the majority of its
    group's lines is left unmasked, because the others may be corrupted copies of it.
    """
    tokens = _tokenize_patterns(patterns).filter(~F.col("is_wildcard"))
    frequent_tokens = tokens.groupBy("mark").count().filter(F.col("count") >= fillers)
    is_frequent = F.col("count").isNotNull()
    skeletons = materialize(
        skew_join(tokens, frequent_tokens, ["mark"], "left", spread_by=_PATTERN_ID)
        .groupBy(*_PATTERN_ID, "constants", "line_count")
        .agg(
            F.bit_xor(F.when(is_frequent, F.col("mark"))).alias("skeleton"),
            F.collect_list(F.when(~is_frequent, F.col("place"))).alias("places"),
        )
        .filter(F.size("places").between(2, F.col("constants") / 2))
    )
    frequent_skeletons = (
        skeletons.groupBy("skeleton")
        .agg(F.count("*").alias("variants"), F.sum("line_count").alias("all_lines"))
        .filter(F.col("variants") >= fillers)
    )
    candidates = skew_join(
        skeletons, frequent_skeletons, ["skeleton"], spread_by=_PATTERN_ID
    )
    return candidates.filter(2 * F.col("line_count") <= F.col("all_lines"))


def _find_variable_positions(patterns: DataFrame, fillers: int) -> DataFrame:
    """Find positions where a pattern differs from many otherwise identical patterns.

    Tokens with the same first character count once, so truncations of a constant token do not
    make it variable. One matching pattern is enough if it has a wildcard at that position and at
    least as many lines.
    """
    tokens = _tokenize_patterns(patterns).withColumn(
        "context", F.col("whole").bitwiseXOR(F.col("mark"))
    )
    context_stats = (
        tokens.groupBy("context")
        .agg(
            F.count("*").alias("variants"),
            F.bit_count(F.bit_or("initial_bit")).alias("initials"),
            F.max(F.when(F.col("is_wildcard"), F.col("line_count"))).alias(
                "wildcard_lines"
            ),
        )
        .filter(F.col("variants") > 1)
    )
    candidates = tokens.filter(~F.col("is_wildcard") & (F.col("constants") > 1))
    is_variable = (F.col("initials") >= fillers) | (F.col("variants") >= _MANY_VARIANTS)
    return (
        skew_join(candidates, context_stats, ["context"], spread_by=_PATTERN_ID)
        .filter(is_variable | (F.col("wildcard_lines") >= F.col("line_count")))
        .groupBy(*_PATTERN_ID)
        .agg(F.collect_list("place").alias("places"))
    )


def _mask_positions(patterns: DataFrame, positions: DataFrame) -> DataFrame:
    """Mask the given positions with wildcards and merge the resulting duplicate patterns."""
    masked_tokens = F.transform(
        F.split("pattern", " "),
        lambda token, position: F.when(
            F.array_contains("places", position), WILDCARD
        ).otherwise(token),
    )
    joined = patterns.join(
        positions.select(*_PATTERN_ID, "places"), _PATTERN_ID, "left"
    )
    return materialize(
        _aggregate_patterns(
            joined.withColumn("pattern", F.array_join(masked_tokens, " "))
        )
    )


def _match_rare_patterns(patterns: DataFrame, is_rare: Column) -> DataFrame:
    """Replace each rare pattern with its best prefix match among the frequent patterns, if any.

    Each frequent pattern covers a minimum share of the lines, which bounds their number.
    """
    first_char = F.substring("pattern", 1, 1)
    tokens = F.split("pattern", " ")
    rare_patterns = patterns.filter(is_rare).select(
        *_PATTERN_ID,
        tokens.alias("own"),
        F.explode(F.array(first_char, F.lit(WILDCARD[0]))).alias("initial"),
    )
    frequent_patterns = patterns.filter(~is_rare).select(
        "log_source",
        first_char.alias("initial"),
        tokens.alias("theirs"),
        "pattern",
        "line_count",
    )
    has_extra_tokens = F.size("own") > F.size("theirs")
    boundary_text = F.array_join(F.slice("own", F.size("theirs"), 3), " ")
    template_prefix = F.slice("theirs", 1, F.size("own"))

    def score_token(token: Column, position: Column) -> Column:
        rare_token = F.get("own", position)
        is_prefix_match = F.when(
            has_extra_tokens, rare_token.startswith(token)
        ).otherwise(token.startswith(rare_token))
        is_last = position == F.least(F.size("own"), F.size("theirs")) - 1
        return F.when((token == rare_token) | (is_last & is_prefix_match), 1).when(
            token == WILDCARD, -1
        )

    # The score is null on any token mismatch, and negative if most matches rely on wildcards.
    match_score = F.aggregate(
        F.transform(template_prefix, score_token), F.lit(0), lambda acc, x: acc + x
    )
    match_type = F.when(has_extra_tokens, "RUNS_ON").otherwise("CUT_SHORT").alias("fit")
    best_matches = (
        skew_join(
            rare_patterns,
            frequent_patterns,
            ["log_source", "initial"],
            spread_by=_PATTERN_ID,
        )
        .filter(
            (match_score >= 0)
            & (~has_extra_tokens | boundary_text.rlike(_NEXT_LINE_PATTERN))
        )
        .groupBy(*_PATTERN_ID)
        .agg(
            F.max(F.struct(match_score, "line_count", "pattern", match_type)).alias(
                "best"
            )
        )
    )
    return patterns.join(best_matches, _PATTERN_ID, "left").withColumns(
        {
            "pattern": F.coalesce("best.pattern", "pattern"),
            "fit": F.coalesce("best.fit", F.lit("EXACT")),
        }
    )
