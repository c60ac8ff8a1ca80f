"""Queries that run each corpus operator on a full table, with the signature ``(spark, folder)``.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import (
    bpe,
    decontamination,
    extraction,
    language,
    licenses,
    line_dedup,
    pii,
    pii_patterns,
    quality,
    simhash,
    toxicity,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag the deterministic 20% holdout split excluded from training; false for null ids."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return F.coalesce(fold == 0, F.lit(False)).alias("held_out")


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labeled documents outside the holdout split."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return toxicity.fit(read_table(spark, folder, "documents"), labels)


def tokenize(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and hashes of the ids and decoded text."""
    path = tokenizer_path or f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{TOKENIZER_FILE}"
    vocabulary = bpe.Vocabulary.load(docs.sparkSession, path)
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary, round_trip=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule cascade."""
    docs = read_table(spark, folder, "documents")
    evaluated = quality.apply_cascade(docs, quality.plan_cascade(docs), quality.METRICS)
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * n_words
    )
    failed = (n_words < quality.MIN_WORDS) | is_repetitive
    return evaluated.select(
        "doc_id", *quality.METRICS, failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    scored = toxicity.score(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines and long passages from each document and report deletions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = line_dedup.deduplicate(docs, report=True)
    return deduplicated.withColumn(
        "n_deleted_lines", F.size("deleted_lines").cast("bigint")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return tokenize(read_table(spark, folder, "documents")).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extraction.extract_text(read_table(spark, folder, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", length)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_table(spark, folder, "documents")
    predictions = language.identify_language(
        docs, language.fit(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license families detected in each document and the paragraphs that cite them."""
    docs = read_table(spark, folder, "documents")
    scanned = licenses.detect_licenses(docs, licenses.fit(docs))
    return scanned.select("doc_id", "license", "licenses", "notices")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents with benchmark contamination and report the matched items and locations."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "leaks")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(pattern_matches, lambda span: span["kind"] == kind)
        return F.size(kind_matches).cast("bigint").alias(f"n_{kind}")

    docs = read_table(spark, folder, "documents")
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])
    return pii.find_spans(docs, pii.fit(pii.generate_synthetic_examples(docs))).select(
        "doc_id",
        *map(count_matches, pii_patterns.PII_KINDS),
        F.sha2(serialize_spans(pattern_matches), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        quality_rules,
        toxicity_scores,
        simhash_classes,
        deduplicated_lines,
        bpe_round_trip,
        page_texts,
        language_predictions,
        license_notices,
        benchmark_leaks,
        personal_data,
    )
}
