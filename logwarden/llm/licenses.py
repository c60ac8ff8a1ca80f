"""Detect licence notices with a paragraph classifier and confirm them by template matching.

A sparse multinomial logistic regression on word unigrams and bigrams labels each paragraph with a
licence family or ``unknown``. Its temperature and the bias of ``unknown`` are calibrated on
held-out paragraphs. A prediction is confirmed if the paragraph also contains most of the n-grams
of one of that family's templates.

Everything runs in built-in Spark expressions. The model is a table with one row per n-gram of the
reference texts, so its size does not depend on the corpus. It is broadcast, and only in-vocabulary
n-grams are shuffled.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import license_texts
from logwarden.llm.characters import STOP_WORDS
from logwarden.llm.license_texts import LICENSE_FAMILIES, UNKNOWN, LicenseFamily
from logwarden.llm.rows import join_results, bounded_sample, document_key, sanitize_text
from logwarden.operators.frames import materialize

# A paragraph ends at a blank line, or at a line break after the end of a sentence.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

# Each notice is used intact and in variants with n-gram dropout. The last variant is held out.
_NUM_VARIANTS = 4
_NGRAM_DROPOUT_PERCENT = 15
_TEMPERATURES = np.geomspace(0.4, 2.5, 21)
_UNKNOWN_LOGIT_OFFSETS = np.linspace(-3, 3, 25)


class LicenseModel(NamedTuple):
    """A fitted licence classifier.

    ``grams`` maps each ``gram`` to its per-class ``weights`` and the ``templates`` containing it.
    """

    grams: DataFrame
    classes: Sequence[str]
    intercepts: Sequence[float]
    templates: Sequence[dict]


def _struct_array_literal(records: Sequence[dict], fields: str) -> Column:
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>")


def _create_labelled_df(
    spark: SparkSession, labelled_texts: Sequence[tuple[str, str]]
) -> DataFrame:
    records = [
        {"number": i, "family": family, "paragraph": text}
        for i, (family, text) in enumerate(labelled_texts)
    ]
    records_array = _struct_array_literal(
        records, "number: bigint, family: string, paragraph: string"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records_array))


def _split_paragraphs(docs: DataFrame, *keys: Column) -> DataFrame:
    keyed_df = docs.select(*keys, sanitize_text().alias("text"))
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "number", "paragraph"
    )
    return keyed_df.select(*keyed_df.columns[:-1], paragraphs)


def _extract_ngrams(
    paragraphs_df: DataFrame, *keys: str, telling_only: bool = False
) -> DataFrame:
    """Return one row per hashed unigram and bigram.

    If ``telling_only`` is set, drop n-grams that consist only of stop words and numbers.
    """
    normalized = F.replace(F.lower("paragraph"), F.lit("licenc"), F.lit("licens"))
    words_df = paragraphs_df.select(
        *keys, F.split(normalized, _WORD_SEPARATOR_PATTERN).alias("word")
    )
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    pairs_df = words_df.select(*keys, F.inline(F.arrays_zip("word", next_words)))
    word, next_word = F.col("word"), F.col("next")
    ngrams = [F.xxhash64(word), F.xxhash64(word, next_word)]
    if telling_only:
        keep_word, keep_next = (
            ~w.isin(*STOP_WORDS) & w.rlike(r"\p{L}") for w in (word, next_word)
        )
        is_bigram = (word != "") & (next_word != "")
        ngrams = [
            F.when(keep_word, ngrams[0]),
            F.when(is_bigram & (keep_word | keep_next), ngrams[1]),
        ]
    return pairs_df.select(*keys, F.explode(F.array(*ngrams)).alias("gram")).dropna(
        subset="gram"
    )


def fit(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    max_examples: int = 2_000,
) -> LicenseModel:
    """Fit a classifier on the reference texts of ``families`` and negatives from the corpus.

    At most ``max_examples`` paragraphs of ``docs`` are sampled as ``unknown`` examples. Those that
    match most of a template may be real notices and are excluded.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *families]
    template_texts = license_texts.templates(families)
    ngram_rows = (
        _extract_ngrams(
            _create_labelled_df(spark, template_texts), "number", telling_only=True
        )
        .distinct()
        .collect()
    )
    inverted_index = {}
    sizes = np.bincount(
        [template_id for template_id, _ in ngram_rows], minlength=len(template_texts)
    )
    for template_id, ngram in sorted(ngram_rows):
        inverted_index.setdefault(ngram, []).append(template_id)
    templates = [
        {
            "number": template_id,
            "family": family,
            "text": text,
            "size": int(sizes[template_id]),
        }
        for template_id, (family, text) in enumerate(template_texts)
    ]

    notices_df = _create_labelled_df(spark, license_texts.notices(families))
    notice_ngrams_df = _extract_ngrams(
        notices_df, "number", "family", telling_only=True
    )
    vocabulary = sorted(
        ngram for (ngram,) in notice_ngrams_df.select("gram").distinct().collect()
    )

    def build_model(weights: np.ndarray, intercepts: np.ndarray) -> LicenseModel:
        records = [
            {"gram": ngram, "weights": row, "templates": inverted_index.get(ngram, [])}
            for ngram, row in zip(vocabulary, weights.round(4).tolist(), strict=True)
        ]
        records_array = _struct_array_literal(
            records, "gram: bigint, weights: array<double>, templates: array<int>"
        )
        ngrams_df = materialize(
            spark.range(1, numPartitions=1).select(F.inline(records_array))
        )
        return LicenseModel(ngrams_df, classes, intercepts.round(4).tolist(), templates)

    untrained = build_model(
        np.zeros((len(vocabulary), len(classes))), np.zeros(len(classes))
    )
    examples_df = _augment_with_dropout(notice_ngrams_df).unionByName(
        _sample_negatives(docs, untrained, max_examples)
    )
    return build_model(*_train(examples_df, vocabulary, classes))


def _augment_with_dropout(notice_ngrams_df: DataFrame) -> DataFrame:
    """Generate variants of each notice, applying n-gram dropout to all but the first."""
    variants_df = notice_ngrams_df.withColumn(
        "variant", F.explode(F.lit(list(range(_NUM_VARIANTS))))
    )
    is_dropped = (
        F.pmod(F.xxhash64("number", "variant", "gram"), F.lit(100))
        < _NGRAM_DROPOUT_PERCENT
    )
    return (
        variants_df.filter((F.col("variant") == 0) | ~is_dropped)
        .groupBy("number", "variant", "family")
        .agg(F.collect_set("gram").alias("grams"))
    )


def _sample_negatives(
    docs: DataFrame, model: LicenseModel, sample_size: int
) -> DataFrame:
    """Sample corpus paragraphs with low similarity to every template as negative examples."""
    sampled_df = bounded_sample(docs.select(sanitize_text().alias("text")), sample_size)
    paragraphs_df = bounded_sample(
        _split_paragraphs(sampled_df).select("paragraph"), sample_size
    )
    keyed_df = paragraphs_df.withColumn("number", F.xxhash64("paragraph"))
    scored_df = keyed_df.drop("paragraph").join(
        _score_paragraphs(keyed_df, model, "number"), "number", "left"
    )
    max_similarity = F.array_max(_compute_template_similarities(model, F.lit(None)))[
        "similarity"
    ]
    return scored_df.filter(F.col("grams").isNull() | (max_similarity <= 0.5)).select(
        "number",
        F.pmod("number", F.lit(_NUM_VARIANTS)).cast("int").alias("variant"),
        F.lit(UNKNOWN).alias("family"),
        F.coalesce("grams", F.array()).alias("grams"),
    )


def _train(
    examples_df: DataFrame, vocabulary: Sequence[int], classes: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Train the classifier and return its calibrated weights (n-gram by class) and intercepts."""
    # The training set is small, and one sorted partition makes the fit reproducible on any cluster.
    dataset_df = materialize(
        examples_df.repartition(1)
        .sortWithinPartitions("number", "variant")
        .select(
            F.col("grams").cast("array<string>"),
            (F.array_position(F.lit(classes), F.col("family")) - 1).alias("label"),
            (F.col("variant") == _NUM_VARIANTS - 1).alias("held_out"),
        )
    )
    features_df = CountVectorizerModel.from_vocabulary(
        [str(ngram) for ngram in vocabulary], inputCol="grams", outputCol="features"
    ).transform(dataset_df)
    classifier = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
    ).fit(features_df.filter(~F.col("held_out")))

    held_out_rows = (
        classifier.transform(features_df.filter("held_out"))
        .select("label", "rawPrediction")
        .collect()
    )
    logits = np.array([row["rawPrediction"].toArray() for row in held_out_rows])
    temperature, offsets = _fit_calibration(
        logits, np.array([row["label"] for row in held_out_rows])
    )
    weights = classifier.coefficientMatrix.toArray().T / temperature
    return weights, classifier.interceptVector.toArray() / temperature + offsets


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the temperature and the first class's logit offset to minimize log loss."""
    first_class_mask = np.eye(logits.shape[1])[0]

    def compute_log_loss(params: tuple[float, float]) -> float:
        calibrated_logits = logits / params[0] + params[1] * first_class_mask
        true_class_logits = calibrated_logits[np.arange(len(labels)), labels]
        return (
            np.logaddexp.reduce(calibrated_logits, axis=1) - true_class_logits
        ).sum()

    temperature, offset = min(
        product(_TEMPERATURES, _UNKNOWN_LOGIT_OFFSETS), key=compute_log_loss
    )
    return temperature, offset * first_class_mask


def _score_paragraphs(
    paragraphs_df: DataFrame, model: LicenseModel, *keys: str
) -> DataFrame:
    """Return each paragraph's in-vocabulary ``grams``, class ``logits`` and template ``hits``.

    Paragraphs with no in-vocabulary n-grams are omitted.
    """
    in_vocab_df = _extract_ngrams(paragraphs_df, *keys).join(
        F.broadcast(model.grams), "gram", "left_semi"
    )
    distinct_df = in_vocab_df.groupBy(*keys).agg(F.collect_set("gram").alias("grams"))
    weighted_df = distinct_df.select(*keys, F.explode("grams").alias("gram")).join(
        F.broadcast(model.grams), "gram"
    )
    logits = (
        F.sum(F.col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    )
    return weighted_df.groupBy(*keys).agg(
        F.collect_list("gram").alias("grams"),
        F.array(*logits).alias("logits"),
        F.flatten(F.collect_list("templates")).alias("hits"),
    )


def _compute_template_similarities(model: LicenseModel, family: Column) -> Column:
    """Compute the fraction of each template's n-grams that matched, based on ``hits``.

    Only templates of ``family`` are scored, or all templates if it is null.
    """
    templates = _struct_array_literal(
        model.templates, "number: int, family: string, text: string, size: int"
    )

    def score_template(template: Column) -> Column:
        num_matches = F.size(F.filter("hits", lambda hit: hit == template["number"]))
        similarity = F.try_divide(num_matches, template["size"]).alias("similarity")
        return F.struct(
            similarity, template["size"].alias("size"), template["text"].alias("text")
        )

    candidates = F.filter(
        templates, lambda template: family.isNull() | (template["family"] == family)
    )
    return F.transform(candidates, score_template)


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return one row per ``paragraph`` (zero-based index) classified as a licence notice.

    A notice is ``confirmed`` if its ``probability`` is at least ``min_probability`` and it contains
    at least a ``min_similarity`` fraction of the n-grams of the family's closest ``template``. Ties
    are broken by class order, with ``unknown`` first.
    """
    scored_df = _score_paragraphs(
        _split_paragraphs(docs, document_key().alias("doc")), model, "doc", "number"
    )
    max_logit = F.array_max("logits")
    class_position = F.array_position("logits", max_logit).cast("int")
    exp_sum = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    predictions_df = scored_df.filter(class_position > 1).withColumns(
        {
            "family": F.element_at(F.lit(list(model.classes)), class_position),
            "probability": 1 / exp_sum,
        }
    )
    matched_df = predictions_df.withColumn(
        "closest", F.array_max(_compute_template_similarities(model, F.col("family")))
    )
    similarity = F.coalesce("closest.similarity", F.lit(0.0))
    is_confirmed = (F.col("probability") >= min_probability) & (
        similarity >= min_similarity
    )
    return matched_df.select(
        "doc",
        F.col("number").alias("paragraph"),
        "family",
        F.round("probability", 6).alias("probability"),
        F.col("closest.text").alias("template"),
        similarity.alias("similarity"),
        is_confirmed.alias("confirmed"),
    )


def detect_licenses(
    docs: DataFrame, model: LicenseModel, **thresholds: float
) -> DataFrame:
    """Add the ``notices`` from :func:`find_notices` and the confirmed families as ``licenses``.

    ``license`` is the family of the first confirmed notice, or ``unknown`` if there is none (e.g.
    for null or empty text). All rows are preserved, and paragraphs are never truncated.
    """
    notices_df = find_notices(docs, model, **thresholds)
    notice_struct = F.struct(*notices_df.drop("doc").columns)
    doc_notices_df = notices_df.groupBy("doc").agg(
        F.sort_array(F.collect_list(notice_struct)).alias("notices")
    )
    notices = F.coalesce("notices", F.array())
    confirmed_families = F.filter(notices, lambda notice: notice["confirmed"])["family"]
    return join_results(docs, doc_notices_df).withColumns(
        {
            "notices": notices,
            "license": F.coalesce(F.get(confirmed_families, 0), F.lit(UNKNOWN)),
            "licenses": F.sort_array(F.array_distinct(confirmed_families)),
        }
    )
