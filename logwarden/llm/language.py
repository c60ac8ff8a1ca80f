"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a binary classifier on character
n-grams. The codewords have a large Hamming distance, so decoding tolerates a few bit errors.
Decoding weights each bit's loss by its classifier's reliability for the candidate language
(Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).

Each classifier is a naive Bayes model with logistic calibration. Counts are aggregated in Spark.
"""

import random
from collections.abc import Collection, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm import characters
from logwarden.llm.rows import annotate, annotate_texts, bounded_sample, sanitize_text
from logwarden.operators.frames import materialize, create_small_df

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_MAX_CODEWORD_BITS = 63
_SMOOTHING = 0.02
_CALIBRATION_STEPS = 25
# Full documents are too easy to classify, so calibration also uses excerpts of these lengths.
_EXCERPT_CHARS = (2, 6, 20)
_BOUNDARY_PADDING = np.array([ord(" ")], np.uint64)


class LanguageModel(NamedTuple):
    """A fitted ECOC language classifier.

    ``codewords`` (±1) and ``reliability`` have one row per language and one column per bit.
    ``weights`` has one row per n-gram bucket, so its size does not depend on the corpus.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the log odds of each bit given a text's n-gram features."""
        return values @ self.weights.take(buckets, axis=0) / np.sqrt(values.sum())

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities by loss-weighted decoding."""
        negated_margins = -self.codewords * margins[..., None, :]
        losses = (self.reliability * np.logaddexp(0, negated_margins)).sum(axis=-1)
        # Two codewords differ in half their bits, so their log odds are twice the loss difference.
        odds = np.exp(2 * (losses.min(axis=-1, keepdims=True) - losses))
        return odds / odds.sum(axis=-1, keepdims=True)


def build_codebook(num_languages: int) -> np.ndarray:
    """Build Hadamard codewords of ±1, any two of which differ in about half their bits.

    For up to six languages the code is exhaustive, with one bit per binary split.
    """
    order = max(min(num_languages - 1, 5), (num_languages - 1).bit_length())
    rows = np.array(sorted(range(1 << order), key=int.bit_count)[:num_languages])
    shuffled = random.Random(0).sample(range(1, 1 << order), (1 << order) - 1)
    columns = np.array(
        sorted(shuffled, key=lambda bits: bits.bit_count() > 1)[:_MAX_CODEWORD_BITS],
        int,
    )
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, 1, -1)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _extract_ngram_features(
    texts: Collection[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's letter n-gram hash buckets and the square roots of their counts.

    The texts are hashed as one batch. N-grams that cross a text boundary are excluded.
    """
    letters, offsets = _normalize_and_concat(texts)
    rolling_hash = characters.RollingHash(letters)
    buckets_by_length = [
        characters.hash_to_bucket(rolling_hash.grams(length), _BUCKET_BITS).astype(
            np.int32
        )
        for length in range(1, _MAX_NGRAM_LENGTH + 1)
    ]
    for start, end in pairwise(offsets):
        text_buckets = [
            ngrams[start : max(start, end - trim)]
            for trim, ngrams in enumerate(buckets_by_length)
        ]
        buckets, counts = _count_unique_inplace(np.concatenate(text_buckets))
        yield buckets, np.sqrt(counts, dtype=np.float32)


def _normalize_and_concat(texts: Collection[str]) -> tuple[np.ndarray, list[int]]:
    """Normalize, space-pad and concatenate ``texts``, returning the characters and text offsets."""
    # The trailing sentinel word preserves the space after the last real word.
    letters, positions = characters.normalize_text(
        " ".join([*texts, "x"]), characters.LETTER
    )
    boundaries = positions.searchsorted(
        [0, *accumulate(len(text) + 1 for text in texts)]
    )
    segments = [
        letters[start:end] if start < end else _BOUNDARY_PADDING
        for start, end in pairwise(boundaries)
    ]
    padded = np.concatenate(
        [part for segment in segments for part in (_BOUNDARY_PADDING, segment)]
    )
    return padded, [0, *accumulate(len(segment) + 1 for segment in segments)]


def _count_unique_inplace(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` and their counts. Unlike ``np.unique``, this sorts in place."""
    values.sort()
    boundaries = np.concatenate([[True], values[1:] != values[:-1], [True]]).nonzero()[
        0
    ]
    return values.take(boundaries[:-1]), boundaries[1:] - boundaries[:-1]


def fit(docs: DataFrame, max_examples: int = 8_000) -> LanguageModel:
    """Fit a classifier for ``lang`` on a class-balanced sample of at most ``max_examples`` texts.

    Rows with no label or no letters are ignored, and duplicates count once.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    examples_df = bounded_sample(labelled_df, max_examples, "lang").filter(
        F.col("text").rlike(r"\p{L}")
    )

    features_df = annotate_texts(
        examples_df, _extract_ngram_features, "bucket array<int>, value array<float>"
    )
    counts_df = materialize(
        features_df.select("lang", F.inline(F.arrays_zip("bucket", "value")))
        .groupBy("lang", "bucket")
        .agg(F.sum("value").alias("count"))
    )
    totals = dict(sorted(counts_df.groupBy("lang").sum("count").collect()))
    codewords = build_codebook(max(len(totals), 1))
    model = LanguageModel(
        tuple(totals),
        codewords,
        _compute_log_ratios(counts_df, totals, codewords),
        np.ones(codewords.shape),
    )
    return _calibrate(model, examples_df) if len(totals) > 1 else model


def _compute_log_ratios(
    counts_df: DataFrame, totals: dict[str, float], codewords: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio of positive to negative languages per bucket and bit."""
    codebook_rows = [
        (
            language,
            bit,
            int(side > 0),
            1 / (total * np.count_nonzero(codewords[:, bit] == side)),
        )
        for (language, total), codeword in zip(totals.items(), codewords, strict=False)
        for bit, side in enumerate(codeword)
    ]
    codebook_df = create_small_df(
        counts_df.sparkSession,
        codebook_rows,
        "lang string, bit int, side int, scale double",
    )
    likelihoods_df = (
        counts_df.join(F.broadcast(codebook_df), "lang")
        .groupBy("side", "bucket", "bit")
        .agg(F.sum(F.col("count") * F.col("scale")).cast("float"))
    )
    side, bucket, bit, likelihood = (
        column.to_numpy() for column in likelihoods_df.toArrow().columns
    )
    shape = 2, 1 << _BUCKET_BITS, codewords.shape[1]
    smoothed = np.full(shape, _SMOOTHING / shape[1], np.float32)
    smoothed[side, bucket, bit] += likelihood
    return np.log(smoothed[1] / smoothed[0])


def _calibrate(model: LanguageModel, examples_df: DataFrame) -> LanguageModel:
    """Calibrate each bit's margins to log odds and estimate its accuracy per language."""

    def score_excerpts(text: str) -> tuple[list[list[float]]]:
        start = random.Random(text).randrange(len(text))
        excerpts = [text, *(text[start : start + length] for length in _EXCERPT_CHARS)]
        scores = [
            [float(values.sum() ** 0.5), *model.margins(buckets, values).tolist()]
            for buckets, values in _extract_ngram_features(excerpts)
        ]
        return (scores,)

    scored_df = annotate(
        examples_df, score_excerpts, "parts array<array<double>>", sanitize_text()
    )
    rows = sorted(scored_df.select("lang", F.explode("parts")).collect())
    language_ids = np.array([model.languages.index(language) for language, _ in rows])
    norms, *margins = np.array([excerpt_scores for _, excerpt_scores in rows]).T

    weights = model.weights.copy()
    reliability = np.empty(model.codewords.shape)
    for bit, labels in enumerate(model.codewords[language_ids].T):
        features = np.column_stack([margins[bit], norms])
        slope, bias = _fit_logistic_regression(features, labels)
        weights[:, bit] = slope * weights[:, bit] + bias
        num_correct = np.bincount(language_ids, labels * (features @ (slope, bias)) > 0)
        reliability[:, bit] = (num_correct + 1) / (np.bincount(language_ids) + 2)
    return model._replace(
        weights=weights,
        reliability=reliability / reliability.sum(axis=1, keepdims=True),
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a small ridge logistic regression by Newton's method and return its coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_CALIBRATION_STEPS):
        error_probs = 0.5 - 0.5 * np.tanh(labels * (features @ coefficients) / 2)
        hessian = (features.T * (error_probs * (1 - error_probs))) @ features + np.eye(
            len(coefficients)
        )
        coefficients += np.linalg.solve(
            hessian, features.T @ (labels * error_probs) - coefficients
        )
    return coefficients


def identify_language(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and ``ambiguous``, without a shuffle.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_prob_gap``.
    Ties are broken alphabetically. A text that is null or has no letters is labelled ``und`` with
    score 0 and flagged as ambiguous, as is every text if the model has no languages.
    """

    def predict(texts: list[str]) -> list[tuple[str, float, bool]]:
        results = [(UNDETERMINED, 0.0, True)] * len(texts)
        valid_texts = {i: text for i, text in enumerate(texts) if _has_letter(text)}
        if not model.languages or not valid_texts:
            return results
        margins = np.array(
            [
                model.margins(*features)
                for features in _extract_ngram_features(valid_texts.values())
            ]
        )
        for i, probabilities in zip(valid_texts, model.decode(margins), strict=True):
            *_, second_best, best = sorted([0.0, *probabilities.tolist()])
            results[i] = (
                model.languages[probabilities.argmax()],
                best,
                best - second_best < min_prob_gap,
            )
        return results

    return annotate_texts(
        docs, predict, "lang_pred string, score double, ambiguous boolean"
    )
