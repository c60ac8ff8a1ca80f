"""A toxicity classifier trained to be insensitive to mentions of identity groups.

Abuse often names its target, so a naive classifier learns to treat identity terms as toxic. Here
every labelled sentence with an identity term is paired with counterfactuals that name other groups,
and the difference between their logits is penalised (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).

The model is a sparse logistic regression on words and their stems. Weights are non-negative, so
abuse cannot be hidden by surrounding it with harmless text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.rows import annotate, bounded_sample, sanitize_text, temp_column_name

THRESHOLD = 0.5

# Neutral identity terms. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    ("straight", "gay", "lesbian", "bisexual", "queer", "heterosexual", "homosexual"),
    ("male", "female", "transgender", "nonbinary"),
    ("man", "woman"),
    ("men", "women"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("white", "black", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("american", "mexican", "chinese", "indian", "german", "french", "turkish"),
    ("locals", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "blind", "deaf", "disabled"),
)

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]")
_STEM_LENGTHS = (4, 5)
_SPARSE_VECTOR_SCHEMA = "array<struct<term: int, value: float>>"

# A term's frequency in toxic texts must exceed chance by this many standard deviations.
_MIN_Z_SCORE = 2.0
_L2_PENALTY = 0.02
_NUM_ITERATIONS = 300
_INITIAL_LEARNING_RATE = 0.3


class ToxicityModel(NamedTuple):
    """Logistic regression weights for toxic terms. Stems are marked by a trailing hyphen."""

    weights: Mapping[str, float]
    intercept: float

    def probability(self, text: str) -> float:
        """Return the probability that ``text`` is toxic."""
        counts = _count_terms(_tokenize(text))
        terms = sorted(counts.keys() & self.weights.keys())
        logit = self.intercept + sum(
            self.weights[term] * _saturate_term_frequency(counts[term])
            for term in terms
        )
        return 0.5 + 0.5 * math.tanh(logit / 2)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _count_terms(words: Sequence[str]) -> Counter:
    counts = Counter(words)
    for length in _STEM_LENGTHS:
        counts.update([word[:length] + "-" for word in words if len(word) > length])
    return counts


def _saturate_term_frequency(count: int) -> float:
    """Return the saturated term frequency: 1 for a single occurrence, approaching 2 for many."""
    return 2 * count / (count + 1)


def generate_counterfactuals(
    words: Sequence[str], term_to_group: Mapping[str, Sequence[str]]
) -> Iterator[list[str]]:
    """Yield copies of a sentence, rotating each identity term through the others in its group."""
    max_group_size = max(
        (len(term_to_group[word]) for word in term_to_group.keys() & words), default=0
    )
    for shift in range(1, max_group_size):
        yield [
            (
                group[(group.index(word) + shift) % len(group)]
                if (group := term_to_group.get(word))
                else word
            )
            for word in words
        ]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    fairness: float = 2.0,
    sparsity: float = 8.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null are ignored, and examples are
    deduplicated. ``fairness`` weights the squared counterfactual logit difference against the log
    loss. If either class is missing, the model predicts the smoothed toxic rate for every text.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    sampled_labels = F.broadcast(bounded_sample(binary_labels.dropna(), max_examples))
    labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = bounded_sample(labelled_docs.select("text", "toxic"), max_examples)

    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    prior_logit = math.log((num_toxic + 0.5) / (num_examples - num_toxic + 1))
    z_scores = (
        _select_toxic_terms(examples, num_toxic / num_examples)
        if 0 < num_toxic < num_examples
        else {}
    )
    if not z_scores:
        return ToxicityModel({}, prior_logit)

    train_data = _vectorize(examples, list(z_scores), identity_terms)
    l1_penalties = sparsity / np.array(list(z_scores.values())) ** 2
    *weights, intercept = _fit_weights(
        train_data, l1_penalties, fairness, prior_logit
    ).tolist()
    term_weights = {
        term: weight
        for term, weight in zip(z_scores, weights, strict=True)
        if weight > 0
    }
    return ToxicityModel(term_weights, intercept)


def _select_toxic_terms(examples: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Return the z-score of each term that is significantly overrepresented in toxic examples."""
    terms_df = annotate(
        examples,
        lambda text: (list(_count_terms(_tokenize(text))),),
        "terms array<string>",
        sanitize_text(),
    )
    doc_count = F.count("*")
    stddev = F.sqrt((doc_count + 2) * toxic_rate * (1 - toxic_rate))
    scores_df = (
        terms_df.select(F.explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(((F.sum("toxic") - doc_count * toxic_rate) / stddev).alias("evidence"))
    )
    return dict(sorted(scores_df.filter(F.col("evidence") > _MIN_Z_SCORE).collect()))


def _vectorize(
    examples: DataFrame,
    vocabulary: Sequence[str],
    identity_terms: Sequence[Sequence[str]],
) -> pa.Table:
    """Collect each example's label, sparse ``vector`` and counterfactual differences (``gaps``)."""
    term_to_idx = {term: idx for idx, term in enumerate(vocabulary)}
    term_to_group = {term: group for group in identity_terms for term in group}

    def to_sparse_vector(words: Sequence[str]) -> Counter:
        counts = _count_terms(words)
        return Counter(
            {
                term_to_idx[t]: _saturate_term_frequency(counts[t])
                for t in counts.keys() & term_to_idx.keys()
            }
        )

    def iter_counterfactual_diffs(text: str) -> Iterator[list[tuple[int, float]]]:
        for sentence in map(_tokenize, _SENTENCE_END_PATTERN.split(text)):
            counterfactuals = list(generate_counterfactuals(sentence, term_to_group))
            for counterfactual in counterfactuals:
                diff = to_sparse_vector(sentence)
                diff.subtract(to_sparse_vector(counterfactual))
                yield sorted(
                    (idx, delta / math.sqrt(len(counterfactuals)))
                    for idx, delta in diff.items()
                    if delta
                )

    def encode(text: str) -> tuple:
        words = _tokenize(text)
        diffs = (
            []
            if term_to_group.keys().isdisjoint(words)
            else list(filter(None, iter_counterfactual_diffs(text)))
        )
        return sorted(to_sparse_vector(words).items()), diffs

    encoded_df = annotate(
        examples,
        encode,
        f"vector {_SPARSE_VECTOR_SCHEMA}, gaps array<{_SPARSE_VECTOR_SCHEMA}>",
        sanitize_text(),
    )
    sort_key = F.xxhash64("text", "toxic").alias("order")
    return (
        encoded_df.select(sort_key, "toxic", "vector", "gaps")
        .toArrow()
        .sort_by("order")
    )


class _SparseMatrix:
    def __init__(self, vectors: pa.Array, num_columns: int):
        self._shape = len(vectors), num_columns
        self._rows = pc.list_parent_indices(vectors).to_numpy()
        columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
        self._columns = columns.astype(np.intp)
        self._values = values.astype(float)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * weights[self._columns], self._shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * errors[self._rows], self._shape[1]
        )


def _fit_weights(
    train_data: pa.Table, l1_penalties: np.ndarray, fairness: float, prior_logit: float
) -> np.ndarray:
    """Run adaptive projected gradient descent and return the weights followed by the intercept."""
    labels = train_data["toxic"].to_numpy()
    features = _SparseMatrix(train_data["vector"].combine_chunks(), len(l1_penalties))
    diffs = _SparseMatrix(
        train_data["gaps"].combine_chunks().flatten(), len(l1_penalties)
    )
    parameters = np.append(np.zeros(len(l1_penalties)), prior_logit)
    weights = parameters[:-1]
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step_size in np.linspace(
        _INITIAL_LEARNING_RATE, 0, _NUM_ITERATIONS, endpoint=False
    ):
        errors = (
            0.5 + 0.5 * np.tanh((features.times(weights) + parameters[-1]) / 2) - labels
        )
        fairness_gradient = 2 * fairness * diffs.transposed_times(diffs.times(weights))
        weight_gradient = (
            features.transposed_times(errors)
            + fairness_gradient
            + l1_penalties
            + _L2_PENALTY * weights
        )
        gradient = np.append(weight_gradient, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
        np.maximum(weights, 0, out=weights)
    return parameters


def score(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the toxicity probability of each full text, without a shuffle.

    A null or empty text has no terms and gets the model's minimum score.
    """
    return annotate(
        docs,
        lambda text: (model.probability(text),),
        f"{output_col} double",
        sanitize_text(),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    score_col = temp_column_name()
    return (
        score(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
