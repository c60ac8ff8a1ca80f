"""Tests for language identification: output codes, decoding and held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from logwarden.llm import characters, language, queries
from logwarden.llm.language import LanguageModel, build_codebook
from logwarden.operators.frames import create_small_df
from tests.llm.support import create_documents_df

# Synthetic test data.
EDGE_CASE_TEXTS = [
    "",
    "a",
    "12 + 3",
    " Ab  ab, ",
    "x",
    "",
    "İẞ e\u0301",
    "日本 😀",
    "\0",
    "ab " * 99,
    "?",
]


def reference_ngram_features(text):
    normalized = "".join(
        map(chr, characters.normalize_text(text, characters.LETTER)[0].tolist())
    )
    rolling_hash = characters.RollingHash(
        np.array([*map(ord, f" {normalized} ")], np.uint64)
    )
    hashes = np.concatenate([rolling_hash.grams(length) for length in (1, 2, 3, 4)])
    buckets, counts = np.unique(
        characters.hash_to_bucket(hashes, 17), return_counts=True
    )
    return buckets.tolist(), np.sqrt(counts, dtype=np.float32).tolist()


def create_random_model():
    codebook = build_codebook(3)
    rng = np.random.default_rng(0)
    weights = rng.standard_normal((1 << 17, codebook.shape[1]), np.float32)
    return LanguageModel(("a", "b", "c"), codebook, weights, rng.random(codebook.shape))


@pytest.mark.parametrize("languages", [2, 3, 4, 7, 40, 150])
def test_codebook_has_large_hamming_distance_and_no_constant_bits(languages):
    codebook = build_codebook(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 3
    )
    assert (abs(codebook.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors():
    codebook = build_codebook(6)
    model = LanguageModel(
        tuple("abcdef"), codebook, None, np.full(codebook.shape, 1 / codebook.shape[1])
    )
    margins = 3.0 * codebook[4]
    margins[:7] *= -1
    assert model.decode(margins).argmax() == 4


def test_decoding_downweights_unreliable_bits():
    codebook = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([2.0, -2.0, -2.0])
    uniform_model = LanguageModel(("a", "b"), codebook, None, np.full((2, 3), 1 / 3))
    weighted_model = uniform_model._replace(reliability=np.array([[0.8, 0.1, 0.1]] * 2))
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1], EDGE_CASE_TEXTS[1:-1], [""], ["1", "2"]],
)
def test_batched_ngrams_do_not_cross_text_boundaries(texts):
    actual = [
        (buckets.tolist(), values.tolist())
        for buckets, values in language._extract_ngram_features(texts)
    ]
    assert actual == [reference_ngram_features(text) for text in texts]


def test_short_texts_are_decoded_in_one_batch(spark):
    calls = spark.sparkContext.accumulator(0)

    class CountingModel(LanguageModel):
        def decode(self, margins):
            calls.add(1)
            return super().decode(margins)

    docs = create_documents_df(spark, ["some words"] * 50).coalesce(1)
    assert (
        len(
            language.identify_language(
                docs, CountingModel(*create_random_model())
            ).collect()
        )
        == 50
    )
    assert calls.value == 1


def test_batched_predictions_match_unbatched_for_edge_case_texts_and_ids(spark):
    model = create_random_model()
    texts = [None, *EDGE_CASE_TEXTS]
    ids = [None, 1, 1] * 4

    def predict_single(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0
        buckets, values = reference_ngram_features(text)
        probabilities = model.decode(model.margins(buckets, np.float32(values)))
        return model.languages[probabilities.argmax()], probabilities.max()

    predictions_df = language.identify_language(
        create_documents_df(spark, texts, ids).coalesce(1), model
    )
    expected = [
        (doc_id, *predict_single(text)) for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert predictions_df.select("doc_id", "lang_pred", "score").collect() == expected


def test_identifies_synthetic_languages_and_flags_ambiguous_texts(spark):
    rng = random.Random(0)
    alphabets = {
        "aa": "abcde",
        "bb": "cdefg",
        "cy": "абвгд",
        "gr": "αβγδε",
        "zh": "日本語中文",
    }

    def generate_text(lang):
        return " ".join("".join(rng.choices(alphabets[lang], k=4)) for _ in range(30))

    rows = [(lang, generate_text(lang)) for lang in [*alphabets] * 20 + ["aa"] * 400]
    rows += [(None, "xyz"), ("mute", None), ("mute", "123")]
    model = language.fit(
        create_small_df(spark, rows, "lang string, text string"), max_examples=120
    )
    assert model.languages == tuple(alphabets)

    texts = [
        *map(generate_text, alphabets),
        generate_text("cy").upper(),
        None,
        "",
        "12 + 3",
        "d",
    ]
    predictions = (
        language.identify_language(create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:-1]] == [
        *alphabets,
        "cy",
        "und",
        "und",
        "und",
    ]
    assert [row.ambiguous for row in predictions] == [False] * 6 + [True] * 4
    assert all(0 <= row.score <= 1 for row in predictions)


def test_accuracy_on_held_out_documents(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    predictions_df = queries.language_predictions(spark, sample).filter("held_out")
    rows = predictions_df.join(docs, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 0
