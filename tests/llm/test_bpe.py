"""Test BPE encoding and decoding for parity with the tokenizers package and exact round trips."""

import json
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logwarden.llm import bpe, queries
from logwarden.operators.frames import create_small_df
from tests.llm.support import (
    collect_column,
    create_documents_df,
    generate_random_text,
    sha256,
)

FOLDER = Path(os.environ[queries.TOKENIZER_DIR_ENV_VAR])
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "the",
        "aaaaaaa",
    ),
    *(" ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "\N{EN QUAD}", "\0", "....", "12"),
    *("日本語", "ΟΔΟΣ", "İ", "\N{COMBINING ACUTE ACCENT}", "e", "😀"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    definition = (FOLDER / request.param).read_text()
    return bpe.Vocabulary(definition), Tokenizer.from_str(definition)


def assert_tokenizers_match(tokenizers, texts):
    vocabulary, reference = tokenizers
    for text, ids in zip(texts, vocabulary.encoder.encode(texts), strict=True):
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert vocabulary.decoder.decode(ids) == reference.decode(
            ids.tolist(), skip_special_tokens=False
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(tokenizers, texts):
    assert_tokenizers_match(tokenizers, texts)


def test_encodes_very_long_words_without_truncation(tokenizers):
    assert_tokenizers_match(
        tokenizers,
        ["a" * 200_001, "ab" * 50_000, generate_random_text(1, 2000).replace(" ", "")],
    )


def test_splits_words_only_between_unmergeable_bytes(tokenizers):
    vocabulary, reference = tokenizers
    word = "the!qzĀjing"
    tokens = [token.removesuffix("</w>") for token in reference.get_vocab()]
    mergeable = [
        any(word[i : i + 2] in token for token in tokens) for i in range(len(word) - 1)
    ]
    split_mask = vocabulary.encoder.forced_cuts(
        np.array([ord(byte) for byte in word])
    ).tolist()
    assert split_mask == [not can_merge for can_merge in mergeable] + [True]
    assert any(mergeable) and not all(mergeable)


def test_rejects_tokenizer_with_invalid_merge_order():
    spec = json.loads((FOLDER / "byte_bpe_50k.json").read_text())
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="rank before their parts"):
        bpe.Vocabulary(json.dumps(spec))


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = bpe.Vocabulary.load(spark, (FOLDER / "byte_bpe_50k.json").as_uri())
    texts = [None, "", "".join(EDGE_CASE_FRAGMENTS), generate_random_text(2, 500)]
    decoded = bpe.decode(
        bpe.encode(create_documents_df(spark, texts), vocabulary), vocabulary
    )
    assert collect_column(decoded, "decoded") == [text or "" for text in texts]

    invalid_ids_df = create_small_df(
        spark, [(0, None), (1, [None, -1, 0, 10**6])], "doc_id int, ids array<int>"
    )
    assert collect_column(bpe.decode(invalid_ids_df, vocabulary), "decoded") == [
        "",
        "!",
    ]


def test_sample_digests_match_reference(spark, sample):
    reference = Tokenizer.from_file(str(FOLDER / queries.TOKENIZER_FILE))
    docs = queries.read_table(spark, sample, "documents").orderBy("doc_id").collect()
    ids_per_doc = [
        e.ids
        for e in reference.encode_batch(
            [doc.text for doc in docs], add_special_tokens=False
        )
    ]
    expected = [
        (
            doc.doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, False)),
        )
        for doc, ids in zip(docs, ids_per_doc, strict=True)
    ]
    assert sorted(queries.bpe_round_trip(spark, sample).collect()) == expected
