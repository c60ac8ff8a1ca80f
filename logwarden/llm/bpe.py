"""Byte-pair encoding (BPE) using forced token boundaries, and the matching decoder.

If two bytes are not adjacent in any vocabulary token, no merge can join them, so there is a token
boundary between them regardless of context. Words are split at these boundaries, the fragments are
merged independently, vectorised across the batch, and their ids are concatenated.

The vocabulary is a ``tokenizer.json`` with a byte-level BPE model. Its normaliser and
pre-tokenizer are run by the ``tokenizers`` package, so that they use the same Unicode tables.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, filterfalse, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logwarden.llm.rows import annotate_batches, sanitize_text

_MAX_CACHED_CHARS = 6 << 20
_NO_MATCH = "(?!)"
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Characters with the Unicode White_Space property. No word spans the start of a whitespace run,
# so a text can be normalised and pre-tokenized chunk by chunk.
_WHITESPACE = (
    r"\t-\r \x85\xa0\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}\N{LINE SEPARATOR}"
)
_WHITESPACE += r"\N{PARAGRAPH SEPARATOR}\N{NNBSP}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
_CHUNK_PATTERN = re.compile(f"[{_WHITESPACE}]*+[^{_WHITESPACE}]++|[{_WHITESPACE}]++")

# The byte-level alphabet maps each byte to a visible character, so a space can delimit words.
_ALPHABET = sorted(ByteLevel.alphabet())
_WORD_END = " "

# Sentinel values for a pair's merge rank: lookup pending, no merge rule, and forced boundary.
_STALE, _NEVER, _CUT = -1, 1 << 30, (1 << 30) + 1


class Vocabulary:
    """A byte-level BPE tokenizer. Each task lazily builds its lookup tables from the JSON."""

    def __init__(self, tokenizer_json: str):
        _validate_tokenizer_spec(json.loads(tokenizer_json))
        self._definition = tokenizer_json

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a ``tokenizer.json`` from a local path on the driver or from a storage URI."""
        if "://" in path:
            return cls(spark.read.text(path, wholetext=True).first()[0])
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def encoder(self) -> "Encoder":
        """The encoder with its lookup tables and cache, built on first use."""
        return Encoder(json.loads(self._definition))

    @cached_property
    def decoder(self) -> "Decoder":
        """The decoder with its lookup table, built on first use."""
        return Decoder(json.loads(self._definition))


def _parse_merges(spec: dict) -> list[list[str]]:
    return [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` for unsupported tokenizer features that could produce incorrect ids."""
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if spec["model"]["type"] != "BPE" or steps[-1]["type"] != "ByteLevel":
        raise ValueError("the tokenizer is no byte-level BPE")
    unsupported = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(name)
    ]
    unsupported += [
        n
        for n in _UNSUPPORTED_TOKEN_OPTIONS
        for token in spec["added_tokens"]
        if token[n]
    ]
    if steps[-1]["add_prefix_space"]:
        unsupported.append("add_prefix_space")
    split = _build_text_processor(spec).pre_tokenizer.pre_tokenize_str
    sample = "a b.\n\n c, \t1 "
    if [w for w, _ in split(sample)] != [
        w for c in _CHUNK_PATTERN.findall(sample) for w, _ in split(c)
    ]:
        unsupported.append("words that reach into white space")
    merges = _parse_merges(spec)
    merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        merge_ranks.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        unsupported.append("merges that rank before their parts")
    if unsupported:
        raise ValueError(
            f"the tokenizer has what is not supported: {', '.join(unsupported)}"
        )


def _build_text_processor(spec: dict) -> Tokenizer:
    """Build a tokenizer with an empty model, for its pre- and post-processing steps only."""
    overrides = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Tokenizer.from_str(json.dumps(spec | overrides))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


class Encoder:
    """Encodes texts as token ids, caching the ids of recently seen chunks."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        processor = _build_text_processor(spec)
        self._normalize = (
            processor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = processor.pre_tokenizer.pre_tokenize_str

        table_size = ord(_ALPHABET[-1]) + 1
        self._byte_ids = np.zeros((2, table_size), np.int32)
        for byte in _ALPHABET:
            self._byte_ids[:, ord(byte)] = vocab[byte], vocab[byte + suffix]
        code_points = _points(
            _WORD_END.join(token.removesuffix(suffix) for token in vocab)
        )
        code_points = np.where(code_points < table_size, code_points, ord(_WORD_END))
        self._joinable = np.zeros((table_size, table_size), bool)
        self._joinable[code_points[:-1], code_points[1:]] = True
        self._joinable[:, ord(_WORD_END)] = False

        merges = _parse_merges(spec)
        self._pairs = pd.Index(
            np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        self._added = {
            t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or _NO_MATCH})")
        self._cache = dict(self._added)
        self._cached_chars = 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. Literal special tokens map to their own ids."""
        if self._cached_chars > _MAX_CACHED_CHARS:
            self._cache, self._cached_chars = dict(self._added), 0
        cache = self._cache
        chunked = [self._chunks(text) for text in texts]
        cache_misses = list(
            set(filterfalse(cache.__contains__, chain.from_iterable(chunked)))
        )
        cache.update(zip(cache_misses, self._encode_chunks(cache_misses), strict=True))
        self._cached_chars += sum(map(len, cache_misses))
        return [
            np.frombuffer(b"".join(map(cache.get, chunks)), np.int32)
            for chunks in chunked
        ]

    def forced_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the byte-level characters followed by a forced token boundary."""
        return ~self._joinable[
            code_points, np.append(code_points[1:], ord(_WORD_END))[: len(code_points)]
        ]

    def _chunks(self, text: str) -> list[str]:
        chunks = []
        for segment in self._added_pattern.split(text):
            chunks += (
                [segment] if segment in self._added else _CHUNK_PATTERN.findall(segment)
            )
        return chunks

    def _encode_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        pre_tokenized = [
            "".join([word + _WORD_END for word, _ in words])
            for words in map(self._split, map(self._normalize, chunks))
        ]
        code_points = _points("".join(pre_tokenized))
        positions = np.flatnonzero(code_points != ord(_WORD_END))
        is_word_end = code_points[positions + 1] == ord(_WORD_END)
        byte_ids = self._byte_ids[is_word_end.view(np.uint8), code_points[positions]]
        ids = self._merge(byte_ids, self.forced_cuts(code_points)[positions])

        offsets = positions[ids >= 0].searchsorted(
            np.cumsum([0, *map(len, pre_tokenized)])
        )
        packed = ids[ids >= 0].tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((offsets * ids.itemsize).tolist())
        ]

    def _merge(self, ids: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return each token's id at its first byte, with -1 elsewhere.

        In each pass, every unfinished fragment merges all occurrences of its best-ranked pair.
        """
        token_ids = np.full(len(ids), -1, np.int32)
        positions = np.arange(len(ids))
        ranks = np.where(is_boundary, _CUT, _STALE).astype(np.int32)
        while len(ids):
            stale = np.flatnonzero(ranks == _STALE)
            new_ranks = self._pairs.get_indexer(
                ids[stale].astype(np.int64) << 32 | ids[stale + 1]
            )
            ranks[stale] = np.where(new_ranks < 0, _NEVER, new_ranks)

            ends = np.flatnonzero(ranks == _CUT) + 1
            sizes = np.diff(ends, prepend=0)
            best_ranks = np.minimum.reduceat(ranks, ends - sizes).repeat(sizes)
            is_done = best_ranks >= _NEVER
            token_ids[positions[is_done]] = ids[is_done]

            merge_idx = np.flatnonzero((ranks == best_ranks) & ~is_done)
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            ids[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = np.where(ranks[merge_idx + 1] == _CUT, _CUT, _STALE)
            ranks[merge_idx - 1] = np.where(ranks[merge_idx - 1] == _CUT, _CUT, _STALE)
            is_done[merge_idx + 1] = True
            remaining = np.flatnonzero(~is_done)
            ids = ids[remaining]
            ranks = ranks[remaining]
            positions = positions[remaining]
        return token_ids


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"] | {
            t["content"]: t["id"] for t in spec["added_tokens"]
        }
        self._tokens = np.full(max(vocab.values()) + 1, "", object)
        self._tokens[list(vocab.values())] = list(vocab)
        self._join = (
            _build_text_processor(spec).decoder.decode if spec["decoder"] else " ".join
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, keeping special tokens and skipping unknown ids."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        return self._join(list(filter(None, self._tokens[valid_ids].tolist())))


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, empty for null or empty text.

    No extra tokens are added, and there is no truncation or padding. Encoding needs no shuffle.
    ``round_trip`` also adds ``decoded``, like :func:`decode` but without a second Python worker.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encoder.encode(texts.to_pylist())
        columns = {"ids": pa.array(ids, pa.list_(pa.int32()))}
        if round_trip:
            columns["decoded"] = pa.array(
                list(map(vocabulary.decoder.decode, ids)), pa.string()
            )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return annotate_batches(docs_df, encode_batch, schema, sanitize_text())


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null or empty ids give an empty string.

    If the tokenizer has no decoder, the raw tokens are joined with spaces.
    """

    def decode_batch(id_lists: pa.Array) -> pa.StructArray:
        texts = [
            vocabulary.decoder.decode(ids.values.drop_null().to_numpy())
            for ids in id_lists
        ]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["decoded"])

    return annotate_batches(
        df, decode_batch, "decoded string", F.coalesce("ids", F.array())
    )
