"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

from logwarden.operators.frames import create_small_df

SCHEMAS = {
    "documents": {
        "doc_id": "i8",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "i8",
    },
    "labels": {"doc_id": "i8", "quality": "i4", "toxic": "i4"},
    "benchmark": {"item_id": "i8", "text": "str"},
    "pages": {"page_id": "i8", "url": "str", "html": "str"},
}


def create_documents_df(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential IDs from 0 by default."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def collect_column(df, column):
    """Collect a column into a list, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def generate_random_text(seed, num_words):
    """Generate seeded random words; different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def sha256(text):
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(folder, extra_columns=(), **tables):
    """Write all four tables, empty unless given, each with the same extra string columns."""
    for name, fields in SCHEMAS.items():
        rows = tables.get(name, [])
        columns = {
            field: pa.array([row[index] for row in rows], dtype)
            for index, (field, dtype) in enumerate(fields.items())
        }
        extras = {
            extra: pa.array(["extra"] * len(rows), "str") for extra in extra_columns
        }
        pq.write_table(
            pa.table(columns | (extras | columns)), folder / f"{name}.parquet"
        )
    return str(folder)
