"""Shared DataFrame helpers for corpus operators: text sanitization, annotation and sampling.

All operators follow three conventions. Null text is treated as empty. Result columns overwrite
input columns of the same name, and all other columns pass through. Rows with the same ``doc_id``
and text are the same document and get the same result.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from logwarden.operators import bloom
from logwarden.operators.frames import materialize, materialize_and_measure

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20
_SAMPLE_HASH_RANGE = 1 << 53
# Large enough to amortize NumPy call overhead while keeping the arrays to a few MB.
_MAX_GROUP_CHARS = 1 << 16
_MAX_GROUP_TEXTS = 64


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a key that identifies documents and sorts by id, even with duplicate or null ids.

    Null ids sort last.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(sanitize_text()).alias("digest"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` with a ``doc`` key that compares like :func:`document_key`.

    Unique, non-null integer ids are used as the key directly, because Spark groups, sorts and
    joins them much faster than a struct. Checking for this scans the ids of ``docs`` once.
    """
    ambiguous_ids = (
        docs.groupBy("doc_id").count().where(F.isnull("doc_id") | (F.col("count") > 1))
    )
    use_doc_id = (
        isinstance(ambiguous_ids.schema[0].dataType, IntegralType)
        and ambiguous_ids.isEmpty()
    )
    return docs.select(
        (F.col("doc_id") if use_doc_id else document_key()).alias("doc"), "text"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets it."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def annotate_batches(
    df: DataFrame, func: Callable[..., pa.StructArray], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``inputs``.

    Only ``inputs`` are serialized to Python. The result is unpacked with a generator expression so
    that a downstream filter cannot cause Spark to evaluate the UDF twice.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    limit_arrow_batch_size(df)
    struct = StructType.fromDDL(schema)
    result_col = temp_column_name()
    annotated = df.withColumn(
        result_col, F.arrow_udf(process_batch, struct)(*inputs)
    ).drop(*struct.names)
    return annotated.select("*", F.inline(F.array(result_col))).drop(result_col)


def annotate(
    df: DataFrame, func: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Like :func:`annotate_batches`, but call ``func`` on the ``inputs`` of one row at a time."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def map_rows(*columns: pa.Array) -> pa.StructArray:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return annotate_batches(df, map_rows, schema, *inputs)


def annotate_texts(
    docs: DataFrame, func: Callable[[list[str]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`annotate`, but ``func`` takes a list of texts and returns one row per text.

    Texts are passed in small groups and long texts individually, so peak memory still scales with
    the longest text.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def map_groups(texts: pa.Array) -> pa.StructArray:
        results = map(func, _iter_text_groups(texts.to_pylist()))
        return pa.array([row for rows in results for row in rows], arrow_type)

    return annotate_batches(docs, map_groups, schema, sanitize_text())


def _iter_text_groups(texts: Iterable[str]) -> Iterator[list[str]]:
    group, n_chars = [], 0
    for text in texts:
        if group and (
            len(group) == _MAX_GROUP_TEXTS or n_chars + len(text) > _MAX_GROUP_CHARS
        ):
            yield group
            group, n_chars = [], 0
        group.append(text)
        n_chars += len(text)
    if group:
        yield group


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has one row per :func:`document_key` in its ``doc`` column.

    The results are materialized first so Spark has accurate size statistics. If they are small
    enough to broadcast, the documents are not shuffled.
    """
    join_key = temp_column_name()
    materialized = materialize(results).withColumnRenamed("doc", join_key)
    keyed = docs.withColumn(join_key, document_key()).drop(
        *materialized.drop(join_key).columns
    )
    return keyed.join(materialized, join_key, "left").drop(join_key)


def split_by_result(
    docs: DataFrame, results: DataFrame, result_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may have a result, joined as ``result_col``, and the rest.

    ``results`` has the ``doc`` key from :func:`select_keyed_texts` and one value column. A Bloom
    filter on its ids keeps most unmatched rows out of the shuffle. As the filter saturates, more
    false positives are shuffled, but no result is lost.
    """
    join_key = temp_column_name()
    materialized = materialize(results).toDF(join_key, result_col)
    use_doc_id = isinstance(materialized.schema[join_key].dataType, IntegralType)
    doc_key, result_id = (
        (F.col("doc_id"), F.col(join_key))
        if use_doc_id
        else (document_key(), F.col(join_key)["id"])
    )
    candidates, unmatched = bloom.split(
        docs, "doc_id", materialized.select(result_id.alias("doc_id"))
    )
    # Precompute the key: in the join condition it would rehash both texts on every sort comparison.
    keyed = candidates.withColumn(join_key, doc_key)
    return (
        keyed.join(materialized.hint("merge"), join_key, "left").drop(join_key),
        unmatched,
    )


def bounded_sample(
    df: DataFrame, size: int, balance_by: str | None = None
) -> DataFrame:
    """Return a materialized sample of at most ``size`` distinct rows.

    Rows are selected by a hash of their values, so the sample does not depend on row order. If
    ``balance_by`` names a non-null class column, every class gets an equal share.
    """
    if balance_by is None:
        population = F.lit(df.count())
    else:
        class_counts = df.groupBy(balance_by).count().limit(size + 1).collect()
        if len(class_counts) > size:
            raise ValueError(
                f"{balance_by} has more values than a sample of {size} rows can hold"
            )
        weights = [
            F.lit(x)
            for label, count in class_counts
            for x in (label, count * len(class_counts))
        ]
        population = (
            F.create_map(*weights)[F.col(balance_by)] if class_counts else F.lit(0)
        )

    rank = (
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        * population
    )
    sampled, stats = materialize_and_measure(
        df.where(rank < size).distinct(), rows=F.count("*")
    )
    n_excess = stats["rows"] - size
    if n_excess <= 0:
        return sampled
    excess_ranks = (
        sampled.select(rank.alias("rank"))
        .orderBy(F.desc("rank"))
        .limit(n_excess)
        .collect()
    )
    return sampled.where(rank < excess_ranks[-1]["rank"])
