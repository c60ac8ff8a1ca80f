"""Tests for the helpers shared by all corpus operators."""

from pyspark.sql import functions as F

from logwarden.llm.rows import annotate, annotate_texts, bounded_sample, sanitize_text
from tests.llm.support import collect_column, create_documents_df


def test_annotate_overwrites_conflicting_columns_and_preserves_others(spark):
    df = spark.sql(
        "SELECT CAST(X'61FF' AS STRING) text, 1 SIZE, 2 `a.b`, 3 twin, 4 twin"
    )
    annotated_df = annotate(
        df, lambda text: (len(text),), "size int", sanitize_text()
    ).filter("size > 0")
    assert annotated_df.columns == ["text", "a.b", "twin", "twin", "size"]
    assert annotated_df.first()[1:] == (2, 3, 4, 2)
    plan = annotated_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_batches_are_bounded_and_isolate_long_texts_without_splitting(spark):
    texts = [None, "", "a", "b" * 100_000, *["c" * 30_000] * 3, *["d"] * 65]
    annotated_df = annotate_texts(
        create_documents_df(spark, texts).coalesce(1),
        lambda batch: [(len(text), len(batch)) for text in batch],
        "chars int, together int",
    )
    assert collect_column(annotated_df, "chars") == [len(text or "") for text in texts]
    assert collect_column(annotated_df, "together") == [
        3,
        3,
        3,
        1,
        2,
        2,
        *[64] * 64,
        2,
        2,
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    for size in (50, 200, 300):
        samples = [
            bounded_sample(spark.range(5_000, numPartitions=n), size) for n in (1, 7)
        ]
        first, second = (sorted(sample.collect()) for sample in samples)
        assert first == second and 0.7 * size < len(first) <= size


def test_stratified_sample_keeps_all_rows_of_small_classes(spark):
    df = spark.range(5_000).withColumn("kind", F.expr("if(id < 20, 'rare', 'usual')"))
    counts = dict(bounded_sample(df, 100, "kind").groupBy("kind").count().collect())
    assert counts["rare"] == 20 and 25 < counts["usual"] <= 80
