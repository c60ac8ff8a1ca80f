"""Tests for the toxicity classifier on held-out labels and for its counterfactual penalty."""

from logwarden.llm import queries, toxicity
from logwarden.operators.frames import create_small_df
from tests.llm.support import collect_column, create_documents_df, generate_random_text
from tests.support import get_sample_folder


def fit(spark, examples, **options):
    labels = create_small_df(
        spark, enumerate(examples.values()), "doc_id bigint, toxic int"
    )
    return toxicity.fit(create_documents_df(spark, list(examples)), labels, **options)


def test_fairness_penalty_removes_identity_bias_and_still_detects_abuse(spark):
    # Synthetic biased sample in which one identity term appears only in toxic examples.
    insults = ["awful", "vile", "rotten", "useless"]
    examples = {
        f"{generate_random_text(n, 4)}. deaf folk are {insults[n % 4]}": 1
        for n in range(60)
    }
    examples |= {
        f"{generate_random_text(n, 4)}. young folk are here": 0 for n in range(60, 120)
    }
    examples |= {generate_random_text(n, 8): 0 for n in range(120, 240)}
    baseline_model = fit(spark, examples, fairness=0)
    fair_model = fit(spark, examples)

    assert baseline_model.probability("my deaf neighbour bakes bread") > 0.5
    neutral_scores = [
        fair_model.probability(f"my {term} neighbour bakes bread")
        for term in ("deaf", "young")
    ]
    assert (
        max(neutral_scores) < 0.1 and abs(neutral_scores[0] - neutral_scores[1]) < 0.01
    )
    assert (
        min(
            fair_model.probability(f"{term} folk are vile")
            for term in ("deaf", "young")
        )
        > 0.5
    )

    docs = create_documents_df(
        spark, [None, "", generate_random_text(0, 50_000) + " you are vile", "fine"]
    )
    scores = collect_column(toxicity.score(docs, fair_model), "score")
    assert scores[0] == scores[1] == scores[3] < 0.5 < scores[2]
    assert collect_column(toxicity.drop_toxic(docs, fair_model), "text") == [
        None,
        "",
        "fine",
    ]


def test_counterfactuals_swap_every_term_within_its_group():
    groups = {term: group for group in (("a", "b", "c"), ("x", "y")) for term in group}
    swapped = list(toxicity.generate_counterfactuals(["a", "and", "y"], groups))
    assert swapped == [["b", "and", "x"], ["c", "and", "y"]]
    assert not list(toxicity.generate_counterfactuals(["nobody"], groups))


def test_single_class_labels_produce_constant_model(spark):
    model = fit(spark, {"one": 0, "two": 0, None: 0, "unknown": None})
    assert not model.weights and model.probability("anything") < 0.5


def test_held_out_precision_and_recall_meet_thresholds(spark):
    folder = get_sample_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    rows = scored_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
