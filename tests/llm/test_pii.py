"""Tests for PII detection: regex equivalence, belief propagation and held-out accuracy.

All names, addresses, numbers and passwords in this file are synthetic test data.
"""

import re
import time
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwarden.llm import pii, pii_patterns, queries, skip_chain
from logwarden.llm.pii_examples import make_example
from tests.llm.support import collect_column, create_documents_df, sha256

TEXT_FRAGMENTS = [*"a_@.-+ (0é", "b.c", "1.2.", "256", "4111 1111 1111 1111", "+49"]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_matches(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, sample):
    return pii.fit(
        pii.generate_synthetic_examples(queries.read_table(spark, sample, "documents"))
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert pii_patterns.find_matches("".join(fragments)) == reference_pii_matches(
        "".join(fragments)
    )


@pytest.mark.parametrize("piece", ["a", "1", "1.", "1 ", "+1(", "a@", "Ab "])
def test_long_repetitive_input_takes_linear_time(model, piece):
    start_time = time.process_time()
    assert model.spans(piece * 100_000 + "\nx@example.org")[-1][0] == "email"
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    ("skip", "tolerance"), [([[0], [2]], 1e-3), ([[0, 1], [2, 3]], 0.03)]
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle(
    monkeypatch, skip, tolerance
):
    monkeypatch.setattr(skip_chain, "_SETTLED", 1e-6)
    normal = np.random.default_rng(0).standard_normal
    potentials = skip_chain.Potentials(normal((4, 3)), normal((2, 3, 3)) / 2)
    edges = np.array([[0, 2], [1, 3]]), np.array(skip)
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            potentials.pairwise[k][*labels[endpoints]].sum()
            for k, endpoints in enumerate(edges)
        )
        exact[labels, range(4)] += np.exp(
            potentials.unary[range(4), labels].sum() + pairwise_score
        )
    graph = skip_chain.Graph(None, None, np.arange(4)[None], *edges)
    marginals, _ = skip_chain.propagate_beliefs(graph, potentials)
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_only_propagate_existing_evidence():
    unary = np.array([[0.0, -1.0], [0.0, 1.0]])
    potentials = skip_chain.Potentials(
        unary, np.array([np.zeros((2, 2)), np.diag([0.0, 3.0])])
    )
    features = np.array([[0] * 19 + [1]])
    skip_edges = np.array([[i, i + 2] for i in (*range(0, 18, 2), *range(1, 18, 2))]).T
    graph = skip_chain.Graph(None, None, features, skip_edges[:, :0], skip_edges)
    assert skip_chain.propagate_beliefs(graph, potentials)[0].argmax(axis=0).all()
    assert skip_chain.decode(graph, potentials).tolist() == [0, 1] * 10


def test_distant_mention_with_title_disambiguates_name(model):
    def extract_names(text):
        return [
            text[start:end]
            for kind, start, end, _ in model.spans(text)
            if kind == "name"
        ]

    mention = "Quillfort stayed at home. " + "and so it went on. " * 500
    assert extract_names(mention) == []
    assert extract_names(mention + "We thanked Dr. Ysolde Quillfort.") == [
        "Quillfort",
        "Ysolde Quillfort",
    ]
    assert extract_names(mention + "Mrs. Quillforts agreed.") == [
        "Quillfort",
        "Quillforts",
    ]


@pytest.mark.parametrize(
    ("cue", "kind", "value"),
    [("username:", "user", "bokatu"), ("Dr.", "name", "Quillfort")],
)
def test_lowercase_mention_inherits_label_from_first_mention(model, cue, kind, value):
    mention = "and so it went on. " * 50 + f"then {value.lower()} left"
    text = f"{cue} {value}\n{mention}"
    actual = [(label, text[start:end]) for label, start, end, _ in model.spans(text)]
    assert actual == [(kind, value), (kind, value.lower())]
    assert model.spans(mention) == []


def test_batched_inference_matches_unbatched(model):
    texts = [
        "",
        "Dr.",
        "Quillfort stayed. Quillfort left.",
        "Dr. Quillfort",
        "quillfort",
        "x x",
    ]
    texts += [
        "password:",
        "bokatu",
        "😀",
        "",
        *(make_example("", seed)[0] for seed in range(40)),
    ]
    assert model.spans_of_each(texts) == [model.spans(text) for text in texts]
    assert model.spans_of_each([]) == []

    def compute_marginals(batch):
        graph = skip_chain.build_graph(batch, [()] * len(batch))
        return skip_chain.propagate_beliefs(graph, model.potentials)[0]

    expected = np.hstack([compute_marginals([text]) for text in texts])
    np.testing.assert_allclose(compute_marginals(texts), expected, rtol=1e-9)


def test_skip_edge_label_does_not_affect_decoding_of_other_texts():
    unary = np.array([[0.0, -1.0], [0.0, -1.5], [0.0, 9.0]])
    pairwise = np.array([[[0.0, 2.0], [3.0, -9.0]], [[4.0, 0.0], [0.0, 0.0]]])
    potentials = skip_chain.Potentials(unary, pairwise)
    features = np.array([[0, 1, 0, 2, 2]])
    chain_edges = np.array([[0], [1]])
    skip_edges = [[0, 3], [2, 4]]
    graph = skip_chain.Graph(None, None, features, chain_edges, np.array(skip_edges))
    assert skip_chain.decode(graph, potentials).tolist() == [0, 0, 0, 1, 1]
    two_text_graph = graph._replace(owners=np.array([0, 0, 0, 1, 1]))
    assert skip_chain.decode(two_text_graph, potentials).tolist() == [0, 1, 0, 1, 1]


def test_short_texts_are_labelled_in_one_batch(spark):
    def fake_spans_of_each(texts):
        return [[("together", 0, len(texts), False)]] * len(texts)

    docs = create_documents_df(spark, ["Dr. Quillfort"] * 50).coalesce(1)
    spans_df = pii.find_spans(docs, SimpleNamespace(spans_of_each=fake_spans_of_each))
    assert [spans[0]["end"] for spans in collect_column(spans_df, "spans")] == [50] * 50


def test_preserves_rows_with_missing_text_and_null_or_duplicate_ids(spark, model):
    docs = create_documents_df(
        spark, [None, "Dr. Quillfort", "", "Dr. Quillfort"], [1, 1, None, None]
    )
    actual = pii.find_spans(docs.coalesce(1), model).select("doc_id", "spans").collect()
    name_spans = [("name", 4, 13, False)]
    assert actual == [(1, []), (1, name_spans), (None, []), (None, name_spans)]


def test_precision_and_recall_on_held_out_examples(model):
    expected, predicted = set(), set()
    for seed in range(-150, 0):
        text, true_spans = make_example("", seed)
        for char_labels, spans in (
            (expected, true_spans),
            (predicted, model.spans(text)),
        ):
            char_labels |= {
                (seed, kind, i)
                for kind, start, end, *_ in spans
                for i in range(start, end)
            }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))


def test_redaction_covers_patterns_and_inferred_spans(spark, model):
    texts = [
        None,
        "😀 Mr Oddvar wrote from o@example.org.\npassword: q7w8e9r0t1y2",
        "In May 2020.",
    ]
    assert collect_column(
        pii.redact(create_documents_df(spark, texts), model), "text"
    ) == [
        "",
        "😀 Mr [NAME] wrote from [EMAIL].\npassword: [SECRET]",
        "In May 2020.",
    ]


def test_reports_all_sample_pattern_matches_with_few_false_positives(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    rows = queries.personal_data(spark, sample).join(docs, "doc_id").collect()
    for row in rows:
        matches = sorted(reference_pii_matches(row.text), key=lambda match: match[1])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(match[0] == kind for match in matches)
    clean_rows = [row for row in rows if not re.search(r"\d", row.text)]
    assert sum(bool(row.spans) for row in clean_rows) <= 0.01 * len(clean_rows)
