"""A skip-chain conditional random field (CRF) for labelling the tokens of a text.

Chain edges connect adjacent tokens. Skip edges connect each token to the previous token with the
same stem, at any distance, so a name that is introduced once is also recognised where it appears
without context (Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in
Information Extraction", 2004). The graph has cycles but only two edges per token, and marginals
are estimated with loopy belief propagation.

Several texts can be batched into one graph to amortise the overhead of each NumPy call. No edge or
feature crosses a text boundary, so batching does not affect the predicted labels.
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwarden.llm import characters
from logwarden.llm.characters import CAPITAL, DIGIT, combine_hashes

FEATURE_BITS = 17

# A token's stem is its case-insensitive prefix of this length.
_STEM_CHARS = 6
_MIN_LINKED_TOKEN_LENGTH = 3
_LENGTH_BINS = np.array([2, 3, 4, 5, 8, 12, 16, 24])
_MAX_ITERATIONS = 30
_SETTLED = 0.05
_LEARNING_RATE = 0.3
# Two padding tokens on either side of a text give every real token a full context window.
_PADDING_TEXT = "\nx x\n"

_LINE_BREAK = 1
_BLANK = 2
_PAUSE = 4
_ANNOUNCES = 8
_PUNCTUATION_CLASSES = np.zeros(129, np.uint8)
_PUNCTUATION_CLASSES[list(b"\n\r")] = _LINE_BREAK | _BLANK
_PUNCTUATION_CLASSES[list(b" \t")] = _BLANK
_PUNCTUATION_CLASSES[list(b".,;!?")] = _PAUSE
_PUNCTUATION_CLASSES[list(b":=@")] = _PAUSE | _ANNOUNCES


class Graph(NamedTuple):
    """Candidate tokens, their feature buckets (one row per template), and chain and skip edges.

    ``owners`` holds the index of each token's text. ``starts`` and ``ends`` are offsets into it.
    """

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    owners: np.ndarray | int = 0


class Potentials(NamedTuple):
    """Log potentials: ``unary`` by feature bucket and label, ``pairwise`` for chain and skip edges."""

    unary: np.ndarray
    pairwise: np.ndarray


def build_graph(
    texts: Sequence[str], known_spans: Sequence[Sequence[tuple[int, int]]]
) -> Graph:
    """Tokenise ``texts`` and build the CRF graph. Tokens in ``known_spans`` get an indicator feature.

    A token is a candidate if it contains a capital or digit, adjoins such a token with no whitespace
    in between, follows ``:``, ``=`` or ``@``, or lies in a known span. So is any token that a skip
    edge can link to a candidate. The remaining lowercase words only provide context and always take
    the first label.
    """
    code_points, char_classes = characters.read(_PADDING_TEXT.join(["", *texts, ""]))
    boundaries = np.diff(char_classes > 0, prepend=False, append=False).nonzero()[0]
    starts, ends = boundaries[::2], boundaries[1::2]
    token_flags = np.bitwise_or.reduceat(char_classes, starts)
    offsets = np.cumsum([len(text) + len(_PADDING_TEXT) for text in ("", *texts)])
    first_tokens = starts.searchsorted(offsets)
    text_ids = np.arange(-1, len(texts)).repeat(np.diff(first_tokens, prepend=0))

    in_known_span = np.zeros(len(starts), np.uint64)
    for offset, spans in zip(offsets[:-1], known_spans, strict=True):
        for start, end in spans:
            in_known_span[
                starts.searchsorted(start + offset) : starts.searchsorted(end + offset)
            ] = 1
    punctuation_flags = _PUNCTUATION_CLASSES.take(
        code_points.view(np.int64), mode="clip"
    )
    gap_flags = np.bitwise_or.reduceat(punctuation_flags, starts)[:-1]
    adjoins_next = (gap_flags & _BLANK) == 0
    has_capital_or_digit = (token_flags & (CAPITAL | DIGIT)) > 0
    is_candidate = has_capital_or_digit | (in_known_span > 0)
    is_candidate[1:] |= (has_capital_or_digit[:-1] & adjoins_next) | (
        (gap_flags & _ANNOUNCES) > 0
    )
    is_candidate[:-1] |= has_capital_or_digit[1:] & adjoins_next
    is_candidate[first_tokens - 2] = is_candidate[first_tokens - 1] = False

    rolling_hash = characters.RollingHash(code_points)
    all_stems = rolling_hash.between(starts, np.minimum(ends, starts + _STEM_CHARS))
    all_stems = combine_hashes(all_stems, text_ids.astype(np.uint64))
    has_candidate_stem = np.asarray(
        pc.is_in(all_stems, pa.array(all_stems[is_candidate]))
    )
    is_candidate |= (ends - starts >= _MIN_LINKED_TOKEN_LENGTH) & has_candidate_stem
    candidates = is_candidate.nonzero()[0]

    context = candidates + np.arange(-2, 2)[:, None]
    word_hashes = rolling_hash.between(starts[context], ends[context])
    gap_hashes = rolling_hash.between(ends[context[1:3]], starts[context[2:]])
    # These take 24 bytes per character, so free them before extracting features.
    del code_points, rolling_hash
    length_bins = _LENGTH_BINS.searchsorted(ends[context] - starts[context], "right")
    shapes = (token_flags[context] + 8 * char_classes[starts[context]]).astype(
        np.uint64
    )
    shapes += 64 * np.where(
        token_flags[context] & DIGIT, length_bins, length_bins > 1
    ).astype(np.uint64)
    stems = all_stems[candidates]
    features = _extract_features(
        word_hashes, gap_hashes, shapes, in_known_span[candidates]
    )

    can_chain = adjoins_next | (
        ((gap_flags & (_LINE_BREAK | _PAUSE)) == 0) & (starts[1:] - ends[:-1] <= 2)
    )
    chained = (
        (np.diff(candidates) == 1)
        & can_chain[candidates[:-1]]
        & (stems[:-1] != stems[1:])
    ).nonzero()[0]
    linkable = (
        ends[candidates] - starts[candidates] >= _MIN_LINKED_TOKEN_LENGTH
    ).nonzero()[0]
    linkable = linkable[stems[linkable].argsort(kind="stable")]
    # Consecutive repeats of a word are not independent evidence, so they get neither type of edge.
    matches = (
        (stems[linkable[:-1]] == stems[linkable[1:]])
        & (np.diff(candidates[linkable]) > 1)
    ).nonzero()[0]
    chain = np.array([chained, chained + 1])
    skip = np.array([linkable[matches], linkable[matches + 1]])
    shifts = offsets[text_ids[candidates]]
    return Graph(
        starts[candidates] - shifts,
        ends[candidates] - shifts,
        features,
        chain,
        skip,
        text_ids[candidates],
    )


def _extract_features(
    word_hashes: np.ndarray,
    gap_hashes: np.ndarray,
    shapes: np.ndarray,
    in_known_span: np.ndarray,
) -> np.ndarray:
    """Hash each token's context features into buckets, crossing each with the token's shape."""
    prev2_word, prev_word, word, next_word = word_hashes
    _, prev_shape, shape, next_shape = shapes
    left_gap, right_gap = gap_hashes
    is_repeated = ((word == prev_word) | (word == next_word)).astype(np.uint64)
    single_features = [
        in_known_span,
        is_repeated,
        word,
        prev_word,
        prev2_word,
        next_word,
        left_gap,
        right_gap,
    ]
    pair_features = combine_hashes(
        np.array([prev2_word, prev_word, prev_shape, next_shape, left_gap]),
        np.array([prev_word, left_gap, left_gap, right_gap, right_gap]),
    )
    templates = np.concatenate([single_features, pair_features])
    template_ids = np.arange(len(templates), dtype=np.uint64)[:, None]
    return characters.hash_to_bucket(
        combine_hashes(templates, shape + (template_ids << 16)), FEATURE_BITS
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, with labels along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def propagate_beliefs(
    graph: Graph, potentials: Potentials
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run loopy belief propagation and return the marginals (label by token) and cavity beliefs.

    A text is excluded from further iterations once all its messages have converged. A cavity belief
    is the unnormalised belief at one end of an edge, excluding that edge. They come from the last
    iteration, as four arrays: forward chain, forward skip, backward chain and backward skip.
    """
    unary_logits = sum(
        potentials.unary.take(buckets, axis=0) for buckets in graph.features
    )
    edges = np.hstack([graph.chain, graph.skip])
    num_chain_edges = graph.chain.shape[1]
    num_edges = edges.shape[1]
    senders = edges.ravel()
    receivers = edges[::-1].ravel()
    text_ids = np.broadcast_to(graph.owners, len(unary_logits))[senders]
    bounds = [0, num_chain_edges, num_edges, num_edges + num_chain_edges, 2 * num_edges]
    forward_tables = np.exp(potentials.pairwise)
    tables = [*forward_tables.transpose(0, 2, 1), *forward_tables]

    # Messages are odds relative to the first label, which avoids log and exp calls in the loop.
    beliefs = _softmax(unary_logits.T.astype(float, order="C"))
    messages = np.ones((len(beliefs), 2 * num_edges))
    for _ in range(_MAX_ITERATIONS):
        # Divide out the reverse message on the same edge to get the cavity belief.
        cavity_beliefs = beliefs.take(senders, axis=1)
        cavity_beliefs /= np.roll(messages, len(senders) // 2, axis=1)
        cavity_blocks = [
            cavity_beliefs[:, start:end] for start, end in itertools.pairwise(bounds)
        ]
        new_messages = np.hstack(
            [table @ block for table, block in zip(tables, cavity_blocks, strict=True)]
        )
        new_messages *= 1 / new_messages[0]
        unconverged = _update_beliefs(beliefs, receivers, new_messages / messages)
        if not unconverged.any():
            break
        active = np.flatnonzero(np.bincount(text_ids, unconverged)[text_ids] > 0)
        senders = senders[active]
        receivers = receivers[active]
        text_ids = text_ids[active]
        messages, bounds = new_messages.take(active, axis=1), active.searchsorted(
            bounds
        )
    return beliefs / beliefs.sum(axis=0), cavity_blocks


def _update_beliefs(
    beliefs: np.ndarray, receivers: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale ``beliefs`` in place by the new-to-old message ratios; return a mask of unconverged messages."""
    for belief, factors in zip(beliefs[1:], ratios[1:], strict=True):
        np.multiply.at(belief, receivers, factors)
    return np.maximum(ratios.max(axis=0), 1 / ratios.min(axis=0)) >= np.exp(_SETTLED)


def decode(graph: Graph, potentials: Potentials) -> np.ndarray:
    """Return the most likely label for each token.

    Skip edges should only propagate evidence, but many repeats of a word could reinforce an
    unsupported label. At least one token in each linked group must therefore get the same label
    without skip edges.
    """
    labels = propagate_beliefs(graph, potentials)[0].argmax(axis=0)
    src, dst = graph.skip
    text_ids = np.broadcast_to(graph.owners, len(labels))
    texts_to_verify = text_ids[src[labels[graph.skip].any(axis=0)]]
    if not len(texts_to_verify):
        return labels
    chain_labels = propagate_beliefs(
        graph._replace(skip=graph.skip[:, :0]), potentials
    )[0].argmax(axis=0)
    is_group_start = src != np.append(-1, dst[:-1])
    group_ids = np.arange(len(labels))
    group_ids[dst] = src[is_group_start][is_group_start.cumsum() - 1]
    confirmed = np.isin(group_ids, group_ids[(labels > 0) & (labels == chain_labels)])
    return np.where(confirmed | ~np.isin(text_ids, texts_to_verify), labels, 0)


def fit_potentials(
    examples: Sequence[tuple[Graph, np.ndarray]], labels: int, epochs: int
) -> Potentials:
    """Maximise the likelihood of the true labels with AdaGrad, using belief propagation for expectations."""
    potentials = Potentials(
        np.zeros((1 << FEATURE_BITS, labels), np.float32), np.zeros((2, labels, labels))
    )
    unary_sq_grads, pairwise_sq_grads = (
        np.full_like(weights, 1e-2) for weights in potentials
    )
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for example_idx in rng.permutation(len(examples)):
            graph, true_labels = examples[example_idx]
            marginals, cavity_blocks = propagate_beliefs(graph, potentials)
            observed = np.eye(labels)[true_labels]

            buckets, inverse_idx = np.unique(graph.features, return_inverse=True)
            gradient = np.zeros((len(buckets), labels))
            np.add.at(
                gradient,
                inverse_idx.reshape(graph.features.shape),
                observed - marginals.T,
            )
            unary_sq_grads[buckets] += gradient**2
            potentials.unary[buckets] += (
                _LEARNING_RATE * gradient / np.sqrt(unary_sq_grads[buckets])
            )

            for edge_type, (src, dst) in enumerate((graph.chain, graph.skip)):
                table, left, right = (
                    np.exp(potentials.pairwise[edge_type]),
                    *cavity_blocks[edge_type::2],
                )
                expected = table * (
                    (left / (left * (table @ right)).sum(axis=0)) @ right.T
                )
                gradient = observed[src].T @ observed[dst] - expected
                pairwise_sq_grads[edge_type] += gradient**2
                potentials.pairwise[edge_type] += (
                    _LEARNING_RATE * gradient / np.sqrt(pairwise_sq_grads[edge_type])
                )
    return potentials
