"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block in isolation: link-heavy blocks are boilerplate, and long
blocks with many stop words are prose. The second pass classifies the remaining, mostly short blocks
by their nearest classified neighbours (Pomikálek, "Removing Boilerplate and Duplicate Content from
Web Corpora", 2011). Markup constrains both passes: elements marked as menus, adverts or comments
are excluded, and the boundaries of a marked article count as prose.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from logwarden.llm.characters import STOP_WORDS
from logwarden.llm.html_blocks import HEADING_TAGS, TEXT_TAGS, Block, parse_blocks
from logwarden.llm.rows import annotate, sanitize_text

PROSE = "prose"
BOILERPLATE = "boilerplate"
UNDECIDED = "undecided"

# Teasers are also marked as articles, so require the title or this fraction of the page's text.
_MIN_ARTICLE_FRACTION = 0.25


class BlockThresholds(NamedTuple):
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short: int = 70
    long: int = 160
    few_stop_words: float = 0.05
    many_stop_words: float = 0.15
    many_links: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_THRESHOLDS = BlockThresholds()


def extract_text(
    pages_df: DataFrame, thresholds: BlockThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add a ``text`` column with the main text of each ``html`` page, without a shuffle.

    Whitespace within a block is collapsed, and blocks are separated by a blank line. Null, empty
    and boilerplate-only pages give an empty string. Malformed markup is parsed on a best-effort
    basis.
    """
    return annotate(
        pages_df,
        lambda html: (extract_main_text(html, thresholds),),
        "text string",
        sanitize_text("html"),
    )


def extract_main_text(
    html: str, thresholds: BlockThresholds = DEFAULT_THRESHOLDS
) -> str:
    """Return the main text of a single HTML page."""
    blocks = parse_blocks(html)
    article_blocks = _find_marked_article_blocks(blocks)
    blocks = article_blocks or blocks
    labels = [classify_block(block, thresholds) for block in blocks]
    if article_blocks:
        labels = [
            (
                UNDECIDED
                if label == BOILERPLATE and block.link_density <= thresholds.many_links
                else label
            )
            for block, label in zip(blocks, labels, strict=True)
        ]
    elif PROSE not in labels:
        _promote_longest_paragraph(blocks, labels, thresholds)

    boundary_label = PROSE if article_blocks else BOILERPLATE
    labelled_blocks = list(zip(blocks, labels, strict=True))
    before = _iter_classified_neighbours(labelled_blocks, boundary_label)
    after = reversed(
        list(_iter_classified_neighbours(reversed(labelled_blocks), boundary_label))
    )
    return "\n\n".join(
        block.text
        for (block, label), *neighbours in zip(
            labelled_blocks, before, after, strict=True
        )
        if label == PROSE
        or (
            label == UNDECIDED
            and _is_prose_by_context(block, *neighbours, boundary_label)
        )
    )


def classify_block(
    block: Block, thresholds: BlockThresholds = DEFAULT_THRESHOLDS
) -> str:
    """Classify a block without considering its neighbours (first pass)."""
    if block.link_density > thresholds.many_links:
        return UNDECIDED if block.tag == "h1" else BOILERPLATE
    if "©" in block.text and len(block.text) < thresholds.long:
        return BOILERPLATE
    if len(block.text) < thresholds.short:
        return UNDECIDED
    words = [word.strip(string.punctuation) for word in block.text.lower().split()]
    stop_word_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= thresholds.many_stop_words
        and len(block.text) >= thresholds.long
    ):
        return PROSE
    if stop_word_density < thresholds.few_stop_words and block.tag not in TEXT_TAGS:
        return BOILERPLATE
    return UNDECIDED


def _find_marked_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks in the most explicitly marked plausible article, or an empty list."""

    def count_non_link_chars(subset: Iterable[Block]) -> float:
        return sum(len(block.text) * (1 - block.link_density) for block in subset)

    for mark in sorted({block.mark for block in blocks} - {0}, reverse=True):
        marked_blocks = [block for block in blocks if block.mark >= mark]
        tags = {block.tag for block in marked_blocks}
        if "h1" in tags and not tags <= HEADING_TAGS:
            return marked_blocks
        if not tags <= HEADING_TAGS and count_non_link_chars(
            marked_blocks
        ) >= _MIN_ARTICLE_FRACTION * count_non_link_chars(blocks):
            start_idx = blocks.index(marked_blocks[0])
            return [
                block for block in blocks[:start_idx][-1:] if block.tag == "h1"
            ] + marked_blocks
    return []


def _promote_longest_paragraph(
    blocks: Sequence[Block], labels: list[str], thresholds: BlockThresholds
) -> None:
    """Relabel the longest undecided paragraph as prose, in place.

    This is the fallback for short pages and languages that the stop words do not cover.
    """
    candidates = [
        (len(block.text), idx)
        for idx, block in enumerate(blocks)
        if labels[idx] == UNDECIDED
        and (block.tag == "p" or len(block.text) >= thresholds.short)
    ]
    if candidates:
        labels[max(candidates)[1]] = PROSE


_Neighbour = tuple[Block | None, str]


def _iter_classified_neighbours(
    labelled_blocks: Iterable[tuple[Block, str]], boundary_label: str
) -> Iterator[_Neighbour]:
    nearest = None, boundary_label
    for block, label in labelled_blocks:
        yield nearest
        if label != UNDECIDED:
            nearest = block, label


def _is_prose_by_context(
    block: Block, before: _Neighbour, after: _Neighbour, boundary_label: str
) -> bool:
    """Return whether an undecided block is prose, based on its neighbours (second pass).

    If the neighbours disagree, a heading takes the label of the following one. Any other block is
    prose if it is in a marked article or shares a container with its prose neighbour.
    """
    if before[1] == after[1]:
        return before[1] == PROSE
    if block.tag in HEADING_TAGS and not (
        block.tag == "h1" and boundary_label == PROSE
    ):
        return after[1] == PROSE
    prose_block = before[0] if before[1] == PROSE else after[0]
    return boundary_label == PROSE or block.container == prose_block.container
