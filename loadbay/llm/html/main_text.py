"""Extract a page's main text by removing boilerplate in two passes over its blocks.

The first pass classifies each block by length, stop-word density and link density, leaving short
and ambiguous blocks undecided. In the second pass, those inherit a label from their nearest
decided neighbours (after Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora",
2011). Markup hints are used where available: menus, adverts and comments are filtered out first,
and the boundaries of a marked article count as good neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.llm.html.blocks import HEADINGS, Block, split_blocks
from loadbay.llm.html.stop_words import STOP_WORDS
from loadbay.llm.workers import apply_text_udf

# Elements that may contain article content with no stop words, such as code, lists or numbers.
RUNNING_TEXT_TAGS = HEADINGS | {"blockquote", "dd", "li", "p", "pre", "td"}

_PUNCTUATION = ".,;:!?()[]\"'«»“”‘’¡¿"


class Label(Enum):
    """``GOOD`` and ``BAD`` are decided. ``LIKELY`` looks like prose but is too short to confirm."""

    GOOD = auto()
    LIKELY = auto()
    UNSURE = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters.

    Attributes:
        max_link_density: Blocks with a higher fraction of link text are labelled bad.
        short: The minimum length at which stop-word density is meaningful.
        long: The minimum length at which a block reaching ``prose_density`` is labelled good.
        min_density: The minimum stop-word density for a block to count as prose.
    """

    max_link_density: float = 0.5
    short: int = 70
    long: int = 160
    min_density: float = 0.08
    prose_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool) -> Label:
        """Classify a block by its own features and whether it is inside a marked article."""
        if block.link_density > self.max_link_density and block.element.tag != "h1":
            return Label.BAD
        if len(block.text) < self.short:
            return Label.UNSURE
        words = [word.strip(_PUNCTUATION) for word in block.text.lower().split()]
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density < self.min_density:
            may_be_content = in_article or block.element.tag in RUNNING_TEXT_TAGS
            return Label.UNSURE if may_be_content else Label.BAD
        is_long_prose = density >= self.prose_density and len(block.text) >= self.long
        return Label.GOOD if is_long_prose else Label.LIKELY


def extract_main_text(
    pages_df: DataFrame,
    rules: BlockRules = BlockRules(),
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with the ``main_text`` of each row's full HTML.

    Keeps all rows and does not shuffle. The text is an empty string, never null, if the HTML is
    null, is empty or contains no article.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, rules) for page in batch.to_pylist()], pa.string()
        )

    return pages_df.withColumn(
        text_col,
        apply_text_udf(pages_df.sparkSession, extract_batch, "string", html_col),
    )


def main_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks in document order, separated by blank lines."""
    blocks, in_article = _select_candidate_blocks(split_blocks(page), rules)
    labels = [rules.label(block, in_article) for block in blocks]
    if not in_article:
        labels = _label_anchor_blocks(blocks, labels, rules)
    labels = _propagate_labels(
        blocks, labels, edge=Label.GOOD if in_article else Label.BAD
    )
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label is Label.GOOD
    )


def _select_candidate_blocks(
    blocks: Sequence[Block], rules: BlockRules
) -> tuple[list[Block], bool]:
    """Return the blocks that pass the markup filters, and whether they are marked as the article.

    Some pages wrap everything in a form, or in a layout named after its sidebar, so a suspect
    element is kept if it contains the page's only titles and most of its text. Other pages use
    article tags for teasers, so these count only if they contain a title or a quarter of the text.
    """

    def content_length(block: Block) -> int:
        return len(block.text) if block.link_density <= rules.max_link_density else 0

    candidates = _filter_blocks(
        blocks, [not block.element.furniture for block in blocks]
    )
    lengths = Counter()
    for block in candidates:
        lengths[block.element.suspect] += content_length(block)
    title_suspects = {
        block.element.suspect for block in candidates if block.element.tag == "h1"
    }
    wrappers = {
        e
        for e in title_suspects
        if None not in title_suspects and lengths[e] > lengths[None]
    }
    candidates = _filter_blocks(
        candidates, [block.element.suspect in {None, *wrappers} for block in candidates]
    )
    title_articles = {
        block.element.article for block in candidates if block.element.tag == "h1"
    } - {None}
    for is_marked in (
        lambda e: e.article in title_articles,
        lambda e: e.article,
        lambda e: e.in_main,
    ):
        mask = [bool(is_marked(block.element)) for block in candidates]
        marked_blocks = _filter_blocks(candidates, mask)
        has_title = any(block.element.tag == "h1" for block in marked_blocks)
        if has_title or 4 * sum(map(content_length, marked_blocks)) > sum(
            map(content_length, candidates)
        ):
            title_mask = (
                not has_title and block.element.tag == "h1" for block in candidates
            )
            return (
                _filter_blocks(
                    candidates,
                    [keep or is_title for keep, is_title in zip(mask, title_mask)],
                ),
                True,
            )
    return candidates, False


def _filter_blocks(blocks: Sequence[Block], mask: Sequence[bool]) -> list[Block]:
    """Filter blocks by a mask, recomputing ``shared_depth`` against the previous retained block."""
    filtered, shared_depth = [], None
    for block, keep in zip(blocks, mask):
        shared_depth = (
            block.shared_depth
            if shared_depth is None
            else min(shared_depth, block.shared_depth)
        )
        if keep:
            is_unchanged = shared_depth == block.shared_depth
            filtered.append(
                block if is_unchanged else replace(block, shared_depth=shared_depth)
            )
            shared_depth = None
    return filtered


def _label_anchor_blocks(
    blocks: Sequence[Block], labels: Sequence[Label], rules: BlockRules
) -> list[Label]:
    """Choose the good blocks that seed label propagation when no article is marked.

    Notices and comments are also prose, but have different element paths. The article's path is
    that of the first text after the title. The path with the most text also counts if it has at
    least four times as much. Prose on any other path is left undecided. The title and the longest
    block on the article's path are always labelled good, so short articles are not dropped.
    """
    title_index = next(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), None
    )
    body_blocks = [
        (i, block)
        for i, (block, label) in enumerate(zip(blocks, labels))
        if label is not Label.BAD
        and block.element.tag not in HEADINGS
        and (len(block.text) >= rules.short or block.element.tag == "p")
    ]
    chars_by_path = Counter()
    for _, block in body_blocks:
        chars_by_path[block.element.path] += len(block.text)
    top_path = max(chars_by_path, key=chars_by_path.get, default=None)
    paths_after_title = (
        block.element.path
        for i, block in body_blocks
        if title_index is not None and i > title_index
    )
    first_path = next(paths_after_title, top_path)
    paths = (
        {first_path, top_path}
        if chars_by_path[top_path] >= 4 * chars_by_path[first_path]
        else {first_path}
    )
    lengths = {
        i: len(block.text)
        for i, block in body_blocks
        if block.element.path == first_path
    }
    anchors = {title_index, max(lengths, key=lengths.get, default=None)}
    anchors |= {
        i
        for i, block in body_blocks
        if labels[i] is Label.GOOD and block.element.path in paths
    }
    demoted_labels = (
        Label.LIKELY if label is Label.GOOD else label for label in labels
    )
    return [
        Label.GOOD if i in anchors else label for i, label in enumerate(demoted_labels)
    ]


class _Neighbour(NamedTuple):
    """A decided block (None at the boundary) and the depth of the ancestor shared with it."""

    label: Label
    block: Block | None
    shared_depth: int


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label], edge: Label
) -> Iterator[Label]:
    """Run the second pass: label each undecided block from its nearest decided neighbours."""
    shared_depths = [block.shared_depth for block in blocks[1:]]
    left_neighbours = _nearest_decided(blocks, labels, shared_depths, edge)
    right_neighbours = reversed(
        _nearest_decided(blocks[::-1], labels[::-1], shared_depths[::-1], edge)
    )
    for block, label, left, right in zip(
        blocks, labels, left_neighbours, right_neighbours
    ):
        if label in (Label.GOOD, Label.BAD):
            yield label
        elif left.label is right.label:
            yield left.label
        else:
            yield _resolve_label(block, label, left, right, edge)


def _resolve_label(
    block: Block, label: Label, left: _Neighbour, right: _Neighbour, edge: Label
) -> Label:
    """Resolve conflicting labels in favour of the neighbour with the deeper common ancestor.

    On a tie, a heading takes the label of the content after it, and text is kept if it continues
    the good block within the same element.
    """
    tag = block.element.tag
    shared_depth = left.shared_depth
    if tag in HEADINGS and right.label is Label.GOOD:
        return Label.GOOD
    if shared_depth != right.shared_depth:
        return left.label if shared_depth > right.shared_depth else right.label
    if tag in HEADINGS and tag != "h1":
        return right.label
    good_block = left.block if left.label is Label.GOOD else right.block
    if (
        good_block
        and _is_directly_in(block, shared_depth)
        and _is_directly_in(good_block, shared_depth)
    ):
        if tag in RUNNING_TEXT_TAGS or (
            label is Label.LIKELY and tag == good_block.element.tag
        ):
            return Label.GOOD
    return edge


def _is_directly_in(block: Block, depth: int) -> bool:
    return block.element.depth <= depth + 1 + (block.element.tag in ("dd", "li"))


def _nearest_decided(
    blocks: Sequence[Block],
    labels: Sequence[Label],
    shared_depths: Sequence[int],
    edge: Label,
) -> list[_Neighbour]:
    """Return each block's nearest decided predecessor. The boundary uses the minimum shared depth."""
    neighbours = []
    last_decided = _Neighbour(edge, None, min(shared_depths, default=0))
    for block, label, next_shared_depth in zip(blocks, labels, [*shared_depths, 0]):
        neighbours.append(last_decided)
        if label in (Label.GOOD, Label.BAD):
            last_decided = _Neighbour(label, block, next_shared_depth)
        elif next_shared_depth < last_decided.shared_depth:
            last_decided = last_decided._replace(shared_depth=next_shared_depth)
    return neighbours
