"""Extract the main text of an HTML page using a minimum cut over its text blocks.

A logistic classifier predicts each block's log odds of being content, which become the capacity of its edge to the
source or the sink. Edges between neighbours in reading order and in the DOM penalize assigning different labels. As
a result, a link between two paragraphs is kept, while a list of links is removed.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storkline.llm.corpus import text_or_empty
from storkline.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from storkline.llm.logistic import fit_logistic
from storkline.llm.min_cut import source_side
from storkline.operators.skew import ensure_parallelism

TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 100_000
# Markup only labels easy blocks. Regularize towards the defaults so the weights do not dominate the smoothness costs.
_L2_PENALTY_PER_MARKUP_LABEL = 0.005
_CAPACITY_PER_LOG_ODDS = 10
# Cut costs for adjacent blocks (by distance to their common ancestor) and for siblings with the same tag and class.
_ADJACENCY_COSTS = (12, 12, 5)
_DISTANT_COST = 2
_SIBLING_COST = 6
# Fraction of an element's text score propagated to its parent when searching for the article container.
_DECAY = 0.6
_LOG_LENGTH_CAP = log1p(400)


class BlockFeatures(NamedTuple):
    """A block's classifier features, each in [0, 1], or the corresponding model weights."""

    constant: float
    in_article: float
    near_article: float
    in_furniture: float
    is_lone_title: float
    link_share: float
    furniture_share: float
    length: float
    ends_sentence: float


# Hand-tuned initial weights. Features absent from the training pages keep these values.
DEFAULT_WEIGHTS = BlockFeatures(-3.5, 5.5, 1.0, -14.0, 4.0, -4.5, -8.0, 1.5, 0.5)


class _Layout:
    """Flags for a page's boilerplate ("furniture") and article elements, in lists indexed by element number."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._boxes = [element for element in elements[1:] if element.box is element]
        self._size = len(elements)
        prose_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
        self.in_furniture = self._within(self._furniture(blocks, prose_lengths))
        self.in_content = self._within([box for box in self._boxes if box.is_content])

        eligible = [not self.in_furniture[block.element.number] for block in blocks]
        h1_counts = self._totals(
            blocks,
            [
                include and block.element.tag == "h1"
                for block, include in zip(blocks, eligible)
            ],
        )
        article = (
            self._article(blocks, prose_lengths, eligible, h1_counts) or elements[0]
        )
        self.in_article = self._within(
            [
                article,
                *(box for box in self._boxes if _is_article_continuation(box, article)),
            ]
        )
        self.article_is_marked = article.tag == "article"
        self.article_has_title = h1_counts[article.number] > 0

    def _within(self, roots: list[Element]) -> list[bool]:
        in_subtree = [False] * self._size
        for root in roots:
            in_subtree[root.number] = True
        for box in self._boxes:
            in_subtree[box.number] |= in_subtree[box.parent.number]
        return in_subtree

    def _totals(
        self,
        blocks: list[Block],
        values: list,
        decay_factors: list[float] | None = None,
    ) -> list[float]:
        totals = [0.0] * self._size
        for block, value in zip(blocks, values):
            totals[block.element.number] += value
        for box in reversed(self._boxes):
            totals[box.parent.number] += totals[box.number] * (
                decay_factors[box.number] if decay_factors else 1
            )
        return totals

    def _furniture(
        self, blocks: list[Block], prose_lengths: list[float]
    ) -> list[Element]:
        """Return boilerplate elements, excluding page wrappers that contain every <h1> and most non-link text."""
        h1_counts = self._totals(
            blocks, [block.element.tag == "h1" for block in blocks]
        )
        body_lengths = self._totals(
            blocks,
            [
                n * (block.element.tag not in HEADING_TAGS)
                for block, n in zip(blocks, prose_lengths)
            ],
        )
        wrappers = {
            box.number
            for box in self._boxes
            if h1_counts[box.number] == h1_counts[0]
            and (h1_counts[0] or box.tag == "form")
            and box.tag != "header"
            if body_lengths[box.number]
            > (0.5 if h1_counts[0] else 0.95) * body_lengths[0]
        }
        return [
            box
            for box in self._boxes
            if box.is_furniture and box.number not in wrappers
        ]

    def _article(
        self,
        blocks: list[Block],
        prose_lengths: list[float],
        eligible: list[bool],
        h1_counts: list,
    ) -> Element | None:
        """Return the best container by depth-decayed text length, markup and title, or its enclosing <article>."""
        block_counts = self._totals(blocks, eligible)
        decay_factors = [_DECAY if count > 1 else 1 for count in block_counts]
        text_scores = self._totals(
            blocks,
            [n * include for n, include in zip(prose_lengths, eligible)],
            decay_factors,
        )
        enclosing_article: list[Element | None] = [None] * self._size
        for box in self._boxes:
            enclosing_article[box.number] = (
                box if box.tag == "article" else enclosing_article[box.parent.number]
            )

        def score_container(box: Element) -> tuple[bool, float]:
            article = enclosing_article[box.number]
            boost = (8 if article else 3 if self.in_content[box.number] else 1) * (
                3 if h1_counts[box.number] else 1
            )
            return (
                bool(article and h1_counts[article.number]),
                boost * text_scores[box.number],
            )

        containers = [
            box
            for box in self._boxes
            if text_scores[box.number]
            and (block_counts[box.number] > 1 or box.is_content)
        ]
        best = max(containers, key=score_container, default=None)
        if best is None or score_container(best) < (False, text_scores[0]):
            return None
        return enclosing_article[best.number] or best


def _is_article_continuation(box: Element, article: Element) -> bool:
    """Return whether an element is a sibling of the article container with a matching, non-generic tag and class."""
    is_match = box.parent is article.parent and (box.tag, box.style_class) == (
        article.tag,
        article.style_class,
    )
    return is_match and (bool(box.style_class) or box.tag in ("article", "section"))


def _extract_features(blocks: list[Block], layout: _Layout) -> list[BlockFeatures]:
    features = []
    for text, element, link_density, boilerplate_density in blocks:
        element_index = element.number
        is_title = element.tag == "h1"
        in_article = layout.in_article[element_index]
        features.append(
            BlockFeatures(
                constant=1.0,
                in_article=in_article,
                near_article=layout.in_content[element_index] and not in_article,
                in_furniture=layout.in_furniture[element_index]
                and not (is_title and in_article),
                is_lone_title=is_title and not layout.article_has_title,
                link_share=link_density,
                furniture_share=boilerplate_density,
                length=min(1.0, log1p(len(text)) / _LOG_LENGTH_CAP),
                ends_sentence=text[-1] in ".!?…。",
            )
        )
    return features


def _adjacency_cost(left: Element, right: Element) -> int:
    left_ancestors, right_ancestors = set(), set()
    for cost in _ADJACENCY_COSTS:
        left_ancestors.add(left)
        right_ancestors.add(right)
        if left in right_ancestors or right in left_ancestors:
            return cost
        left = left.parent or left
        right = right.parent or right
    return _DISTANT_COST


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    for index, (left, right) in enumerate(pairwise(blocks)):
        yield index, index + 1, _adjacency_cost(left.element, right.element)
    last_index_by_key: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        sibling_key = (
            block.element.parent,
            block.element.tag,
            block.element.style_class,
        )
        if last_index_by_key.get(sibling_key, index) < index - 1:
            yield last_index_by_key[sibling_key], index, _SIBLING_COST
        last_index_by_key[sibling_key] = index


def main_text(html: str, weights: BlockFeatures = DEFAULT_WEIGHTS) -> str:
    """Return a page's content blocks, joined by newlines."""
    blocks, elements = parse_blocks(html)
    log_odds = (
        np.array(_extract_features(blocks, _Layout(blocks, elements)), float).reshape(
            -1, len(weights)
        )
        @ weights
    )
    is_content = source_side(
        np.rint(_CAPACITY_PER_LOG_ODDS * log_odds).astype(int).tolist(),
        _smoothness_edges(blocks),
    )
    return "\n".join(
        block.text for block, include in zip(blocks, is_content) if include
    )


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = DEFAULT_WEIGHTS
) -> DataFrame:
    """Extract the article from each row's full `html` into `text`, without a shuffle. Other columns are unchanged.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by newlines;
    <br> ends a block. Null, empty and boilerplate-only pages produce an empty string.
    A block is dropped if both labels have equal cost. Duplicate rows are preserved.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py(), weights) for page in html),
            pa.string(),
            size=len(html),
        )

    return ensure_parallelism(pages).withColumn(
        "text", F.arrow_udf(extract_batch, "string")(text_or_empty("html"))
    )


_Examples = Iterator[tuple[bool, BlockFeatures]]


def _label_blocks_by_text(html: str, text: str) -> _Examples:
    (blocks, elements), lines = parse_blocks(html), set(text.split("\n"))
    return zip(
        (block.text in lines for block in blocks),
        _extract_features(blocks, _Layout(blocks, elements)),
    )


def _label_blocks_by_markup(html: str) -> _Examples:
    """Yield examples for the unambiguous blocks of a page with an <article>, both with and without markup hints."""
    blocks, elements = parse_blocks(html)
    layout = _Layout(blocks, elements)
    if not layout.article_is_marked:
        return
    markup_features = _extract_features(blocks, layout)
    for element in elements:
        element.forget_marks()
    blocks = [block._replace(furniture_share=0.0) for block in blocks]
    for marked, unmarked in zip(
        markup_features, _extract_features(blocks, _Layout(blocks, elements))
    ):
        if marked.in_furniture or not (
            marked.in_article or marked.near_article or marked.is_lone_title
        ):
            yield from ((False, marked), (False, unmarked))
        elif marked.in_article and marked.link_share + marked.furniture_share < 0.5:
            yield from ((True, marked), (True, unmarked))


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` pages by `html` hash, or return all if there are fewer than twice that many."""
    return pages.filter(
        F.pmod(F.xxhash64("html"), max(1, pages.count() // sample_size)) == 0
    )


def _build_training_set(
    pages: DataFrame, label_fn: Callable[..., _Examples], max_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `label_fn` to each row's columns and return the features and labels of up to `max_blocks` examples."""

    def build_examples(rows: pa.Array) -> pa.Array:
        labelled = (label_fn(**page) for page in rows.to_pylist())
        examples = [
            [list(map(float, (is_content, *features))) for is_content, features in page]
            for page in labelled
        ]
        return pa.array(examples, pa.list_(pa.list_(pa.float64())))

    blocks = F.posexplode(
        F.arrow_udf(build_examples, "array<array<double>>")(F.struct(*pages.columns))
    )
    sample_df = (
        pages.select(F.xxhash64("html").alias("page"), blocks.alias("place", "example"))
        .orderBy(F.xxhash64("page", "place"))
        .limit(max_blocks)
    )
    rows = (
        pc.list_flatten(sample_df.toArrow()["example"])
        .to_numpy()
        .reshape(-1, 1 + len(DEFAULT_WEIGHTS))
    )
    return rows[:, 1:], rows[:, 0]


def fit_block_weights(
    pages: DataFrame,
    sample_size: int = TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> BlockFeatures:
    """Train on up to `max_blocks` blocks from about `sample_size` pages with `html` and ground-truth `text`."""
    labelled_df = _sample_pages(
        pages.filter("text is not null").select(text_or_empty("html"), "text"),
        sample_size,
    )
    features, labels = _build_training_set(
        labelled_df, _label_blocks_by_text, max_blocks
    )
    return BlockFeatures(
        *fit_logistic(features, labels, np.array(DEFAULT_WEIGHTS)).tolist()
    )


def fit_to_markup(
    pages: DataFrame,
    sample_size: int = TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> BlockFeatures:
    """Train with weak supervision on up to `max_blocks` blocks from about `sample_size` unlabelled pages.

    Labels are derived from <article> markup. Each block is also included with markup hints removed, so the model
    learns to use length, links and position on unmarked pages. Pages are deduplicated. Returns DEFAULT_WEIGHTS
    if no page has a marked article.
    """
    distinct_df = _sample_pages(
        pages.select(text_or_empty("html")), sample_size
    ).distinct()
    features, labels = _build_training_set(
        distinct_df, _label_blocks_by_markup, max_blocks
    )
    l2_penalty = 1 + _L2_PENALTY_PER_MARKUP_LABEL * len(labels)
    return BlockFeatures(
        *fit_logistic(features, labels, np.array(DEFAULT_WEIGHTS), l2_penalty).tolist()
    )
