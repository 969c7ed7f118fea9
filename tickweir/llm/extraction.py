"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier scores each text block with its log odds of being content, which set its edge capacity to the
source or sink. Adjacent blocks and DOM siblings are connected by edges, so ambiguous blocks tend to take the label
of their neighbours. Semantic markup such as ``<nav>`` or ``class="comments"`` is just another feature, and these
edges can outweigh it. Pages with such markup also provide training labels for classifying pages without it.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.llm.batches import pieces
from tickweir.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from tickweir.llm.mincut import min_cut_source_side

# Classifier features and their prior weights, used as both the initial values and the regularization target.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.6,
    "link_share": -9.0,
    "ends_sentence": 0.4,
    "sounds_like_notice": -3.5,
    "is_paragraph": 0.5,
    "is_heading": 0.8,
    "is_title": 2.5,
    "in_core": 4.0,
    "far_from_core": -1.5,
    "in_article": 4.0,
    "outside_article": -4.0,
    "is_set_apart": -1.5,
    "mark_strength": -3.5,
}
_NUM_MARKUP_FEATURES = 4

# Tags, and keywords in class, id and role attributes, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_LABELS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe thread widget""".split()
)
# Words that describe layout rather than content, matched either standalone or as a suffix.
_LAYOUT_SUFFIX_PATTERN = re.compile(
    "(?:area|block|box|container|form|inner|list|section|wrap|wrapper)$"
)
# Weighted text length that an element under a boilerplate marker must exceed to be selected as the core.
_MIN_MARKED_CORE = 20
_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|privacy policy|cookies|subscribe|newsletter|advertisement|sponsored"
)
_MAX_NOTICE_CHARS = 300
_MIN_BODY_TEXT_CHARS = 150
_NEIGHBOUR_TIE = 1.5
_SIBLING_TIE = 0.5
_MAX_TREE_DISTANCE = 8
_CAPACITY_PER_ODDS = 1000
_EXAMPLES_WEIGHT = 20

BoilerplateMarkers = dict[tuple[str, ...], float]


def extract(pages_df: DataFrame, weights: Sequence[float] | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each ``(page_id, url, html)`` row.

    If ``weights`` is omitted, the classifier is fitted on the input. Character references are decoded, whitespace
    within a block is collapsed to a single space, and blocks are joined with a blank line. Null, empty or
    all-boilerplate HTML produces an empty string, and malformed markup is parsed on a best-effort basis. Very long
    pages are processed whole. Null IDs and duplicate rows get no special handling. Other columns are ignored. Empty
    input produces no rows.
    """
    weights = fit_classifier(pages_df) if weights is None else np.array(weights)

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = [extract_main_text(html, weights) for html in _decode_html(batch)]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages_df.select(F.col("page_id").cast("long"), "url", "html")
    return input_df.mapInArrow(
        extract_batches, "page_id BIGINT, url STRING, text STRING"
    )


def fit_classifier(
    pages_df: DataFrame, sample_pages: int = 1000, max_examples: int = 20_000
) -> np.ndarray:
    """Fit the classifier on blocks labelled by their page's markup and return weights in ``PRIOR_WEIGHTS`` order.

    About ``sample_pages`` pages are sampled by hash, and at most ``max_examples`` training examples are collected
    to the driver. If there are no examples, the prior weights are returned.
    """

    def to_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            examples = [
                example
                for html in _decode_html(batch)
                for example in PageLayout(html).examples()
            ]
            yield pa.record_batch(
                {"example": pa.array(examples, pa.list_(pa.float64()))}
            )

    sampled_df = pages_df.select("html").filter(
        F.pmod(F.xxhash64("html"), max(pages_df.count(), 1)) < sample_pages
    )
    examples_df = sampled_df.distinct().mapInArrow(to_examples, "example ARRAY<DOUBLE>")
    rows = (
        examples_df.orderBy(F.xxhash64("example"))
        .limit(max_examples)
        .toArrow()["example"]
        .to_pylist()
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if not rows:
        return prior
    features = np.array(rows)[:, :-1]
    labels = np.array(rows)[:, -1]
    sample_weight = _EXAMPLES_WEIGHT / len(rows)
    # The second derivative of the logistic loss is at most 1/4, so steps scaled by this bound always reduce the loss.
    inv_hessian_bound = np.linalg.inv(
        sample_weight / 4 * features.T @ features + np.eye(len(prior))
    )
    while True:
        gradient = (
            sample_weight
            * features.T
            @ (1 / (1 + np.exp(-features @ weights)) - labels)
            + weights
            - prior
        )
        if np.abs(gradient).max() < 1e-6:
            return weights
        weights = weights - inv_hessian_bound @ gradient


def extract_main_text(html: str, weights: np.ndarray) -> str:
    """Return the text of a page's content blocks, separated by blank lines."""
    layout = PageLayout(html)
    if not layout.blocks:
        return ""
    log_odds = np.array([layout.features(block) for block in layout.blocks]) @ weights
    edges = (
        (a, b, round(strength * _CAPACITY_PER_ODDS)) for a, b, strength in layout.ties()
    )
    is_content = min_cut_source_side(
        np.rint(log_odds * _CAPACITY_PER_ODDS).astype(int).tolist(), edges
    )
    return "\n\n".join(
        block.text for block, keep in zip(layout.blocks, is_content) if keep
    )


class PageLayout:
    """The regions of a page: the core (the element with the most body text) and the article that encloses it.

    A marker is a tag or label that suggests boilerplate. It counts against a block only if the core does not share
    it, since a label on a page-wide wrapper cannot distinguish between blocks.
    """

    def __init__(self, html: str):
        page = Page(html)
        self.blocks = page.blocks
        self._elements = page.elements
        landmarks = {e for e in page.elements if e.tag in ("article", "main")}
        in_landmark = self._with_descendants(landmarks)
        markers = {
            element: element_markers
            for element in page.elements
            if (element_markers := _marks(element))
        }
        titles = self._find_titles(markers)
        self._titled = _collect_with_ancestors(titles)
        markers = self._without_wrappers(markers, landmarks, in_landmark)

        core = article = self._find_core(markers, in_landmark)
        core_markers = {
            name
            for element in _collect_with_ancestors([core])
            for name in markers.get(element, ())
        }
        self._apartness = {None: 0.0}
        for element in page.elements:
            strengths = (
                strength
                for name, strength in markers.get(element, {}).items()
                if name not in core_markers
            )
            self._apartness[element] = max(
                (self._apartness[element.parent], *strengths)
            )
        self._near_core = self._with_descendants({core.parent or core})
        self._core = self._with_descendants(
            {e for e in page.elements if e is core or _is_similar_section(e, core)}
        )
        while article and article not in landmarks:
            article = article.parent
        fallback_titles = set() if article in self._titled else titles & in_landmark
        self._article = (
            self._with_descendants({article} | fallback_titles) if article else set()
        )

    def features(self, block: Block) -> list[float]:
        """Return the block's feature vector in ``PRIOR_WEIGHTS`` order."""
        tag = block.element.block.tag
        marker_strength = self._apartness[block.element]
        return [
            1.0,
            math.log(block.text.count(" ") + 2),
            block.link_share,
            block.text[-1] in '.!?。"”',
            len(block.text) <= _MAX_NOTICE_CHARS
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
            tag == "p",
            tag in HEADING_TAGS,
            tag == "h1",
            block.element in self._core and not marker_strength,
            block.element not in self._near_core,
            block.element in self._article and not marker_strength,
            bool(self._article) and block.element not in self._article,
            marker_strength > 0,
            marker_strength,
        ]

    def examples(self) -> Iterator[list[float]]:
        """Yield ``[*features, label]`` per block if the page marks up its article, skipping link-heavy content blocks.

        Each example is repeated with the markup features zeroed, since they alone would predict every label.
        """
        for block in self.blocks if self._article else ():
            is_content = (
                block.element in self._article and not self._apartness[block.element]
            )
            if not is_content or block.link_share < 0.5:
                features = list(map(float, self.features(block)))
                yield [*features, float(is_content)]
                yield [
                    *features[:-_NUM_MARKUP_FEATURES],
                    *[0.0] * _NUM_MARKUP_FEATURES,
                    float(is_content),
                ]

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Yield ``(a, b, strength)`` edges between sibling blocks and between adjacent blocks.

        Edges between adjacent blocks are weighted by tag similarity and tree distance.
        """
        last_child_idx = {}
        for i, block in enumerate(self.blocks):
            element = block.element.block
            if i:
                previous = self.blocks[i - 1].element.block
                similarity = 1 if previous.tag == element.tag else 1 / 3
                yield i - 1, i, _NEIGHBOUR_TIE * similarity / max(
                    _tree_distance(previous, element) - 1, 1
                ) ** 2
            if element.parent in last_child_idx:
                yield last_child_idx[element.parent], i, _SIBLING_TIE
            last_child_idx[element.parent] = i

    def _find_titles(self, markers: dict[Element, BoilerplateMarkers]) -> set[Element]:
        """Return every ``<h1>``, plus the highest-level heading that precedes the page's body text."""
        boilerplate = self._with_descendants(
            {e for e, strengths in markers.items() if max(strengths.values()) == 1}
        )
        candidate_blocks = (
            block for block in self.blocks if block.element not in boilerplate
        )
        leading_blocks = takewhile(
            lambda block: _non_link_length(block) < _MIN_BODY_TEXT_CHARS,
            candidate_blocks,
        )
        headings = (
            block.element.block
            for block in leading_blocks
            if block.element.block.tag in HEADING_TAGS
        )
        return {e for e in self._elements if e.tag == "h1"} | set(
            sorted(headings, key=lambda e: e.tag)[:1]
        )

    def _without_wrappers(
        self,
        markers: dict[Element, BoilerplateMarkers],
        landmarks: set[Element],
        in_landmark: set[Element],
    ) -> dict[Element, BoilerplateMarkers]:
        """Drop the markers on elements that wrap the whole article and on the article's own header."""
        text_lengths = Counter()
        for block in self.blocks:
            text_lengths[block.element] += _non_link_length(block)
        for element in reversed(self._elements):
            text_lengths[element.parent] += text_lengths[element]
        wrappers = _collect_with_ancestors(
            e for e in landmarks if e.tag == "main" or e in self._titled
        )
        wrappers |= {
            e
            for e in self._titled
            if e.tag not in (*HEADING_TAGS, "header")
            and 2 * text_lengths[e] > text_lengths[None]
        }
        heading_containers = (
            _collect_with_ancestors(e for e in in_landmark if e.tag in HEADING_TAGS)
            & in_landmark
        )
        wrappers |= {
            e
            for e in heading_containers
            if all("header" in name for name in markers.get(e, ()))
        }
        return {
            element: element_markers
            for element, element_markers in markers.items()
            if element not in wrappers
        }

    def _find_core(
        self, markers: dict[Element, BoilerplateMarkers], in_landmark: set[Element]
    ) -> Element:
        """Return the element with the highest weighted text length.

        Text is weighted up inside ``<article>`` or ``<main>`` and next to the title, and down under a marker.
        """
        marker_strength = {None: 0.0}
        for element in self._elements:
            marker_strength[element] = max(
                (marker_strength[element.parent], *markers.get(element, {}).values())
            )
        block_counts = Counter(block.element.block for block in self.blocks)
        scores = Counter()
        for block in self.blocks:
            container = block.element.block
            text_length = (
                1 if container.tag in HEADING_TAGS else _non_link_length(block)
            )
            if (
                block_counts[container] == 1
                and container.tag not in ("article", "body", "main")
                and container not in markers
            ):
                container = container.parent
            weight = (8 if container in in_landmark else 1) * (
                3 if container in self._titled else 1
            )
            scores[container] += (
                weight * (1 - marker_strength[block.element]) ** 3 * text_length
            )
        candidates = (
            e
            for e, score in scores.items()
            if score > _MIN_MARKED_CORE * (marker_strength[e] > 0)
        )
        return max(candidates, key=scores.get, default=self._elements[0])

    def _with_descendants(self, elements: set[Element]) -> set[Element]:
        result = set(elements)
        result.update(element for element in self._elements if element.parent in result)
        return result


def _decode_html(batch: pa.RecordBatch) -> Iterator[str]:
    return (
        (html or b"").decode(errors="replace")
        for html in batch["html"].cast(pa.binary()).to_pylist()
    )


def _marks(element: Element) -> BoilerplateMarkers:
    """Return the element's boilerplate markers, each scored by the fraction of its words that indicate boilerplate.

    Some sites wrap the whole page in a ``<form>``, so that tag gets half weight.
    """
    markers = (
        {(element.tag,): 0.5 if element.tag == "form" else 1.0}
        if element.tag in _BOILERPLATE_TAGS
        else {}
    )
    for label in element.labels:
        words = [
            stem for word in label if (stem := _LAYOUT_SUFFIX_PATTERN.sub("", word))
        ]
        if n_matches := sum(word in _BOILERPLATE_LABELS for word in words):
            markers[label] = n_matches / len(words)
    return markers


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_similar_section(element: Element, other: Element) -> bool:
    """Return whether two elements look like sibling sections of the same text."""
    is_similar = element.parent is other.parent and (element.tag, element.classes) == (
        other.tag,
        other.classes,
    )
    return is_similar and (bool(element.classes) or element.tag == "section")


def _collect_with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _tree_distance(a: Element, b: Element) -> int:
    """Return the path length between two elements, capped at ``_MAX_TREE_DISTANCE``, beyond which it barely matters."""
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
