"""Extract block features from DOM ancestors, page position and text statistics.

No feature uses the words of the text, so the model is language-independent.
"""

from __future__ import annotations

from collections import Counter
from itertools import dropwhile, zip_longest
from typing import NamedTuple

from touchmark.llm.extraction.blocks import HEADING_TAGS, Block, Element, Page
from touchmark.llm.extraction.names import BoilerplateSignal

# Weight of an element's text during landmark detection. Signals not listed here have a weight of 1.
_TEXT_WEIGHTS = {
    BoilerplateSignal.EVERYDAY_WORD: 0.05,
    BoilerplateSignal.WORD_AMONG_OTHERS: 0.3,
    BoilerplateSignal.WORD: 0.05,
    BoilerplateSignal.TAG: 0.02,
    BoilerplateSignal.COMMENTS: 0.001,
    BoilerplateSignal.HIDDEN: 0.001,
}
_PARTIAL_MATCH_SIGNALS = (
    BoilerplateSignal.EVERYDAY_WORD_AMONG_OTHERS,
    BoilerplateSignal.WORD_AMONG_OTHERS,
)
# Only the nearest ancestor names become features, which bounds the number of features per block.
_MAX_ANCESTOR_NAMES = 8


class _ArticleLandmarks:
    """Estimated location of the article. Likely boilerplate is down-weighted and comments are almost ignored.

    Attributes:
        core: The element with the most text in its direct child blocks.
        headline: The heading that opens the core's ``article``, or else the highest-scoring ``h1``. If that
            ``h1`` is a link (e.g. a site name), an element with a content hint is treated as the article.
        story: The smallest element that contains both the headline and text below it.
        around: The elements that contain the story or, if there is none, nearly all text.
        shares: The fraction of all text that each element has in its direct child blocks.
        headed: The elements whose first block is a heading.
        harmless: Weak boilerplate hints that also occur on the core, the headline or their ancestors.
    """

    def __init__(self, page: Page) -> None:
        weights: dict[Element | None, float] = {None: 1.0}
        for element in page.elements:
            weights[element] = _compute_text_weight(element, weights[element.parent])
        subtree_scores = Counter()
        direct_scores = Counter()
        self._openers = {}
        for block in page.blocks:
            score = len(block.text) * (1.01 - block.link_share) * weights[block.element]
            subtree_scores[block.element] += score
            direct_scores[_get_container(block)] += score
            ancestor = block.element
            while ancestor and ancestor not in self._openers:
                self._openers[ancestor], ancestor = block.element.line, ancestor.parent
        for element in reversed(page.elements[1:]):
            subtree_scores[element.parent] += subtree_scores[element]
        self._inside = subtree_scores
        total = subtree_scores[page.elements[0]] or 1
        self.core = max(direct_scores, key=direct_scores.get, default=None)
        self.headline = self._find_headline(page)
        self.story = next(
            filter(self._is_story, _get_ancestor_chain(self.headline)[1:]), None
        )
        core_ancestors = _get_ancestor_chain(self.core)
        self.around = set(
            _get_ancestor_chain(self.story)
            or (node for node in core_ancestors if subtree_scores[node] > 0.9 * total)
        )
        # When the headline sits outside the article, the article can only be identified by its tag or name.
        self.around.update(
            filter(
                _is_boilerplate_by_name,
                dropwhile(lambda node: not node.hints.holds_article, core_ancestors),
            )
        )
        self.shares = {
            element: score / total for element, score in direct_scores.items()
        }
        self.headed = {
            element
            for element, first_line in self._openers.items()
            if first_line.tag in HEADING_TAGS
        }
        landmark_ancestors = core_ancestors + _get_ancestor_chain(self.headline)
        self.harmless = {
            element.hints
            for element in landmark_ancestors
            if element.hints.frame in _PARTIAL_MATCH_SIGNALS
        }

    def _find_headline(self, page: Page) -> Element | None:
        first_line = next(
            (
                self._openers[node]
                for node in _get_ancestor_chain(self.core)
                if node.tag == "article"
            ),
            None,
        )
        h1_elements = (
            element
            for element in page.elements
            if element.tag == "h1" and element in self._openers
        )
        best_h1 = max(h1_elements, key=self._inside.get, default=None)
        if not first_line and any(
            block.element is best_h1 and block.link_share > 0.9 for block in page.blocks
        ):
            first_lines = (
                self._openers[node]
                for node in _get_ancestor_chain(self.core)
                if node.hints.is_content
            )
            first_line = next(
                (line for line in first_lines if line.tag in HEADING_TAGS), None
            )
        is_in_article = any(
            node.tag in ("article", "main") for node in _get_ancestor_chain(best_h1)
        )
        return (
            first_line
            if first_line and first_line.tag in HEADING_TAGS and not is_in_article
            else best_h1
        )

    def _is_story(self, element: Element) -> bool:
        if element.tag in ("header", "hgroup"):
            return False
        return (
            element.tag in ("article", "main")
            or self._inside[element] > 1.5 * self._inside[self.headline]
        )


class _AncestorContext(NamedTuple):
    """Features that blocks inherit from their element and its ancestors."""

    features: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    strongest_frame: BoilerplateSignal = BoilerplateSignal.NONE
    below_core: int = -1
    below_story: int = -1


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature list for each block in the page."""
    landmarks = _ArticleLandmarks(page)
    contexts: dict[Element | None, _AncestorContext] = {None: _AncestorContext()}
    for element in page.elements:
        contexts[element] = _build_child_context(
            contexts[element.parent], element, landmarks
        )

    features = []
    zone = "before_headline" if landmarks.headline else "no_headline"
    for block, next_block in zip_longest(page.blocks, page.blocks[1:]):
        context = contexts[block.element]
        line = block.element.line
        container = _get_container(block)
        zone = (
            "headline"
            if line is landmarks.headline
            else "after_headline" if zone == "headline" else zone
        )
        is_in_boilerplate = context.strongest_frame >= BoilerplateSignal.EVERYDAY_WORD
        features.append(
            [
                *context.features,
                *context.names,
                f"tag:{line.tag}",
                f"path:{container.tag}>{line.tag}",
                f"strongest:{context.strongest_frame}",
                f"framed:{is_in_boilerplate}:{line.tag in HEADING_TAGS}",
                f"core:{context.below_core}",
                f"story:{context.below_story}",
                f"zone:{zone}",
                f"place:{zone}:{context.below_core >= 0}:{context.below_story >= 0}:{is_in_boilerplate}",
                f"share:{int(4.99 * landmarks.shares[container])}",
                f"length:{min(len(block.text), 1000).bit_length()}",
                f"links:{round(4 * block.link_share)}:{block.is_piece}",
                f"sentence:{block.text[-1] in '.!?。'}",
                f"copyright:{'©' in block.text}",
            ]
        )
        if line.tag in HEADING_TAGS and zone != "headline":
            features[-1].append(f"heads:{next_block and next_block.link_share < 0.5}")
    return features


def get_block_edge_types(page: Page) -> list[int]:
    """Return 1 for each block that shares a container with the previous block, and 0 otherwise."""
    containers = [_get_container(block) for block in page.blocks]
    return [
        int(current is previous)
        for current, previous in zip(containers, [None, *containers])
    ]


def _get_container(block: Block) -> Element:
    return block.element.line.parent or block.element.line


def _get_ancestor_chain(element: Element | None) -> list[Element]:
    ancestors = []
    while element:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _is_boilerplate_by_name(element: Element) -> bool:
    """Return whether only a name marks the element as boilerplate, excluding comments. Such names are unreliable."""
    return BoilerplateSignal.STATE < element.hints.frame < BoilerplateSignal.TAG


def _compute_text_weight(element: Element, parent_weight: float) -> float:
    """Compute an element's text weight from its parent's weight and its own hints.

    An article hint overrides a boilerplate name on the same element, and an ``article`` or ``main`` tag
    largely offsets one boilerplate name on an ancestor.
    """
    if (
        element.tag in ("article", "main")
        and parent_weight >= _TEXT_WEIGHTS[BoilerplateSignal.WORD]
    ):
        parent_weight = max(
            parent_weight, _TEXT_WEIGHTS[BoilerplateSignal.WORD_AMONG_OTHERS]
        )
    skip_penalty = element.hints.holds_article and _is_boilerplate_by_name(element)
    return (
        parent_weight
        if skip_penalty
        else parent_weight * _TEXT_WEIGHTS.get(element.hints.frame, 1)
    )


def _build_child_context(
    parent: _AncestorContext, element: Element, landmarks: _ArticleLandmarks
) -> _AncestorContext:
    """Extend the parent context with the element's hints, as features for the model to weight.

    Hints from elements that enclose the story use a separate feature prefix.
    """
    hints = element.hints
    tag = element.tag if element.line is element else "inline"
    if element in landmarks.around:
        features = {f"around:{tag}", f"around:{hints.frame}:{hints.is_content}"}
        names = ()
        signal = BoilerplateSignal.NONE
    else:
        features = {f"nested:{tag}" if f"in:{tag}" in parent.features else f"in:{tag}"}
        names = (f"name:{name}" for name in hints.names)
        signal = BoilerplateSignal.STATE if hints in landmarks.harmless else hints.frame
    if signal:
        tag_type = (
            "heading"
            if tag in HEADING_TAGS
            else tag if tag in ("inline", "section") else "block"
        )
        features |= {
            f"frame:{signal}:{tag_type}",
            f"frame:{signal}:{hints.made_by}:{element in landmarks.headed}",
        }
    if hints.is_content:
        features.add(f"content:{signal}")

    def get_depth(landmark: Element | None, parent_depth: int) -> int:
        return (
            0
            if element is landmark
            else -1 if parent_depth < 0 else min(parent_depth + 1, 4)
        )

    return _AncestorContext(
        parent.features | features,
        tuple(dict.fromkeys([*names, *parent.names]))[:_MAX_ANCESTOR_NAMES],
        max(signal, parent.strongest_frame),
        get_depth(landmarks.core, parent.below_core),
        get_depth(landmarks.story, parent.below_story),
    )
