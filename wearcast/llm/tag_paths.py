"""Main content extraction from HTML using tag-path ratios (based on Wu et al., 2013).

The paragraphs of an article share a root-to-leaf tag path with high text length and punctuation
count, both in total and per node. These four features are fused into one score per path. Scores are
then smoothed over the DOM tree, so that headings, lists and quotations are boosted by neighboring
paragraphs, and the paths that reach a given fraction of the top score are kept.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from wearcast.llm.html_blocks import HEADINGS, Block, Element, Outline

THRESHOLD = 0.5

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo recommended related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset("head header".split())
_CONTENT_WORDS = frozenset(
    "article body content entry intro lead main post story text".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not the element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"[-_]\d+")
_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？،؟।]")


class _ScoreDecay(NamedTuple):
    """Decay factors for scores propagating out of and into an element."""

    outward: float
    inward: float


# Scores decay across containers, which separate page sections; other elements only structure text.
# A container inside the article inherits almost enough to be kept, but needs some prose of its own.
_CONTAINER_TAGS = frozenset("article aside center div fieldset form main td".split())
_NO_FADE = _ScoreDecay(1, 1)
_PAGE_BOX = _ScoreDecay(0.3, 0.3)
_STORY_BOX = _ScoreDecay(1, 0.49)
_CONTENT_BOX = _ScoreDecay(1, 0.9)

# Scores scale with the fourth power of length, so these boosts equal 4x and 2x the text length.
_STRONG_SIGN, _WEAK_SIGN = 4**4, 2**4
_MIN_ARTICLE_CHARS = 200


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the page's main content in document order, one block per line."""
    return "\n".join(block.text for block in _Page(Outline(html)).content(threshold))


class _Page:
    def __init__(self, outline: Outline):
        self._elements = outline.elements
        self._title = " ".join(outline.title.split())
        self._words = {
            element: _element_name_tokens(element) for element in self._elements
        }
        self._in_article = self._inside(lambda element: element.tag == "article")
        self._blocks = self._without_furniture(outline.blocks)
        self._n_blocks = self._totals(self._blocks, lambda block: 1)

    def content(self, threshold: float) -> list[Block]:
        path_ids = self._paths()
        blocks_by_path = defaultdict(list)
        for block in self._blocks:
            blocks_by_path[path_ids[block.element]].append(block)
        blocks_by_path = {
            path: blocks
            for path, blocks in blocks_by_path.items()
            if not _is_link_list(blocks)
        }

        boosts = self._signs()
        path_scores = {
            path: _fused_score(blocks) for path, blocks in blocks_by_path.items()
        }
        candidates = {
            block.element for blocks in blocks_by_path.values() for block in blocks
        }
        smoothed = self._smoothed(
            {el: path_scores[path_ids[el]] * boosts[el] for el in candidates}
        )
        min_score = threshold * max(smoothed.values())
        return [
            block
            for block in self._blocks
            if (block.element in candidates and smoothed[block.element] >= min_score)
            or (block is self._headline and self._repeats_title(block))
        ]

    def _paths(self) -> dict[Element, int]:
        """Map each element to a tag-path id. A path segment is a tag plus the element's names.

        Articles, and unnamed containers with multiple blocks, each get a unique segment.
        """
        ids_by_key, path_ids = {}, {None: -1}
        for element in self._elements:
            is_column = (
                element.tag in _CONTAINER_TAGS
                and not element.names
                and self._n_blocks[element] > 1
            )
            is_unique = is_column or element.tag == "article"
            segment = (
                element if is_unique else (element.tag, _NUMBER.sub("", element.names))
            )
            path_ids[element] = ids_by_key.setdefault(
                (path_ids[element.parent], segment), len(ids_by_key)
            )
        return path_ids

    def _smoothed(self, scores: dict[Element, float]) -> dict[Element, float]:
        """Propagate maximum scores up the tree, then down from higher-scoring parents, with decay."""
        descendants = self._elements[1:]
        wrappers = {
            element.parent
            for element in descendants
            if element.tag in ("blockquote", "figure", "pre", "table")
            and self._n_blocks[element] == self._n_blocks[element.parent]
        }
        decays = {
            el: _NO_FADE if el in wrappers else self._fade(el) for el in descendants
        }
        smoothed = dict.fromkeys(self._elements, 0.0) | scores
        for element in reversed(descendants):
            outward_score = decays[element].outward * smoothed[element]
            smoothed[element.parent] = max(smoothed[element.parent], outward_score)
        for element in descendants:
            score = smoothed[element]
            parent_score = smoothed[element.parent]
            smoothed[element] = max(
                score, min(parent_score, score + decays[element].inward * parent_score)
            )
        return smoothed

    def _fade(self, element: Element) -> _ScoreDecay:
        if element.tag not in _CONTAINER_TAGS or (
            element.tag == "td" and self._n_blocks[element] <= 1
        ):
            return _NO_FADE
        is_in_article = (
            self._in_article[element.parent] or self._in_story[element.parent]
        )
        if not is_in_article or element.tag == "article":
            return _PAGE_BOX
        return _CONTENT_BOX if self._words[element] & _CONTENT_WORDS else _STORY_BOX

    def _signs(self) -> dict[Element, int]:
        """Return each element's score multiplier, based on main-content hints in the markup."""
        in_content_markup = self._inside(
            lambda element: element.tag in ("article", "main")
            or "articleBody" in element.names
        )
        matches_title = self._headline and self._repeats_title(self._headline)
        headline_boost = _STRONG_SIGN if matches_title else _WEAK_SIGN
        return {
            element: (_STRONG_SIGN if in_content_markup[element] else 1)
            * (headline_boost if in_story else 1)
            for element, in_story in self._in_story.items()
        }

    @cached_property
    def _in_story(self) -> dict[Element | None, bool]:
        """Whether each element is in the smallest subtree with the headline and enough prose."""
        story_root = self._headline.element if self._headline else self._elements[0]
        prose_lengths = self._totals(self._blocks, _prose_length)
        min_length = min(_MIN_ARTICLE_CHARS, prose_lengths[self._elements[0]] / 6)
        while (
            story_root.parent
            and prose_lengths[story_root] < min_length
            and story_root.tag != "article"
        ):
            story_root = story_root.parent
        return self._inside(
            lambda element: element is story_root and story_root.parent is not None
        )

    @cached_property
    def _headline(self) -> Block | None:
        title_matches = [block for block in self._blocks if self._repeats_title(block)]
        h1_blocks = [block for block in self._blocks if block.element.tag == "h1"]
        return next(iter(title_matches + h1_blocks), None)

    def _repeats_title(self, block: Block) -> bool:
        if block.element.tag not in ("h1", "h2") or block.text not in self._title:
            return False
        return self._title.startswith(block.text) or 2 * len(block.text) >= len(
            self._title
        )

    def _without_furniture(self, blocks: list[Block]) -> list[Block]:
        """Drop blocks inside elements marked as boilerplate, unless the element wraps the article."""
        in_main = self._inside(lambda element: element.tag == "main")
        in_content = self._inside(
            lambda el: el.tag in ("article", "main")
            or bool(self._words[el] & _CONTENT_WORDS)
        )
        prose_lengths = self._totals(blocks, _prose_length)
        h1_counts = self._totals(blocks, lambda block: block.element.tag == "h1")
        main_block_counts = self._totals(blocks, lambda block: in_main[block.element])

        def is_header(element: Element) -> bool:
            return element.tag == "header" or bool(self._words[element] & _HEADER_WORDS)

        def is_boilerplate(element: Element) -> bool:
            if main_block_counts[element] and not in_main[element.parent]:
                return False
            if is_header(element) and not in_content[element]:
                return True
            if (
                h1_counts[element]
                and 2 * prose_lengths[element] > prose_lengths[self._elements[0]]
            ):
                return False
            return element.tag in _BOILERPLATE_TAGS or bool(
                self._words[element] & _BOILERPLATE_WORDS
            )

        in_boilerplate = self._inside(is_boilerplate)
        in_header = self._inside(is_header)
        return [
            block
            for block in blocks
            if not in_boilerplate[block.element]
            and (not in_header[block.element] or block.element.tag in HEADINGS)
        ]

    def _inside(
        self, predicate: Callable[[Element], bool]
    ) -> dict[Element | None, bool]:
        """Map each element to whether it or any ancestor satisfies ``predicate``."""
        matches = {None: False}
        for element in self._elements:
            matches[element] = matches[element.parent] or predicate(element)
        return matches

    def _totals(
        self, blocks: list[Block], value_fn: Callable[[Block], float]
    ) -> Counter:
        """Sum ``value_fn`` over the blocks in each element's subtree."""
        totals = Counter()
        for block in blocks:
            totals[block.element] += value_fn(block)
        for element in reversed(self._elements):
            totals[element.parent] += totals[element]
        return totals


def _fused_score(blocks: list[Block]) -> float:
    """Score a path as the product of its text length, punctuation count and their per-node means."""
    length = sum(len(block.text) * (1 - block.link_share) for block in blocks)
    punctuation = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_nodes = len({block.element for block in blocks})
    return length * (length / n_nodes) * punctuation * (punctuation / n_nodes)


def _is_link_list(blocks: list[Block]) -> bool:
    excess_link_chars = sum(
        len(block.text) * (block.link_share - 0.5) for block in blocks
    )
    return excess_link_chars > 0 and blocks[0].element.tag not in HEADINGS


def _prose_length(block: Block) -> float:
    return (
        0 if block.element.tag in HEADINGS else len(block.text) * (1 - block.link_share)
    )


def _element_name_tokens(element: Element) -> frozenset[str]:
    """Tokenize an element's names. Skip headings, whose names are anchors derived from their text."""
    if not element.names or element.tag in HEADINGS:
        return frozenset()
    return frozenset(
        map(str.lower, _WORD.findall(_MODIFIER_CLASS.sub("", element.names)))
    )
