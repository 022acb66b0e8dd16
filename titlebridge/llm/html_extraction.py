"""Extract the main text of web pages using tag path ratios (Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a tag path from the root, and are long and well punctuated. Extraction has four steps:

1. *Fusion*: text length (excluding links) and punctuation counts are summed per path and combined with their per-block
   ratios.
2. *Weighting*: scores are penalized for a boilerplate-like name, the structure of a comment thread, the lack of an
   enclosing prose element, or distance from the content root (the part of the page that contains the headline).
3. *Smoothing*: the scores of all paths in one container, such as a ``div``, are summed. A container propagates its
   score to nested containers and, within the content root, to its parent. Headings, lists, tables and short sections
   thereby inherit the score of nearby paragraphs.
4. *Thresholding*: blocks that reach the threshold are kept as content.

Only hidden elements and those that HTML itself defines as boilerplate score zero. A boilerplate-like name only lowers
the score.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from titlebridge.llm.page_tree import (
    HEADING_TAGS,
    PROSE_TAGS,
    TextBlock,
    Element,
    BoilerplateLevel,
    Page,
)

# A block is content if its smoothed score reaches this fraction of the page's highest score.
CONTENT_THRESHOLD = 0.5

# Penalty weights for, respectively: suspected boilerplate or user comments, text outside any prose element, and each
# step away from the content root.
_DOUBTFUL, _BARE, _AWAY = 0.1, 0.2, 1 / 3

# Text around a headline is an article body if it has this many paragraphs and this fraction of the top paragraph score.
_BODY_PARAGRAPHS, _BODY_SHARE = 2, 1 / 3
_MIN_HEADLINE_LENGTH = 12
_DATE_PATTERN = re.compile(r"\d\D+\d|\d \w+ ago")
_PUNCTUATION = ".,;:!?。，、！？"


@dataclass(slots=True)
class _BlockStats:
    """Running totals for a group of text blocks."""

    blocks: int = 0
    length: int = 0
    punctuation: int = 0

    def add(self, length: int, punctuation: int) -> None:
        self.blocks += 1
        self.length += length
        self.punctuation += punctuation

    def fused(self) -> float:
        """Return the geometric mean of text length and punctuation count, each taken in total and per block."""
        return sqrt(self.length * (self.punctuation + 1) / self.blocks)


class _PrefixSums:
    """Prefix sums of a per-block metric, used to total it over any element."""

    def __init__(self, values):
        self._before = list(accumulate(values, initial=0))

    def __getitem__(self, element: Element) -> float:
        return self.between(element.first, element.stop)

    def between(self, start: int, stop: int) -> float:
        return self._before[stop] - self._before[start]


def _starts_with_byline(element: Element, blocks: list[TextBlock]) -> bool:
    """Return whether an element starts with a byline followed by more text.

    A label ending in a colon is treated as an introduction rather than a byline.
    """
    if (
        element.tag not in ("div", "section", "article", "li")
        or element.stop - element.first < 2
    ):
        return False
    first_block = blocks[element.first]
    if (
        first_block.is_sentence
        or first_block.element.tag in HEADING_TAGS
        or not first_block.text.lstrip("@")[:1].isalpha()
    ):
        return False
    is_label = not first_block.is_prose and not first_block.text.endswith(":")
    has_date = first_block.element is not element and _DATE_PATTERN.search(
        first_block.text
    )
    return bool(
        has_date or element.tag != "li" and (is_label or first_block.link_length)
    )


class ScoredPage:
    """A page with fused scores per tag path (``paths``) and smoothed scores per block (``scores``)."""

    def __init__(self, page: Page):
        self._elements = page.elements
        self._blocks = page.blocks
        self._sentences = _PrefixSums(block.is_sentence for block in page.blocks)
        self._length = _PrefixSums(len(block.text) for block in page.blocks)
        self._prose = _PrefixSums(
            (len(block.text) - block.link_length) * block.is_prose
            for block in page.blocks
        )
        self._headlines = self._find_headlines(page.title)
        self._factors = self._markup_factors()
        self._boxes = {None: None}
        self._weights = {None: 1.0}
        for element in page.elements:
            self._boxes[element] = (
                element if self._is_box(element) else self._boxes[element.parent]
            )
            self._weights[element] = (
                self._weights[element.parent] * self._factors[element]
            )

        stats_by_path = defaultdict(_BlockStats)
        self._in_boxes = defaultdict(_BlockStats)
        for block in page.blocks:
            counts = max(len(block.plain) - block.link_length, 0), sum(
                map(block.plain.count, _PUNCTUATION)
            )
            stats_by_path[block.element.path].add(*counts)
            self._in_boxes[
                self._boxes[block.element], block.element.path, block.is_prose
            ].add(*counts)
        self.paths = {path: stats.fused() for path, stats in stats_by_path.items()}
        self.scores = self._smoothed()

    def _find_headlines(self, title: str) -> list[int]:
        """Return the block indices of ``h1`` headings and of headings that match the start or end of the page title.

        A heading in a short boilerplate element is skipped as the site name if the following text has its own heading.
        """
        in_boilerplate = {None: False}
        headlines = []
        heading_follows = False
        for element in self._elements:
            is_short = (
                element.furniture >= BoilerplateLevel.NAMED
                and self._sentences[element] < _BODY_PARAGRAPHS
            )
            in_boilerplate[element] = in_boilerplate[element.parent] or is_short
        for idx, block in reversed(list(enumerate(self._blocks))):
            text, tag = block.text, block.element.tag
            title_affixes = (
                (title[: len(text)], title[-len(text) :])
                if len(text) >= _MIN_HEADLINE_LENGTH
                else ()
            )
            is_site_name = (
                in_boilerplate[block.element]
                and heading_follows
                and text not in title_affixes[:1]
            )
            if (
                tag == "h1" or tag in HEADING_TAGS and text in title_affixes
            ) and not is_site_name:
                headlines.append(idx)
            if not in_boilerplate[block.element] and (
                tag in HEADING_TAGS or block.is_sentence
            ):
                heading_follows = tag in HEADING_TAGS
        return headlines[::-1]

    def _with_ancestors(self, elements: set[Element]) -> set[Element]:
        for element in reversed(self._elements):
            if element in elements:
                elements.add(element.parent)
        return elements

    def _posts(self) -> set[Element]:
        """Return user comments and their heading: siblings with bylines that follow other text and end their parent."""
        candidates_by_parent = defaultdict(list)
        posts = set()
        for element in self._elements:
            if (
                _starts_with_byline(element, self._blocks)
                or element.tag == "article"
                and element.parent.in_article
            ):
                candidates_by_parent[element.parent].append(element)
        for parent, (first, *others) in candidates_by_parent.items():
            previous = (
                self._blocks[first.first - 1].element
                if self._sentences.between(0, first.first)
                else None
            )
            has_heading = previous is not None and previous.tag in HEADING_TAGS
            is_separate = (
                has_heading
                or previous is not None
                and not self._sentences.between(parent.first, first.first)
            )
            is_last = not self._sentences.between(
                (first, *others)[-1].stop, parent.stop
            )
            if is_separate and is_last and (others or first.tag == "article"):
                posts.update([first, *others, *[previous] * has_heading])
        return posts

    def _markup_factors(self) -> dict[Element, float]:
        """Return the weight multiplier that each element applies to its contents.

        Wrappers of a headline or ``main`` are not suspected of being boilerplate, because some sites wrap the whole
        page in a form or a "sidebar".
        """
        main_elements = {element for element in self._elements if element.tag == "main"}
        wrappers = self._with_ancestors(
            main_elements | {self._blocks[idx].element for idx in self._headlines}
        )
        posts, factors = self._posts(), {}
        for element in self._elements:
            is_hinted = (
                element.furniture == BoilerplateLevel.HINTED
                and 2 * self._prose[element] <= self._length[element]
            )
            is_likely_boilerplate = (
                element.furniture == BoilerplateLevel.NAMED
                or is_hinted
                or element in posts
            )
            factor = (
                _DOUBTFUL if is_likely_boilerplate and element not in wrappers else 1.0
            )
            factors[element] = factor * (element.furniture != BoilerplateLevel.DECLARED)
        return factors

    def _is_box(self, element: Element) -> bool:
        """Return whether an element is a standalone container rather than markup that structures surrounding text."""
        if element.tag not in PROSE_TAGS or self._factors[element] < 1:
            return True
        return (
            element.tag == "td"
            or element.tag in ("ul", "ol")
            and not element.parent.parent
        )

    def _parts(self) -> set[Element]:
        """Return the content roots: the smallest elements that contain both a headline and a body.

        Falls back to ``article`` and ``main`` elements if the page has no usable headline.
        """
        headlines = {self._blocks[idx].element for idx in self._headlines}
        with_headline = self._with_ancestors(
            {element for element in headlines if self._weights[element]}
        )
        if not with_headline:
            return {
                element
                for element in self._elements
                if element.tag in ("article", "main") and self._prose[element]
            }
        subtree_scores = Counter()
        paragraph_paths = {
            element.path for element in self._elements if element.tag == "p"
        }
        headline_paths = {element.path for element in headlines}
        best_score = 0
        for (container, path, is_prose), stats in self._in_boxes.items():
            score = (
                stats.fused()
                * self._weights[container]
                * (1 if is_prose else _BARE)
                * (path not in headline_paths)
            )
            subtree_scores[container] += score
            best_score = max(
                best_score,
                score * (path in paragraph_paths and self._weights[container] == 1),
            )
        content_roots, ancestors = set(), set()
        for element in reversed(self._elements):
            subtree_scores[element.parent] += subtree_scores[element]
            min_score = best_score * (
                _BODY_SHARE if self._sentences[element] >= _BODY_PARAGRAPHS else 1
            )
            is_top_level = not (element.parent and element.parent.in_article)
            if (
                element in with_headline
                and element not in ancestors
                and is_top_level
                and 0 < subtree_scores[element] >= min_score
            ):
                content_roots.add(element)
            if element in content_roots or element in ancestors:
                ancestors.add(element.parent)
        return content_roots

    def _nearness(self, content_roots: set[Element]) -> dict[Element, float]:
        """Return a weight for each element based on its proximity to a content root.

        The weight is 1 inside a root and in a sibling that continues it with paragraphs, lower for containers next to
        it, and lower still for containers nested in those.
        """
        ancestors = self._with_ancestors({root.parent for root in content_roots})
        open_parents = set()
        proximity = {None: _AWAY}
        for element in self._elements:
            first_element = (
                self._blocks[element.first].element
                if element.first < element.stop
                else element
            )
            if element in content_roots:
                open_parents.add(element.parent)
            is_continuation = (
                element.parent in open_parents
                and first_element.tag == "p"
                and first_element.parent is element
            )
            if (
                element in content_roots
                or is_continuation
                and not element.furniture
                or proximity[element.parent] == 1
            ):
                proximity[element] = 1
            else:
                container = self._boxes[element]
                proximity[element] = (
                    _AWAY
                    if container in ancestors or container.parent in ancestors
                    else _AWAY**2
                )
            if element.tag == "article":
                open_parents.discard(element.parent)
        return proximity

    def _box_scores(
        self, proximity: dict[Element, float], content_elements: set[Element]
    ) -> Counter:
        """Sum each container's path scores, each the geometric mean of the page-wide and the container-local score."""
        path_proximity, scores = Counter(), Counter()
        for container, path, _ in self._in_boxes:
            path_proximity[path] = max(path_proximity[path], proximity[container])
        for (container, path, is_prose), stats in self._in_boxes.items():
            weight = (
                self._weights[container]
                * sqrt(path_proximity[path] * proximity[container])
                * (1 if is_prose else _BARE)
            )
            scores[container] += weight * sqrt(self.paths[path] * stats.fused())
        # Cap penalized containers so that a comment thread of any length cannot outscore its article.
        with_sentences = content_elements & {
            self._boxes[block.element] for block in self._blocks if block.is_sentence
        }
        article_score = max(
            (
                scores[container]
                for container in with_sentences
                if self._weights[container] == proximity[container] == 1
            ),
            default=0,
        )
        for container in scores:
            if article_score and self._weights[container] < 1:
                scores[container] = min(
                    scores[container], article_score * self._weights[container]
                )
        return scores

    def _smoothed(self) -> list[float]:
        content_roots = self._parts() or {self._elements[0]}
        proximity = self._nearness(content_roots)
        content_elements = set()
        for element in self._elements[1:]:
            if (
                element in content_roots
                or element.tag == "article"
                or element.parent in content_elements
            ):
                content_elements.add(element)
        scores = self._box_scores(proximity, content_elements)
        containers = [
            element for element in self._elements[1:] if self._boxes[element] is element
        ]
        for container in reversed(containers):
            if (
                container.parent in content_elements
                or container.tag == "section"
                and proximity[container.parent] == 1
            ):
                outer = self._boxes[container.parent]
                scores[outer] = max(scores[outer], scores[container])
        link_lengths = _PrefixSums(block.link_length for block in self._blocks)
        non_prose_link_lengths = _PrefixSums(
            block.link_length * (not block.is_prose) for block in self._blocks
        )
        for container in containers:
            outer = self._boxes[container.parent]
            # Links in lists and tables count as regular text inside an article or after a container's first sentence.
            follows_text = self._sentences.between(outer.first, container.first)
            is_embedded = follows_text and (
                outer.parent or self._sentences.between(container.stop, -1)
            )
            is_embedded = (
                is_embedded
                or container.in_article
                or container.tag == "td"
                and container in content_elements
            )
            link_density = (non_prose_link_lengths if is_embedded else link_lengths)[
                container
            ] / max(self._length[container], 1)
            scores[container] = max(
                scores[container],
                scores[outer] * self._factors[container] * (1 - link_density),
            )
        return self._with_lead(
            [scores[self._boxes[block.element]] for block in self._blocks], proximity
        )

    def _with_lead(
        self, scores: list[float], proximity: dict[Element, float]
    ) -> list[float]:
        """Propagate the top score back to the headline and lead, which are often outside the body's container."""
        body_idx = scores.index(max(scores)) if scores else 0
        headline_indices = [
            idx
            for idx in self._headlines
            if idx < body_idx and proximity[self._blocks[idx].element] == 1
        ]
        for idx in range(
            (
                headline_indices[-1]
                if headline_indices and body_idx not in self._headlines
                else body_idx
            ),
            body_idx,
        ):
            block = self._blocks[idx]
            non_link_ratio = (
                1
                if idx == headline_indices[-1]
                else 1 - block.link_length / len(block.text)
            )
            weight = (
                self._weights[block.element]
                * non_link_ratio
                * (1 if block.is_prose else _BARE)
            )
            scores[idx] = max(scores[idx], scores[body_idx] * weight)
        return scores


def extract_content_blocks(
    html: str, threshold: float = CONTENT_THRESHOLD
) -> list[str]:
    """Return the text blocks that make up the main content of a page."""
    page = Page(html)
    scores = ScoredPage(page).scores
    min_score = threshold * max(scores, default=0)
    selected = [
        (block, score)
        for block, score in zip(page.blocks, scores)
        if 0 < score >= min_score
    ]
    return [
        text
        for block, score in selected
        if (text := block.text if score * _DOUBTFUL >= min_score else block.plain)
    ]


def extract_main_text(
    html: Column | str, threshold: float = CONTENT_THRESHOLD
) -> Column:
    """Extract a page's article text, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. Pages are never truncated, and malformed markup is parsed on a best-effort basis. A page that is null,
    empty or entirely boilerplate produces an empty string. The result depends only on the page itself.
    """

    def extract_text(pages: pa.Array) -> pa.Array:
        decoded = (
            (page.as_py() or b"").decode(errors="replace")
            for page in pages.cast(pa.large_binary())
        )
        return pa.array(
            ["\n\n".join(extract_content_blocks(page, threshold)) for page in decoded],
            pa.string(),
        )

    return F.arrow_udf(extract_text, "string")(html)
