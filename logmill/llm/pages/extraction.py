"""Extract the main article of a web page using text-to-tag ratios.

Ratios are smoothed across neighbouring lines, then thresholded into a dense and a sparse cluster
(Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios", 2010). Lines whose markup
indicates boilerplate, such as menus, ads or comments, are down-weighted. The article spans the
first to the last dense line of the container with the most dense text.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logmill.llm.batches import with_computed_columns
from logmill.llm.pages.lines import (
    HEADINGS,
    MARKED,
    UNMARKED,
    Element,
    Line,
    parse_page_lines,
)
from logmill.llm.strings import Strings

SIGMA = 0.75

# Tags for prose blocks, for structure within an article, and for wrappers that may contain one.
_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote", "figcaption"}
_STRUCTURAL_TAGS = frozenset(
    "blockquote dd dl dt figure li ol table tbody tfoot thead tr ul".split()
)
_WRAPPER_TAGS = frozenset("article div form section".split())
_ROOT_TAGS = ("", "html", "body")
# Characters per tag at which a line's text ratio is 0.5.
_CHARS_PER_TAG = 20
# Tags ignored per prose line, since even a short paragraph may have emphasis, code or an image.
_PROSE_TAG_COUNT = 2
# Maximum factor by which smoothing can raise a ratio, so a menu between text blocks stays sparse.
_MOST_LIFT = 4
# Line weights, indexed by the strongest boilerplate mark among the enclosing elements.
_MARK_WEIGHTS = np.array([1.0, 0.75, 0.02])
# Score multiplier for the text after the headline, so that a long comment cannot outrank it.
_HEADLINE_WEIGHT = 4


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = SIGMA
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, notices and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined by one space.
    Malformed HTML is parsed on a best-effort basis, and long pages are not truncated. Null or empty
    pages, and pages with no article, yield an empty string. Rows are processed independently,
    including duplicates, and empty input yields empty output. An existing ``text`` column is
    replaced. ``sigma`` is the standard deviation of the smoothing kernel, in lines.
    """

    def extract_batch(column: pa.Array) -> list[list[str]]:
        return [
            [extract_article_text(html, sigma) for html in Strings.of(column).texts()]
        ]

    return with_computed_columns(pages, html_col, "text string", extract_batch)


def extract_article_text(html: str, sigma: float = SIGMA) -> str:
    """Return the article text of one page, taking the first candidate on a tie.

    A sparse line between dense ones is kept only if it is a paragraph, heading, list item or cell.
    """
    lines, marked_elements = parse_page_lines(html)
    if not lines:
        return ""
    marks = _get_line_marks(lines, marked_elements)
    ratios = np.array(list(map(text_ratio, lines, marks)))
    weights = _MARK_WEIGHTS[marks]
    scores = weights * np.minimum(smooth(ratios, sigma, weights), _MOST_LIFT * ratios)
    is_dense = scores >= cluster_threshold(scores)
    if not (dense_indices := np.flatnonzero(is_dense).tolist()):
        return ""
    headline_idx = next(
        (i for i in dense_indices if lines[i].element.tag == "h1"), None
    )
    content_range = _find_content_range(
        lines, dense_indices, _find_article_element(lines, dense_indices, headline_idx)
    )
    is_prose = (marks < MARKED) & list(map(_is_prose, lines))
    selected_indices = [i for i in content_range if is_dense[i] or is_prose[i]]
    if (
        headline_idx is not None
        and 0 < is_dense[headline_idx : content_range.start].sum() <= 3
    ):
        selected_indices.insert(0, headline_idx)
    return " ".join(lines[i].text for i in selected_indices)


def text_ratio(line: Line, mark: int) -> float:
    """Return a line's text-to-tag ratio, scaled from 0 (all tags) to 1 (all text).

    Links count as tags and anchor text is ignored, except in the headline or in article prose.
    """
    is_prose = not mark and _is_prose(line)
    chars = len(line.text)
    tags = max(line.tags - _PROSE_TAG_COUNT * is_prose, 0)
    if not (is_prose and line.element.article) and line.element.tag != "h1":
        chars = chars - line.linked
        tags = tags + line.links
    return chars / (chars + _CHARS_PER_TAG * tags) if chars else 0.0


def smooth(
    values: np.ndarray, sigma: float, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Apply Gaussian smoothing to ``values``, with optional per-value ``weights``."""
    radius = int(np.ceil(3 * sigma))
    weights = np.broadcast_to(weights, len(values))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values * weights, kernel) / np.convolve(weights, kernel)
    return means[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum, using exact 2-means with the lower centroid fixed at 0.

    Fixing the centroid lets a page with only article text form a single cluster. A page with only
    menus and comments has no upper cluster.
    """
    descending = np.sort(values)[::-1]
    gains = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return max(descending[gains.argmax()], 2 * _MARK_WEIGHTS[MARKED])


def _get_line_marks(
    lines: Sequence[Line], marked_elements: Sequence[Element]
) -> np.ndarray:
    """Return the strongest boilerplate mark among each line's enclosing elements."""
    marks = np.zeros(len(lines), int)
    tags = np.array([line.element.tag for line in lines])
    cum_chars = [0, *accumulate(len(line.text) - line.linked for line in lines)]
    for element in sorted(marked_elements, key=lambda element: element.tag == "form"):
        line_slice = slice(element.first, element.stop)
        mark = element.mark
        has_most_text = (
            2 * (cum_chars[element.stop] - cum_chars[element.first]) > cum_chars[-1]
        )
        if has_most_text and _is_wrapper(element, tags, marks):
            continue
        if element.article and "header" in element.tag + element.classes:
            mark = np.where(
                np.isin(tags[line_slice], list(_PROSE_TAGS)), UNMARKED, mark
            )
        marks[line_slice] = np.maximum(marks[line_slice], mark)
    return marks


def _is_wrapper(element: Element, tags: np.ndarray, marks: np.ndarray) -> bool:
    """Some pages wrap everything, the headline too, in a form or in a misleading class."""
    line_slice = slice(element.first, element.stop)
    if element.tag == "form":
        is_heading = np.isin(tags, list(HEADINGS)) & (marks < MARKED)
        if (
            len(tags[line_slice]) > 1
            and is_heading.sum() == is_heading[line_slice].sum()
        ):
            return True
    return (
        element.tag in _WRAPPER_TAGS
        and "header" not in element.classes
        and "h1" in tags[line_slice]
    )


def _is_prose(line: Line) -> bool:
    element = line.element
    return element.tag in _PROSE_TAGS or bool(
        element.parent and element.parent.tag in _STRUCTURAL_TAGS
    )


def _find_container(line: Line) -> Element:
    """Return a line's container, skipping enclosing paragraphs, lists, tables and subsections."""
    element = line.element
    if not element.holds_blocks and element.tag not in ("article", "main"):
        element = element.parent or element
    while (
        element.tag in _STRUCTURAL_TAGS
        or element.tag == "section" == element.parent.tag
    ):
        element = element.parent
    return element


def _find_article_element(
    lines: Sequence[Line], dense_indices: Sequence[int], headline_idx: int | None
) -> Element:
    """Return the container with the most dense text, or its ancestor spanning the whole article."""
    scores: Counter[Element] = Counter()
    for i in dense_indices:
        scores[_find_container(lines[i])] += len(lines[i].text)
    if headline_idx is not None:
        first_body_idx = next(
            (i for i in dense_indices if i > headline_idx), headline_idx
        )
        scores[_find_container(lines[first_body_idx])] *= _HEADLINE_WEIGHT
    best = max(scores, key=scores.__getitem__)
    siblings = [
        other for other in scores if other.parent is best.parent and other is not best
    ]
    is_multipart = any(_belong_to_same_article(best, other) for other in siblings)
    is_headline_sibling = (
        headline_idx is not None and lines[headline_idx].element.parent is best.parent
    )
    if best.parent and (
        is_multipart or is_headline_sibling and best.parent.tag not in _ROOT_TAGS
    ):
        return best.article or best.parent
    return best.article or best


def _belong_to_same_article(left: Element, right: Element) -> bool:
    """Return whether two sibling containers appear to be parts of the same article."""
    return left.tag == right.tag and (
        left.tag == "section" or left.classes == right.classes != ""
    )


def _find_content_range(
    lines: Sequence[Line], dense_indices: Sequence[int], article: Element
) -> range:
    """Return the range from the first to the last dense line of body text in ``article``."""
    indices = [i for i in dense_indices if article.first <= i < article.stop]
    chars_by_style: Counter[tuple[str, str]] = Counter()
    for line in map(lines.__getitem__, indices):
        chars_by_style[line.element.tag, line.element.classes] += len(line.text)
    dominant_style = max(chars_by_style, key=chars_by_style.__getitem__)

    def is_body_text(line: Line) -> bool:
        element = line.element
        container = _find_container(line)
        matches_style = (
            element is article or (element.tag, element.classes) == dominant_style
        )
        return article in (container, container.parent) and (
            matches_style or _is_prose(line)
        )

    indices = [
        i for i in indices if article.tag == "article" or is_body_text(lines[i])
    ] or indices
    return range(indices[0], indices[-1] + 1)
