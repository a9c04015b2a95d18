"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

A page is stripped of its markup and treated as a list of lines, with blank lines between layout parts. Text lengths
are summed over a sliding window of lines. A dense region is a run of nonzero sums that reaches a threshold. Menus
and link lists never reach it, because link text is not counted.

The highest-scoring dense region is the article. A container's tag, class or id only scales the scores of its regions.
"""

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkline.llm.batches import add_text_columns
from rinkline.llm.page_lines import CONTAINER_TAGS, Element, Line, parse_page

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 60
# Outside an article, a line with less than this fraction of unlinked text is treated as link-only.
MIN_UNLINKED_SHARE = 1 / 3
# Score multipliers. FAVOUR applies to a region under a headline and to the first region in an article element;
# TITLED_FAVOUR applies to a region in an article element that includes a headline.
FAVOUR, TITLED_FAVOUR = 5, 50
# Minimum length, after dividing by its penalty, for a boilerplate container to be the article, even as the only candidate.
MIN_WEIGHT = 6
SENTENCE_TERMINATORS = tuple(".!?。")


class ContentLine(NamedTuple):
    """A line of the page after boilerplate removal. Rows with the same `part` belong to the same layout part."""

    text: str = ""
    length: int = 0
    part: Element | None = None
    is_headline: bool = False
    opens_chapter: bool = False
    is_prose: bool = False


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `text`, the article extracted by `main_text`, and `n_chars`, its length in code points.

    The whole page is parsed, even if its markup is malformed. Null and boilerplate-only pages produce empty text.
    Each input row, including duplicates, produces one output row, so an empty input gives an empty result. Existing
    `text` and `n_chars` columns are replaced.
    """
    extracted = add_text_columns(
        pages,
        html,
        "text string",
        lambda batch: {"text": list(map(main_text, batch.to_pylist()))},
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article's text blocks, one per line, with entities decoded and whitespace collapsed.

    The article continues past a gap, such as an embedded container or a link list, if its layout part continues.
    Text directly in the page body must reach the density threshold again. A headline just above the article is
    included, as are prose containers that share a container with its headline, such as a lead, chapters or a summary.
    """
    lines, elements = parse_page(html)
    wrappers = _find_article_wrappers(elements)
    rows = _strip_boilerplate(
        lines, elements, wrappers | _find_content_containers(lines, elements, wrappers)
    )
    lengths = [row.length for row in rows]
    if not (dense_regions := find_dense_regions(lengths)):
        return ""
    part = rows[_select_best_region(dense_regions, rows).start].part
    regions = find_dense_regions(lengths, surge=1)
    container = _find_headline_container(part, rows)
    candidates = regions if part.parent else dense_regions
    selected = [
        r
        for r in candidates
        if _is_continuation(part, rows[r.start].part)
        or _is_article_prose(container, rows[r.start])
    ]
    rows_in_range = (
        rows[i]
        for region in regions
        if selected[0].start <= region.start < selected[-1].stop
        for i in region
    )
    article_rows = [
        row
        for row in rows_in_range
        if row.length or row.is_prose or part.tag == "article"
    ]
    previous_row = next(
        (row for row in reversed(rows[: selected[0].start]) if row.text), ContentLine()
    )
    prepend_headline = previous_row.is_headline and not any(
        row.is_headline for row in article_rows
    )
    return "\n".join(
        row.text
        for row in ([previous_row, *article_rows] if prepend_headline else article_rows)
    )


def find_dense_regions(
    lengths: Sequence[int],
    window: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> list[range]:
    """Return the line range of each run of nonzero window sums that reaches the `surge` threshold.

    If no window reaches `surge` characters, the largest window sum is used as the threshold.
    """
    if not any(lengths):
        return []
    window_sums = np.convolve(lengths, np.ones(window, np.int64))
    starts, ends = (
        np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_dense = np.maximum.reduceat(window_sums, starts) >= min(surge, window_sums.max())
    return [
        range(start, end - window + 1)
        for start, end in zip(starts[is_dense], ends[is_dense], strict=True)
    ]


def _strip_boilerplate(
    lines: Sequence[Line], elements: Sequence[Element], wrappers: set[Element]
) -> list[ContentLine]:
    """Return the non-boilerplate lines, with one window of blank rows between different layout parts.

    A part is an article with all its descendants, or otherwise the nearest container with more than one line.
    """
    parts, dropped = {elements[0]: elements[0]}, set()
    for element in elements[1:]:
        parent_part = parts[element.parent]
        is_reply = element.tag == "article" == parent_part.tag
        if element.parent in dropped or (
            (element.furniture or is_reply) and element not in wrappers
        ):
            dropped.add(element)
        can_start_part = element.tag == "article" or (
            element.tag in CONTAINER_TAGS and element.lines > 1
        )
        parts[element] = (
            element if can_start_part and parent_part.tag != "article" else parent_part
        )
    rows = []
    for line in lines:
        part = parts[line.block]
        is_headline = line.block.tag == "h1"
        if line.block not in dropped or (
            is_headline and part.tag in ("article", "main") and part not in dropped
        ):
            if rows and rows[-1].part is not part:
                rows += [ContentLine()] * WINDOW_LINES
            is_prose = line.block.tag == "p" and line.text.endswith(
                SENTENCE_TERMINATORS
            )
            rows.append(
                ContentLine(
                    line.text,
                    _length(line, part),
                    part,
                    is_headline,
                    line.block.tag == "h2",
                    is_prose,
                )
            )
    return rows


def _find_article_wrappers(elements: Sequence[Element]) -> set[Element]:
    """Find elements that wrap the article even if they look like boilerplate, e.g. a page-wide form or 'has-sidebar'."""
    wrappers = set()
    for element in reversed(elements[1:]):
        has_most_text = (
            element.tag not in ("header", "h1")
            and 2 * element.length > elements[0].length
            and element.lines > 1
        )
        is_titled_body = element.has_headline and (
            has_most_text or element.tag == "article"
        )
        if element in wrappers or element.tag == "main" or is_titled_body:
            wrappers.update((element, element.parent))
    return wrappers


def _find_content_containers(
    lines: Sequence[Line], elements: Sequence[Element], wrappers: set[Element]
) -> set[Element]:
    """Find the containers of the best region when suspected boilerplate is kept, with lengths divided by its penalty."""
    penalized = (
        element
        for element in elements
        if element.doubt > 1 and element.lines > 1 and not element.parent.in_article
    )
    candidates = {
        element for element in penalized if element.length >= MIN_WEIGHT * element.doubt
    } - wrappers
    if not candidates:
        return set()
    penalties = {elements[0]: 1}
    for element in elements[1:]:
        penalties[element] = max(
            penalties[element.parent], element.doubt if element in candidates else 1
        )
    rows = _strip_boilerplate(lines, elements, wrappers | candidates)
    if not (dense_regions := find_dense_regions([row.length for row in rows])):
        return set()
    weighted_rows = [
        row._replace(length=row.length / penalties.get(row.part, 1)) for row in rows
    ]
    containers = set()
    container = rows[_select_best_region(dense_regions, weighted_rows).start].part
    while container:
        containers.add(container)
        container = container.parent
    return containers


def _length(line: Line, part: Element) -> int:
    """Return a line's effective length. A headline always counts as dense, unless it is a link outside an article (a logo)."""
    if part.tag != "article" and line.length < MIN_UNLINKED_SHARE * len(line.text):
        return 0
    return (
        max(line.length, DENSITY_THRESHOLD_CHARS)
        if line.block.tag == "h1"
        else line.length
    )


def _select_best_region(regions: Sequence[range], rows: Sequence[ContentLine]) -> range:
    """Return the first region with the highest length times multiplier. Headlines add length only inside an article."""
    last_lines = [region[-1] for region in regions]
    boosted = {
        bisect_right(last_lines, i) for i, row in enumerate(rows) if row.is_headline
    }
    is_article = [rows[region.start].part.tag == "article" for region in regions]
    if any(is_article):
        boosted.add(is_article.index(True))

    def score_region(index: int) -> float:
        region_rows = [rows[i] for i in regions[index]]
        body_length = sum(row.length for row in region_rows if not row.is_headline)
        if is_article[index] and any(row.is_headline for row in region_rows):
            return (DENSITY_THRESHOLD_CHARS + body_length) * TITLED_FAVOUR
        return body_length * (FAVOUR if index in boosted else 1)

    return regions[max(range(len(regions)), key=score_region)]


def _find_headline_container(
    part: Element, rows: Sequence[ContentLine]
) -> Element | None:
    """Return the headline's container if it is `part` or directly encloses it, and is not simply the whole page."""
    if part.tag == "article":
        return None
    headline_parts = {
        row.part
        for row in rows
        if row.is_headline and (row.part.surround or row.part.tag == "main")
    }
    return next(
        (
            container
            for container in (part, part.surround)
            if container in headline_parts
        ),
        None,
    )


def _is_article_prose(container: Element | None, first_row: ContentLine) -> bool:
    """Check whether a region is directly in `container` and starts as prose. Comments nest deeper or start with a name."""
    if container is None or first_row.part.tag == "article":
        return False
    return container in (first_row.part, first_row.part.surround) and (
        first_row.length >= DENSITY_THRESHOLD_CHARS or first_row.opens_chapter
    )


def _is_continuation(part: Element, other: Element) -> bool:
    """Check whether `other` is `part` itself, one of its sections, or a sibling with the same tag and classes."""
    if other.tag == "section" and not other.classes and other.parent is part:
        return True
    is_matching_sibling = (part.parent, part.tag, part.classes) == (
        other.parent,
        other.tag,
        other.classes,
    )
    return other is part or (
        is_matching_sibling
        and part.tag != "article"
        and (bool(part.classes) or part.tag == "section")
    )
