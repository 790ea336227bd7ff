"""Extract the main text of a web page using text-to-tag ratios.

Article content has a high text-to-tag ratio, while boilerplate has a low one. Per-line ratios are smoothed with a
Gaussian kernel and split into two clusters at a threshold. Lines in the upper cluster determine the content region,
which is then extracted as a whole to preserve headings and short paragraphs.
Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010).
"""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meterflow.llm.columns import sanitize_text
from meterflow.llm.html_lines import (
    GROUPING_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)

# Lines above this link density are treated as menu entries, unless they are surrounded by content.
_MENU_LINK_DENSITY = 0.6
# Score multiplier for a container, applied once for an <article> or <main> tag and once for a leading headline.
_CUE_WEIGHT = 8
# Maximum number of lines from a headline to its article, allowing for a byline or date in between.
_MAX_HEADLINE_DISTANCE = 3


def extract_main_text(
    pages: DataFrame,
    *,
    sigma: float = 1.0,
    html_col: str = "html",
    output_col: str = "text"
) -> DataFrame:
    """Return ``pages`` with each page's article text in ``output_col``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. ``sigma`` is the width of the smoothing kernel in lines. No shuffle is required.

    Null and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis, and
    long pages are not truncated. Ties between regions go to the first. All rows, including duplicates, and all
    other columns are preserved.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    kernel /= kernel.sum()

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(html.as_py(), kernel) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn(output_col, extract_text_udf(sanitize_text(html_col)))


def _extract_article_text(html: str, kernel: np.ndarray) -> str:
    lines, blocks = parse_lines(html)
    articles = _find_enclosing_articles(blocks)
    boilerplate = _find_boilerplate(lines, blocks, articles)
    weights = [
        0.0 if line.block in boilerplate else len(line.text) * (1 - line.link_share)
        for line in lines
    ]
    if not any(weights):
        return ""
    ratios = np.array(
        [weight / max(line.tags, 1) for weight, line in zip(weights, lines)]
    )
    smoothed = np.convolve(ratios, kernel)[len(kernel) // 2 :][: len(lines)]
    threshold = _find_cluster_threshold(smoothed)
    dense_indices = np.flatnonzero(
        np.minimum(ratios, smoothed) >= threshold
    ).tolist() or [int(ratios.argmax())]
    # An <article> with a headline is always a candidate, regardless of its length.
    dense_indices += [
        i
        for i, line in enumerate(lines)
        if weights[i] and line.block.tag == "h1" and line.block in articles
    ]

    def is_content(index: int) -> bool:
        line = lines[index]
        is_prose = line.block.tag in PROSE_TAGS and line.block.tag != "li"
        in_menu = (
            line.link_share > _MENU_LINK_DENSITY
            and not is_prose
            and smoothed[index] < threshold
        )
        return line.block not in boilerplate and not in_menu

    region = _find_content_region(
        lines, blocks, {i: weights[i] for i in dense_indices}, articles, boilerplate
    )
    return "\n\n".join(lines[i].text for i in region if is_content(i))


def _find_cluster_threshold(ratios: np.ndarray) -> float:
    """Return the threshold that splits the ratios into two clusters with minimal within-cluster variance.

    Uses a log scale so that a single very long paragraph does not form its own cluster.
    """
    log_ratios = np.sort(np.log1p(ratios))
    if len(log_ratios) < 2:
        return float(ratios[0])
    lower_counts = np.arange(1, len(log_ratios))
    prefix_sums = log_ratios.cumsum()
    separation = (
        prefix_sums[:-1] - lower_counts * prefix_sums[-1] / len(log_ratios)
    ) ** 2 / (lower_counts * lower_counts[::-1])
    split_index = separation.argmax()
    return float(np.expm1((log_ratios[split_index] + log_ratios[split_index + 1]) / 2))


def _find_enclosing_articles(blocks: list[Element]) -> dict[Element, Element]:
    """Map each block inside an ``<article>`` to its nearest enclosing ``<article>`` element."""
    articles = {}
    for block in blocks:
        if block.tag == "article":
            articles[block] = block
        elif block.parent in articles:
            articles[block] = articles[block.parent]
    return articles


def _find_boilerplate(
    lines: list[Line], blocks: list[Element], articles: dict[Element, Element]
) -> set[Element]:
    """Return the boilerplate blocks to exclude from scoring and output.

    A marked block containing a headline and most of the page's text is treated as a page wrapper, not boilerplate.
    Headings inside an article's own header are retained.
    """
    cumulative_chars = [
        0,
        *accumulate(len(line.text) * (1 - line.link_share) for line in lines),
    ]
    cumulative_headlines = [0, *accumulate(line.block.tag == "h1" for line in lines)]
    boilerplate, article_headers = set(), set()
    for block in blocks:
        if block.parent in article_headers:
            article_headers.add(block)
        elif block.parent in boilerplate:
            boilerplate.add(block)
        elif block.marked:
            has_headline = (
                cumulative_headlines[block.end] > cumulative_headlines[block.first]
            )
            has_most_text = (
                2 * (cumulative_chars[block.end] - cumulative_chars[block.first])
                > cumulative_chars[-1]
            )
            if (
                has_headline
                and has_most_text
                and block.tag not in ("header", "nav", "footer", "aside")
            ):
                continue
            is_header = block.parent in articles and (
                block.tag == "header" or has_headline
            )
            (article_headers if is_header else boilerplate).add(block)
    return boilerplate | {
        block for block in article_headers if block.tag not in HEADING_TAGS
    }


def _find_content_region(
    lines: list[Line],
    blocks: list[Element],
    dense_weights: dict[int, float],
    articles: dict[Element, Element],
    boilerplate: set[Element],
) -> list[int]:
    """Return the line indices of the highest-scoring container, its related sections and its headline."""
    containers = {
        i: articles.get(lines[i].block) or _find_container(lines[i].block)
        for i in dense_weights
    }
    container_weights = Counter()
    for index, container in containers.items():
        container_weights[container] += dense_weights[index]

    def find_nearby_headline(start: int, container: Element) -> list[int]:
        search_range = range(max(start - _MAX_HEADLINE_DISTANCE, 0), start + 1)
        headlines = [
            i
            for i in search_range
            if lines[i].block.tag == "h1" and lines[i].block not in boilerplate
        ]
        return [
            i
            for i in headlines
            if articles.get(lines[i].block) in (None, articles.get(container))
        ][-1:]

    def score_container(container: Element) -> float:
        num_cues = (container.tag in ("article", "main")) + len(
            find_nearby_headline(container.first, container)
        )
        return container_weights[container] * _CUE_WEIGHT**num_cues

    best = max(container_weights, key=score_container)
    sections = [
        container
        for container in container_weights
        if _get_ancestry_key(container) == _get_ancestry_key(best)
    ]
    sections += [
        block
        for block in blocks
        if block.parent is best.parent
        and _get_ancestry_key(block) == _get_ancestry_key(best)
    ]
    if best.tag == "section" and best.parent in container_weights:
        sections.append(best.parent)
    region = range(
        min(section.first for section in sections),
        max(section.end for section in sections),
    )
    if best.tag != "article":
        # No <article> tag marks the boundaries, so trim leading and trailing lines that do not resemble body text.
        styles = {_get_style_key(lines[i].block) for i in dense_weights if i in region}
        body_indices = [
            i
            for i in region
            if lines[i].block.tag in PROSE_TAGS
            or _get_style_key(lines[i].block) in styles
        ]
        body_indices = [
            i
            for i in body_indices
            if i in dense_weights or lines[i].link_share <= _MENU_LINK_DENSITY
        ]
        region = range(body_indices[0], body_indices[-1] + 1)
    return sorted({*find_nearby_headline(region.start, best), *region})


def _find_container(block: Element) -> Element:
    """Return the block's nearest text container, skipping prose elements, lists, tables and single-line wrappers."""
    element = block
    while element.parent and (
        element.tag in PROSE_TAGS
        or element.tag in GROUPING_TAGS
        or element.end - element.first == 1
    ):
        element = element.parent
    return element


def _get_style_key(block: Element) -> tuple[str, str]:
    return block.tag, block.style_class


def _get_ancestry_key(container: Element) -> tuple:
    """Return a key shared by sections of the same article: their style, parent style and grandparent element."""
    parent = container.parent or container
    is_groupable = (
        container.tag == "section"
        or container.style_class
        and container.tag != "article"
    )
    return (
        (_get_style_key(container), _get_style_key(parent), parent.parent)
        if is_groupable
        else (container,)
    )
