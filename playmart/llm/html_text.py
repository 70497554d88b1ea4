"""Extract the main text of web pages using the line-block distribution algorithm (Chen Xin, 2010).

With the markup stripped, a page is a list of lines. Text length summed over a sliding window of lines rises sharply
where an article starts and drops where it ends, while staying low across menus and the gaps between containers.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.frames import with_arrow_columns
from playmart.llm.html_lines import Line, ParsedPage


def extract_main_text(
    pages: DataFrame, block_lines: int = 3, surge: int = 120
) -> DataFrame:
    """Add the article ``text`` extracted from each page's ``html``, one line per block, and its length ``n_chars``.

    The text starts where ``block_lines`` consecutive lines contain at least ``surge`` characters, and ends where they
    contain none; see :func:`select_main_lines`. Character references are decoded and whitespace within a block is
    collapsed to a single space. Pages are never truncated and are processed in linear time.

    Null or empty HTML, or HTML with no article, yields an empty string. Malformed markup is parsed on a best-effort
    basis. Rows are processed independently, so ids may be null or duplicated, and empty input produces empty output.
    Existing columns with the output names are overwritten.
    """
    return with_arrow_columns(
        pages,
        partial(_extract_batch, block_lines, surge),
        "text string, n_chars long",
        "html",
    )


def select_main_lines(lines: list[Line], block_lines: int, surge: int) -> list[str]:
    """Return the lines from the first through the last segment that reaches ``surge``, skipping zero-weight gaps.

    A line's weight is its count of non-link characters, or zero if it is mostly links. A segment starts at its first
    weighted line, so a short headline is kept. If no block reaches ``surge``, the highest block weight is the threshold.
    """
    weights = [
        len(line.text) - line.linked if 2 * line.linked < len(line.text) else 0
        for line in lines
    ]
    block_weights = [
        sum(weights[start : start + block_lines]) for start in range(len(weights))
    ] + [0]
    segments, segment_start = [], None
    for i, block_weight in enumerate(block_weights):
        if segment_start is None and block_weight and weights[i]:
            segment_start = i
        elif segment_start is not None and not block_weight:
            segments.append(slice(segment_start, i))
            segment_start = None
    threshold = min(surge, max(block_weights))
    dense_indices = [
        i
        for i, segment in enumerate(segments)
        if max(block_weights[segment]) >= threshold
    ]
    main_segments = (
        segments[dense_indices[0] : dense_indices[-1] + 1] if dense_indices else []
    )
    return [
        line.text for segment in main_segments for line in lines[segment] if line.text
    ]


def _extract_page_text(html: str, block_lines: int, surge: int) -> str:
    """Extract the main text. If none is found, retry keeping wrappers: a form or misnamed element may enclose the page."""
    page = ParsedPage(html)
    main_lines = select_main_lines(page.lines(), block_lines, surge)
    return "\n".join(
        main_lines
        or select_main_lines(page.lines(with_wrappers=True), block_lines, surge)
    )


def _extract_batch(block_lines: int, surge: int, htmls: pa.Array) -> list:
    pages = [
        (html or b"").decode(errors="replace")
        for html in htmls.cast(pa.binary()).to_pylist()
    ]
    texts = [_extract_page_text(page, block_lines, surge) for page in pages]
    return [texts, [len(text) for text in texts]]
