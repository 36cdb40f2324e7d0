"""Extract the main text of web pages using the line-block distribution algorithm.

Once markup is stripped, the main content is a run of lines with high text density, while boilerplate is sparse. Text
lengths are summed over a sliding window of lines. A content span is a run of nonzero window sums in which at least one
sum reaches a threshold (a surge). The text of every content span is extracted.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spindlecast.llm.markup import Line, StrippedPage
from spindlecast.llm.tasks import Columns, map_texts, sanitize_text

WINDOW_LINES = 3

# Content threshold, as a fraction of the page's maximum window sum before the article bonus.
SURGE_SHARE = 1 / 3

# Cap on the threshold: a window with this many characters, about a short paragraph, always counts as content.
_MAX_SURGE_THRESHOLD = 200

# Lines with more than this fraction of their text in links are treated as navigation and count as zero length.
_MAX_LINK_DENSITY = 0.6

# Added to the length of a line inside an `article` element so that it always exceeds the threshold.
_ARTICLE_BONUS = 2000


def extract_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    threshold_ratio: float = SURGE_SHARE,
) -> DataFrame:
    """Return page_id, url, `text` and `n_chars` (length in code points) for each row of `pages` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. Null html and boilerplate-only pages produce empty text. Each page is processed independently and in
    full, without a shuffle, so null and duplicate ids and urls pass through. Equally dense spans are all kept.
    Other columns are ignored, and empty input returns an empty result.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            main_text(StrippedPage(html).lines, window_lines, threshold_ratio)
            for html in batch["html"].to_pylist()
        ]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return map_texts(
        input_df,
        extract_batch,
        "page_id long, url string, text string, n_chars long",
        text="html",
    )


def main_text(
    lines: Sequence[Line],
    window_lines: int = WINDOW_LINES,
    threshold_ratio: float = SURGE_SHARE,
) -> str:
    """Return the concatenated text of all content spans."""
    lines = list(_pad_articles(lines, window_lines))
    lengths = list(map(_counted_length, lines))
    threshold = min(
        threshold_ratio * max(_window_sums(lengths, window_lines)), _MAX_SURGE_THRESHOLD
    )
    weights = [
        length and length + _ARTICLE_BONUS * line.in_article
        for length, line in zip(lengths, lines)
    ]
    content_lines = []
    for start, end in _find_content_spans(
        _window_sums(weights, window_lines), threshold
    ):
        text_start = next(i for i in range(start, end) if lengths[i])
        content_lines += lines[text_start:end]
    return "\n\n".join(line.text for line in content_lines if line.text)


def _pad_articles(lines: Sequence[Line], window_lines: int) -> Iterator[Line]:
    """Yield the lines, padding each `article` with `window_lines` empty lines and dropping empty lines inside it."""
    for in_article, group in groupby(lines, key=lambda line: line.in_article):
        yield from (line for line in group if line.text or not in_article)
        yield from [Line("", 0, False)] * window_lines


def _counted_length(line: Line) -> int:
    if not line.text or line.link_chars > _MAX_LINK_DENSITY * len(line.text):
        return 0
    return len(line.text)


def _window_sums(lengths: Sequence[int], window_lines: int) -> list[int]:
    return [
        sum(lengths[start : start + window_lines]) for start in range(len(lengths) + 1)
    ]


def _find_content_spans(
    window_sums: Sequence[float], threshold: float
) -> Iterator[tuple[int, int]]:
    start, reached_threshold = 0, False
    for i, total in enumerate(window_sums):
        if total == 0:
            if reached_threshold:
                yield start, i
            start, reached_threshold = i + 1, False
        elif total >= threshold:
            reached_threshold = True
