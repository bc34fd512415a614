"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

After stripping markup, text lengths are summed over a sliding window of lines. This text density rises sharply
at the start of an article and drops to zero at its end, while menus and captions produce only small peaks.
Spans that reach a density threshold are kept up to the next zero. Extraction is map-only, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillscope.llm.columns import text_or_empty
from tillscope.llm.html_lines import Line, iter_candidate_parses


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and thresholds for line-block extraction."""

    # Window size in lines. This many consecutive lines without text end a span.
    window: int = 3
    # Density threshold in characters, clamped between these fractions of the page's maximum window sum.
    surge: int = 120
    peak_shares: tuple[float, float] = (0.25, 0.5)
    # Restrict extraction to article or main elements if they hold more than this fraction of the page's text.
    declared_share: float = 0.2


def extract_main_text(
    pages_df: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    config: LineBlockConfig | None = None,
) -> DataFrame:
    """Add each page's main text as ``text_column``, replacing any existing column of that name.

    Blocks are joined in document order with a space. Null, empty or boilerplate-only pages give an empty string.
    The whole page is parsed, in time linear in its length. All rows are returned, including duplicates.
    """
    config = config or LineBlockConfig()

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), config) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages_df.withColumn(
        text_column, extract_text_udf(text_or_empty(html_column))
    )


def extract_page_text(html: str, config: LineBlockConfig) -> str:
    """Extract the main text of one page by concatenating its content spans."""
    lines = _restrict_to_declared_content(
        _select_article_lines(html, config.surge), config.declared_share
    )
    spans = find_content_spans([line.weight for line in lines], config)
    return " ".join(
        line.text for start, stop in spans for line in lines[start:stop] if line.text
    )


def find_content_spans(
    weights: Sequence[int], config: LineBlockConfig
) -> Iterator[tuple[int, int]]:
    """Yield ``start, stop`` line indices for each span whose window sums reach the threshold before dropping to zero.

    A span starts at its first non-zero window sum, so a short title stays with the paragraphs that follow it.
    """
    window_sums = [
        sum(weights[max(window_end + 1 - config.window, 0) : window_end + 1])
        for window_end in range(len(weights) + config.window)
    ]
    lower_bound, upper_bound = (
        fraction * max(window_sums) for fraction in config.peak_shares
    )
    threshold = max(min(config.surge, upper_bound), lower_bound, 1)
    span_start, reached_threshold = 0, False
    for window_end, window_sum in enumerate(window_sums):
        reached_threshold |= window_sum >= threshold
        if window_sum == 0:
            if reached_threshold:
                yield span_start, window_end + 1 - config.window
            span_start = window_end + 1
            reached_threshold = False


def _select_article_lines(html: str, min_chars: int) -> list[Line]:
    """Return the strictest parse with declared content or ``min_chars`` of text, else the first with any text."""
    fallback_lines: list[Line] = []
    for lines in iter_candidate_parses(html):
        text_lines = [line for line in lines if line.weight]
        if (
            any(line.declared for line in text_lines)
            or sum(line.weight for line in text_lines) >= min_chars
        ):
            return lines
        if text_lines and not fallback_lines:
            fallback_lines = lines
    return fallback_lines


def _restrict_to_declared_content(
    lines: list[Line], declared_share: float
) -> list[Line]:
    """Keep only declared content if its fraction of the page's text exceeds ``declared_share``.

    Each run of other lines collapses to one blank line so that markup alone does not end a span.
    """
    if sum(line.weight for line in lines if line.declared) <= declared_share * sum(
        line.weight for line in lines
    ):
        return lines
    runs = groupby(lines, lambda line: line.declared and bool(line.text))
    return [
        line
        for is_content, run in runs
        for line in (run if is_content else [Line("", 0, False)])
    ]
