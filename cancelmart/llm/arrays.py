"""Find and replace text spans with built-in Spark functions, in near-linear time.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_PAGE_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is reused or used inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers in O(log n) steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, nvl(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        last_step = log2(size(values) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost non-overlapping match.

    The pattern must not produce empty matches.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(matches, prefix_scan(strides, add), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def split_into_pages(text: Column) -> Column:
    """Split text into fixed-size pages for `paged_substring`.

    A plain substring would scan from the start of the text on every call.
    """
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the text in [`start`, `end`). `start` must be >= 0; `end` may exceed its length."""
    first_page, last_page = (
        (offset / _PAGE_CHARS).cast("int") for offset in (start, end)
    )
    page_text = array_join(
        transform(sequence(first_page, last_page), lambda i: get(pages, i)), ""
    )
    return substring(page_text, start % _PAGE_CHARS + 1, end - start)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace (`start`, `end`, `replacement`) spans, which must be sorted by `start`.

    Overlapping spans are merged and use the first span's replacement.
    """

    def apply_replacements(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = nvl(get(max_ends, index - 1), lit(0))
            preceding_text = paged_substring(pages, prev_end, span["start"])
            return when(
                span["start"] >= prev_end, concat(preceding_text, span["replacement"])
            )

        suffix = paged_substring(pages, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    replaced = let(
        split_into_pages(text),
        lambda pages: let(max_ends, lambda ends: apply_replacements(pages, ends)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
