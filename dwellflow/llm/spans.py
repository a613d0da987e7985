"""Column expressions for text spans. A span has a ``kind`` and ``start`` and ``end`` offsets in code points.

All expressions run per row in the JVM, in roughly linear time in the text length and the number of spans.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string>>"

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated only once, even if `body` references it repeatedly or in nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an int array, including the initial 0. `combine` must be associative.

    Each append copies the array, so long arrays are scanned in chunks.
    """

    def append_next(acc: Column, item: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), item))

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(items, array(initial), append_next)

    def scan_from_prefixes(prefixes: Column, chunks: Column) -> Column:
        scanned = transform(
            chunks,
            lambda chunk, index: F.slice(
                scan(chunk, prefixes[index]), 2, _SCAN_CHUNK_SIZE
            ),
        )
        return array_prepend(flatten(scanned), 0)

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        return let(
            scan(totals, lit(0)), lambda prefixes: scan_from_prefixes(prefixes, chunks)
        )

    def scan_array(items: Column) -> Column:
        chunk_starts = sequence(lit(1), size(items), lit(_SCAN_CHUNK_SIZE))
        chunks = transform(
            chunk_starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )
        return when(size(items) <= _SCAN_CHUNK_SIZE, scan(items, lit(0))).otherwise(
            let(chunks, scan_chunks)
        )

    return let(values, scan_array)


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans, with the matched text as ``value``.

    The pattern must not produce zero-length matches.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(
            lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return zip_with(values, F.slice(ends, 2, size(values)), build_span)

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: when(size(values) > 0, locate_matches(values)).otherwise(
            empty_spans()
        ),
    )


def with_values(spans: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Set each span's ``value`` to the result of calling `value_fn` on that span."""
    return transform(spans, lambda span: span.withField("value", value_fn(span)))


def empty_spans() -> Column:
    return array().cast(SPANS_SCHEMA)


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""

    def with_sort_key(span: Column, index: Column) -> Column:
        return struct(
            span.start.alias("start"), index.alias("index"), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key)).span


def count_by_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``value``. Overlapping spans are merged and use the first span's value."""

    def apply_replacements(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            content = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            return when(
                span.start >= max_ends[index],
                concat(slice_text(max_ends[index], span.start), span.value),
            )

        segments = transform(sorted_spans, build_segment)
        return concat(
            array_join(segments, ""), slice_text(element_at(max_ends, -1), length(text))
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans.end, lambda a, b: greatest(a, b))
        # UTF-32 is fixed-width, so a substring can be located without scanning the preceding text.
        return let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                max_ends, lambda ends: apply_replacements(utf32, sorted_spans, ends)
            ),
        )

    return let(
        spans,
        lambda matches: when(
            size(matches) > 0, let(sort_by_start(matches), replace_sorted)
        ).otherwise(text),
    )
