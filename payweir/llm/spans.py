"""Spark SQL expressions for locating and redacting regex matches.

A span is a struct with at least ``kind``, ``start`` and an exclusive ``end``. Offsets are
zero-based code point positions. All expressions run in near-linear time in the text length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
CONTEXT_CHARS = 48

_CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body's lambdas reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan for an associative operation in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(exponents, items, scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Return spans for the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Each span also includes the matched ``value`` and
    the context ``before`` and ``after`` it, which stops at adjacent matches. Spans sort by
    ``start`` and then ``rank``.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_spans(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def select_span_fields(spans: Column) -> Column:
    """Select only the ``kind``, ``start`` and ``end`` fields of each span."""
    fields = ("kind", "start", "end")
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted; overlapping spans share a marker."""

    def replace_spans(bound_spans: Column, chunks: Column, max_ends: Column) -> Column:
        # Seeking to a code point requires a linear scan, so start from the nearest chunk.
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            joined = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
            return F.substring(joined, start % _CHUNK_CHARS + 1, end - start)

        def render_segment(span: Column, i: Column) -> Column:
            marker = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), marker),
            )

        tail = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(bound_spans, render_segment), ""), tail
        )

    def redact(bound_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(bound_spans.end, 0), F.greatest)
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
        redacted = let(
            chunks,
            lambda parts: let(
                max_ends, lambda ends: replace_spans(bound_spans, parts, ends)
            ),
        )
        return F.when(F.size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, redact)
