"""Find and replace text spans within each row using built-in Spark expressions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
_CHUNK_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of counts in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return let(values, scan)


def find_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the `start`, `end`, `kind` and `value` of each match with a non-null kind.

    Matches are leftmost and non-overlapping, and must not be empty. Offsets are zero-based code
    point positions, derived from the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, kinds: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.transform(
            prefix_scan(lengths, add),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                kinds[i].alias("kind"),
                matches[i].alias("value"),
            ),
        )
        classified_spans = F.filter(spans, lambda span: span["kind"].isNotNull())
        return F.when(F.exists(kinds, F.isnotnull), classified_spans).otherwise(
            F.array().cast(_SPAN_ARRAY_TYPE)
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, classify), lambda kinds: build_spans(matches, kinds)
        ),
    )


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each [`start`, `end`) span with `marker`, merging overlapping or adjacent spans."""

    def rebuild_text(sorted_spans: Column, chunks: Column, max_ends: Column) -> Column:
        # Spark scans from the start of a string to find an offset, so slice short chunks instead.
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substring(chunk_text, start % _CHUNK_SIZE + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            starts_new_range = (i == 0) | (span["start"] > prev_end)
            return F.when(
                starts_new_range,
                F.concat(slice_text(prev_end, span["start"]), F.lit(marker)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        chunks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
        max_ends_expr = prefix_scan(sorted_spans["end"], F.greatest)
        new_text = let(
            chunks_expr,
            lambda chunks: let(
                max_ends_expr,
                lambda max_ends: rebuild_text(sorted_spans, chunks, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, new_text).otherwise(text)

    return let(F.sort_array(spans), replace_sorted_spans)
