"""Parallel reader for multiline CSV files that are too large for a single task.

Spark either reads such a file in one task or breaks its multiline records. This module reads it as
lines, in input splits. A split may begin inside a quoted field, so its quote state is tracked for
both possible start states; one summary row per split is then enough to resolve the actual state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from erario.errors import SourceError
from erario.functions import csv_text
from erario.operators.reuse import materialize

# Whether a segment of lines ends inside a quoted field, given that it starts outside or inside one.
_FROM_OUTSIDE = "open_from_outside"
_FROM_INSIDE = "open_from_inside"

_SPLIT_KEYS = ["path", "split"]

MAX_RECORD_BYTES = 64 * 2**20


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEYS).orderBy("position")


def _accumulate_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate both possible quote states from the start of the window through each segment.

    A segment preserves the state, flips it, or resets it to a fixed value. The result is the last
    reset value, or else the assumed start state, with all subsequent flips applied.
    """
    outside = F.col(_FROM_OUTSIDE)
    inside = F.col(_FROM_INSIDE)
    flipped = F.col("flipped")
    reset = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    parity_df = segments.withColumn(
        "flipped", F.count_if(outside & ~inside).over(window) % 2 == 1
    )
    return parity_df.withColumns(
        {
            _FROM_OUTSIDE: F.coalesce(reset, F.lit(False)) != flipped,
            _FROM_INSIDE: F.coalesce(reset, F.lit(True)) != flipped,
        }
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's start quote state (`starts_inside`), `first_record_no` and `charset`."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        *(
            F.max_by(name, "position").alias(name)
            for name in (_FROM_OUTSIDE, _FROM_INSIDE)
        ),
        F.count_if(F.col("is_filled") & ~F.col(_FROM_OUTSIDE)).alias(
            "ends_from_outside"
        ),
        F.count_if(F.col("is_filled") & ~F.col(_FROM_INSIDE)).alias("ends_from_inside"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("split")
    record_count = F.when(F.col("starts_inside"), F.col("ends_from_inside")).otherwise(
        F.col("ends_from_outside")
    )
    return (
        _accumulate_quote_states(splits, ordered_window)
        .withColumn(
            "starts_inside", F.lag(_FROM_OUTSIDE, default=False).over(ordered_window)
        )
        .select(
            *_SPLIT_KEYS,
            "starts_inside",
            (F.sum(record_count).over(ordered_window) - record_count).alias(
                "first_record_no"
            ),
            csv_text.charset_name(F.bool_and("is_utf8").over(file_window)).alias(
                "charset"
            ),
        )
    )


def _strip_line_ending(in_quotes: Column) -> Column:
    """Strip the CR of a CRLF line ending, unless the line break is inside a quoted field."""
    line = F.col("line")
    ends_in_crlf = ~in_quotes & F.endswith(line, F.lit(b"\r"))
    return F.when(ends_in_crlf, F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(
        line
    )


def reassemble_records(
    text_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Reassemble lines into CSV records: `path`, `charset`, `record_no` and `record` as bytes.

    `text_df` is the output of `spark.read.text` with LF as the line separator. The header has
    `record_no` 0. An unclosed quote could turn the rest of a file into one record, so a multiline
    record larger than `max_record_bytes` raises `SourceError`.
    """
    line = F.col("value")
    lines = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        # Only the order within a split matters, and each split is read sequentially by one task.
        F.monotonically_increasing_id().alias("position"),
        line.cast("binary").alias("line"),
        (~line.isin("", "\r")).alias("is_filled"),
        F.is_valid_utf8(line).alias("is_utf8"),
        csv_text.ends_inside_quotes(line, starts_inside=False).alias(_FROM_OUTSIDE),
        csv_text.ends_inside_quotes(line, starts_inside=True).alias(_FROM_INSIDE),
    )
    lines = _accumulate_quote_states(lines, _split_window())

    starts_inside = F.col("starts_inside")
    in_quotes = F.when(starts_inside, F.col(_FROM_INSIDE)).otherwise(
        F.col(_FROM_OUTSIDE)
    )
    prev_in_quotes = F.coalesce(F.lag(in_quotes).over(_split_window()), starts_inside)
    record_offset = F.count_if(~in_quotes).over(_split_window()) - (~in_quotes).cast(
        "long"
    )
    numbered_df = (
        lines.join(_resolve_split_start_states(lines), _SPLIT_KEYS)
        .filter(in_quotes | F.col("is_filled"))
        .withColumns(
            {
                "record_no": F.col("first_record_no") + record_offset,
                "kind": F.when(in_quotes | prev_in_quotes, "part").otherwise("whole"),
                "record": _strip_line_ending(in_quotes),
            }
        )
    )

    keys = ["path", "charset", "record_no"]
    staged_df = materialize(
        numbered_df.select(*keys, "record", "split", "position", "kind"),
        "csv-lines",
        by="kind",
    )

    # Only the few lines that belong to multiline records are shuffled a second time.
    fragments = staged_df.filter(F.col("kind") == "part").groupBy(*keys)
    sizes_df = fragments.agg(F.sum(F.length("record") + 1).alias("size"))
    if oversized := sizes_df.filter(F.col("size") > max_record_bytes).first():
        raise SourceError(
            f"record {oversized.record_no} of {oversized.path} has an unclosed quote"
        )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "position", "record"))
    )["record"]
    full_record = F.array_join(sorted_lines.cast("array<string>"), "\n").cast("binary")
    merged = fragments.agg(full_record.alias("record"))
    return (
        staged_df.filter(F.col("kind") == "whole")
        .select(*merged.columns)
        .unionByName(merged)
    )
