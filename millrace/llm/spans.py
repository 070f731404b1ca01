"""Utilities for half-open `[start, stop)` spans of a document, measured in bytes, words or lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per `doc_id` with a sorted `spans` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = spans.withColumn(
        "opens",
        F.when(
            prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
        ),
    )
    merged = with_group_starts.select(
        "doc_id", F.max("opens").over(doc_window).alias("start"), "stop"
    )
    merged = merged.groupBy("doc_id", "start").agg(F.max("stop").alias("stop"))
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans as a bigint."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in `[0, length)` not covered by `spans`, which must be sorted and disjoint. Gaps may be empty."""
    starts = F.array_prepend(spans["stop"], F.lit(0))
    stops = F.array_append(spans["start"], length)
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )


def remove_lines(text: Column, spans: Column) -> Column:
    """Remove the lines covered by the sorted `spans`. The text is unchanged if `spans` is empty or null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.transform(
            complement_spans(spans, F.size(lines)),
            lambda gap: F.slice(lines, gap.start + 1, gap.stop - gap.start),
        )
        return F.array_join(F.flatten(remaining), "\n")

    # Pass the lines as a lambda argument so the text is split once instead of once per gap.
    return F.when(
        F.size(spans) > 0,
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0],
    ).otherwise(text)
