"""Epoch-aligned time windows for batch or streaming DataFrames. Window starts are inclusive and ends are exclusive."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import floor_time, add_seconds
from millrace.operators.custom import MergeableAggregate
from millrace.operators.joins import lookup_join
from millrace.streaming.history import HistoryTable

NUM_SALT_BUCKETS = 4096


def aggregate_by_window(
    df: DataFrame,
    time: str,
    seconds: int,
    slide: float | None = None,
    keys: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return `window_start` and the aggregates per key and non-empty window. Omit `slide` for tumbling windows."""
    window = F.window(time, f"{seconds} seconds", f"{slide or seconds} seconds")
    aggregated_df = df.groupBy(*keys, window).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated_df.select(
        *keys, F.col("window.start").alias("window_start"), *aggregates
    )


def deduplicate_within_watermark(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a watermarked stream by `key`. Salting prevents a hot key from overloading a single task."""
    salted_df = stream_df.withColumn("_salt", F.floor(F.rand(0) * NUM_SALT_BUCKETS))
    return (
        salted_df.dropDuplicatesWithinWatermark([key, "_salt"])
        .dropDuplicatesWithinWatermark([key])
        .drop("_salt")
    )


def count_distinct_with_lateness(
    df: DataFrame,
    key: str,
    time: str,
    seconds: int,
    allowed_lateness: timedelta,
    output_col: str,
) -> DataFrame:
    """Count distinct `key`s per tumbling window, evicting its state once event time is `allowed_lateness` past its end.

    The watermark is defined on the window start rather than on each row's event time, so all rows in a window share
    the same late-data cutoff during both deduplication and aggregation. The watermark column is clamped to stay above
    the epoch, which is Spark's initial watermark.
    """
    windowed_df = df.select(key, floor_time(time, seconds).alias("window_start"))
    windowed_df = windowed_df.withColumn(
        "clock", F.greatest("window_start", F.timestamp_seconds(F.lit(1)))
    )
    watermarked_df = windowed_df.withWatermark(
        "clock", f"{seconds + allowed_lateness.total_seconds()} seconds"
    )
    deduplicated_df = deduplicate_within_watermark(watermarked_df, key)
    return (
        deduplicated_df.groupBy("window_start", "clock")
        .agg(F.count("*").alias(output_col))
        .drop("clock")
    )


@dataclass(frozen=True)
class SlidingPanes:
    """Computes a mergeable aggregate as column `name` over windows of `seconds` that start every `slide` seconds.

    Rows are pre-aggregated once into panes one slide long, regardless of how many windows overlap them. A stream that
    persists its panes in a `HistoryTable` can update any window for arbitrarily late data without streaming state.
    """

    seconds: int
    slide: float
    aggregate: MergeableAggregate
    name: str
    keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.seconds % self.slide:
            raise ValueError(
                f"A window of {self.seconds} seconds is no whole number of {self.slide}-second slides"
            )

    def panes(self, df: DataFrame, time: str) -> DataFrame:
        """Compute partial aggregates per key and `pane_start`, skipping rows where `time` is null."""
        bucketed_df = df.filter(F.isnotnull(time)).withColumn(
            "pane_start", floor_time(time, self.slide)
        )
        return self.aggregate.partials(bucketed_df, [*self.keys, "pane_start"])

    def windows(self, panes_df: DataFrame) -> DataFrame:
        """Merge panes into one row per key and non-empty window, with `window_start`, `window_end` and the result."""
        merged_df = self.aggregate.results(
            self._covered(panes_df), [*self.keys, "window_end"], self.name
        )
        window_start = add_seconds("window_end", -self.seconds).alias("window_start")
        return merged_df.select(*self.keys, window_start, "window_end", self.name)

    def revise(
        self,
        batch_df: DataFrame,
        time: str,
        table: str,
        batch_id: int,
        period: str = "day",
    ) -> DataFrame:
        """Add a micro-batch's panes to the history `table` and return the updated result for each affected window."""
        history = HistoryTable(table, "pane_start", period)
        new_panes_df = history.add(self.panes(batch_df, time), batch_id)
        if batch_id == 0:
            return self.windows(new_panes_df)
        overlap_seconds = self.seconds - self.slide
        return self.outdated(
            self.windows(
                history.around(
                    new_panes_df, "pane_start", overlap_seconds, overlap_seconds
                )
            ),
            new_panes_df,
        )

    def outdated(self, df: DataFrame, new_panes_df: DataFrame) -> DataFrame:
        """Filter `df` to rows whose key and `window_end` match a window containing a pane from `new_panes_df`."""
        affected_windows_df = (
            self._covered(new_panes_df).select(*self.keys, "window_end").distinct()
        )
        return lookup_join(
            df, affected_windows_df, affected_windows_df.columns, how="left_semi"
        )

    def _covered(self, panes_df: DataFrame) -> DataFrame:
        first_end = add_seconds("pane_start", self.slide)
        last_end = add_seconds("pane_start", self.seconds)
        window_ends = F.sequence(
            first_end, last_end, F.expr(f"INTERVAL {self.slide} SECONDS")
        )
        return panes_df.withColumn("window_end", F.explode(window_ends))
