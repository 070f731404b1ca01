"""Table-backed stream history for results that arbitrarily late data may update.

A state store would have to retain every row indefinitely. Instead, history is partitioned by date and each micro-batch
reads only the periods relevant to its rows, so its cost does not grow with the age of the stream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName
from millrace.functions.times import add_seconds
from millrace.sources.datasets import literal_table
from millrace.streaming.sinks import read_sink, write_batch

PERIOD_COLUMN = "period_start"


@dataclass(frozen=True)
class HistoryTable:
    """A batch table subpartitioned by its `time` column truncated to `period` ("day" or "week")."""

    table: str
    time: str
    period: str = "day"

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return its rows as read back from the table."""
        with_period_df = batch_df.withColumn(PERIOD_COLUMN, self._period_of(self.time))
        return write_batch(
            with_period_df, self.table, batch_id, then_by=[PERIOD_COLUMN]
        ).drop(PERIOD_COLUMN)

    def around(
        self, df: DataFrame, time_col: str, before: float, after: float
    ) -> DataFrame:
        """Return history rows, with `batch_id`, from `before` seconds before to `after` seconds after any `time_col` in `df`.

        The time ranges are merged into a single range per period, and periods that no range overlaps are skipped.
        """
        history_df = read_sink(df.sparkSession, self.table)
        time_ranges = df.select(
            add_seconds(time_col, -before).alias("first"),
            add_seconds(time_col, after).alias("last"),
        )
        periods = F.sequence(
            self._period_of("first"),
            self._period_of("last"),
            F.expr(f"INTERVAL 1 {self.period}"),
        )
        time_ranges = time_ranges.withColumn(PERIOD_COLUMN, F.explode(periods)).groupBy(
            PERIOD_COLUMN
        )
        # There is only one row per period, so the result is small enough to collect and broadcast.
        period_bounds = time_ranges.agg(
            F.unix_micros(F.min("first")), F.unix_micros(F.max("last"))
        ).collect()
        bounds_df = F.broadcast(
            literal_table(
                df.sparkSession,
                period_bounds,
                f"{PERIOD_COLUMN} date, _first bigint, _last bigint",
            )
        )
        candidates_df = history_df.filter(
            F.col(PERIOD_COLUMN).isin([row[PERIOD_COLUMN] for row in period_bounds])
        ).join(bounds_df, PERIOD_COLUMN)
        is_in_range = F.unix_micros(self.time).between(F.col("_first"), F.col("_last"))
        return candidates_df.filter(is_in_range).drop(PERIOD_COLUMN, "_first", "_last")

    def _period_of(self, timestamp: ColumnOrName) -> Column:
        return F.date_trunc(self.period, timestamp).cast("date")
