"""Per-minute activity rollups over a wide-column table, with alerts on sudden volume drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import floor_time
from millrace.operators.ordered import with_neighbour
from millrace.plans.lineage import checkpoint
from millrace.sources.cells import replace_family, row_key, scan_prefix, to_cells

ROLLUP_FAMILY = "rollup_"


def roll_up_minutes(spark: SparkSession, table: str, prefix: str) -> DataFrame:
    """Count cells per minute for a row key prefix, write the counts back to `table`, and return the rollup cells.

    Counts for the same hour share the row key `hourly#<epoch milliseconds>`. They are stored in a dedicated column
    family that is overwritten on each run.
    """
    cells = scan_prefix(spark, table, prefix).filter(
        ~F.col("family").startswith(ROLLUP_FAMILY)
    )
    minute_counts = cells.groupBy(floor_time("cell_time", 60).alias("minute")).count()
    family = ROLLUP_FAMILY + prefix
    key = row_key(F.lit("hourly"), F.unix_millis(floor_time("minute", 3600)))
    replace_family(
        checkpoint(to_cells(minute_counts, key, family, "minute", {"count": "count"})),
        table,
        family,
    )
    return spark.table(table).filter(F.col("family") == family)


def flag_volume_drops(rollup: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Flag minutes from `roll_up_minutes` whose count is below `ratio` times that of the previous active minute."""
    minute_counts = rollup.selectExpr(
        "cell_time AS minute_start", "row_key", "bigint(cell_value) AS actions"
    )
    with_previous = with_neighbour(
        minute_counts, [], ["minute_start"], "actions", "previous_actions"
    )
    return with_previous.withColumn(
        "big_drop",
        (F.col("actions") < ratio * F.col("previous_actions")).eqNullSafe(True),
    )
