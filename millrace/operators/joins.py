"""Joins that `DataFrame.join` does not support directly, or supports only by comparing all pairs of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_of, record
from millrace.operators.ordered import PrefixScan, prefix_scan
from millrace.plans.shaping import task_count


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    defaults: Mapping | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup `table` with one row per key, using null-safe equality.

    `defaults` apply only to unmatched keys; nulls stored in the table stay null.

    Spark broadcasts the table if it is under the session's broadcast threshold and shuffles both sides otherwise.
    The null-safe condition gives each side its own shuffle even when `table` was just aggregated by the same keys,
    which lets adaptive query execution (AQE) split a skewed key of `df` across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = table.withColumnsRenamed(aliases).withColumn("_listed", F.lit(True))
    joined = df.join(
        lookup, [F.equal_null(key, alias) for key, alias in aliases.items()], how
    )
    if defaults:
        joined = joined.withColumns(
            {
                name: F.nvl2("_listed", name, F.lit(value))
                for name, value in defaults.items()
            }
        )
    return joined.drop("_listed", *aliases.values())


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of `totals` to every row using a scalar subquery. `totals` must have at most one row."""
    enriched = df.withColumn(
        "_totals", totals.select(F.struct(*totals.columns)).scalar()
    )
    return enriched.select(*df.columns, "_totals.*")


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted inner join that spreads each key across tasks, for keys with many rows on both sides.

    AQE detects skew by input size, so it misses keys with few input rows but a very large join output.
    """
    num_salts = task_count(left.sparkSession)
    salted = left.withColumn(
        "_share", F.pmod(F.hash(*left.columns), F.lit(num_salts))
    ).repartition(num_salts, key, "_share")
    replicated = right.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_share"]).drop("_share")


def as_of_join(
    df: DataFrame, history: DataFrame, on: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the latest `history` row with the same keys whose `on` is at or before its own.

    The distinct probe values are unioned with the history and scanned once, so the cost scales with the sum of the
    input sizes instead of their product.
    """
    value_cols = [name for name in history.columns if name not in (*keys, on)]
    entries = history.filter(F.isnotnull(on)).select(
        *keys, on, F.struct(on, *value_cols).alias("_entry")
    )
    timeline = _merge_probes_and_entries(df, entries, [*keys, on])
    scanned = prefix_scan(
        timeline, keys, [on], _earlier=PrefixScan("max", "_entry")
    ).filter("_wanted")
    matches = scanned.withColumn("_entry", F.coalesce("_entry", "_earlier"))
    return lookup_join(
        df,
        matches.select(*keys, on, *[f"_entry.{name}" for name in value_cols]),
        [*keys, on],
    )


def nearest_angle_join(
    df: DataFrame,
    candidates: DataFrame,
    on: str,
    keys: Sequence[str],
    period: float = 360.0,
) -> DataFrame:
    """Join each row to the same-key candidate with the nearest angle `on`, adding the circular distance `angle_gap`.

    Ties go to the candidate with the greatest remaining columns. Only the two neighbours in angle order are compared;
    each key's first and last candidates are replicated one period away to handle wraparound.
    """
    value_cols = [name for name in candidates.columns if name not in (*keys, on)]
    angle = F.pmod(F.col(on), F.lit(period))
    entry = record(angle=angle, row=F.struct(*value_cols))
    entries = candidates.filter(F.isnotnull(on)).select(*keys, entry.alias("_entry"))

    def shift_angle(endpoint: Column, offset: float) -> Column:
        return endpoint.withField("angle", endpoint["angle"] + offset)

    first = F.max_by("_entry", F.struct(-F.col("_entry.angle"), "_entry.row"))
    last = F.max("_entry")
    wraparound = entries.groupBy(*keys).agg(
        F.array(shift_angle(first, period), shift_angle(last, -period)).alias("_ends")
    )
    padded = entries.unionByName(
        wraparound.select(*keys, F.explode("_ends").alias("_entry"))
    )
    probes = df.withColumn("_angle", angle)
    merged = _merge_probes_and_entries(
        probes, padded.withColumn("_angle", F.col("_entry.angle")), [*keys, "_angle"]
    )
    scanned = prefix_scan(
        merged,
        keys,
        ["_angle"],
        _below=PrefixScan("max", "_entry"),
        _above=PrefixScan("min", "_entry", following=True),
    )
    neighbours = F.array_compact(F.array("_below", "_entry", "_above"))
    scored = F.transform(
        neighbours,
        lambda x: record(closeness=-F.abs(x["angle"] - F.col("_angle")), row=x["row"]),
    )
    nearest = scanned.filter("_wanted AND _angle IS NOT NULL").withColumn(
        "_best", F.array_max(scored)
    )
    matches = nearest.select(
        *keys, "_angle", "_best.row.*", F.abs("_best.closeness").alias("angle_gap")
    )
    return lookup_join(probes, matches, [*keys, "_angle"]).drop("_angle")


def box_join(
    left: DataFrame,
    left_box: str,
    right: DataFrame,
    right_box: str,
    cell_size: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Spatially join rows with equal `keys` whose bounding boxes overlap or touch.

    Each box is exploded into the grid cells it covers, and only boxes in the same cell are compared. Pairs that share
    several cells are deduplicated by keeping the cell containing the south-west corner of their intersection. Choose
    a `cell_size` close to the size of the larger boxes.
    """

    def to_cell(coordinate: Column) -> Column:
        return F.floor(coordinate / cell_size)

    def explode_cells(df: DataFrame, box: Column) -> DataFrame:
        exploded = df.withColumn(
            "_cell_y",
            F.explode(F.sequence(to_cell(box["south"]), to_cell(box["north"]))),
        )
        return exploded.withColumn(
            "_cell_x", F.explode(F.sequence(to_cell(box["west"]), to_cell(box["east"])))
        )

    a, b = F.col(left_box), F.col(right_box)
    intersects_in_cell = all_of(
        (a[low] <= b[high])
        & (b[low] <= a[high])
        & (to_cell(F.greatest(a[low], b[low])) == F.col(axis))
        for axis, low, high in (
            ("_cell_y", "south", "north"),
            ("_cell_x", "west", "east"),
        )
    )
    pairs = explode_cells(left, a).join(
        explode_cells(right, b), [*keys, "_cell_y", "_cell_x"]
    )
    return pairs.filter(intersects_in_cell).drop("_cell_y", "_cell_x")


def _merge_probes_and_entries(
    probes: DataFrame, entries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Union both inputs into one row per group, with its maximum `_entry` and a `_wanted` flag if it has a probe."""
    flagged_probes = probes.select(*group_cols, F.lit(True).alias("_wanted"))
    unioned = entries.unionByName(flagged_probes, allowMissingColumns=True)
    return unioned.groupBy(*group_cols).agg(
        F.max("_entry").alias("_entry"), F.bool_or("_wanted").alias("_wanted")
    )
