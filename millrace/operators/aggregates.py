"""Grouped aggregations. Each uses map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.hashing import row_digest
from millrace.functions.numeric import bucketize, rounded_ratio
from millrace.operators.joins import lookup_join, with_totals
from millrace.operators.ordered import PrefixScan, number_rows, prefix_scan
from millrace.operators.ranking import top_k_per_group
from millrace.operators.reshape import stack
from millrace.sources.datasets import literal_table


def conditional_rate(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    output_cols: Sequence[str] = ("rows", "matches", "rate"),
) -> DataFrame:
    """Return the row count, the count matching `condition` and the match rate per key, named by `output_cols`."""
    rows_col, matches_col, rate_col = output_cols
    counts = df.groupBy(*keys).agg(
        F.count("*").alias(rows_col), F.count_if(condition).alias(matches_col)
    )
    return counts.withColumn(rate_col, F.try_divide(matches_col, rows_col))


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_max_cols: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return duplicated keys with their row count (`num_records`) and distinct row count (`distinct_records`).

    `min_max_cols` maps additional columns to the output names for their minimum and maximum.
    """
    min_max_cols = min_max_cols or {}
    versions = df.groupBy(
        *keys, *min_max_cols, row_digest(*df.columns).alias("_digest")
    ).agg(F.count("*").alias("_copies"))
    min_max_aggs = [
        agg(column).alias(name)
        for column, names in min_max_cols.items()
        for agg, name in zip((F.min, F.max), names)
    ]
    count_aggs = [
        F.sum("_copies").alias("num_records"),
        F.count("*").alias("distinct_records"),
    ]
    return (
        versions.groupBy(*keys)
        .agg(*count_aggs, *min_max_aggs)
        .filter("num_records > 1")
    )


def first_values(df: DataFrame, keys: Sequence[str], column: str, k: int) -> DataFrame:
    """Return each key's distinct non-null count (`num_values`) and its `k` smallest values, sorted (`first_values`).

    The top-k filter runs before `collect_list`, so no task holds all the values of a large group.
    """
    values = df.filter(F.isnotnull(column)).select(*keys, column).distinct()
    top_k = top_k_per_group(values, keys, [column], k, "_rank").groupBy(*keys)
    value_lists = top_k.agg(F.sort_array(F.collect_list(column)).alias("first_values"))
    return lookup_join(
        values.groupBy(*keys).agg(F.count("*").alias("num_values")), value_lists, keys
    )


def cogroup(
    keys: Sequence[str], dfs: Mapping[str, DataFrame], page_size: int = 0
) -> DataFrame:
    """Group several DataFrames by key, collecting each into a sorted, possibly empty struct array named as in `dfs`.

    By default there is one output row per key. Set `page_size` to paginate groups of any size across rows with a
    zero-based `page` number. Exact duplicate rows may then fall on either side of a page boundary.
    """

    def pack_rows(name: str, df: DataFrame) -> DataFrame:
        packed = df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))
        if not page_size:
            return packed
        return number_rows(packed, [name], "page", keys, first=0).withColumn(
            "page", F.expr(f"page div {page_size}")
        )

    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(pack_rows, dfs, dfs.values()),
    )
    groups = unioned.groupBy(*keys, "page") if page_size else unioned.groupBy(*keys)
    return groups.agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in dfs])


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, num_buckets: int
) -> DataFrame:
    """Return `num_buckets + 1` exact quantiles of each key's non-null values, with a zero-based `boundary` index.

    Boundary i is the smallest value with at least i / `num_buckets` of the key's `rows` at or below it. Unlike
    `percentile`, this never collects a key's values in one task.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("equal"))
    )
    cumulative = prefix_scan(
        counts,
        keys,
        [column],
        less=PrefixScan("sum", "equal"),
        more=PrefixScan("sum", "equal", following=True),
    )
    boundary_ranges = cumulative.fillna(0, ["less", "more"]).selectExpr(
        *keys,
        column,
        "less + equal + more AS rows",
        f"IF(less = 0, 0, less * {num_buckets} DIV rows + 1) AS lowest",
        f"(less + equal) * {num_buckets} DIV rows AS highest",
    )
    boundary_expr = "explode(sequence(int(lowest), int(highest))) AS boundary"
    return boundary_ranges.filter("lowest <= highest").selectExpr(
        *keys, "rows", boundary_expr, column
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    output_col: str,
    descending: bool = True,
) -> DataFrame:
    """Rank rows by `score` within each key, for groups of any size. Ties share a rank and leave gaps, as in SQL RANK."""
    tie_counts = df.groupBy(*keys, score).agg(F.count("*").alias("_tied"))
    cumulative = prefix_scan(
        tie_counts,
        keys,
        [F.desc(score) if descending else F.asc_nulls_last(score)],
        _ahead=PrefixScan("sum", "_tied"),
    )
    return lookup_join(
        df,
        cumulative.select(*keys, score, (F.zeroifnull("_ahead") + 1).alias(output_col)),
        [*keys, score],
    )


def equal_frequency_counts(
    df: DataFrame, relative_errors: Mapping[str, float], num_bins: int
) -> DataFrame:
    """Build an approximate equal-frequency histogram per column: `feature`, `bin_no`, `lower_edge` and exact `rows`.

    `relative_errors` maps each column to the rank error allowed in its bin edges, as a fraction of its values. Edges
    may repeat, and the bins between repeated edges are empty.
    """
    probabilities = [i / num_bins for i in range(1, num_bins)]
    sketches = [
        F.concat(
            F.array(F.min(name)),
            F.percentile_approx(name, probabilities, round(10 / error)),
        ).cast("array<double>")
        for name, error in relative_errors.items()
    ]
    # Quantile sketches depend on merge order, so collect the edges once before counting rows against them.
    bin_edges = dict(zip(relative_errors, df.agg(*sketches).first()))
    bins = literal_table(
        df.sparkSession,
        [
            (name, i, edges[i] if edges else None)
            for name, edges in bin_edges.items()
            for i in range(num_bins)
        ],
        "feature string, bin_no int, lower_edge double",
    )
    projections = [
        {"feature": F.lit(name), "bin_no": bucketize(name, (edges or [])[1:])}
        for name, edges in bin_edges.items()
    ]
    counts = (
        stack(df, [], projections)
        .groupBy("feature", "bin_no")
        .agg(F.count("*").alias("rows"))
    )
    return lookup_join(bins, counts, ["feature", "bin_no"], {"rows": 0})


def correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return each `feature`'s Pearson `correlation` with `target` and the number of `rows` where both are non-null.

    The correlation is null if either column is constant.
    """

    def summarize_feature(name: str) -> Column:
        x = F.when(F.isnotnull(target), F.col(name))
        y = F.when(F.isnotnull(name), F.col(target))
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(x).alias("rows"),
            F.when(has_variance, pearson).alias("correlation"),
        )

    return df.agg(F.array(*map(summarize_feature, features)).alias("features")).select(
        F.inline("features")
    )


def contingency_table(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    thresholds: Sequence[float],
    outcome: Column,
) -> DataFrame:
    """Build a 2x2 contingency table of `value_col < threshold` against `outcome`, per key and `threshold`.

    The cells are `below_true`, `below_false`, `rest_true` and `rest_false`. Rows are pre-aggregated into buckets
    between adjacent thresholds, so extra thresholds add no per-row work.
    """
    thresholds = sorted(thresholds)
    bucket_counts = df.groupBy(
        *keys,
        bucketize(value_col, thresholds).alias("_band"),
        outcome.alias("_outcome"),
    ).count()
    exploded = bucket_counts.select(
        "*", F.posexplode(F.lit(thresholds)).alias("_position", "threshold")
    )
    predicates = {"below": "_band <= _position", "rest": "_band > _position"}
    cells = [
        F.expr(
            f"sum(IF({predicate} AND _outcome = {outcome_value}, `count`, 0)) AS {name}_{outcome_value}"
        )
        for name, predicate in predicates.items()
        for outcome_value in ("true", "false")
    ]
    return exploded.groupBy(*keys, "threshold").agg(*cells)


def bayes_posterior(
    df: DataFrame, evidence: Sequence[str], outcome: Column, count_threshold: int = 0
) -> DataFrame:
    """Apply Bayes' rule to each `evidence` group with more than `count_threshold` rows and at least one match.

    Returns `rows` and `matches`, plus P(evidence) as `evidence`, P(evidence | outcome) as `likelihood`, P(outcome)
    as `prior` and P(outcome | evidence) as `posterior`.
    """
    groups = conditional_rate(
        df, evidence, outcome, ("rows", "matches", "posterior")
    ).filter(F.col("rows") > count_threshold)
    totals = groups.selectExpr("sum(rows) AS all_rows", "sum(matches) AS all_matches")
    return with_totals(groups.filter("matches > 0"), totals).selectExpr(
        *evidence,
        "rows",
        "matches",
        "rows / all_rows AS evidence",
        "matches / all_matches AS likelihood",
        "all_matches / all_rows AS prior",
        "posterior",
    )


def latency_stats(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return one row with the row count, total elapsed time and min, max and mean latency, in whole seconds."""
    start_seconds = F.unix_seconds(start_col)
    end_seconds = F.unix_seconds(end_col)
    latency = end_seconds - start_seconds
    return df.agg(
        F.count("*").alias("instance_count"),
        (F.max(end_seconds) - F.min(start_seconds)).alias("total_time_sec"),
        F.min(latency).alias("min_latency_sec"),
        F.max(latency).alias("max_latency_sec"),
        rounded_ratio(F.sum(latency), F.count(latency)).alias("avg_latency_sec"),
    )
