"""Column profiling, schema inference and validation of new data against an inferred schema."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import record
from millrace.operators.joins import lookup_join
from millrace.operators.reshape import to_attribute_rows
from millrace.sources.datasets import literal_table


class InferredSchema(NamedTuple):
    """`columns` holds `(column_name, required, has_domain)`, and `domains` holds `(column_name, value)`."""

    columns: DataFrame
    domains: DataFrame


def profile_columns(
    df: DataFrame, numbers: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    """Return summary statistics for each column, including its present, missing and distinct value counts.

    Numeric columns also get min, max, mean and standard deviation; string columns get their most frequent value.
    Nulls and empty strings count as missing.
    """
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers cast to the same string.
    normalized_df = df.select(
        *[(F.col(name) + 0).alias(name) for name in numbers],
        *[F.nullif(name, F.lit("")).alias(name) for name in texts]
    )

    def build_stat_exprs(name: str) -> dict[str, Column]:
        numeric_col = (F.col(name) if name in numbers else F.lit(None)).cast("double")
        return {
            "num_present": F.count(name),
            "num_missing": F.count_if(F.isnull(name)),
            "min_value": F.min(numeric_col),
            "max_value": F.max(numeric_col),
            "mean_value": F.avg(numeric_col),
            "stddev_value": F.stddev_samp(numeric_col),
        }

    top_value = F.when(
        F.col("column_name").isin(list(texts)),
        F.expr("min_by(value, struct(-rows, value))"),
    )
    frequency_stats_df = (
        _value_counts(normalized_df, normalized_df.columns)
        .groupBy("column_name")
        .agg(F.count("*").alias("num_distinct"), top_value.alias("top_value"))
    )
    profile_df = lookup_join(
        _aggregate_per_column(normalized_df, normalized_df.columns, build_stat_exprs),
        frequency_stats_df,
        ["column_name"],
        {"num_distinct": 0},
    )
    count_cols = ["column_name", "num_present", "num_missing", "num_distinct"]
    return profile_df.select(
        *count_cols, "min_value", "max_value", "mean_value", "stddev_value", "top_value"
    )


def infer_schema(
    train_df: DataFrame, numbers: Sequence[str], texts: Sequence[str]
) -> InferredSchema:
    """Infer a schema: columns without nulls are required, and a string column's distinct values form its domain."""
    columns_df = _aggregate_per_column(
        train_df,
        [*texts, *numbers],
        lambda name: {
            "required": F.count_if(F.isnull(name)) == 0,
            "has_domain": F.lit(name in texts),
        },
    )
    return InferredSchema(columns_df, _value_counts(train_df, texts).drop("rows"))


def validate_against(
    df: DataFrame, schema: InferredSchema, min_domain_coverage: Mapping[str, float]
) -> DataFrame:
    """Count the missing and out-of-domain values of `df` for each column of `schema`, and flag any `anomaly`.

    A domain must cover all values of its column unless `min_domain_coverage` sets a lower threshold.
    """
    has_domain = dict(schema.columns.select("column_name", "has_domain").collect())
    null_counts_df = _aggregate_per_column(
        df,
        list(has_domain),
        lambda name: {
            "eval_missing": F.count_if(F.isnull(name)),
            "needed": F.lit(min_domain_coverage.get(name, 1.0)),
        },
    )
    value_counts_df = _value_counts(
        df, [name for name in has_domain if has_domain[name]]
    )
    flagged_df = lookup_join(
        value_counts_df,
        schema.domains.withColumn("seen", F.lit(True)),
        ["column_name", "value"],
        {"seen": False},
    )
    coverage_df = flagged_df.groupBy("column_name").agg(
        F.expr("sum(IF(seen, 0, rows)) AS unseen_rows"),
        F.expr("count_if(NOT seen) AS unseen_values"),
        F.expr("sum(IF(seen, rows, 0)) / sum(rows) AS domain_share"),
    )
    return lookup_join(
        schema.columns.join(null_counts_df, "column_name"), coverage_df, ["column_name"]
    ).selectExpr(
        "column_name",
        "required",
        "eval_missing",
        "IF(has_domain, coalesce(unseen_rows, 0), NULL) AS unseen_rows",
        "IF(has_domain, coalesce(unseen_values, 0), NULL) AS unseen_values",
        "domain_share",
        "(required AND eval_missing > 0) OR coalesce(domain_share < needed, false) AS anomaly",
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single scan."""
    agg_structs = F.array(
        *[record(column_name=F.lit(name), **build_aggs(name)) for name in columns]
    )
    return df.agg(agg_structs.alias("columns")).select(F.inline("columns"))


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return literal_table(
            df.sparkSession, [], "column_name string, value string, rows bigint"
        )
    unpivoted_df = to_attribute_rows(
        df, [], {name: name for name in columns}, "column_name", "value"
    )
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
