"""Rank Java packages by import count and score the most imported by their TODO and FIXME counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import (
    MULTILINE_FLAGS,
    count_lines,
    dotted_prefixes,
    first_match,
    matches,
    strip_whitespace,
)
from millrace.jobs.code.files import load_java_files, analyze_files
from millrace.operators.ranking import top_k
from millrace.plans.lineage import checkpoint
from millrace.sources.files import export
from millrace.workspace import Workspace

TODO_PATTERN = ".*?(?:TODO|FIXME)"


def most_used_packages(files: DataFrame, k: int) -> DataFrame:
    """Return the top `k` packages in the `imports` column. An import counts toward each of its dotted prefixes."""
    usage_df = _sum_by_package_prefix(
        files.select(F.explode("imports").alias("statement"), F.lit(1).alias("uses")),
        "uses",
    )
    return top_k(usage_df, [F.desc("uses"), "package"], k, "use_rank")


def popular_packages(
    spark: SparkSession, data_dir: str, out: Workspace | None = None, k: int = 5
) -> DataFrame:
    """Write the most imported packages to a text file."""
    out = out or Workspace.fresh(spark)
    files = analyze_files(
        load_java_files(spark, data_dir), imports=_extract_after_keyword("import")
    )
    top_packages = checkpoint(most_used_packages(files, k))
    export(
        top_packages.select(F.concat_ws("\t", "use_rank", "package", "uses")),
        out.folder("popular_packages"),
        "text",
    )
    return top_packages


def packages_needing_help(
    spark: SparkSession, data_dir: str, out: Workspace | None = None, k: int = 1000
) -> DataFrame:
    """Score the top `k` packages by import count and TODO/FIXME lines in their own files, and write a single CSV."""
    out = out or Workspace.fresh(spark)
    sources = load_java_files(spark, data_dir)
    declared_package = F.try_element_at(_extract_after_keyword("package"), F.lit(-1))
    todo_count = count_lines("file_content", TODO_PATTERN)
    files = checkpoint(
        analyze_files(
            sources,
            imports=_extract_after_keyword("import"),
            statement=declared_package,
            help_lines=todo_count,
        )
    )
    package_stats = most_used_packages(files, k).join(
        _sum_by_package_prefix(files.filter("help_lines > 0"), "help_lines"), "package"
    )
    scores = checkpoint(
        package_stats.filter("uses > 1 AND help_lines > 1").selectExpr(
            "package", "uses", "help_lines", "ln(uses) * ln(help_lines) AS score"
        )
    )
    export(scores, out.folder("packages_needing_help"), "csv", shards=1)
    return scores


def _extract_after_keyword(keyword: str) -> Column:
    """Extract the rest of each line that starts with `keyword`."""
    return matches("file_content", f"{MULTILINE_FLAGS}^{keyword}(.*)", 1)


def _sum_by_package_prefix(statements: DataFrame, value_col: str) -> DataFrame:
    """Sum `value_col` by each dotted prefix of the name preceding the semicolon in `statement`."""
    totals_df = statements.groupBy("statement").agg(F.sum(value_col).alias(value_col))
    names_df = totals_df.select(
        strip_whitespace(first_match("statement", r"\A([^;]*);")).alias("name"),
        value_col,
    )
    prefixes_df = names_df.select(
        F.explode(dotted_prefixes("name")).alias("package"), value_col
    )
    return prefixes_df.groupBy("package").agg(F.sum(value_col).alias(value_col))
