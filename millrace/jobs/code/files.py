"""Line-level searches in source files. Files are processed map-side, so deduplication shuffles only small results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import record
from millrace.functions.text import count_lines
from millrace.operators.ranking import top_k
from millrace.plans.lineage import stored
from millrace.plans.shaping import with_column_computed_once
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

FILE_KEY = ["repo_name", "file_path"]


def load_java_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Java files from the `source_files` table."""
    return load_table(spark, data_dir, "source_files").filter(
        F.col("file_path").endswith(".java")
    )


def analyze_files(files: DataFrame, **exprs: Column) -> DataFrame:
    """Evaluate `exprs` on each file with non-null content and return distinct rows of file keys and results."""
    analyzed_df = with_column_computed_once(
        files.filter("file_content IS NOT NULL"), "found", record(**exprs)
    )
    return analyzed_df.select(*FILE_KEY, "found.*").distinct()


def grep_lines(files: DataFrame, term: str, output_folder: str) -> DataFrame:
    """Export lines that start with `term` as text, and return them with their file keys and line numbers."""
    numbered_matches = F.transform(
        F.split("file_content", "\n"),
        lambda line, i: F.when(
            line.startswith(term), record(line_no=i + 1, line_text=line)
        ),
    )
    lines = analyze_files(files, lines=F.array_compact(numbered_matches)).select(
        *FILE_KEY, F.inline("lines")
    )
    lines = stored(
        lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))
    )
    export(lines.select("line_text"), output_folder, "text")
    return lines


def grep_import_lines(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    term: str = "import",
) -> DataFrame:
    """Find and export every line of the Java sources that starts with `term`."""
    return grep_lines(
        load_java_files(spark, data_dir),
        term,
        (out or Workspace.fresh(spark)).folder("matching_lines"),
    )


def tabs_versus_spaces(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Count files indented mainly with tabs or mainly with spaces, for the `k` most common extensions.

    Only files with more than 10 tab-indented or more than 10 space-indented lines are included.
    """
    indents = {
        "tabbed": count_lines("file_content", "\t"),
        "spaced": count_lines("file_content", " "),
    }
    files = analyze_files(
        load_table(spark, data_dir, "source_files"), **indents
    ).filter("tabbed > 10 OR spaced > 10")
    extension = F.expr(
        "IF(contains(file_path, '.'), substring_index(file_path, '.', -1), NULL) AS extension"
    )
    counts_df = files.groupBy(extension).agg(
        F.expr("count(*) AS num_files"),
        F.expr("sum(tabbed + spaced) AS num_lines"),
        F.expr("count_if(tabbed > spaced) AS tabs"),
        F.expr("count_if(spaced > tabbed) AS spaces"),
    )
    ratios_df = counts_df.withColumn(
        "lratio", F.expr("round(ln((spaces + 1) / (tabs + 1)), 5)")
    )
    return top_k(ratios_df, [F.desc("num_files"), F.asc_nulls_last("extension")], k)
