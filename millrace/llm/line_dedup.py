"""Deduplication of repeated runs of lines, using a suffix array over line ids. Uses only the DataFrame API."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.documents import rewrite_texts, select_texts
from millrace.llm.prefix_doubling import build_suffix_array
from millrace.llm.spans import merge_spans, remove_lines
from millrace.operators.joins import lookup_join
from millrace.plans.lineage import Store, scratch_tables, stored

WHITE_SPACE = " \t\v\f\r"


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Return documents that contain a repeated run of lines, with the zero-based line ranges of duplicates as `spans`.

    A run qualifies if it has at least `min_lines` lines or `min_chars` characters. Its first occurrence, ordered by
    `doc_id` and then by line, is kept; all others are duplicates, even if they overlap or are in the same document.
    Runs are detected on the original input. Lines are trimmed before comparison. Blank lines are ignored, and are
    removed only when a duplicate run encloses them. `longest_run` is the number of lines in the document's longest run
    that also occurs at any other location.

    Null and empty texts have no lines. Ids, other columns and empty tables follow the rules in `documents`.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines = store(
            _filter_candidate_lines(
                store(_assign_line_ids(select_texts(docs))), min_lines, min_chars
            )
        )
        suffixes = build_suffix_array(
            lines.select("doc_id", "position", "stop", "symbol"), store
        )
        matches = store(_find_run_occurrences(suffixes, min_lines, store))

        lookahead_window = (
            Window.partitionBy("doc_id")
            .orderBy("position")
            .rowsBetween(0, min_lines - 1)
        )
        head = F.collect_list(F.struct("line_no", "chars")).over(lookahead_window)
        heads = lines.select("doc_id", "position", head.alias("head"))
        n_chars = F.aggregate(
            F.slice("head.chars", 1, "lines"), F.lit(0), lambda acc, x: acc + x
        )
        runs = matches.join(heads, ["doc_id", "position"]).filter(
            (F.col("lines") == min_lines) | (n_chars >= min_chars)
        )
        span_exprs = ["head[0].line_no AS start", "head[lines - 1].line_no + 1 AS stop"]
        runs = store(runs.selectExpr("* EXCEPT (head)", *span_exprs))

        location = F.struct("doc_id", "position")
        first_seen = runs.groupBy("lines", "interval").agg(
            F.min(location).alias("first")
        )
        duplicates = lookup_join(
            runs, first_seen, ["lines", "interval"], how="inner"
        ).filter(location != F.col("first"))
        longest_runs = runs.groupBy("doc_id").agg(F.max("longest").alias("longest_run"))
        result = longest_runs.join(
            merge_spans(duplicates.select("doc_id", "start", "stop")), "doc_id", "left"
        )
        return stored(result.withColumn("spans", F.coalesce("spans", F.array())))


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove the duplicate runs found by `find_repeated_runs` from each text, preserving all documents and columns."""
    runs = (
        find_repeated_runs(docs, min_lines, min_chars)
        .filter("size(spans) > 0")
        .select("doc_id", "spans")
    )
    return rewrite_texts(docs, runs, lambda text: remove_lines(text, F.col("spans")))


def _assign_line_ids(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its content hash as `symbol`.

    `position` is the index among non-blank lines, computed within each document's row to avoid a shuffle.
    """

    def to_line_struct(line: Column, line_no: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"), F.btrim(line, F.lit(WHITE_SPACE)).alias("content")
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), to_line_struct),
        lambda line: line.content != "",
    )
    lines = texts.select(
        "doc_id", F.posexplode(non_blank_lines).alias("position", "line")
    )
    return lines.selectExpr(
        "doc_id",
        "position",
        "line.line_no",
        "unhex(md5(line.content)) AS symbol",
        "length(line.content) AS chars",
    )


def _filter_candidate_lines(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Keep segments of consecutive repeated lines that reach `min_lines` or `min_chars`.

    A repeated run cannot contain a line that occurs only once, so only these segments need suffix sorting.
    """
    repeated_symbols = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    lines = lookup_join(lines, repeated_symbols, ["symbol"], how="left_semi")
    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    segment_window = Window.partitionBy("doc_id", "skipped")
    long_enough = (F.count("*").over(segment_window) >= min_lines) | (
        F.sum("chars").over(segment_window) >= min_chars
    )
    lines = lines.withColumn("skipped", segment_id)
    lines = lines.withColumns(
        {"stop": F.max("position").over(segment_window) + 1, "long_enough": long_enough}
    )
    return lines.filter("long_enough").drop("skipped", "long_enough")


def _find_run_occurrences(
    suffixes: DataFrame, max_lines: int, store: Store
) -> DataFrame:
    """Return the occurrences of each repeated run of up to `max_lines` lines. Overlapping runs cover longer repeats.

    A run of n `lines` corresponds to a suffix array `interval`, identified by its first rank, in which adjacent
    suffixes have a common prefix of at least n lines. Because one interval may be very large, that rank is
    forward-filled in two stages: within slices of the array, and then across slices.
    """
    next_lcp = suffixes.selectExpr("rank - 1 AS rank", "common AS next_common")
    with_max_lcp = suffixes.join(next_lcp, "rank", "left").withColumn(
        "longest", F.greatest("common", "next_common")
    )
    matches = with_max_lcp.filter("longest > 0").selectExpr(
        "*", f"explode(sequence(1, least(longest, {max_lines}))) AS lines"
    )
    matches = matches.withColumn(
        "slice", F.expr(f"rank div {math.isqrt(suffixes.count()) + 1}")
    )
    interval_start = F.expr(
        "max(if(common < lines, rank, NULL)) OVER (PARTITION BY lines, slice ORDER BY rank)"
    )
    matches = store(matches.withColumn("opened", interval_start))
    slices = matches.groupBy("lines", "slice").agg(F.max("opened").alias("opened"))
    preceding_window = (
        Window.partitionBy("lines")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_starts = slices.select(
        "lines", "slice", F.max("opened").over(preceding_window).alias("carried")
    )
    matches = lookup_join(matches, previous_starts, ["lines", "slice"], how="inner")
    return matches.select(
        "doc_id",
        "position",
        "longest",
        "lines",
        F.coalesce("opened", "carried").alias("interval"),
    )
