"""Parse URL hosts and paths and match them against manual allow and block rules. Uses only the DataFrame API."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import with_totals

RULES_SCHEMA = "verdict string, host string, path string"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def split_urls(df: DataFrame) -> DataFrame:
    """Replace `url` with its ASCII-lowercased `host` and its `path`. Both are empty if it is null or lacks `://`."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns({"host": _ascii_lower(host), "path": path}).drop("url")


def match_rules(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching `rule`, such as `net/es/`, and its `verdict` to distinct (`host`, `path`) rows.

    `rules` follows `RULES_SCHEMA` and may be of any size. A rule matches by path prefix on its host and all subdomains.
    Ties in length resolve to "block". A rule with a null path matches all paths, and a rule without a host or a verdict
    matches nothing. Both new columns are null if no rule matches.
    """
    rules = rules.filter("verdict IS NOT NULL").select(
        "verdict",
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\."))).alias("most_labels"))
    label_counts = F.sequence(
        F.lit(1),
        F.least(F.size(F.split("host", r"\.")), F.coalesce("most_labels", F.lit(1))),
    )
    domains = with_totals(paths.select("host", "path"), max_labels).withColumn(
        "labels", F.explode(label_counts)
    )
    domains = domains.withColumn(
        "domain", F.expr("substring_index(host, '.', -labels)")
    )
    matches = domains.join(rules, "domain").filter(F.startswith("path", "prefix"))
    rule = F.concat("domain", "prefix").alias("rule")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule), "verdict", rule)).alias("best")
    )
    return paths.join(
        best_matches.select("host", "path", "best.rule", "best.verdict"),
        ["host", "path"],
        "left",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
