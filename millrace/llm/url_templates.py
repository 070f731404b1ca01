"""URL filtering with a per-host tree of path templates, learned from labelled URLs. Uses only the DataFrame API.

The tree is built one path segment at a time. Numbers and long hexadecimal ids are replaced with wildcards up front, and
rare sibling segments are pooled. Siblings with a label distribution similar to that of the sibling with the most labels
are merged with it into `*`, combining their subtrees and label counts. Each leaf is a template, which is blocked if its
bad-label rate reaches a threshold after smoothing towards the host's rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.url_rules import split_urls, match_rules
from millrace.operators.joins import lookup_join, with_totals
from millrace.plans.lineage import Store, scratch_tables, stored
from millrace.plans.shaping import with_column_computed_once

# Words that advertise gambling, drugs or pornography.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
INVISIBLE_HTML_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
)

COUNT_COLUMNS = ("pages", "labelled", "bad")
NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalising and blocking path templates.

    A segment with fewer than `min_pages` pages under its parent is rare. Siblings merge if both have at least
    `min_labels` labels and their bad-label rates are within `merge_z` standard errors. Segments deeper than `max_depth`
    collapse into `**`. `prior_weight` is the prior's pseudo-count, and a template is blocked if its smoothed bad-label
    rate is at least `block_purity`.
    """

    min_pages: int = 3
    min_labels: int = 3
    merge_z: float = 2.0
    max_depth: int = 6
    prior_weight: float = 4.0
    block_purity: float = 0.8


def label_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Add a weak label, `bad`: true if the visible text of `html` has a spam word or at least one symbol per five words.

    Individual labels are noisy, but a template whose pages are nearly all bad is worth blocking before they are
    fetched. Pages with no visible words get a null label.
    """
    pages = with_column_computed_once(
        pages, "bad", F.regexp_replace("html", INVISIBLE_HTML_PATTERN, " ")
    )
    n_words, n_symbols = (
        F.regexp_count("bad", F.lit(pattern)) for pattern in (r"\S+", r"[#*$%|]|&amp;")
    )
    is_spam = (
        F.col("bad").rlike(rf"(?i)\b(?:{'|'.join(spam_words)})\b")
        if spam_words
        else F.lit(False)
    )
    return pages.withColumn(
        "bad", F.when(n_words > 0, (5 * n_symbols >= n_words) | is_spam)
    )


def learn_templates(
    urls: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Learn a `template` and its `purity` for each distinct (`host`, `path`) from the nullable boolean label `bad`.

    Purity is the template's bad-label rate, smoothed towards the host's rate, which is smoothed towards the global rate.
    """
    counts = (
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    with scratch_tables(urls.sparkSession) as store:
        paths = urls.groupBy("host", "path").agg(*counts)
        paths = store(
            paths.withColumns(
                {
                    "segments": _normalize_path_segments(settings.max_depth),
                    "template": F.lit(""),
                }
            )
        )
        for depth in range(paths.agg(F.max(F.size("segments"))).first()[0] or 0):
            paths = store(
                _extend_templates(
                    paths.withColumn("segment", F.get("segments", depth)),
                    settings,
                    store,
                )
            )

        def smoothed_rate(prior: str) -> Column:
            return (F.col("bad") + settings.prior_weight * F.col(prior)) / (
                F.col("labelled") + settings.prior_weight
            )

        leaves = store(_totals(paths, NODE_KEY))
        global_rate = leaves.agg(
            F.expr("(sum(bad) + 1) / (sum(labelled) + 2) AS overall")
        )
        hosts = with_totals(_totals(leaves, ["host"]), global_rate).select(
            "host", smoothed_rate("overall").alias("host_share")
        )
        leaves = lookup_join(leaves, hosts, ["host"]).select(
            *NODE_KEY, smoothed_rate("host_share").alias("purity")
        )
        return stored(
            lookup_join(paths.select("host", "path", "template"), leaves, NODE_KEY)
        )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Assign an "allow" or "block" `verdict` to each row of `pages`, which has `key`, `url` and a nullable boolean `bad`.

    The longest matching rule in `rules` takes precedence (see `match_rules`), with the URL's template as the fallback.
    Returns `key`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    Each input row produces one output row, including duplicates and null keys. URLs that are null or have no scheme get
    an empty host and path. If there are no labels, no template is blocked. Other columns are ignored, URLs may be of any
    length, and empty input gives an empty result.
    """
    urls = stored(split_urls(pages.select(F.col(key).alias("id"), "url", "bad")))
    scored = lookup_join(
        urls, match_rules(learn_templates(urls, settings), rules), ["host", "path"]
    )
    template_verdict = F.when(
        F.col("purity") >= settings.block_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce("verdict", template_verdict).alias("verdict")
    return scored.select(
        F.col("id").alias(key), "host", "path", "rule", verdict, "template", "purity"
    )


def _normalize_path_segments(max_depth: int) -> Column:
    """Split `path` into segments, replacing ids and numbers with wildcards. A trailing slash adds no segment."""
    normalized = F.regexp_replace(
        "path", r"(?i)\b(?=[a-f-]{0,40}\d)[\da-f]{8}[\da-f-]{8,}+\b", "{id}"
    )
    parts = F.array_remove(
        F.split(F.regexp_replace(normalized, r"\d+", "{n}"), "/"), ""
    )
    return F.when(
        F.size(parts) > max_depth, F.array_append(F.slice(parts, 1, max_depth), "**")
    ).otherwise(parts)


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])


def _extend_templates(
    paths: DataFrame, settings: TemplateSettings, store: Store
) -> DataFrame:
    """Append the branch for each path's `segment` to its `template`. Paths with no more segments are unchanged."""
    children = _totals(paths.filter("segment IS NOT NULL"), [*NODE_KEY, "segment"])
    branch = F.when(F.col("pages") >= settings.min_pages, F.col("segment")).otherwise(
        "{rare}"
    )
    children = store(children.withColumn("branch", branch))
    branches = _totals(children, [*NODE_KEY, "branch"]).filter(
        F.col("labelled") >= settings.min_labels
    )
    baselines = branches.groupBy(*NODE_KEY).agg(
        F.max(F.struct("labelled", "bad")).alias("leader")
    )

    pooled_rate = F.expr("(bad + leader.bad) / (labelled + leader.labelled)")
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * F.expr("1 / labelled + 1 / leader.labelled")
    )
    is_similar = (
        F.abs(F.expr("bad / labelled - leader.bad / leader.labelled"))
        <= settings.merge_z * std_error
    )
    similar = store(
        lookup_join(branches, baselines, NODE_KEY, how="inner")
        .filter(is_similar)
        .select(*NODE_KEY, "branch")
    )
    merged = lookup_join(
        similar,
        similar.groupBy(*NODE_KEY).count().filter("count > 1"),
        NODE_KEY,
        how="left_semi",
    )

    mapping = lookup_join(
        children, merged.withColumn("wildcard", F.lit("*")), [*NODE_KEY, "branch"]
    )
    mapping = mapping.select(
        *NODE_KEY, "segment", F.coalesce("wildcard", "branch").alias("step")
    )
    joined = lookup_join(paths, mapping, [*NODE_KEY, "segment"])
    return joined.withColumn("template", F.concat_ws("/", "template", "step")).drop(
        "segment", "step"
    )
