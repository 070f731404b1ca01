"""A multi-class text classifier, stored as two DataFrames so that it scales to any vocabulary size."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import matches
from millrace.operators.joins import lookup_join, with_totals
from millrace.plans.lineage import stored
from millrace.sources.files import export

WORD_PATTERN = r"\p{L}+"


class TextClassifier(NamedTuple):
    """Multinomial naive Bayes with Laplace (add-one) smoothing. Tokens are case-sensitive sequences of letters.

    `vocabulary` has each `word`, its `occurrences` and its `evidence`, a map from label to log(1 + count).
    `labels` has each `label`, its `log_prior` and its `word_cost`, the log of the smoothed likelihood's denominator.
    """

    vocabulary: DataFrame
    labels: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, text: str, label: str, min_occurrences: int
    ) -> TextClassifier:
        """Fit on labelled rows, keeping only words that occur at least `min_occurrences` times."""
        examples = train_df.select(
            F.col(label).alias("label"), F.col(text).alias("text")
        )
        words = examples.select(
            "label", F.explode(matches("text", WORD_PATTERN)).alias("word")
        )
        vocabulary = (
            words.groupBy("word", "label")
            .count()
            .groupBy("word")
            .agg(
                F.sum("count").alias("occurrences"),
                F.expr("map_from_entries(collect_list((label, count))) AS counts"),
            )
        )
        vocabulary = stored(vocabulary.filter(F.col("occurrences") >= min_occurrences))
        totals = vocabulary.select(F.explode("counts").alias("label", "count"))
        totals = totals.groupBy("label").agg(F.sum("count").alias("words"))
        labels = examples.groupBy("label").count().join(totals, "label", "left")
        labels = with_totals(
            labels, vocabulary.agg(F.count("*").alias("size"))
        ).selectExpr(
            "label",
            "ln(count) AS log_prior",
            "ln(greatest(coalesce(words, 0) + size, 1)) AS word_cost",
        )
        evidence = (
            "transform_values(counts, (label, count) -> log1p(count)) AS evidence"
        )
        return cls(vocabulary.selectExpr("word", "occurrences", evidence), labels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextClassifier:
        """Load a classifier written by `save`."""
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in cls._fields))

    def save(self, folder: str) -> None:
        """Write both tables as Parquet."""
        for name, table in self._asdict().items():
            export(table, f"{folder}/{name}", "parquet")

    def classify(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Classify raw text, returning `known_words`, the most likely label (`prediction`) and `probability` per `key`.

        Ties are broken by lowest label. Evidence is summed as decimals, so results are deterministic on any cluster.
        """
        words = (
            df.select(key, F.explode(matches(text, WORD_PATTERN)).alias("word"))
            .groupBy(key, "word")
            .count()
        )
        weights = lookup_join(words, self.vocabulary, ["word"], how="inner").select(
            key, "count", F.posexplode("evidence")
        )
        weights = (
            weights.toDF(key, "count", "place", "label", "weight")
            .groupBy(key, "label")
            .agg(
                F.expr("sum(count) FILTER (WHERE place = 0) AS known"),
                F.expr(
                    "double(sum(int(count) * CAST(weight AS decimal(16, 13)))) AS weight"
                ),
            )
        )
        doc_totals = weights.groupBy(key).agg(
            F.sum("known").alias("known_words"),
            F.expr("map_from_entries(collect_list((label, weight))) AS weights"),
        )
        label_params = self.labels.selectExpr(
            "sort_array(collect_list(struct(*))) AS choices"
        )
        docs = with_totals(
            lookup_join(df.select(key), doc_totals, [key], {"known_words": 0}),
            label_params,
        )
        loss = "known_words * it.word_cost - it.log_prior - coalesce(try_element_at(weights, it.label), 0) AS loss"
        ranked = docs.withColumn(
            "ranked",
            F.expr(f"sort_array(transform(choices, it -> struct({loss}, it.label)))"),
        )
        normalizer = "aggregate(ranked, 0D, (total, it) -> total + exp(ranked[0].loss - it.loss))"
        prediction_exprs = [
            "get(ranked, 0).label AS prediction",
            f"try_divide(1, {normalizer}) AS probability",
        ]
        return ranked.selectExpr(key, "known_words", *prediction_exprs)
