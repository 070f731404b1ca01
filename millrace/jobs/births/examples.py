"""Prepare training examples for birth weight prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_split
from millrace.functions.numeric import format_decimal, label_ranges
from millrace.operators.cleaning import Bounds, filter_by_bounds
from millrace.operators.reshape import stack, to_attribute_rows
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

POSITIVE_COLUMNS = [
    "weight_pounds",
    "mother_age",
    "plurality",
    "gestation_weeks",
    "birth_month",
]
QUALITY_BOUNDS = {"birth_year": Bounds(above=2000)} | {
    name: Bounds(above=0) for name in POSITIVE_COLUMNS
}
EXAMPLE_FIELDS = [
    "weight_pounds",
    "is_male",
    "mother_age",
    "plurality",
    "gestation_weeks",
]
FACTORS = [
    "is_male",
    "mother_age",
    "plurality",
    "gestation_weeks",
    "mother_married",
    "cigarette_use",
    "alcohol_use",
]

# Labels for the number of babies: the exact count with an ultrasound, and only single or multiple without one.
KNOWN_PLURALITY = [
    "Single(1)",
    "Twins(2)",
    "Triplets(3)",
    "Quadruplets(4)",
    "Quintuplets(5)",
]
MASKED_PLURALITY = ["Single(1)", "Multiple(2+)"]


def load_valid_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated births after 2000, assigning `data_split` ("train" or "eval") by year and month."""
    births = filter_by_bounds(
        load_table(spark, data_dir, "births"), QUALITY_BOUNDS
    ).dropDuplicates(["source_id"])
    split_key = F.concat_ws("", "birth_year", "birth_month")
    return births.withColumn(
        "data_split", hash_split(split_key, {"train": 3, "eval": 1})
    )


def augment_with_masked_ultrasound(births: DataFrame) -> DataFrame:
    """Emit two rows per birth, one with ultrasound-only features masked, so a single model handles both cases."""
    unmasked_cols = {
        "ultrasound": F.lit(True),
        "is_male": F.expr("IF(is_male, 'True', 'False')"),
        "plurality": label_ranges("plurality", [2, 3, 4, 5], KNOWN_PLURALITY),
    }
    masked_cols = {
        "ultrasound": F.lit(False),
        "is_male": F.lit("Unknown"),
        "plurality": label_ranges("plurality", [2], MASKED_PLURALITY),
    }
    return stack(
        births, births.drop(*unmasked_cols).columns, [unmasked_cols, masked_cols]
    )


def birth_training_files(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Write keyed examples, with and without ultrasound features, as CSV partitioned by split."""
    out = out or Workspace.fresh(spark)
    examples = augment_with_masked_ultrasound(load_valid_births(spark, data_dir))
    formatted_df = examples.withColumn(
        "weight_pounds", format_decimal("weight_pounds")
    ).withColumn("csv_line", F.concat_ws(",", *EXAMPLE_FIELDS))
    keyed_df = formatted_df.withColumn("example_key", F.sha2("csv_line", 224))
    output_df = keyed_df.select("data_split", *EXAMPLE_FIELDS, "example_key")
    export(
        output_df, out.folder("birth_examples"), "csv", by=["data_split"], header=False
    )
    return keyed_df.select(
        "source_id",
        "ultrasound",
        "data_split",
        "is_male",
        "plurality",
        "csv_line",
        "example_key",
    )


def birth_weight_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of birth weights per factor value, for feature selection."""
    factors = {name: name for name in FACTORS}
    long_df = to_attribute_rows(
        load_valid_births(spark, data_dir),
        ["weight_pounds"],
        factors,
        "factor",
        "factor_value",
    )
    return long_df.groupBy("factor", "factor_value").agg(
        F.count("*").alias("num_babies"),
        F.avg("weight_pounds").alias("mean_weight"),
        F.stddev_samp("weight_pounds").alias("stddev_weight"),
    )
