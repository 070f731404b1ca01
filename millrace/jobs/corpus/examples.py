"""Packing of labelled files into training examples, and batch scoring of embeddings with a user-supplied model."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.ml.scoring import predict_class
from millrace.operators.features import encode, fit_vocabulary
from millrace.sources.datasets import load_table
from millrace.sources.files import export, read_csv, read_listed_files
from millrace.workspace import Workspace

MANIFEST_SCHEMA = "path string, label string"


def pack_examples(
    spark: SparkSession, manifest: str, output_folder: str, files_per_shard: int = 2000
) -> DataFrame:
    """Pack the files listed in a CSV manifest into Parquet shards of `filename`, `label`, `label_id` and `content`.

    Label ids start at 1 and follow the lexicographic order of the labels. Returns the packed examples.
    """
    manifest_df = read_csv(spark, manifest, MANIFEST_SCHEMA)
    labelled = encode(
        manifest_df,
        "label",
        fit_vocabulary(manifest_df, "label", first=1, by_frequency=False),
        "label_id",
    )
    # Repartition before reading the files so that their contents are not shuffled.
    shards = labelled.repartition(manifest_df.count() // files_per_shard + 1)
    filename = F.substring_index("path", "/", -1).alias("filename")
    export(
        read_listed_files(shards, "path").select(
            filename, "label", "label_id", "content"
        ),
        output_folder,
        "parquet",
    )
    return spark.read.parquet(output_folder)


def interleaved_sum_model(
    num_classes: int = 10, scale: float = 5.0
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a model with no learned weights that scores class `i` as `scale * sum(vector[i::num_classes])`."""
    return lambda vectors: scale * np.stack(
        [vectors[:, i::num_classes].sum(axis=1) for i in range(num_classes)], axis=1
    )


def batch_class_scoring(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    model: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Export the predicted class of each embedding. `model` maps a batch of vectors to class scores."""
    output_dir = (out or Workspace.fresh(spark)).folder("scored_embeddings")
    embeddings = load_table(spark, data_dir, "embeddings")
    export(
        predict_class(embeddings, "embedding", model or interleaved_sum_model()),
        output_dir,
        "parquet",
    )
    return spark.read.parquet(output_dir).drop("embedding")
