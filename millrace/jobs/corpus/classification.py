"""Text classification of documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_split
from millrace.ml.naive_bayes import TextClassifier
from millrace.plans.shaping import spread
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.workspace import Workspace


def text_classifier_model(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    text_col: str = "text",
    label_col: str = "lang",
    min_occurrences: int = 11,
) -> DataFrame:
    """Train and save a text classifier, classify the held-out and unlabelled documents, and store its accuracy.

    Trains on 75% of the labelled documents. The split hashes the text, so duplicates cannot leak across splits.
    """
    out = out or Workspace.fresh(spark)
    documents = spread(
        load_table(spark, data_dir, "documents").filter(F.isnotnull(text_col))
    )
    is_train = F.isnotnull(label_col) & (
        hash_split(text_col, {"train": 3, "eval": 1}) == "train"
    )
    model_dir = out.folder("models/text_classifier")
    held_out = documents.filter(~is_train)
    prediction_col = f"predicted_{label_col}"
    TextClassifier.fit(
        documents.filter(is_train), text_col, label_col, min_occurrences
    ).save(model_dir)
    predictions = TextClassifier.load(spark, model_dir).classify(
        held_out, "doc_id", text_col
    )
    predictions = predictions.withColumnRenamed("prediction", prediction_col)
    predictions = replace_table(
        held_out.select("doc_id", label_col).join(predictions, "doc_id"),
        out.table("classified_documents"),
    )
    accuracy = F.avg((F.col(label_col) == F.col(prediction_col)).cast("int")).alias(
        "accuracy"
    )
    replace_table(
        predictions.agg(F.count(label_col).alias("examples"), accuracy),
        out.table("text_classifier_accuracy"),
    )
    return predictions
