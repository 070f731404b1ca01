"""Flatten nested responses from NLP, vision and form-parsing services into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import record
from millrace.operators.custom import Annotator, annotate
from millrace.operators.text import span_text

ENTITY_RESPONSE_SCHEMA = "array<struct<name: string, type: string>>"

# A finding is a sentence's sentiment or an object detected in an image, with a subject, label and strength score.
FINDING_RESPONSE_SCHEMA = (
    "array<struct<subject: string, label: string, strength: double>>"
)


def extract_strong_findings(
    df: DataFrame,
    content_col: str,
    annotator_factory: Callable[[], Annotator],
    threshold: float = 0.75,
    batch_size: int = 64,
) -> DataFrame:
    """Annotate the text or images in `content_col` and return findings with a strength above `threshold`.

    Responses must match `FINDING_RESPONSE_SCHEMA`. The result has one row per finding, with its index in the response
    (`finding_no`) and the remaining input columns.
    """
    annotated_df = annotate(
        df,
        content_col,
        annotator_factory,
        FINDING_RESPONSE_SCHEMA,
        batch_size=batch_size,
    )
    findings = annotated_df.select(
        "*", F.posexplode("answer").alias("finding_no", "finding")
    )
    passthrough_cols = df.drop(content_col).columns
    return findings.select(*passthrough_cols, "finding_no", "finding.*").filter(
        F.col("strength") > threshold
    )


def count_entities(
    documents: DataFrame,
    annotator_factory: Callable[[], Annotator],
    entity_type: str = "PERSON",
    batch_size: int = 64,
) -> DataFrame:
    """Count mentions and distinct documents per entity name for the given `entity_type`.

    Responses must match `ENTITY_RESPONSE_SCHEMA`.
    """
    annotated_df = annotate(
        documents.select("doc_id", "text"),
        "text",
        annotator_factory,
        ENTITY_RESPONSE_SCHEMA,
        batch_size=batch_size,
    )
    mentions = annotated_df.select("doc_id", F.inline("answer")).filter(
        F.col("type") == entity_type
    )
    return mentions.groupBy(F.col("name").alias("entity_name")).agg(
        F.count("*").alias("mentions"),
        F.count_distinct("doc_id").alias("num_documents"),
    )


def resolve_form_fields(forms: DataFrame) -> DataFrame:
    """Explode parsed forms into one row per field, resolving span offsets to text.

    Each form has a `doc_id`, its `text`, and a `fields` array of `name` and `value` spans, each `(start, end)`.
    """
    resolved_fields = F.transform(
        "fields",
        lambda field, position: record(
            field_no=position,
            name_start=field["name"]["start"],
            value_start=field["value"]["start"],
            value_end=field["value"]["end"],
            field_name=span_text("text", field["name"]),
            field_value=span_text("text", field["value"]),
        ),
    )
    return forms.select("doc_id", F.inline(resolved_fields))
