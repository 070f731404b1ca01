"""Document and conversation jobs: word analysis, token sequences, annotations and example packing."""

from millrace.jobs.corpus.classification import text_classifier_model
from millrace.jobs.corpus.examples import batch_class_scoring
from millrace.jobs.corpus.words import (
    encode_token_sequences,
    word_count,
    word_embeddings,
)

__all__ = [
    "batch_class_scoring",
    "encode_token_sequences",
    "text_classifier_model",
    "word_count",
    "word_embeddings",
]
