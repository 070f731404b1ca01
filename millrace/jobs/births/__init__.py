"""Birth record jobs: training data export and birth weight prediction."""

from millrace.jobs.births.examples import birth_training_files, birth_weight_by_factor
from millrace.jobs.births.weights import (
    birth_weight_forest_model,
    stream_birth_weight_scoring,
)

__all__ = [
    "birth_training_files",
    "birth_weight_by_factor",
    "birth_weight_forest_model",
    "stream_birth_weight_scoring",
]
