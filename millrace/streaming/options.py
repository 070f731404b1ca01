"""Runtime options for streaming jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming job. They do not affect its results.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. A job restarted with the same checkpoint resumes where it
            stopped. The checkpoint is tied to the job's output tables: reset both or neither.
        interval: Trigger interval, such as "30 seconds". If None, the job processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None
