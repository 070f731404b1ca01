"""Jobs on web server logs: ingestion, traffic summaries and streaming."""

from millrace.jobs.weblogs.batch import user_running_bytes
from millrace.jobs.weblogs.streams import (
    stream_out_of_order_messages,
    stream_traffic_dead_letters,
    stream_weblog_ingest,
    stream_words_per_window,
)

__all__ = [
    "stream_out_of_order_messages",
    "stream_traffic_dead_letters",
    "stream_weblog_ingest",
    "stream_words_per_window",
    "user_running_bytes",
]
