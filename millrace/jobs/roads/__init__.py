"""Road sensor streams: current conditions, speeds and alerts."""

from millrace.jobs.roads.alerts import stream_slowdown_alerts
from millrace.jobs.roads.conditions import (
    stream_average_speeds,
    stream_current_conditions,
    stream_sensor_cells,
)

__all__ = [
    "stream_average_speeds",
    "stream_current_conditions",
    "stream_sensor_cells",
    "stream_slowdown_alerts",
]
