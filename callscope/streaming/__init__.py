"""Streams of metric rollups and call records: watermark, sinks, triggers and resume."""
from callscope.streaming.rollup_stream import (
    drain,
    live_rollup_table,
    rollup_landed_files,
    rollup_stream_frame,
    run_with_restarts,
    start_metric_rollup,
)

__all__ = [
    "drain",
    "live_rollup_table",
    "rollup_landed_files",
    "rollup_stream_frame",
    "run_with_restarts",
    "start_metric_rollup",
]
