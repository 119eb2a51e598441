"""Structured Streaming jobs: stage appends and the continuous warehouse load."""

from marketlens.streaming.feeds import feed_stream, run_stage_stream
from marketlens.streaming.load import StreamingLoad, run_streaming_load

__all__ = ["StreamingLoad", "feed_stream", "run_stage_stream", "run_streaming_load"]
