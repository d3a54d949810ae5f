"""Request logs read as streams: exactly-once landing and windowed counts."""

from diskledger.streaming.requests import (
    land_requests,
    landed,
    request_rate_by_hour,
    stream_file_ingest,
    stream_placement_requests,
)

__all__ = [
    "land_requests",
    "landed",
    "request_rate_by_hour",
    "stream_file_ingest",
    "stream_placement_requests",
]
