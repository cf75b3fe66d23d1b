"""Column expressions used by the staging views, marts and ingest."""

from listenlake.functions.events import (
    as_rating,
    city,
    event_id,
    from_epoch_millis,
    has_unread_number,
    hour_start,
    parse_event,
    parse_time,
    payload_text,
    round2,
)

__all__ = [
    "as_rating",
    "city",
    "event_id",
    "from_epoch_millis",
    "has_unread_number",
    "hour_start",
    "parse_event",
    "parse_time",
    "payload_text",
    "round2",
]
