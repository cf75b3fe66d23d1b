"""Topic records that the ingest would silently drop or damage, set aside with the reason.

The ingest skips lines that are no JSON objects, reads damaged ones as all-NULL rows
and unreadable fields as NULL.  This stream writes the untouched record of each
such message once, so that it can be mended and sent again.  It has a folder and a
checkpoint of its own, like the lake, and resumes like it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions import has_unread_number, parse_event, payload_text
from listenlake.streaming.ingest import tie_checkpoint, write_lake


def faulty_records(records: DataFrame) -> DataFrame:
    """Records with a fault, unchanged, and ``reason``: the first fault that applies.

    - ``empty``: no payload, or one of no bytes
    - ``not_json_line``: the text does not start with ``{``
    - ``not_one_object``: the text is not exactly one valid JSON object
    - ``bad_field``: a number field has a value that cannot be read as its type
    - ``bad_encoding``: some bytes are not valid UTF-8

    The text is read as the ingest reads it, with U+FFFD for invalid bytes.
    """
    raw = F.col("value")
    text = payload_text(raw)

    def reason(event: Column) -> Column:
        return (
            F.when(raw.isNull() | (F.octet_length(raw) == 0), "empty")
            .when(~text.startswith("{"), "not_json_line")
            .when(event.isNull(), "not_one_object")
            .when(has_unread_number(text, event), "bad_field")
            .when(~F.is_valid_utf8(raw.cast("string")), "bad_encoding")
        )

    # The lambda names the decoded event, so that each message is decoded once and not for every field looked at.
    first_fault = F.get(F.transform(F.array(parse_event(text)), reason), 0)
    return records.select("*", first_fault.alias("reason")).where("reason is not null")


def start_quarantine(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the faulty records of a topic stream to a Parquet folder, each once even after restarts."""
    tie_checkpoint(records.sparkSession, folder, checkpoint)
    return write_lake(faulty_records(records), folder, checkpoint, trigger)
