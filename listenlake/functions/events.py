"""Column expressions over event fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.  Times are computed from epoch
arithmetic or from text that carries an explicit zone, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField, StructType

from listenlake.schema import EVENT_SCHEMA

# A Spark timestamp counts microseconds in 64 bits; times it cannot hold read as NULL.
MAX_MS = (2**63 - 1) // 1_000_000 * 1000
MIN_MS = -MAX_MS

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# Text forms accepted as a time.
MILLIS = r"^[0-9]{13}\z"
SECONDS = r"^[0-9]{9,10}\z"
COMPACT_DATETIME = r"^[0-9]{14}\z"
COMPACT_DATE = r"^[0-9]{8}\z"
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
MINUTES_ONLY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_event(text: Column | str) -> Column:
    """Decode one JSON object into the eighteen event fields, permissively.

    Keys match case-sensitively and unknown keys are ignored.  A field whose
    value does not fit its type is NULL while the others survive; text that is
    not exactly one JSON object gives NULL.  The text is read as the first of two
    array elements, and the second must hold the text's own digest, which the text
    cannot bring along itself: so nothing can follow the object, not even the array's end.
    The lambda names the parsed array, so that each text is parsed only once.
    """
    digest = F.xxhash64(_col(text)).cast("string")
    closed = F.concat(F.lit("["), _col(text), F.lit(',{"ts":"'), digest, F.lit('"}]'))
    events = F.from_json(closed, ArrayType(EVENT_SCHEMA), JSON_OPTIONS)
    whole = lambda found: F.when((F.size(found) == 2) & (F.get(found, 1)["ts"] == digest), F.get(found, 0))
    return F.get(F.transform(F.array(events), whole), 0)


def has_unread_number(text: Column | str, event: Column | str) -> Column:
    """True where a number field of one JSON object has a value that its decoded ``event`` lacks."""
    numbers = [field.name for field in EVENT_SCHEMA.fields if isinstance(field.dataType, NumericType)]
    given = F.from_json(_col(text), StructType([StructField(name, StringType()) for name in numbers]), JSON_OPTIONS)
    present = lambda side: F.array(*(side[name].isNotNull() for name in numbers))
    return F.get(F.transform(F.array(given), lambda found: present(found) != present(_col(event))), 0)


def event_id(user: Column | str, ts: Column | str, session: Column | str) -> Column:
    """Upper-case hex MD5 of user, time text and session number joined without a separator.

    It is a content hash, not a key: a redelivered event gets the same id.
    Apply it after NULLs are read as defaults, since ``concat`` is NULL on any
    NULL part.
    """
    return F.upper(F.md5(F.concat(_col(user), _col(ts), _col(session).cast("string"))))


def _epoch_millis_to_seconds(ms: Column) -> Column:
    in_range = ms.between(F.lit(MIN_MS), F.lit(MAX_MS))
    return F.when(in_range, F.timestamp_seconds(F.floor(ms / F.lit(1000))))


def from_epoch_millis(text: Column | str) -> Column:
    """Epoch-millisecond text to a timestamp in whole seconds (floored).

    Text that is not an integer gives NULL.  Every integer is read as
    milliseconds, so ten-digit second values land in January 1970.
    """
    ms = _col(text).try_cast("bigint")
    return _epoch_millis_to_seconds(ms)


def parse_time(text: Column | str) -> Column:
    """Lenient time parsing, cut to whole seconds UTC.

    Accepts 13 digits as epoch milliseconds, 9-10 digits as epoch seconds,
    14 digits as ``yyyyMMddHHmmss``, 8 digits as ``yyyyMMdd`` and ISO-8601
    date-time text with an optional zone (UTC when absent).  NULL, the empty
    string and any other text, such as a date alone, give NULL.
    """
    c = _col(text)
    zoned = F.when(c.rlike(ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    # Spark's cast needs seconds, and a dot before the fraction.
    iso = F.regexp_replace(F.regexp_replace(zoned, MINUTES_ONLY, "$1:00$2"), ",", ".")
    parsed = (
        F.when(c.rlike(MILLIS), _epoch_millis_to_seconds(c.try_cast("bigint")))
        .when(c.rlike(SECONDS), F.timestamp_seconds(c.try_cast("bigint")))
        .when(c.rlike(COMPACT_DATETIME), F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyyMMddHHmmssX")))
        .when(c.rlike(COMPACT_DATE), F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyyMMddX")))
        .when(c.rlike(ISO_DATETIME), iso.try_cast("timestamp"))
    )
    return F.date_trunc("second", parsed)


def hour_start(time: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    secs = F.unix_seconds(_col(time))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def city(location: Column | str) -> Column:
    """Text before the first comma, or the whole text when there is none; not trimmed."""
    return F.substring_index(_col(location), ",", 1)


def round2(x: Column | str) -> Column:
    """Round to two decimals with ties to even."""
    return F.bround(_col(x), 2)


def as_rating(count: Column | str) -> Column:
    """A play count as the float rating the recommender trains on."""
    return _col(count).cast("float")
