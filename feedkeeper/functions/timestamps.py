"""Timestamp text: strict parsing, normalising many spellings, formatting.

All results are ``timestamp_ntz`` values holding the UTC wall clock.  The
arithmetic is done on ``timestamp_ntz`` and day-time intervals only, which
never consult the session time zone, so a job gives the same instants under
any ``spark.sql.session.timeZone`` (``date_format`` and ``timestamp_diff`` on
``timestamp_ntz`` do shift through the session zone, so they are not used).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Shapes of the timeStamp text the feed is known to carry, by name.  The
# profile checks them in this order and gives the first that applies.
ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
ISO_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z\z"
ISO_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
SPACE_NO_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_MILLIS = r"^[0-9]{13}\z"

# Any accepted spelling of an instant, after trimming spaces.
_ISO_ANY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
_ISO_Z_OR_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _int(text: Column, pos: int, length: int) -> Column:
    # try_cast: the shape is checked by the caller, but a cast must never raise on junk text.
    return F.substring(text, pos, length).try_cast("int")


def _wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd?HH:mm:ss[.f]`` at the start of ``text`` as ``timestamp_ntz``; null if invalid.

    The shape must already be checked.  Seconds of 60 and invalid calendar
    dates give null instead of rolling over.
    """
    sec = _int(text, 18, 2)
    frac = F.regexp_extract(text, r"^.{19}\.([0-9]{1,6})", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").try_cast("int"))
    seconds = ((sec * 1000000 + micros).cast("decimal(16,0)") / 1000000).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(
        _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2), _int(text, 12, 2), _int(text, 15, 2), seconds
    )
    return F.when(sec < 60, ts)


def parse_iso_z(text: Column) -> Column:
    """Exactly ``yyyy-MM-ddTHH:mm:ssZ`` with a valid date and time, else null (never an error)."""
    return F.when(text.rlike(ISO_Z), _wall_clock(text))


def parse_iso_z_fraction(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ``, optionally with ``.`` and 1-6 digits before ``Z``; else null."""
    return F.when(text.rlike(_ISO_Z_OR_FRACTION), _wall_clock(text))


def _offset_minutes(zone: Column) -> Column:
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.substring(zone, 5, 2).try_cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when((hours <= 23) & (minutes <= 59), sign * (hours * 60 + minutes))


def from_epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds as a UTC ``timestamp_ntz``, without the session zone."""
    days = F.floor(millis / 86400000).cast("int")
    rest = (millis - days.cast("bigint") * 86400000).cast("decimal(18,0)") / 1000
    return _epoch() + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def normalize_instant(text: Column) -> Column:
    """The UTC instant a timestamp text denotes, or null.

    Accepted after trimming spaces: ISO ``yyyy-MM-ddTHH:mm:ss`` with an
    optional 1-6 digit fraction and ``Z`` or a ``+hh:mm``/``-hh:mm`` offset;
    ``yyyy-MM-dd HH:mm:ss`` read as UTC; exactly 13 digits of epoch
    milliseconds.  Anything else, invalid dates included, gives null.
    """
    t = F.trim(text)
    zone = F.regexp_extract(t, r"(Z|[+-][0-9]{2}:[0-9]{2})\z", 1)
    iso = _wall_clock(t)
    offset = _offset_minutes(zone)
    iso_utc = F.when(zone == "Z", iso).otherwise(
        iso - F.make_dt_interval(F.lit(0), F.lit(0), offset, F.lit(0).cast("decimal(18,6)"))
    )
    return (
        F.when(t.rlike(_ISO_ANY), iso_utc)
        .when(t.rlike(SPACE_NO_ZONE), iso)
        .when(t.rlike(EPOCH_MILLIS), from_epoch_millis(t.try_cast("bigint")))
    )


def text_form(text: Column) -> Column:
    """Name of the shape a timestamp text has, by shape only (digits are not checked as a date)."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(text.startswith(" ") | text.endswith(" "), F.lit("padded"))
        .when(text.rlike(ISO_Z), F.lit("iso_z"))
        .when(text.rlike(ISO_FRACTION), F.lit("iso_fraction"))
        .when(text.rlike(ISO_OFFSET), F.lit("iso_offset"))
        .when(text.rlike(SPACE_NO_ZONE), F.lit("space_no_zone"))
        .when(text.rlike(EPOCH_MILLIS), F.lit("epoch_millis"))
        .otherwise(F.lit("other"))
    )


def format_wall_clock(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp's stored wall clock, fraction dropped, no zone shift."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def start_of_hour(ts: Column) -> Column:
    """The full hour at or before a ``timestamp_ntz``, without the session zone."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def _seconds_between(earlier: Column, later: Column) -> Column:
    iv = later - earlier
    return (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), iv) * 3600
        + F.extract(F.lit("MINUTE"), iv) * 60
        + F.extract(F.lit("SECOND"), iv)
    )


def whole_seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both ``timestamp_ntz``), rounded down."""
    return F.floor(_seconds_between(earlier, later)).cast("bigint")


def whole_millis_between(earlier: Column, later: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (both ``timestamp_ntz``), rounded down."""
    return F.floor(_seconds_between(earlier, later) * 1000).cast("bigint")


def parse_bound(value) -> Column:
    """A range bound given as ``datetime`` or ISO text, checked on the driver, as ``timestamp_ntz``.

    An invalid bound raises ``ValueError`` before any job runs.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        parsed = value
    elif isinstance(value, _dt.date):
        parsed = _dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, str):
        parsed = _dt.datetime.fromisoformat(value.strip())
    else:
        raise ValueError(f"invalid timestamp bound {value!r}")
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(parsed.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_now(spark: SparkSession) -> Column:
    """Now, as a UTC wall-clock ``timestamp_ntz``, which can be compared across sessions and zones."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), F.localtimestamp())
