"""Column expressions shared by every layer.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.  None of them
depends on the session time zone: wall-clock trip times are
``timestamp_ntz`` and every calendar value is taken from their fields.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = _dt.datetime(1970, 1, 1)

# Text written for a NULL key part inside a surrogate key; it can never be
# the text of a number or a timestamp.
NULL_KEY_TEXT = "<null>"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or text, zone-free."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def r2(x: str | Column) -> Column:
    """Round to two places, halves away from zero.

    The value is first taken to eight decimals as an exact decimal, so that
    a double such as 1.005 (stored as 1.00499999...) rounds like its
    printed value.  This is how every money and mean figure is rounded.
    """
    return F.round(col_(x).cast("decimal(28,8)"), 2).cast("double")


def epoch_micros_to_ntz(x: str | Column) -> Column:
    """Wall-clock timestamp lying ``x`` microseconds after 1970-01-01 00:00:00.

    Used for legacy raw tables that stored times as integers.  No zone
    shift is applied, whatever the session zone.
    """
    return F.timestamp_add("MICROSECOND", col_(x).cast("bigint"), ntz_lit(EPOCH_NTZ))


def as_wall_clock(x: str | Column, dtype: str) -> Column:
    """Return a wall-clock timestamp whatever the stored representation.

    Integers are read as epoch microseconds; real timestamps pass through
    untouched, so the conversion is never applied twice.
    """
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return epoch_micros_to_ntz(x)
    if dtype == "timestamp_ntz":
        return col_(x)
    return col_(x).cast("timestamp_ntz")


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed between two wall-clock times.

    10:00:59 to 10:01:01 gives 1, and 10:00:01 to 10:00:59 gives 0.  The
    value is built from day, hour and minute fields, so it is the same in
    every session time zone (a span over a clock change is not stretched).
    """
    s, e = col_(start), col_(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return days * 1440 + (F.hour(e) - F.hour(s)) * 60 + (F.minute(e) - F.minute(s))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from one wall-clock time to another, the same in every session time zone."""
    s, e = col_(start), col_(end)
    second = lambda t: (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return minute_boundaries(s, e) * 60_000_000 + second(e) - second(s)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``r2(part / whole * 100)``, NULL when ``whole`` is zero or NULL."""
    return r2(F.try_divide(col_(part), F.nullif(col_(whole), F.lit(0.0))) * 100)


def tip_pct(tip: str | Column, fare: str | Column) -> Column:
    """Tip as a percentage of the fare; may be negative, never capped."""
    return percent_of(tip, fare)


def tip_share_of_total(tip: str | Column, total: str | Column) -> Column:
    """Tip as a percentage of the total, only for a positive total."""
    return F.when(col_(total) > 0, percent_of(tip, total))


def avg_speed_mph(distance: str | Column, minutes: str | Column) -> Column:
    """Miles per hour from distance and minutes, NULL unless minutes > 0."""
    return F.when(col_(minutes) > 0, r2(F.try_divide(col_(distance), col_(minutes)) * 60))


# Distance bands in miles, upper bounds inclusive.
DISTANCE_BANDS = [("short", 1.0), ("medium", 5.0), ("long", 10.0)]
DISTANCE_BAND_ABOVE = "very_long"


def distance_band(distance: str | Column) -> Column:
    d = col_(distance)
    out = None
    for label, upper in DISTANCE_BANDS:
        out = F.when(d <= upper, label) if out is None else out.when(d <= upper, label)
    return out.when(d.isNotNull(), DISTANCE_BAND_ABOVE)


# Periods of the day by pickup hour, inclusive ranges.
DAY_PERIODS = [
    ("night", 0, 5),
    ("morning_rush", 6, 9),
    ("daytime", 10, 15),
    ("evening_rush", 16, 19),
    ("evening", 20, 23),
]


def day_period(hour: str | Column) -> Column:
    h = col_(hour)
    out = None
    for label, lo, hi in DAY_PERIODS:
        cond = h.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


# Boroughs by zone id range, inclusive; any other id is 'Unknown'.
BOROUGH_RANGES = [
    ("Manhattan", 1, 69),
    ("Brooklyn", 70, 133),
    ("Queens", 134, 199),
    ("Bronx", 200, 235),
    ("Staten Island", 236, 263),
]
UNKNOWN_BOROUGH = "Unknown"
BOROUGHS = [b for b, _, _ in BOROUGH_RANGES] + [UNKNOWN_BOROUGH]


def borough_of(zone_id: str | Column) -> Column:
    z = col_(zone_id)
    out = None
    for label, lo, hi in BOROUGH_RANGES:
        cond = z.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(UNKNOWN_BOROUGH)


def zone_name(zone_id: str | Column) -> Column:
    return F.concat(F.lit("Zone "), col_(zone_id).cast("string"))


def day_of_week0(d: str | Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(col_(d)) - 1).cast("int")


def is_weekend(d: str | Column) -> Column:
    return F.dayofweek(col_(d)).isin(1, 7)


def day_name3(d: str | Column) -> Column:
    """English three-letter weekday name ('Sun')."""
    return F.date_format(col_(d), "EEE")


def month_name3(d: str | Column) -> Column:
    """English three-letter month name ('Jan')."""
    return F.date_format(col_(d), "MMM")


def year_month_text(ts: str | Column) -> Column:
    """'YYYY-MM' of a date or timestamp, NULL for NULL."""
    return F.date_format(col_(ts), "yyyy-MM")


def hour_start(ts: str | Column) -> Column:
    t = col_(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_start(ts: str | Column) -> Column:
    t = col_(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0))


def month_start_ts(ts: str | Column) -> Column:
    t = col_(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _key_text(c: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        # + 0.0 folds -0.0 into 0.0, which compare equal as keys.
        text = (c.cast("double") + F.lit(0.0)).cast("string")
    elif dtype in ("timestamp_ntz", "timestamp"):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_KEY_TEXT))


def surrogate_key(cols: list[tuple[str | Column, str]]) -> Column:
    """MD5 of key parts written as text and joined by '-'.

    ``cols`` pairs each column with its Spark type name, which fixes how
    the value is written.  NULL parts are written as a placeholder, so a
    NULL and a real value never give the same key.
    """
    return F.md5(F.concat_ws("-", *[_key_text(col_(c), t) for c, t in cols]))
