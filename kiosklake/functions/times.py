"""Time parsing, local time and calendar expressions.

Source systems write ISO-8601 text with 0 to 7 fraction digits and a ``Z``,
``+00:00`` or no suffix.  The warehouse keeps such times truncated (never
rounded) to milliseconds, ignores the offset (the text is UTC) and treats
text that does not parse as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiosklake.functions.columns import col_of

DEFAULT_ZONE = "America/New_York"

# yyyy-MM-ddTHH:mm:ss with at most three fraction digits kept.
_ISO_MS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,3})?)"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_ntz(c) -> Column:
    """ISO text to ``timestamp_ntz`` holding the UTC wall clock, truncated to ms."""
    prefix = F.regexp_extract(col_of(c), _ISO_MS, 1)
    return F.nullif(prefix, F.lit("")).try_cast("timestamp_ntz")


def iso_utc(c) -> Column:
    """ISO text to ``timestamp`` (an instant), truncated to ms; offset ignored."""
    prefix = F.regexp_extract(col_of(c), _ISO_MS, 1)
    return F.when(prefix != "", F.concat(prefix, F.lit("Z"))).try_cast("timestamp")


def us_ampm_utc(c) -> Column:
    """US text ``M/d/yyyy h:mm:ss AM/PM`` to ``timestamp`` (UTC), else NULL."""
    text = F.trim(col_of(c))
    ok = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} ?(AM|PM|am|pm)$")
    return F.when(ok, F.try_to_timestamp(F.upper(text), F.lit("M/d/yyyy h:mm:ss a")))


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to ``date``; anything else is NULL."""
    text = col_of(c)
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def utc_ntz(ts) -> Column:
    """An instant as its UTC wall clock (session time zone is UTC)."""
    return col_of(ts).cast("timestamp_ntz")


def date_id(ntz) -> Column:
    """``yyyyMMddHH`` integer of a wall-clock time."""
    t = col_of(ntz)
    return (F.year(t) * 1000000 + F.month(t) * 10000 + F.dayofmonth(t) * 100 + F.hour(t)).cast("int")


def to_local(utc_wall, zone) -> Column:
    """UTC wall clock to the wall clock of ``zone`` (daylight saving applies)."""
    return F.convert_timezone(F.lit("UTC"), col_of(zone), col_of(utc_wall))


_ZONES: list[tuple[str, ...]] = []


def zone_ids(spark: SparkSession) -> tuple[str, ...]:
    """Time-zone ids the JVM accepts (about 600; Python's list as a fallback), read once."""
    if not _ZONES:
        try:
            ids = tuple(sorted(str(z) for z in spark._jvm.java.time.ZoneId.getAvailableZoneIds()))
        except Exception:
            import zoneinfo

            ids = tuple(sorted(zoneinfo.available_timezones()))
        _ZONES.append(ids)
    return _ZONES[0]


def usable_zone(spark: SparkSession, tz) -> Column:
    """The trimmed zone when it is a known id, else the default zone.

    The known ids become a hash-set lookup (``InSet``) inside the generated
    code: no join and no shuffle.
    """
    t = F.trim(col_of(tz))
    return F.when(t.isin(*zone_ids(spark)), t).otherwise(F.lit(DEFAULT_ZONE))


def with_zone(df: DataFrame, tz_col: str, out: str = "zone") -> DataFrame:
    """Add ``out``: ``tz_col`` when it names a known zone, else the default zone."""
    return df.withColumn(out, usable_zone(df.sparkSession, tz_col))


# Preference dayparts on the local hour.
def preference_daypart(hour) -> Column:
    h = col_of(hour)
    return (
        F.when(h.between(6, 10), "Breakfast")
        .when(h.between(11, 13), "Lunch")
        .when(h.between(14, 16), "Afternoon/Snack")
        .when(h.between(17, 20), "Dinner")
        .when(h.isNotNull(), "Late Night")
    )


# Sales-report dayparts on the local hour.
def sales_daypart(hour) -> Column:
    h = col_of(hour)
    return (
        F.when(h.between(0, 5), "Overnight_0_5")
        .when(h.between(6, 9), "Breakfast_6_9")
        .when(h.between(10, 13), "Lunch_10_13")
        .when(h.between(14, 15), "Afternoon_Snack_14_15")
        .when(h.between(16, 21), "Dinner_16_21")
        .when(h.between(22, 23), "Late_Night_22_23")
    )


# Calendar dayparts on the hour.
def calendar_daypart(hour) -> Column:
    h = col_of(hour)
    return F.when(h.between(3, 11), "Breakfast").when(h.between(12, 16), "Lunch").when(h.isNotNull(), "Dinner")


def calendar_week(d) -> Column:
    """Calendar week: whole weeks since 2023-01-01, wrapping at 52, from 1."""
    days = F.datediff(col_of(d), F.lit("2023-01-01").cast("date"))
    return (F.pmod(F.floor(days / 7), F.lit(52)) + 1).cast("int")


def sunday_weekday(d) -> Column:
    """Day of week with Sunday as 0."""
    return (F.dayofweek(col_of(d)) - 1).cast("int")


def iso_weekday(d) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(col_of(d)) + 1).cast("int")


def iso_year(d) -> Column:
    """ISO week-numbering year (the year of the week's Thursday)."""
    c = col_of(d)
    return F.year(F.date_add(c, 3 - F.weekday(c))).cast("int")
