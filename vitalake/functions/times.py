"""ISO 8601 date-time and duration parsing as native column expressions.

Spark casts ISO text with an offset or ``Z`` to the right instant; text without
an offset would take the session time zone, so a ``Z`` is appended first and
such text is read as UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def iso_instant(c: Column) -> Column:
    """ISO 8601 date-time text as a UTC instant; NULL when it does not parse.

    An offset or ``Z`` is applied, no offset means UTC, fractions are kept to
    microseconds and minutes without seconds are accepted.
    """
    s = F.trim(c)
    # "HH:mm" without seconds: insert ":00" before the zone or the end.
    s = F.regexp_replace(s, r"([T ]\d{2}:\d{2})(?=$|[Zz+-])", "$1:00")
    zoned = F.when(s.rlike(_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_DATE_TIME), F.try_to_timestamp(zoned))


def iso_date_midnight(c: Column) -> Column:
    """ISO date text (``yyyy-MM-dd``) as midnight UTC."""
    s = F.trim(c)
    return F.when(s.rlike(_DATE_ONLY), F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z"))))


def offset_minutes(c: Column) -> Column:
    """The written UTC offset in minutes: 0 for ``Z``, NULL when none is written."""
    s = F.trim(c)
    z = F.regexp_extract(s, r"([+-])(\d{2}):?(\d{2})?$", 0)
    sign = F.when(F.substring(z, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(s, r"[+-](\d{2}):?(\d{2})?$", 1)
    mins = F.regexp_extract(s, r"[+-](\d{2}):?(\d{2})?$", 2)
    value = sign * (hours.try_cast("int") * 60 + F.coalesce(F.nullif(mins, F.lit("")).try_cast("int"), F.lit(0)))
    has_time = s.rlike(_DATE_TIME)
    return (
        F.when(~has_time, F.lit(None).cast("int"))
        .when(s.rlike(r"[Zz]$"), F.lit(0))
        .when(s.rlike(r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?[+-]\d{2}(:?\d{2})?$"), value.cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def day_month_year_minute_utc(c: Column) -> Column:
    """``dd.MM.yyyy HH:mm`` text read as a UTC instant."""
    s = F.trim(c)
    iso = F.regexp_replace(s, r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$", "$3-$2-$1T$4:$5:00Z")
    return F.when(s.rlike(r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}$"), F.try_to_timestamp(iso))


def duration_seconds(c: Column) -> Column:
    """ISO 8601 day-time duration (``PnDTnHnMnS``) in seconds as a double.

    ``PT0S`` does not cast to an interval, so the parts are taken apart with
    regular expressions. Year and month parts have no fixed length and give NULL.
    """
    s = F.upper(F.trim(c))
    pattern = r"^(-)?P(?:(\d+(?:\.\d+)?)D)?(?:T(?:(\d+(?:\.\d+)?)H)?(?:(\d+(?:\.\d+)?)M)?(?:(\d+(?:\.\d+)?)S)?)?$"

    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(s, pattern, i), F.lit("")).try_cast("double"), F.lit(0.0))

    total = part(2) * 86400.0 + part(3) * 3600.0 + part(4) * 60.0 + part(5)
    signed = F.when(F.regexp_extract(s, pattern, 1) == "-", -total).otherwise(total)
    valid = s.rlike(pattern) & (s != "P") & ~s.endswith("T")
    return F.when(valid, signed)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_iso_text(ts: Column) -> Column:
    """An instant as ISO 8601 UTC text ('...Z'), fraction only when non-zero; session zone independent."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(wall, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z")))
