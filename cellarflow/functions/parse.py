"""Money and date parsing as Spark expressions (no Python in the data path)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"

# Date patterns tried in order for current-layout exports; the first that covers the
# whole text and yields a real calendar date wins.
SALES_DATE_FORMATS = ["M/d/yyyy", "M/d/yyyy H:mm", "d/M/yyyy", "yyyyMMdd", "yyyy-MM-dd"]

# Legacy exports write dates day first.
LEGACY_DATE_FORMATS = ["dd/MM/yyyy"]

DEFAULT_DATE = datetime(2000, 1, 1)


def money_value(text: Column) -> Column:
    """US-style amount: drop '$' and ',', read a signed decimal (exponent allowed),
    round half-up to 4 places. Null when the text is null, invalid, infinite or of
    magnitude 1e14 or more (the decimal(18,4) range)."""
    return F.translate(text, "$,", "").try_cast(MONEY_TYPE)


def usd_amount(text: Column) -> Column:
    """The bronze amount: the parsed value, or 0 for null and invalid texts."""
    return F.coalesce(money_value(text), F.lit(0).cast(MONEY_TYPE))


def amount_is_bad(text: Column) -> Column:
    """True for a non-null text that does not parse as an amount."""
    return text.isNotNull() & money_value(text).isNull()


def legacy_money_value(text: Column) -> Column:
    """Legacy amount: optional '-', digits, optional decimal comma and digits."""
    ok = text.rlike(r"^-?[0-9]+(,[0-9]+)?$")
    return F.when(ok, F.translate(text, ",", ".").try_cast(MONEY_TYPE))


# Shape of the texts each pattern can possibly parse. Checking the shape first means a
# text is only handed to the (exception-based) parser for patterns it could match.
_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "M/d/yyyy H:mm": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$",
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark is not None else None
    return tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


def _parsed_with(text: Column, fmt: str) -> Column:
    """The text parsed by one pattern as a timestamp_ntz, or null.

    In a UTC session a zoned parse is exact, and it is the fastest. In any other session
    time zone, parsing goes through dates (and, for a time of day, separate hour and
    minute fields) instead, because a zoned parse would shift dates that fall in a DST
    gap; the result never depends on the session time zone."""
    shape = _SHAPES.get(fmt)
    guard = text.rlike(shape) if shape else F.lit(True)
    if _session_is_utc():
        return F.when(guard, F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz"))
    if " " not in fmt:
        return F.when(guard, F.try_to_date(text, fmt).cast("timestamp_ntz"))
    date_fmt = fmt.split(" ")[0]
    pattern = r"^(\S+) ([0-9]{1,2}):([0-9]{2})$"
    day = F.try_to_date(F.regexp_extract(text, pattern, 1), date_fmt)
    hour = F.regexp_extract(text, pattern, 2).try_cast("int")
    minute = F.regexp_extract(text, pattern, 3).try_cast("int")
    ok = guard & day.isNotNull() & (hour < 24) & (minute < 60)
    return F.when(ok, F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute,
                                               F.lit(0)))


def date_value(text: Column, formats: list[str] = SALES_DATE_FORMATS) -> Column:
    """First format that parses the whole text as a real date, or null."""
    return F.coalesce(*[_parsed_with(text, f) for f in formats])


def matched_date_format(text: Column, formats: list[str] = SALES_DATE_FORMATS) -> Column:
    """Name of the first format that parses the text, or null."""
    out = F.lit(None).cast("string")
    for fmt in reversed(formats):
        out = F.when(_parsed_with(text, fmt).isNotNull(), F.lit(fmt)).otherwise(out)
    return out


def sale_date(text: Column, formats: list[str] = SALES_DATE_FORMATS) -> Column:
    """The bronze date: the parsed timestamp, or 2000-01-01 00:00 when nothing matches."""
    return F.coalesce(date_value(text, formats), F.lit(DEFAULT_DATE).cast("timestamp_ntz"))
