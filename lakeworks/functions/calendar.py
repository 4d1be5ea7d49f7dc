"""Date and time expressions: parsing, calendar parts and seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_ntz(text: Column, fmt: str) -> Column:
    """Parse text with ``fmt`` as a zone-less timestamp, null when it does not
    parse.  The zone-aware parse only validates; the value comes from the
    zone-less parse, so the session time zone never shifts it."""
    valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_timestamp(c: str | Column, fmt: str) -> Column:
    """Parse text (or a number's digits) with ``fmt`` into a zone-less
    timestamp; unparseable input becomes null."""
    return try_parse_ntz(_col(c).cast("string"), fmt)


def iso_weekday(c: str | Column) -> Column:
    """Weekday with Monday = 1 ... Sunday = 7."""
    return F.weekday(_col(c)) + 1


def season(month: str | Column) -> Column:
    """Season name of a month number: 3-5 spring, 6-8 summer, 9-11 autumn,
    otherwise winter (Russian names, as the retail reports print them)."""
    m = _col(month)
    return (F.when(m.between(3, 5), F.lit("весна"))
             .when(m.between(6, 8), F.lit("лето"))
             .when(m.between(9, 11), F.lit("осень"))
             .when(m.isNotNull(), F.lit("зима")))


def calendar_features(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add dt, year, month, ISO week, weekday (Monday = 1), hour and the
    weekend flag (weekday > 5) of timestamp column ``ts``."""
    t = F.col(ts)
    wd = iso_weekday(t)
    return df.withColumns({
        f"{prefix}dt": F.to_date(t),
        f"{prefix}year": F.year(t),
        f"{prefix}month": F.month(t),
        f"{prefix}week": F.weekofyear(t),
        f"{prefix}weekday": wd,
        f"{prefix}hour": F.hour(t),
        f"{prefix}weekend": F.when(wd > 5, 1).otherwise(0),
    })


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
