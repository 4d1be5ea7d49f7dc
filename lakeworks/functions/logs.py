"""Access-log parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host, two space-free tokens, [dd/Mon/yyyy:HH:mm:ss +hhmm], "METHOD PATH [PROTOCOL]",
# three-digit status and a size of digits or '-'.
ACCESS_LOG_PATTERN = (
    r'^(\S+) \S+ \S+ \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)$'
)
_GROUPS = 15
_SEP = "\u0001"

# English month abbreviations as they appear in the bracketed time.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def parse_access_log(line: str | Column) -> Column:
    """Parse one access-log line into a struct (host, event_time, method,
    endpoint, protocol, status, content_size).

    The line is matched once: every group is copied into one separator-
    joined string and split, so each field costs no further regex work.
    ``event_time`` is the bracketed local time shifted by its offset to UTC,
    for either sign.  A line that is not well-formed, or whose time is not a
    real calendar time, gives a struct of nulls."""
    t = F.col(line) if isinstance(line, str) else line
    joined = F.regexp_replace(t, ACCESS_LOG_PATTERN,
                              _SEP.join(f"${i}" for i in range(1, _GROUPS + 1)))
    parts = F.split(joined, _SEP)

    def g(i: int) -> Column:
        return F.get(parts, i - 1)

    month = F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))])
    local = F.try_make_timestamp_ntz(
        g(4).try_cast("int"), F.try_element_at(month, g(3)), g(2).try_cast("int"),
        g(5).try_cast("int"), g(6).try_cast("int"), g(7).try_cast("decimal(8,6)"))
    sign = F.when(g(8) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = sign * (g(9).try_cast("int") * 60 + g(10).try_cast("int"))
    utc = F.timestamp_add("MINUTE", -offset_min, local)
    shaped = (F.size(parts) == _GROUPS) & ~t.contains(_SEP)
    ok = shaped & local.isNotNull()
    fields = {
        "host": g(1),
        "event_time": utc,
        "method": g(11),
        "endpoint": g(12),
        "protocol": F.when(g(13) != "", g(13)),
        "status": g(14).try_cast("int"),
        "content_size": F.when(g(15) != "-", g(15).try_cast("int")),
    }
    return F.struct(*[F.when(ok, v).alias(k) for k, v in fields.items()])
