"""JSON message decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.calendar import try_parse_ntz

CORRUPT = "_corrupt_record"


def decode_json(df: DataFrame, value_col: str, schema: T.StructType,
                keep: list[str] = (), ts_format: str = "yyyy-MM-dd HH:mm:ss",
                required: str | None = None, required_pattern: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode a JSON text (or bytes) column into typed columns.

    The body is parsed with every field as text, then each field is cast to
    its declared type on its own, so one bad field ('n/a' for a number) is
    null while the rest of the message is kept.  Zone-less timestamps are read
    with ``ts_format`` exactly as written.  Returns (valid, invalid): a message
    is invalid when it is not one JSON object, or when the ``required`` field
    is missing or does not match ``required_pattern``; invalid rows keep
    ``keep`` and the raw text for quarantine."""
    text = F.col(value_col).cast("string")
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField(CORRUPT, T.StringType())])
    parsed = df.select(*keep, text.alias("_text"),
                       F.from_json(text, text_schema,
                                   {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
                       .alias("_m"))
    # as the only entry of a list, so that nothing may follow the object
    alone = F.from_json(F.concat(F.lit("["), F.col("_text"), F.lit("]")), f"array<struct<`{schema[0].name}`:string>>")
    ok = (F.size(alone) == 1) & F.trim(F.col("_text")).endswith("}") & F.col("_m").isNotNull() & F.col(f"_m.{CORRUPT}").isNull() & \
        F.trim(F.col("_text")).startswith("{")
    typed = {}
    for f in schema.fields:
        raw = F.col(f"_m.{f.name}")
        if isinstance(f.dataType, T.TimestampNTZType):
            typed[f.name] = try_parse_ntz(raw, ts_format)
        elif isinstance(f.dataType, T.StringType):
            typed[f.name] = raw
        else:
            typed[f.name] = raw.try_cast(f.dataType)
    if required is not None:
        req = F.col(f"_m.{required}")
        ok = ok & req.isNotNull()
        if required_pattern is not None:
            ok = ok & req.rlike(required_pattern)
        ok = ok & typed[required].isNotNull()
    flagged = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    valid = flagged.where("_ok").select(*keep, *[typed[f.name].alias(f.name) for f in schema.fields])
    invalid = flagged.where(~F.col("_ok")).select(*keep, F.col("_text").alias(value_col))
    return valid, invalid


def encode_json(cols: list[str | Column], ts_format: str | None = None) -> Column:
    """Pack columns into one JSON object text.  Null fields are left out.
    With ``ts_format`` zone-less timestamps are written with that pattern."""
    opts = {"timestampNTZFormat": ts_format} if ts_format else {}
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]), opts)
