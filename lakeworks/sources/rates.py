"""Daily exchange-rate XML documents: decoding, parsing and flattening.

Each document has a root with a ``Date`` attribute and repeated ``Valute``
children holding an ``ID`` attribute and NumCode, CharCode, Nominal, Name
and Value elements.  Every field is read as text exactly as written; typed
columns are derived from that text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import csv_field, parse_decimal_comma
from lakeworks.session import ship_package

RATES_XML_SCHEMA = T.StructType([
    T.StructField("_Date", T.StringType()),
    T.StructField("Valute", T.ArrayType(T.StructType([
        T.StructField("_ID", T.StringType()),
        T.StructField("NumCode", T.StringType()),
        T.StructField("CharCode", T.StringType()),
        T.StructField("Nominal", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Value", T.StringType()),
    ]))),
])

RATE_COLUMNS = ["dt", "id", "num_code", "char_code", "nominal", "name", "value"]


def decode_bytes(c: str | Column, encoding: str) -> Column:
    """Bytes to text in any Python codec (windows-1251 included), applied to
    Arrow batches; undecodable bytes become U+FFFD."""
    ship_package()

    @F.pandas_udf(T.StringType())
    def _decode(s: pd.Series) -> pd.Series:
        return s.map(lambda b: None if b is None else bytes(b).decode(encoding, errors="replace"))

    return _decode(F.col(c) if isinstance(c, str) else c)


def parse_rate_documents(files: DataFrame, content_col: str = "content",
                         encoding: str = "windows-1251", keep: list[str] = ()) -> DataFrame:
    """One row per document: ``keep`` columns, the root date text and the
    array of Valute structs (null when the document has none)."""
    text = decode_bytes(content_col, encoding)
    doc = F.from_xml(text, RATES_XML_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    return files.select(*keep, doc.alias("_doc")).select(
        *keep, F.col("_doc._Date").alias("date_text"), F.col("_doc.Valute").alias("valutes"))


def rate_rows(docs: DataFrame, keep: list[str] = (), date_format: str = "dd.MM.yyyy") -> DataFrame:
    """Typed rows (dt, id, num_code, char_code, nominal, name, value) of each
    Valute, with its 1-based ``position`` in the document."""
    flat = docs.select(*keep, "date_text", F.posexplode("valutes").alias("_pos", "v"))
    return flat.select(
        *keep, F.try_to_date(F.col("date_text"), date_format).alias("dt"),
        F.col("v._ID").alias("id"), F.col("v.NumCode").alias("num_code"),
        F.col("v.CharCode").alias("char_code"),
        F.trim(F.col("v.Nominal")).try_cast("int").alias("nominal"),
        F.col("v.Name").alias("name"), parse_decimal_comma(F.trim(F.col("v.Value"))).alias("value"),
        (F.col("_pos") + 1).cast("int").alias("position"))


def rate_csv_lines(docs: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Each Valute as one comma-separated staging line: date text, ID,
    NumCode, CharCode, Nominal, Name and Value (decimal comma made a point),
    all as written, minimally quoted; with its 1-based position."""
    flat = docs.select(*keep, "date_text", F.posexplode("valutes").alias("_pos", "v"))
    fields = [F.col("date_text"), F.col("v._ID"), F.col("v.NumCode"), F.col("v.CharCode"),
              F.col("v.Nominal"), F.col("v.Name"), F.translate(F.col("v.Value"), ",", ".")]
    line = F.concat_ws(",", *[F.coalesce(csv_field(f), F.lit("")) for f in fields])
    return flat.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), line.alias("line"))


def read_rates_xml(spark, path: str, encoding: str = "windows-1251") -> DataFrame:
    """Read a folder of daily rate XML files (one document per file, in the
    given charset) with the declared schema: one row per document with the
    root date text and its Valute array, as :func:`parse_rate_documents`."""
    docs = (spark.read.format("xml").option("rowTag", "ValCurs").option("encoding", encoding)
            .option("ignoreSurroundingSpaces", "false").schema(RATES_XML_SCHEMA).load(path))
    return docs.select(F.col("_Date").alias("date_text"), F.col("Valute").alias("valutes"))
