"""Text sources: typed delimited files (tab, pipe or multi-character
separators, any charset), header CSV with inferred types, and landing every
file matching a pattern as one table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources.sinks import external_table

#: Settings under which text read back equals the text written: quotes are
#: doubled, quoted line breaks and spaces belong to the value, an empty text is
#: quoted and a null is not, and times carry microseconds.
LOSSLESS = {"escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   encoding: str = "UTF-8", header: bool = False,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Typed scan of delimited text.  The schema may name only the leading
    fields (later fields are ignored); a value that does not fit its type is
    null in permissive mode.  ``sep`` may be several characters ('::')."""
    return (spark.read.schema(schema).option("sep", sep).option("encoding", encoding)
            .option("header", header).option("mode", mode).csv(path))


def read_multichar(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::",
                   encoding: str = "UTF-8") -> DataFrame:
    """Lines split on a multi-character separator, leading fields typed."""
    return read_delimited(spark, path, schema, sep, encoding)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header and inferred column types (costs an extra pass, so
    it is for exploration, not for production loads)."""
    return (spark.read.option("header", True).option("inferSchema", True).option("sep", sep)
            .csv(path))


def ingest_files(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                 target: str, sep: str = ",", header: bool = True, table: str = "landing.text_files",
                 options: dict | None = None) -> DataFrame:
    """Land every file of ``folder`` whose name matches ``pattern`` as one
    Parquet table at ``target``, typed by ``schema``; returns the table.

    The text files are named in place as ``table`` and read once.  An empty
    text in quotes stays apart from a null: the reader takes both for null unless
    told a word for the empty one, which is put back here.  A value that
    does not fit its type stops the load instead of turning null.  With the
    options of ``LOSSLESS`` records may span lines; such a file is read by one
    task, and its rows are spread again before they are written."""
    empty = f"empty-{uuid.uuid4().hex}"
    settings = {"emptyValue": empty, "header": str(header).lower(), "sep": sep, "mode": "FAILFAST", "pathGlobFilter": pattern,
                "recursiveFileLookup": "true", **(options or {})}
    landed = external_table(spark, *table.split("."), folder, "csv", schema, settings)
    texts = {f.name: F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name))
             for f in schema if isinstance(f.dataType, T.StringType)}
    landed.withColumns(texts).hint("rebalance").write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
