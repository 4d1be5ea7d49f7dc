"""Declared schemas and typed Parquet scans of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeworks.session import table_path

# The 18 columns of a landed taxi trip, in file order.
TRIP_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.StringType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecode_id", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocation_id", T.IntegerType()),
    T.StructField("dolocation_id", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

TRIP_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

RETAIL_LINE_SCHEMA = T.StructType([
    T.StructField("date", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

STOCK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vendor_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("available_count", T.IntegerType()),
    T.StructField("preorder_count", T.IntegerType()),
])


def read_parquet(spark: SparkSession, path: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Scan a self-describing Parquet table; with ``schema`` the scan is typed
    by the declared schema instead of the file footer."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), schema)
