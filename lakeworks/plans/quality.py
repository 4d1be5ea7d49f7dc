"""Quality report of the product stock export, its run history, and the rows
to send back to the supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.quality import REPORT_COLUMNS, dq_history, dq_report, row_faults
from lakeworks.session import job_dir
from lakeworks.sources.tables import STOCK_SCHEMA, read_table

COMPLETENESS = ["id", "vendor_code", "name", "type", "label", "price", "discount",
                "available_count", "preorder_count"]
# Rule names and predicates of the stock export checks; each describes a fault.
RULES = [
    ("discount less than 0", "discount < 0"),
    ("discount great than 100", "discount > 100"),
    ("available count less than 0", "available_count < 0"),
    ("preorder count less than 0", "preorder_count < 0"),
]

QUALITY_REPORT_SQL = "WITH s AS (SELECT count(*) AS n, " + ", ".join(
    [f"count({c}) AS c_{c}" for c in COMPLETENESS]
    + [f"count(*) FILTER (WHERE {p}) AS r{i}" for i, (_, p) in enumerate(RULES)]) + """
  FROM product_stock),
u AS (SELECT sum(CASE WHEN k = 1 THEN 1 ELSE 0 END) AS once, sum(k) AS rows_with_id
      FROM (SELECT id, count(*) AS k FROM product_stock WHERE id IS NOT NULL GROUP BY id))
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(n AS DOUBLE) AS value FROM s
""" + "".join(
    f"UNION ALL SELECT 'Column', '{c}', 'Completeness', CASE WHEN n > 0 THEN c_{c} / n END FROM s\n"
    for c in COMPLETENESS) + \
    "UNION ALL SELECT 'Column', 'id', 'Uniqueness', CASE WHEN rows_with_id > 0 THEN once / rows_with_id END FROM u\n" + \
    "".join(f"UNION ALL SELECT 'Column', '{name}', 'Compliance', CASE WHEN n > 0 THEN r{i} / n END FROM s\n"
            for i, (name, _) in enumerate(RULES))

QUALITY_HISTORY_SQL = (
    f"WITH rep AS ({QUALITY_REPORT_SQL}) "
    "SELECT 'r1' AS run_id, * FROM rep UNION ALL SELECT 'r2', * FROM rep")

STOCK_FAULT_ROWS_SQL = "WITH s AS (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM product_stock), f AS (SELECT " + \
    ", ".join(COMPLETENESS) + ", concat_ws('; ', " + ", ".join(
        [f"CASE WHEN {c} IS NULL THEN '{c} missing' END" for c in COMPLETENESS]
        + ["CASE WHEN id IS NOT NULL AND same_id > 1 THEN 'id not unique' END"]
        + [f"CASE WHEN {p} THEN '{name}' END" for name, p in RULES]) + ") AS faults FROM s) SELECT * FROM f WHERE faults != ''"


def stock_report(stock: DataFrame) -> DataFrame:
    """The fifteen metrics of the stock export."""
    return dq_report(stock, completeness=COMPLETENESS, unique=["id"], rules=RULES)


def run_quality_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compute the report and overwrite the report table; returns it."""
    target = target or job_dir(spark, "quality_report")
    stock = read_table(spark, data_dir, "product_stock", STOCK_SCHEMA)
    stock_report(stock).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*REPORT_COLUMNS)


def run_quality_history(spark: SparkSession, data_dir: str, path: str | None = None,
                        run_ids=("r1", "r1", "r2")) -> DataFrame:
    """Record the report of successive runs in one history table; a repeated
    run id replaces its own rows only."""
    path = path or job_dir(spark, "quality_history")
    stock = read_table(spark, data_dir, "product_stock", STOCK_SCHEMA)
    out = None
    for run_id in run_ids:
        out = dq_history(spark, stock_report(stock), path, run_id)
    return out


def run_stock_fault_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Split the stock export into usable rows and rows with every fault named.

    Both are written in one pass, as the tables ``<target>/part=usable`` and
    ``<target>/part=faulty``; returns the faulty rows."""
    target = target or job_dir(spark, "stock_rows")
    judged = row_faults(read_table(spark, data_dir, "product_stock", STOCK_SCHEMA), COMPLETENESS, "id", RULES)
    part = F.when(F.col("faults") == "", "usable").otherwise("faulty")
    judged.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(target)
    return spark.read.schema(judged.schema.add("part", "string")).parquet(target).where("part = 'faulty'").drop("part")
