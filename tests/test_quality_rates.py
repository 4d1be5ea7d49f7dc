"""Quality report and history against reference SQL and hand-built
cases; exchange-rate loads against a direct parse of the XML."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import duck, rows_equal
from lakeworks.operators.quality import dq_report
from lakeworks.plans import quality, rates
from lakeworks.sources.tables import read_table


def test_quality_report_matches_sql(spark, sf001):
    got = quality.run_quality_report(spark, sf001).collect()
    assert len(got) == 15
    rows_equal(got, duck(quality.QUALITY_REPORT_SQL, sf001, ["product_stock"]))


def test_quality_history_keeps_runs_apart(spark, sf001):
    got = quality.run_quality_history(spark, sf001).collect()
    assert len(got) == 30
    rows_equal(got, duck(quality.QUALITY_HISTORY_SQL, sf001, ["product_stock"]))


def test_uniqueness_and_empty_table(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), (None, 4)], "k string, v int")
    rep = {(r.instance, r.name): r.value for r in
           dq_report(df, completeness=["v"], unique=["k"], rules=[("v big", "v > 2")]).collect()}
    assert rep[("k", "Uniqueness")] == 1 / 3
    assert rep[("v", "Completeness")] == 0.75
    assert rep[("v big", "Compliance")] == 0.5
    empty = dq_report(df.limit(0), completeness=["v"], unique=["k"], rules=[("v big", "v > 2")])
    vals = {(r.instance, r.name): r.value for r in empty.collect()}
    assert vals[("*", "Size")] == 0 and vals[("v", "Completeness")] is None
    assert vals[("k", "Uniqueness")] is None


def _expected_rates(spark, data_dir):
    files = read_table(spark, data_dir, "rate_files").collect()
    latest = {}
    for f in sorted(files, key=lambda r: (r.fetched_at, r.file_name)):
        root = ET.fromstring(bytes(f.content).decode("cp1251").split("?>", 1)[1])
        day = dt.datetime.strptime(root.get("Date"), "%d.%m.%Y").date()
        latest[day] = [(day, v.get("ID"), v.findtext("NumCode"), v.findtext("CharCode"),
                        int(v.findtext("Nominal")), v.findtext("Name"),
                        Decimal(v.findtext("Value").replace(",", ".")))
                       for v in root.findall("Valute")]
    return [r for rows in latest.values() for r in rows]


def test_exchange_rates_last_file_wins_and_reload_is_harmless(spark, sf001, scratch):
    target = f"{scratch}/rates"
    first = rates.run_load_exchange_rates(spark, sf001, target).collect()
    again = rates.run_load_exchange_rates(spark, sf001, target).collect()
    expected = _expected_rates(spark, sf001)
    rows_equal(first, expected)
    rows_equal(again, expected)


def test_rates_csv_lines(spark, sf001, scratch):
    lines = rates.run_rates_to_csv(spark, sf001, f"{scratch}/csv").collect()
    files = read_table(spark, sf001, "rate_files").collect()
    total = 0
    for f in files:
        root = ET.fromstring(bytes(f.content).decode("cp1251").split("?>", 1)[1])
        total += len(root.findall("Valute"))
    assert len(lines) == total
    some = [r for r in lines if r.position == 1][0]
    assert some.line.count(",") >= 6 and "." in some.line.split(",")[-1]
    written = spark.read.text(f"{scratch}/csv")
    assert written.count() == total
    assert written.select("file_name").distinct().count() == len(files) or total == 0


def test_csv_quoting(spark):
    from lakeworks.functions.text import csv_field
    df = spark.createDataFrame([('a,b',), ('say "hi"',), ('plain',)], "s string")
    got = [r[0] for r in df.select(csv_field("s")).collect()]
    assert got == ['"a,b"', '"say ""hi"""', 'plain']


def test_empty_file_removes_date(spark, scratch):
    # made-up rate files: the later file of the same date lists no currency
    a = ('<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="01.02.2021">'
         '<Valute ID="R1"><NumCode>036</NumCode><CharCode>AUD</CharCode><Nominal>1</Nominal>'
         '<Name>Доллар, австралийский</Name><Value>1,5</Value></Valute></ValCurs>').encode("cp1251")
    b = '<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="01.02.2021"></ValCurs>'.encode("cp1251")
    files = spark.createDataFrame(
        [("f1.xml", dt.datetime(2021, 1, 31, 12), bytearray(a))],
        "file_name string, fetched_at timestamp_ntz, content binary")
    target = f"{scratch}/r"
    rates.load_rate_files(files, target)
    got = rates.read_rates(spark, target).collect()
    assert got[0].name == "Доллар, австралийский" and got[0].value == Decimal("1.5000")
    assert got[0].num_code == "036"
    later = spark.createDataFrame([("f1_2.xml", dt.datetime(2021, 1, 31, 18), bytearray(b))],
                                  "file_name string, fetched_at timestamp_ntz, content binary")
    rates.load_rate_files(later, target)
    assert rates.read_rates(spark, target).count() == 0
    assert rates.read_rates(spark, target).where(F.col("dt").isNull()).count() == 0


def test_a_load_becomes_visible_at_once(spark, scratch):
    from lakeworks.sources.sinks import publish_load, read_latest_loads
    schema = T.StructType.fromDDL("day int, v string")
    path = f"{scratch}/table"

    def stored():
        return sorted(map(tuple, read_latest_loads(spark, path, schema, "day").collect()))

    publish_load(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], schema), path)
    later = spark.createDataFrame([(1, "x"), (3, "y")], schema)
    later.write.parquet(f"{path}/_staged-unfinished")  # a load that is still writing, or broke off
    assert stored() == [(1, "a"), (1, "b"), (2, "c")]
    publish_load(later, path)
    assert stored() == [(1, "x"), (2, "c"), (3, "y")]


def test_stock_rows_are_split_by_their_faults(spark, sf001, scratch):
    from lakeworks.plans import quality
    faulty = quality.run_stock_fault_rows(spark, sf001, f"{scratch}/rows")
    rows_equal(faulty.collect(), duck(quality.STOCK_FAULT_ROWS_SQL, sf001, ["product_stock"]))
    stock = spark.read.parquet(f"{sf001}/product_stock.parquet")
    usable = spark.read.parquet(f"{scratch}/rows/part=usable").select(stock.columns)
    both = usable.unionByName(faulty.select(stock.columns))
    assert both.exceptAll(stock).count() == 0 and both.count() == stock.count()


def test_every_fault_of_a_row_is_named(spark):
    from lakeworks.operators.quality import row_faults
    rows = spark.createDataFrame([(1, None, -1), (1, "", 5), (None, "a", None), (None, "a", None), (2, "b", 0)],
                                 "id int, name string, n int")
    got = sorted(r.faults for r in row_faults(rows, ["id", "name"], "id", [("n below 0", "n < 0")]).collect())
    assert got == ["", "id missing", "id missing", "id not unique", "name missing; id not unique; n below 0"]
