"""Text readers and batch publishing on small files written by the test."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from lakeworks.sources.text import ingest_files, read_csv_inferred, read_delimited, read_multichar
from lakeworks.streaming.sinks import publish_table


def _write(path: str, text: str, encoding: str = "utf-8") -> None:
    with open(path, "w", encoding=encoding) as f:
        f.write(text)


def test_delimited_reads_leading_fields_and_nulls_bad_values(spark, scratch):
    # made-up ratings: tab-separated with an extra trailing field and a bad number
    _write(f"{scratch}/r.tsv", "1\t10\t5\t881250949\n2\t11\tx\t881250950\n")
    schema = T.StructType([T.StructField("user", T.IntegerType()), T.StructField("item", T.IntegerType()),
                           T.StructField("rating", T.IntegerType())])
    rows = read_delimited(spark, f"{scratch}/r.tsv", schema).orderBy("user").collect()
    assert [tuple(r) for r in rows] == [(1, 10, 5), (2, 11, None)]


def test_pipe_separated_latin1_titles(spark, scratch):
    # made-up catalogue lines in ISO-8859-1 with more fields than are read
    _write(f"{scratch}/items", "1|Café Noir (1995)|01-Jan-1995\n2|Smörgås (1996)|02-Feb-1996\n", "latin-1")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("title", T.StringType())])
    rows = read_delimited(spark, f"{scratch}/items", schema, sep="|", encoding="ISO-8859-1").collect()
    assert sorted(r.title for r in rows) == ["Café Noir (1995)", "Smörgås (1996)"]


def test_multichar_separator(spark, scratch):
    _write(f"{scratch}/m.dat", "1::20::4::978300760\n3::21::2::978300761\n")
    schema = T.StructType([T.StructField("user", T.IntegerType()), T.StructField("item", T.IntegerType()),
                           T.StructField("rating", T.IntegerType())])
    rows = read_multichar(spark, f"{scratch}/m.dat", schema).orderBy("user").collect()
    assert [tuple(r) for r in rows] == [(1, 20, 4), (3, 21, 2)]


def test_inferred_csv_and_glob_ingest(spark, scratch):
    os.makedirs(f"{scratch}/land")
    _write(f"{scratch}/land/a_2020-01.csv", "x,y\n1,2.5\n")
    _write(f"{scratch}/land/a_2020-02.csv", "x,y\n3,4.5\n")
    _write(f"{scratch}/land/notes.txt", "x,y\n9,9\n")
    df = read_csv_inferred(spark, f"{scratch}/land/a_2020-01.csv")
    assert dict(df.dtypes) == {"x": "int", "y": "double"}
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.DoubleType())])
    got = ingest_files(spark, f"{scratch}/land", "a_*.csv", schema, f"{scratch}/out")
    assert sorted(r.x for r in got.collect()) == [1, 3]


def test_publish_table_writes_one_line_per_row(spark, scratch):
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 2}',)], "value string")
    publish_table(df, "value", f"{scratch}/feed")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/feed").collect()) == ['{"a": 1}', '{"a": 2}']


def test_rates_xml_files_and_external_table(spark, scratch):
    # made-up rate file in windows-1251 with a comma in a name and a leading-zero code
    from lakeworks.sources.rates import rate_rows, read_rates_xml
    from lakeworks.sources.sinks import external_table
    os.makedirs(f"{scratch}/xml")
    doc = ('<?xml version="1.0" encoding="windows-1251"?>\n<ValCurs Date="02.03.2021" name="x">'
           '<Valute ID="R01010"><NumCode>036</NumCode><CharCode>AUD</CharCode><Nominal>1</Nominal>'
           '<Name>Доллар, австралийский</Name><Value>57,2047</Value></Valute></ValCurs>')
    with open(f"{scratch}/xml/d.xml", "wb") as f:
        f.write(doc.encode("cp1251"))
    rows = rate_rows(read_rates_xml(spark, f"{scratch}/xml")).collect()
    assert rows[0].name == "Доллар, австралийский" and rows[0].num_code == "036"
    assert str(rows[0].value) == "57.2047" and str(rows[0].dt) == "2021-03-02"
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(f"{scratch}/dim")
    t = external_table(spark, "ext_db", "dim", f"{scratch}/dim", "parquet",
                       database_location=f"{scratch}/ext_db")
    assert t.count() == 1 and spark.table("ext_db.dim").columns == ["id", "name"]


def test_cast_join_threshold_profile(spark):
    from pyspark.ml.linalg import Vectors
    from lakeworks.functions.numeric import apply_threshold
    from lakeworks.operators.aggregates import column_profile
    from lakeworks.operators.relational import cast_columns, join_dimension, literal_dimension
    df = spark.createDataFrame([("1", "2.5"), ("x", None)], "a string, b string")
    out = cast_columns(df, T.StructType([T.StructField("a", T.IntegerType()),
                                         T.StructField("b", T.DoubleType())])).collect()
    assert [tuple(r) for r in out] == [(1, 2.5), (None, None)]
    dim = literal_dimension(spark, [(1, "one")], "id int, name string")
    facts = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    assert [r.name for r in join_dimension(facts, dim, "id").collect()] == ["one"]
    p = spark.createDataFrame([(Vectors.dense([0.4, 0.6]),), (Vectors.dense([0.5, 0.5]),)], ["probability"])
    assert [r[0] for r in p.select(apply_threshold("probability")).collect()] == [1, 0]
    prof = {r.column_name: r for r in column_profile(df, exact=False).collect()}
    assert prof["a"].non_null == 2 and prof["b"].distinct_values == 1


def test_small_helpers(spark, scratch):
    from pyspark.sql import functions as F
    from lakeworks.functions.numeric import safe_ratio
    from lakeworks.operators.relational import attach_group_stat, attach_names, distinct_values
    from lakeworks.sources.sinks import write_delimited
    from lakeworks.streaming.sources import stream_text
    df = spark.createDataFrame([(1, 2.0, 4.0), (1, 1.0, 0.0), (2, 3.0, None)], "k int, a double, b double")
    got = [r[0] for r in df.select(safe_ratio("a", "b", default=-1.0, scale=2)).collect()]
    assert got == [0.5, -1.0, -1.0]
    with_max = attach_group_stat(df, ["k"], [F.max("a").alias("max_a")])
    assert sorted((r.k, r.max_a) for r in with_max.collect()) == [(1, 2.0), (1, 2.0), (2, 3.0)]
    names = spark.createDataFrame([(1, "one")], "k int, title string")
    assert sorted((r.k, r.title) for r in attach_names(distinct_values(df, ["k"]), names, "k").collect()) \
        == [(1, "one"), (2, None)]
    write_delimited(df, f"{scratch}/csv", sep=";", header=True)
    back = spark.read.option("header", True).option("sep", ";").csv(f"{scratch}/csv")
    assert back.count() == 3 and back.columns == ["k", "a", "b"]
    os.makedirs(f"{scratch}/watched")
    _write(f"{scratch}/watched/1.log", "a\nb\n")
    _write(f"{scratch}/watched/2.log", "c\n")
    q = (stream_text(spark, f"{scratch}/watched", 1).writeStream.format("memory")
         .queryName("watched_lines").trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.value for r in spark.table("watched_lines").collect()) == ["a", "b", "c"]
