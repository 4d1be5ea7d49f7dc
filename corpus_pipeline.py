"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.line_rules import apply_line_rules
from lakeworks.llm.near_duplicates import duplicate_classes
from lakeworks.llm.packing import pack_documents
from lakeworks.llm.personal_data import find_personal_data, mask_personal_data
from lakeworks.llm.repeated_passages import remove_repeated_passages
from lakeworks.session import job_dir
from lakeworks.sources.tables import read_table


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def clean_and_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove faulty lines; drop documents that fail the quality rules."""
    return _as_before(apply_line_rules(docs).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates: the one with the
    smallest id, null last.  Documents that share an id are told apart by their
    content; of rows equal in every column one stays."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    keyed = docs.withColumn("_key", key)
    folder = job_dir(spark, "kept_documents")
    duplicate_classes(keyed, "_key").where("_key = class_id").groupBy("_key").agg(F.count("*").alias("_copies")) \
        .write.parquet(folder + "/keys")
    kept = keyed.join(spark.read.parquet(folder + "/keys"), "_key")
    copies = kept.where("_copies > 1").dropDuplicates(["_key"])
    return kept.where("_copies = 1").unionByName(copies).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur more than once; drop documents of which
    nothing is left."""
    return _as_before(remove_repeated_passages(docs).where("n_removed < n_words"), docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _as_before(mask_personal_data(find_personal_data(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", clean_and_filter),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; results of the stages stay in
    the shared work folder."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
