"""Importance resampling of a corpus towards a target distribution.

Texts are described by hashed words and word pairs.  A feature that is more
common in the target than in the corpus adds to a document's weight, a rarer
one takes from it; seeded Gumbel noise on the weights turns "the highest
scores" into a draw without replacement.

Segment deduplication: line breaks part words, so texts are cut into lines and
equal lines (notices, menus, licences) are counted first; the features of each
distinct line are worked out once and multiplied by its occurrences.  The
pairs that cross a line break are added from the documents themselves."""

from __future__ import annotations

import math
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.word_bpe import text_groups
from lakeworks.llm.words import column_bytes, ready_for_texts
from lakeworks.operators.ranking import row_positions
from lakeworks.session import job_dir
from lakeworks.sources.tables import read_table

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: ASCII letters in lower case and digits stay, as do line breaks and all
#: bytes of other characters; everything else parts words.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else
               b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 or b == 10 else 32 for b in range(256))


def _pairs(firsts: list[int], seconds: list[bytes]) -> map:
    """Checksums of two words and the space between them, from that of the first."""
    return map(crc32, seconds, map(crc32, repeat(b" "), firsts))


def _features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and bucket and text number of every word and of
    every pair of consecutive words."""
    words = [t.translate(_CLEAN).split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    flat = [w for own in words for w in own]
    single = list(map(crc32, flat))
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = owner[1:] == owner[:-1]
    pairs = np.fromiter(_pairs(single, flat[1:]), np.int64, max(len(flat) - 1, 0))
    return (lengths, np.concatenate([np.array(single, np.int64), pairs[inside]]) % buckets,
            np.concatenate([owner, owner[1:][inside]]))


def _crossing(texts: list[bytes], buckets: int) -> np.ndarray:
    """Buckets of the word pairs with a line break between them."""
    lasts, firsts = [], []
    for text in texts:
        lines = [s for line in text.translate(_CLEAN).split(b"\n") if (s := line.strip())]
        lasts += [line.rsplit(None, 1)[-1] for line in lines[:-1]]
        firsts += [line.split(None, 1)[0] for line in lines[1:]]
    return np.fromiter(_pairs(map(crc32, lasts), firsts), np.int64, len(lasts)) % buckets


def feature_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ready_for_texts(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''") \
        .groupBy("text").agg(F.count("*").alias("times"))

    def summed(count):
        def run(batches):
            totals = np.zeros(buckets, np.int64)
            for batch in batches:
                totals += count(batch)
            used = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "count"])
        return run

    def of_lines(batch: pa.RecordBatch) -> np.ndarray:
        _, bucket, owner = _features(column_bytes(batch, "text"), buckets)
        totals = np.zeros(buckets, np.int64)
        np.add.at(totals, bucket, batch.column("times").to_numpy()[owner])
        return totals

    def of_breaks(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(_crossing(column_bytes(batch, "text"), buckets), minlength=buckets)

    schema = "bucket long, count long"
    counted = lines.mapInArrow(summed(of_lines), schema).unionByName(texts.mapInArrow(summed(of_breaks), schema))
    counts = np.zeros(buckets, np.int64)
    for bucket, count in counted.groupBy("bucket").agg(F.sum("count")).collect():  # at most one row a bucket
        counts[bucket] = count
    return counts


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the
    target and in the corpus, rounded down."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight`` (long: the mean
    gain over the document's features, rounded down; 0 without features)."""
    ready_for_texts(docs.sparkSession)
    schema = T.StructType([docs.schema[id_col], *[T.StructField(c, T.LongType())
                                                  for c in ("n_words", "n_features", "weight")]])

    def weigh(batches):
        for batch in batches:
            rows = [np.empty((3, 0), np.int64)]
            for texts in text_groups(column_bytes(batch, text_col)):
                n_words, bucket, owner = _features(texts, len(gains))
                n_features = np.bincount(owner, minlength=len(texts))
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, owner, gains[bucket])
                rows.append(np.stack([n_words, n_features, total // np.maximum(n_features, 1)]))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *map(pa.array, np.concatenate(rows, axis=1))],
                                             schema.names)

    return docs.select(id_col, text_col).mapInArrow(weigh, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, id_col: str = "doc_id",
             text_col: str = "text", target_text_col: str = "text", buckets: int = BUCKETS,
             min_words: int = MIN_WORDS) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, those
    like the target being likelier.

    Returns every document: ``id_col``, ``n_features``, ``weight``, ``score``
    and ``rank`` (long; 1, 2, ... for the drawn documents by falling score, ties
    by id, null for the others).  Join on the id to get the drawn texts.

    A null text has no words and is never drawn.  The noise comes from the seed
    and the id, so that rows with the same id share it; each such row is ranked
    on its own.  An empty table gives an empty table, and an empty target
    weighs all features by their rarity in the corpus."""
    spark = docs.sparkSession
    gains = feature_gains(feature_counts(docs, text_col, buckets), feature_counts(target, target_text_col, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    folder = job_dir(spark, "weighed_documents")
    document_weights(docs, gains, id_col, text_col).select(
        id_col, "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible")).write.parquet(folder)
    weighed = spark.read.parquet(folder)
    drawn = weighed.where("eligible").count() * percent // 100
    placed = row_positions(weighed, ["eligible", "score", id_col], ascending=[False, False, True], name="rank")
    return placed.select(id_col, "n_features", "weight", "score",
                         F.when(F.col("eligible") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def run_target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents towards the benchmark's language."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
