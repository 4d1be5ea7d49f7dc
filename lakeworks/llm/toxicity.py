"""Toxicity scores by compression distance.

Two zstandard dictionaries are made from labelled texts: one of ordinary
prose, and one that holds, besides, the passages that set toxic texts apart.
Every window of a text is compressed with both; the bytes that the toxic
dictionary saves tell how much of the window it knows.  How many windows save
how much is then weighed by a logistic model, fitted on labelled documents
that the dictionaries have not seen, which turns the thresholds into
probabilities.

zstandard's own trainer keeps what is frequent, and most of a toxic text is
ordinary prose; so the dictionaries are filled from document frequencies
instead, counted by class over the labelled texts.  A window is one word: an
insult never straddles two windows, and equal ones are compressed once.  It is
set between two phrases that both dictionaries hold, without which zstandard
would store such short texts unchanged, and written in UTF-16, where a known
word saves enough bytes to stand out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.word_bpe import text_groups
from lakeworks.llm.words import column_bytes, ready_for_texts
from lakeworks.session import job_dir
from lakeworks.sources.tables import read_table

#: Characters of the pieces whose frequencies in the two classes are compared.
PIECE = 5
#: Toxic documents that must hold a piece, and the log odds that it must show at least.
MIN_TOXIC, MIN_ODDS = 3, 1.5
#: Bytes of ordinary words and of toxic passages in the dictionaries.  Together they
#: stay below 16 kB, where zstandard changes its parameters, so that lengths compare.
ORDINARY_BYTES, PASSAGE_BYTES = 10_000, 5_500
#: Saved bytes are told apart up to here.
MOST_SAVED = 9
LEVEL = 9
#: Labelled documents of each class that fill the dictionaries at most.
LABELS_EACH = 20_000
#: Windows whose savings a worker remembers.
REMEMBERED = 300_000
_ENCODING = "utf-16-le"
_LEAD, _TAIL = (t.encode(_ENCODING) for t in (" it is said that we read: ", " and so on."))
# Letters, apostrophes and all bytes beyond ASCII make up words.
_CLEAN = bytes(b if 97 <= b <= 122 or b >= 128 or b == 39 else 32 for b in range(256))


def _lean(toxic: Column, ordinary: Column, n_toxic: int, n_ordinary: int) -> Column:
    """The log odds that a document holding a piece is toxic, less 1.65 standard
    errors, so that rare pieces need clearer evidence."""
    ratio = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((ordinary + 0.5) / (n_ordinary + 1))
    return ratio - 1.65 * F.sqrt(1 / (toxic + 0.5) + 1 / (ordinary + 0.5))


def _content(parts: list[str], limit: int) -> bytes:
    """The first parts that fit into ``limit`` bytes, the first one last: what
    is nearest to the end is cheapest to refer to."""
    sizes = np.cumsum([len(p.encode(_ENCODING)) for p in parts])
    return "".join(reversed(parts[:np.searchsorted(sizes, limit, side="right")])).encode(_ENCODING)


def train_dictionaries(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> tuple[bytes, bytes]:
    """The content of the ordinary and of the toxic dictionary, from all texts
    labelled 0 or 1.  Both hold the same ordinary words; without toxic texts
    they are equal."""
    spark = labelled.sparkSession
    sizes = {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}
    spoken = F.regexp_replace(F.lower(text_col), r"[\x00-\x26\x28-\x60\x7B-\x7F]+", " ")
    folder = job_dir(spark, "labelled_words")
    labelled.select(label_col, F.explode(F.array_distinct(F.split(spoken, " "))).alias("word")).where("word != ''") \
        .groupBy("word").agg(F.count_if(F.col(label_col) == 1).alias("toxic"),
                             F.count_if(F.col(label_col) == 0).alias("ordinary")).write.parquet(folder)
    words = spark.read.parquet(folder).withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
    pieces = words.select("word", "toxic", "ordinary", F.explode(F.expr(
        f"sequence(1, greatest(1, length(word) - {PIECE - 1}))")).alias("at")) \
        .withColumn("piece", F.expr(f"substring(word, at, {PIECE})"))
    lean = _lean(F.col("toxic"), F.col("ordinary"), sizes.get(1, 0), sizes.get(0, 0))
    telling = pieces.groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")) \
        .where((F.col("toxic") >= MIN_TOXIC) & (lean >= MIN_ODDS)).orderBy(F.desc("toxic"), "piece") \
        .limit(PASSAGE_BYTES).select("piece")
    passages = pieces.where("toxic > 0").join(F.broadcast(telling), "piece").groupBy("word", "toxic") \
        .agg(F.min("at").alias("first"), F.max("at").alias("last")) \
        .groupBy(F.expr(f"substring(word, first, last - first + {PIECE})").alias("passage")) \
        .agg(F.sum("toxic").alias("toxic")).orderBy(F.desc("toxic"), "passage").limit(PASSAGE_BYTES // PIECE)
    kept: list[str] = []
    for (passage,) in passages.select("passage").collect():
        if not any(passage in other for other in kept):
            kept.append(passage)
    common = [r[0][:-1] for r in words.orderBy(F.desc("ordinary"), "word").limit(ORDINARY_BYTES // 2).collect()]
    ordinary, toxic = _content(common, ORDINARY_BYTES), _content(kept, PASSAGE_BYTES)
    return ordinary + _TAIL + _LEAD, ordinary + toxic + _TAIL + _LEAD


class WindowSavings:
    """Bytes that the toxic dictionary saves on a window, remembered by window."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compressors = []
        for content in dictionaries:
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                                             write_dict_id=False))
        self.memo: dict[bytes, int] = {}

    def learn(self, windows: set[bytes]) -> None:
        ordinary, toxic = (c.compress for c in self.compressors)
        for w in windows:
            text = _LEAD + f" {w.decode()} ".encode(_ENCODING) + _TAIL
            self.memo[w] = min(max(len(ordinary(text)) - len(toxic(text)), 0), MOST_SAVED)

    def histograms(self, texts: list[bytes]) -> np.ndarray:
        """How many windows of each text save 0, 1, ... ``MOST_SAVED`` bytes."""
        windows = [t.decode().lower().encode().translate(_CLEAN).split() for t in texts]
        distinct = set().union(*windows)
        new = distinct - self.memo.keys()
        if len(self.memo) + len(new) > REMEMBERED:
            self.memo.clear()
            new = distinct
        self.learn(new)
        saved = np.fromiter((self.memo[w] for own in windows for w in own), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in windows])
        cells = np.bincount(owner * (MOST_SAVED + 1) + saved, minlength=len(texts) * (MOST_SAVED + 1))
        return cells.reshape(len(texts), MOST_SAVED + 1)


_READY: dict[int, WindowSavings] = {}


def _worker_savings(dictionaries: tuple[bytes, bytes]) -> WindowSavings:
    """This worker's compressors, kept from task to task."""
    key = hash(dictionaries)
    if key not in _READY:
        _READY.clear()
        _READY[key] = WindowSavings(dictionaries)
    return _READY[key]


def window_features(docs: DataFrame, dictionaries: tuple[bytes, bytes], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col`` and ``features``: on a log scale, the number of words and how
    many windows save at least 1, 2, ... bytes."""
    ready_for_texts(docs.sparkSession)
    schema = T.StructType([docs.schema[id_col], T.StructField("features", T.ArrayType(T.DoubleType()))])

    def describe(batches):
        savings = _worker_savings(dictionaries)
        for batch in batches:
            groups = [np.empty((0, MOST_SAVED + 1))]
            for texts in text_groups(column_bytes(batch, text_col)):
                groups.append(np.log1p(savings.histograms(texts)[:, ::-1].cumsum(axis=1)))
            rows = np.concatenate(groups)
            lists = pa.ListArray.from_arrays(pa.array(range(0, rows.size + 1, MOST_SAVED + 1), pa.int32()),
                                             pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), lists], schema.names)

    return docs.select(id_col, text_col).mapInArrow(describe, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", threshold: float = 0.3, labels_each: int = LABELS_EACH) -> DataFrame:
    """Score every document: ``id_col``, ``score`` (double, 0 to 1) and
    ``predicted`` (int, 1 from ``threshold`` on).

    ``labels`` holds ids with ``label_col`` 0 or 1; give only those to learn
    from.  Three quarters of them, but at most ``labels_each`` of a class (drawn
    by a hash of the id), fill the dictionaries, and the last quarter
    fits the model.  Labels that are null or without a document are left out.  A null
    text is the empty text and gets a score like any other; repeated rows get
    equal ones.  Without labels of both classes in either part, every score is
    the share of toxic labels, or 0 without labels."""
    spark = docs.sparkSession
    told = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label")) \
        .withColumn("_fits", F.pmod(F.xxhash64(id_col), F.lit(4)) == 0)
    parts = {(r["_fits"], r["_label"]): r["count"] for r in told.groupBy("_fits", "_label").count().collect()}
    if len(parts) < 4:
        share = sum(n for (_, label), n in parts.items() if label) / max(sum(parts.values()), 1)
        scored = docs.select(id_col, F.lit(float(share)).alias("score"))
    else:
        texts = docs.select(id_col, F.col(text_col).alias("_text"))
        drawn = [told.where(~F.col("_fits") & (F.col("_label") == label)).orderBy(F.xxhash64(F.lit(label), id_col))
                 .limit(labels_each) for label in (0, 1)]
        labelled = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), id_col)  # bounded, so texts stay in place
        dictionaries = train_dictionaries(labelled, "_text", "_label")
        folder = job_dir(spark, "window_features")
        window_features(docs, dictionaries, id_col, text_col).write.parquet(folder)
        described = spark.read.parquet(folder).select(id_col, array_to_vector("features").alias("features"))
        model = LogisticRegression(labelCol="_label", regParam=1e-4).fit(described.join(told.where("_fits"), id_col))
        scored = model.transform(described).select(id_col, vector_to_array("probability")[1].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels;
    the documents of the last quarter are marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    return toxicity_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels) \
        .select("doc_id", held_out.alias("held_out"), "score", "predicted")
