"""Near-duplicate documents by ProbMinHash.

A document is its five-word shingles, weighted by how often each occurs.  Every
shingle sends arrivals of a Poisson process, the heavier the faster, each to
one register, which keeps the earliest; a shingle stops as soon as its next
arrival is later than every register's.  Two documents agree in a register with
the probability of their probability-Jaccard similarity.  Groups of registers
form bands, and texts that share a band are candidates.  Texts with repeated
shingles are also banded with all weights 1, where that probability is the
Jaccard similarity of the plain sets.

Candidates are verified on their exact sets of shingles, without forming all
pairs of a bucket.  First every text is compared with the leader of its bucket,
the member that shares most buckets with others: in a group of copies of one
text that is the text nearest to the original.  Linked texts need no further
comparison with each other.  Only members still apart from their leader are
then compared with the whole bucket, in blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.word_bpe import text_groups
from lakeworks.llm.words import column_bytes, mix, ready_for_texts, sequence_digests, word_digests
from lakeworks.session import job_dir
from lakeworks.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 a pair shares no band once in 17,000 cases.
BANDS, BAND_ROWS = 32, 6
#: Texts compared with as many others at a time.
BLOCK = 2048
#: Bytes of text worked on at a time in a task: arrays over all words of a group
#: take many times its size.
GROUP_BYTES = 2 << 20


def shingles(text: bytes) -> np.ndarray:
    """Digests of all five-word runs; a shorter text is one shingle."""
    words = text.split()
    return sequence_digests(word_digests(words), min(SHINGLE_WORDS, len(words))) if words else np.empty(0, np.uint64)


def prob_min_hash(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, count: int,
                  registers: int) -> np.ndarray:
    """Signatures (``count`` x ``registers``) of weighted sets given as rows
    (owner, element, weight)."""
    earliest = np.full(count * registers, np.inf)
    holder = np.zeros(count * registers, np.uint64)
    latest = np.full(count, np.inf)
    time = np.zeros(len(owner))
    step = 0
    while len(owner):
        draw = mix(element + np.uint64(0x9E3779B97F4A7C15 * (step + 1) & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / weight
        place = owner * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        holder[place[won]] = element[won]
        step += 1
        if step < 8 or step % 16 == 0:
            left = np.unique(owner)
            latest[left] = earliest.reshape(count, registers)[left].max(axis=1)
        live = time < latest[owner]
        owner, element, weight, time = owner[live], element[live], weight[live], time[live]
    return holder.reshape(count, registers)


def _bands(sets: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """The band keys of each weighted set."""
    signature = prob_min_hash(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets),
                              np.concatenate(weights).astype(float), len(sets), BANDS * BAND_ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + signature[:, row::BAND_ROWS])
    return keys


def _sketch(texts: list[bytes]) -> list[np.ndarray]:
    """The band keys of each text with words.  Texts that repeat shingles get
    those of their plain set too: links are defined on plain sets, which may be
    equal where the counts differ widely."""
    sets, counts = zip(*[np.unique(shingles(t), return_counts=True) for t in texts])
    keys = list(_bands(sets, counts))
    repeating = [i for i, c in enumerate(counts) if c.max() > 1]
    if repeating:
        plain = _bands([sets[i] for i in repeating], [np.ones(len(sets[i])) for i in repeating])
        for i, own in zip(repeating, plain):
            keys[i] = np.union1d(keys[i], own)
    return [k.view(np.int64) for k in keys]


def _kept(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's result to the shared folder, so that later steps and
    retries read it instead of working it out again."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def connected(links: DataFrame, folder: str, name: str) -> DataFrame:
    """(node, class) for every node of ``links`` (a, b), the class being the
    smallest node reachable.  Each round points every node and its neighbours
    to the smallest of them, until nothing changes."""
    edges = _kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), folder, f"{name}-0")
    known = None
    for turn in range(1, 100):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a != b").distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
        edges = _kept(narrow.where("a != b").distinct(), folder, f"{name}-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    else:
        raise RuntimeError("the classes of near-duplicates did not settle")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("class"))).distinct()


def _similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared >= least * (len(a) + len(b) - shared)


def _block_links(table: pa.Table, least: float) -> pa.Table:
    """Links between the strays of a block and its members of other classes,
    one for each stray and class."""
    rows = table.select(["node", "class", "stray", "member"]).to_pydict()
    sets = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
    members = [i for i, m in enumerate(rows["member"]) if m]
    sizes = np.array([len(sets[i]) for i in members])
    values = np.concatenate([sets[i] for i in members]) if members else np.empty(0, np.uint32)
    order = np.argsort(values, kind="stable")
    owners, values = np.repeat(np.arange(len(members)), sizes)[order], values[order]
    links = []
    for i in [i for i, s in enumerate(rows["stray"]) if s]:
        low, high = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], side="right")
        runs = high - low
        at = np.repeat(low - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        shared = np.bincount(owners[at], minlength=len(members))
        found = {}
        for m in np.flatnonzero(shared >= least * (sizes + len(sets[i]) - shared)):
            other = members[m]
            if rows["class"][other] != rows["class"][i]:
                found.setdefault(rows["class"][other], rows["node"][other])
        links += [(rows["node"][i], b) for b in found.values()]
    return pa.table([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``id_col`` and ``class_id`` of every row: texts whose sets of five-word
    shingles have a Jaccard similarity of ``similarity`` or more are linked, and
    linked texts share a class, named by its smallest id.

    Equal texts always share a class.  Null texts and texts without words are
    in no group: their ``class_id`` is their own id.  Rows with repeated or null
    ids are rows of their own; a class holding only null ids has a null name.
    An empty table gives an empty table."""
    spark = docs.sparkSession
    ready_for_texts(spark)
    folder = job_dir(spark, "near_duplicates")
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).withColumn(
        "node", F.when(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.xxhash64("text")))
    worded = texts.where("node is not null").select("node", "text")

    def sketch(batches):
        for batch in batches:
            nodes, at = batch.column(0), 0
            for group in text_groups(column_bytes(batch, "text"), GROUP_BYTES):
                keys = _sketch(group)
                yield pa.RecordBatch.from_arrays([
                    nodes.slice(at, len(group)),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate(keys))],
                    ["node", "keys"])
                at += len(group)

    def reduce_texts(batches):
        for batch in batches:
            nodes, at = batch.column(0), 0
            for group in text_groups(column_bytes(batch, "text"), GROUP_BYTES):
                sets = [np.unique(shingles(t).astype(np.uint32)).tobytes() for t in group]
                yield pa.RecordBatch.from_arrays([nodes.slice(at, len(group)), pa.array(sets, pa.binary())],
                                                 ["node", "shingles"])
                at += len(group)

    def verify(batches):
        for batch in batches:
            good = [_similar(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), similarity)
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    sketches = _kept(worded.mapInArrow(sketch, "node long, keys array<long>"), folder, "sketches")
    filled = sketches.dropDuplicates(["node"]).select("node", F.explode("keys").alias("bucket"))
    shared = filled.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = _kept(filled.join(shared, "bucket"), folder, "buckets")
    rank = buckets.groupBy("node").agg(F.sum("size").alias("rank"))
    sets = _kept(worded.join(rank, "node", "left_semi").dropDuplicates(["node"])
                 .mapInArrow(reduce_texts, "node long, shingles binary"), folder, "sets")
    leaders = _kept(buckets.join(rank, "node").groupBy("bucket").agg(
        F.max(F.struct("rank", "node")).alias("top")).select("bucket", F.col("top.node").alias("leader")), folder, "leaders")
    pairs = buckets.join(leaders, "bucket").where("node != leader").select("node", "leader").distinct()
    links = _kept(pairs.join(sets, "node").join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("other")),
                                                "leader")
                  .select(F.col("node").alias("a"), F.col("leader").alias("b"), "shingles", "other")
                  .mapInArrow(verify, "a long, b long"), folder, "links")
    classes = connected(links, folder, "first")

    # members apart from their leader, and all others of their buckets
    labelled = buckets.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    led = labelled.select("bucket", F.col("node").alias("leader"), F.col("class").alias("main")).join(
        leaders, ["bucket", "leader"]).select("bucket", "main")
    placed = labelled.join(led, "bucket").withColumn("stray", F.col("class") != F.col("main"))
    strays = placed.where("stray").groupBy("bucket").agg(F.count("*").alias("strays"))
    mixed = placed.join(strays, "bucket").withColumns({
        "member_blocks": F.ceil(F.col("size") / BLOCK).cast("int"), "stray_blocks": F.ceil(F.col("strays") / BLOCK).cast("int")})
    own = F.abs(F.xxhash64("node", "bucket"))
    as_member = mixed.select("bucket", "node", "class", F.lit(False).alias("stray"), F.lit(True).alias("member"),
                             (own % F.col("member_blocks")).cast("int").alias("row"),
                             F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1)).alias("column"))
    as_stray = mixed.where("stray").select("bucket", "node", "class", "stray", F.lit(False).alias("member"),
                                           F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1)).alias("row"),
                                           (own % F.col("stray_blocks")).cast("int").alias("column"))
    more = as_member.unionByName(as_stray).join(sets, "node").groupBy("bucket", "row", "column").applyInArrow(
        lambda t: _block_links(t, similarity), "a long, b long")
    more = _kept(more, folder, "more")
    if more.take(1):
        classes = connected(links.unionByName(more), folder, "second")
    rows = texts.select(id_col, "node").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    names = rows.where("class is not null").groupBy("class").agg(F.min(id_col).alias("class_id"))
    return rows.join(names, "class", "left").select(
        id_col, F.when(F.col("class").isNull(), F.col(id_col)).otherwise(F.col("class_id")).alias("class_id"))


def run_near_duplicates(spark, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))
