"""Packing of tokenized documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, number of pieces and attention
cost (the sum of squared piece lengths).  Pieces are placed from the longest to
the shortest.  Each goes to the open sequence that has room for it under all
three and is left with the smallest weighted residual vector; if none has room,
a new sequence opens.

Pieces are dealt at random to groups of a bounded number of tokens that are
packed independently, which costs at most a few part-filled sequences per
group of thousands."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.llm.word_bpe import WordBpe, read_tokenizer, text_groups, worker_encoder
from lakeworks.llm.words import column_bytes, corpus_bytes, keeping_columns, ready_for_texts, with_fields
from lakeworks.session import job_dir
from lakeworks.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Id that closes every document.
END_ID = 1
#: Text bytes whose pieces are packed together by one task.
GROUP_BYTES = 48 << 20


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_file: str | None = None, max_tokens: int = SEQUENCE_TOKENS,
                 with_ids: bool = True) -> DataFrame:
    """Tokenize whole documents, close each with ``END_ID`` and cut those
    longer than ``max_tokens``.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` and, unless left out,
    ``ids`` (binary, little-endian unsigned 32-bit).  A null text is the empty
    text: one piece holding only ``END_ID``.  Rows with repeated or null ids
    are cut each on their own."""
    ready_for_texts(docs.sparkSession)
    spec = read_tokenizer(tokenizer_file)
    end = np.array([END_ID], "<u4").tobytes()
    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    schema = T.StructType([docs.schema[id_col], T.StructField("piece", T.IntegerType()),
                           *[T.StructField(c, T.LongType()) for c in names[2:5]],
                           *[T.StructField("ids", T.BinaryType())] * with_ids])

    def cut(batches):
        coder = worker_encoder(WordBpe, spec)
        for batch in batches:
            at = 0
            for texts in text_groups(column_bytes(batch, text_col)):
                rows, owner = [], []
                for i, ids in enumerate(coder.encode(texts), at):
                    ids += end
                    for piece, first in enumerate(range(0, len(ids), 4 * max_tokens)):
                        own = ids[first:first + 4 * max_tokens]
                        owner.append(i)
                        rows.append((piece, first // 4, len(own) // 4, zlib.crc32(own)) + (own,) * with_ids)
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).take(pa.array(owner)),
                     *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]], names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int],
             weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece."""
    size = np.array(capacity, float)
    room = np.empty((len(lengths), 3))
    scale = np.array(weights) / size ** 2
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, names, smallest = 0, np.empty(len(lengths), np.int64), lengths.min(initial=0)
    total = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        left = room[:opened] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            b = fits[np.argmin((left[fits] ** 2) @ scale)]
        else:
            b, opened = opened, opened + 1
            room[b], names[b] = size, total
            total += 1
        sequence[i], offset[i] = names[b], capacity[0] - room[b, 0]
        room[b] -= need
        if room[b, 0] < smallest or room[b, 1] < 1:  # full: the last open one takes its place
            opened -= 1
            room[b], names[b] = room[opened], names[opened]
    return sequence, offset


@keeping_columns("_group")
def pack_pieces(pieces: DataFrame, groups: int, max_tokens: int = SEQUENCE_TOKENS,
                max_pieces: int | None = None, max_attention: int | None = None,
                weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to rows with a ``length``.

    By default the number of pieces and the attention cost are bounded only by
    what ``max_tokens`` allows, which gives the fewest sequences; lower bounds
    keep sequences of many short pieces, or of few long ones, apart.  A piece
    that exceeds a capacity by itself raises an error.  An empty table gives an
    empty table; repeated rows are packed each."""
    ready_for_texts(pieces.sparkSession)
    capacity = (max_tokens, max_pieces or max_tokens, max_attention or max_tokens ** 2)
    pieces = pieces.drop("sequence_id", "offset")
    schema = with_fields(pieces, sequence_id="long", offset="long")
    group = F.pmod(F.xxhash64(*[c for c, t in pieces.dtypes if t != "binary"]), F.lit(groups))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        if len(lengths) and (lengths.max() > max_tokens or lengths.max() ** 2 > capacity[2]):
            raise ValueError(f"a piece of {lengths.max()} tokens exceeds the capacity {capacity}")
        sequence, offset = best_fit(lengths, capacity, weights)
        number = table["_group"][0].as_py()
        return table.drop_columns(["_group"]) \
            .append_column("sequence_id", pa.array(sequence + (number << 40), pa.int64())) \
            .append_column("offset", pa.array(offset, pa.int64()))

    # lengths are few bytes but take long to pack: keep the groups on tasks of their own
    return pieces.withColumn("_group", group).repartition(2 * groups, "_group").groupBy("_group").applyInArrow(
        pack, schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenize, cut and pack documents: the columns of ``token_pieces`` with
    the place of each piece.

    Token ids take no part in packing: pieces with ids are stored once, packed
    by their lengths alone, and the places joined to them."""
    groups = max(1, round(corpus_bytes(docs, text_col) / GROUP_BYTES))
    pieces = token_pieces(docs, id_col, text_col, tokenizer_file, with_ids=with_ids)
    if not with_ids:
        return pack_pieces(pieces, groups)
    folder, key = job_dir(docs.sparkSession, "token_pieces"), f"{id_col}_piece"
    pieces.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    return stored.join(pack_pieces(stored.select(key, "length"), groups).drop("length"), key).drop(key)


def run_pack_documents(spark, data_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)
