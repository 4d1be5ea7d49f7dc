"""Encoding and decoding by a pair occurrence index.

All distinct new words of a batch lie side by side in one array of symbols.
The index maps each mergeable pair to all its positions.  Pairs are taken in
ascending rank: the positions of the best rank merge at once, and the pairs
that arise beside them join the lists of their own ranks."""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeworks.llm.word_bpe import WordBpe, read_tokenizer, text_groups, worker_encoder
from lakeworks.llm.words import column_bytes, ready_for_texts, with_fields
from lakeworks.sources.tables import read_table


class PairIndexBpe(WordBpe):
    """Word encoder whose merges run over an index of pair positions."""

    def prepare(self) -> None:
        self.open_ids = np.zeros(256, np.int64)
        self.end_ids = np.zeros(256, np.int64)
        for char, byte in self.bytes_of.items():
            self.open_ids[byte] = self.vocab[char]
            self.end_ids[byte] = self.vocab[char + self.suffix]
        ids = np.array([[self.vocab[a], self.vocab[b], self.vocab[a + b]] for a, b in self.merges], np.int64)
        keys = ids[:, 0] << 20 | ids[:, 1]
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.left, self.right, self.merged = ids.T
        self.tokens = [b""] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for text, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = text.encode()
        self.decimals = [str(i).encode() for i in range(len(self.tokens))]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; -1 where the pair never merges."""
        keys = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def encode_words(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        words = [w.encode() for w in words]
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        n = len(raw)
        symbol = np.append(self.open_ids[raw], -1)
        symbol[ends - 1] = self.end_ids[raw[ends - 1]]
        after = np.arange(1, n + 2)
        after[ends - 1] = n  # n: no neighbour
        before = np.arange(-1, n)
        before[np.append(0, ends[:-1])] = n

        index: dict[int, list[np.ndarray]] = {}

        def note(at: np.ndarray, ranks: np.ndarray) -> None:
            """Add positions to the lists of their pairs' ranks."""
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for a, b in zip(bounds, bounds[1:]):
                if a < b:
                    rank = int(ranks[a])
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(active, rank)
                    index[rank].append(at[a:b])

        active: list[int] = []
        start = np.flatnonzero(after[:n] < n)
        note(start, self.ranks(symbol[start], symbol[after[start]]))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(symbol[at] == self.left[rank]) & (symbol[after[at]] == self.right[rank])]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                at = _leftmost(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.merged[rank]
            symbol[gone] = -1
            follow = after[gone]
            after[at] = follow
            linked = follow < n
            before[follow[linked]] = at[linked]
            ahead = before[at]
            led = ahead < n
            near = np.concatenate((ahead[led], at[linked]))
            if len(near):
                note(near, self.ranks(symbol[near], symbol[after[near]]))
        left = symbol[:n] >= 0
        counts = np.cumsum(left)[ends - 1]
        ids = symbol[:n][left].astype("<u4").tobytes()
        bounds = [0, *(4 * counts).tolist()]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids: a file without a decoder joins tokens by spaces."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping occurrences of a doubled symbol, those that merge when
    going from left to right: every other one of each chain."""
    keep, taken = [], -1
    for p, q in zip(at.tolist(), after[at].tolist()):
        if p != taken:
            keep.append(p)
            taken = q
        else:
            taken = -1
    return np.array(keep, np.int64)


def encode_texts(docs: DataFrame, text_col: str = "text", tokenizer_file: str | None = None,
                 digests: bool = False) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (string), the tokens' text as
    the library's decoder gives it; with ``digests``, add instead ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256``.

    Columns of those names are replaced.  A null text is encoded as the empty
    text: no ids.  Texts are encoded whole, whatever their length; special
    tokens spelled out in a text become their ids, as in the library."""
    ready_for_texts(docs.sparkSession)
    spec = read_tokenizer(tokenizer_file)
    added = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} if digests \
        else {"ids": "array<int>", "decoded": "string"}
    docs = docs.drop(*added)
    schema = with_fields(docs, **added)

    def encode(batches):
        coder = worker_encoder(PairIndexBpe, spec)
        for batch in batches:
            columns = [[] for _ in added]
            for texts in text_groups(column_bytes(batch, text_col)):
                for own in coder.encode(texts):
                    ids = np.frombuffer(own, "<u4")
                    decoded = coder.decode(ids)
                    if digests:
                        plain = b" ".join(map(coder.decimals.__getitem__, ids.tolist()))
                        row = (len(ids), hashlib.sha256(plain).hexdigest(), hashlib.sha256(decoded).hexdigest())
                    else:
                        row = (ids.astype(np.int32), decoded.decode())
                    for column, value in zip(columns, row):
                        column.append(value)
            kinds = [pa.int64(), pa.string(), pa.string()] if digests else [pa.list_(pa.int32()), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                [*batch.schema.names, *added])

    return docs.mapInArrow(encode, schema)


def run_encode_documents(spark, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every
    document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, digests=True).drop("text")
