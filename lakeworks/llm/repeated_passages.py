"""Exact removal of passages that occur more than once in a corpus.

Fixed-block anchors: every document's words are cut into non-overlapping
reference blocks of half a window, and every run of that length anywhere (the
rolling window) is probed against the index of blocks.  A repeated window
always holds one whole block of the other place, so each repeat is hit.  Hits
are then extended: around a hit, all windows of full length are looked up in
turn, and consecutive ones that occur elsewhere too form the maximal repeat.

Work flows between document bundles and digest cells (see ``words``).  A
bundle probes each distinct run once, and a cell answers each bundle once, so
neither a passage shared by a third of the corpus nor a group of a million
copies makes more than one entry per bundle; no pairs are formed."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.word_bpe import text_groups
from lakeworks.llm.words import (BUNDLE, cell_bounds, cell_edges, column_bytes, corpus_bytes, in_bundles,
                                 keeping_columns, ready_for_texts, sequence_digests, share_count,
                                 with_fields, word_digests)
from lakeworks.sources.tables import read_table

WINDOW = 35
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_PROBES = pa.schema([("bundle", pa.int32()), ("cell", pa.int32()), ("digests", pa.binary()),
                     ("marks", pa.binary())])
_ANSWERS = pa.schema([(BUNDLE, pa.int32()), ("digests", pa.binary())])
_BLOCK, _TWICE = 1, 2


def _digested(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and the digests of all their words."""
    words = [t.split() for t in texts]
    return (np.array([len(w) for w in words], np.int64),
            np.concatenate([word_digests(w) for w in words]))


def _runs(lengths: np.ndarray, digests: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of all runs of ``size`` words over the concatenated documents,
    whether each lies in one document, and its position there."""
    runs = sequence_digests(digests, size)
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)[:len(runs)]
    position = np.arange(len(runs)) - starts
    inside = position + size <= np.repeat(lengths, lengths)[:len(runs)]
    return runs, inside, position


def _chunks(table: pa.Table, text_col: str, limit: int = 1 << 20):
    """Consecutive texts in lists of about ``limit`` bytes: only one list at a
    time is held as Python words."""
    for batch in table.select([text_col]).to_batches(max_chunksize=256):
        yield from text_groups(column_bytes(batch, text_col), limit)


def _probe_rows(bundle: int, digests: np.ndarray, marks: np.ndarray, cells: int,
                narrow: bool) -> pa.Table:
    """One row per cell with the distinct digests that ``bundle`` holds.
    ``narrow`` keeps 32 bits of each beside those that name the cell."""
    order = np.argsort(digests)
    digests, marks = digests[order], marks[order]
    first = np.flatnonzero(np.append(True, digests[1:] != digests[:-1])) if len(digests) else order
    counts = np.diff(np.append(first, len(digests)))
    marks = np.bitwise_or.reduceat(marks, first) if len(first) else marks
    marks = marks | np.where(counts > 1, _TWICE, 0).astype(np.uint8)
    digests = digests[first]
    bounds = cell_bounds(digests, cells)
    values = digests.astype(np.uint32) if narrow else digests
    used = np.flatnonzero(np.diff(bounds)).tolist()
    return pa.table([[bundle] * len(used), used,
                     [values[bounds[c]:bounds[c + 1]].tobytes() for c in used],
                     [marks[bounds[c]:bounds[c + 1]].tobytes() for c in used]], schema=_PROBES)


def _repeated(dtype: type, need_block: bool):
    """Answer each bundle with those of its digests that occur at two places
    or more (and, for anchors, are some document's reference block)."""
    def answer(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(v, dtype) for v in table["digests"].to_pylist()]
        values = np.concatenate(sent)
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8)
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        counts = np.diff(np.append(first, len(ranked)))
        seen = np.bitwise_or.reduceat(marks[order], first)
        good = (counts > 1) | (seen & _TWICE > 0)
        if need_block:
            good &= seen & _BLOCK > 0
        keep = np.empty(len(values), bool)
        keep[order] = np.repeat(good, counts)
        cell = table["cell"][0].as_py()
        out, at = [], 0
        for own in sent:
            found = own[keep[at:at + len(own)]].astype(np.uint64)
            out.append((found | np.uint64(cell << 32) if dtype is np.uint32 else found).tobytes())
            at += len(own)
        rows = [i for i, b in enumerate(out) if b]
        return pa.table([table["bundle"].take(pa.array(rows, pa.int64())).combine_chunks(), [out[i] for i in rows]],
                        schema=_ANSWERS)
    return answer


def _answered(table: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(table["digests"].to_pylist()), np.uint64))


def _among(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def _spread(flags: np.ndarray, before: int, after: int) -> np.ndarray:
    """Flag also the ``before`` places ahead of and ``after`` places behind
    each flagged one."""
    edges = np.zeros(len(flags) + before + after + 1, np.int32)
    at = np.flatnonzero(flags)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + before + after + 1, -1)
    return np.cumsum(edges)[before:before + len(flags)] > 0


def _cell_of(runs: np.ndarray, cells: int) -> np.ndarray:
    return (np.searchsorted(cell_edges(cells), runs, side="right") - 1).astype(np.uint64)


@keeping_columns(BUNDLE)
def remove_repeated_passages(docs: DataFrame, text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Remove from ``text_col`` each word covered by ``window`` consecutive
    words that also start anywhere else, in the same document included.

    All columns are kept; ``n_words`` and ``n_removed`` (long) are added (and
    replace columns of those names).  Kept words keep the white space around
    them.  A null text stays null and counts no words; empty or short texts and
    texts without a repeat return unchanged; an empty table gives an empty
    table.  Repeated rows are copies: each loses all its windows.  All places
    of a repeat are removed, none is left as the first."""
    ready_for_texts(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    block = (window + 1) // 2
    total = corpus_bytes(docs, text_col)
    cells = share_count(docs, total, 8 << 20)
    placed = in_bundles(docs, text_col, share_count(docs, total, 8 << 20))
    schema = with_fields(docs, n_words="long", n_removed="long")

    def probe(table: pa.Table) -> pa.Table:
        runs, marks = [np.empty(0, np.uint64)], [np.empty(0, np.uint8)]
        for texts in _chunks(table, text_col):
            r, inside, position = _runs(*_digested(texts), block)
            runs.append(r[inside])
            marks.append((position[inside] % block == 0).astype(np.uint8) * np.uint8(_BLOCK))
        return _probe_rows(table[BUNDLE][0].as_py(), np.concatenate(runs), np.concatenate(marks),
                           cells, True)

    def extend(left: pa.Table, right: pa.Table) -> pa.Table:
        hits, found = _answered(right), [np.empty(0, np.uint64)]
        if not left.num_rows or not len(hits):
            return _PROBES.empty_table()
        for texts in _chunks(left, text_col):
            digested = _digested(texts)
            r, inside, _ = _runs(*digested, block)
            hit = inside & _among((_cell_of(r, cells) << np.uint64(32)) | (r & np.uint64(0xFFFFFFFF)), hits)
            near = _spread(hit, window - block, 0)
            full, whole, _ = _runs(*digested, window)
            found.append(full[whole & near[:len(full)]])
        digests = np.concatenate(found)
        return _probe_rows(left[BUNDLE][0].as_py(), digests, np.zeros(len(digests), np.uint8),
                           cells, False)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        repeats = _answered(right)
        n_words, n_removed, cleaned = [], [], []
        for texts in _chunks(left, text_col):
            lengths, digests = _digested(texts)
            full, whole, _ = _runs(lengths, digests, window)
            flags = np.zeros(len(digests), bool)
            flags[:len(full)] = whole & _among(full, repeats)
            gone, at = _spread(flags, 0, window - 1), 0
            for i, n in enumerate(lengths.tolist()):
                own = gone[at:at + n]
                at += n
                n_words.append(n)
                n_removed.append(int(own.sum()))
                if n_removed[-1]:
                    texts[i] = _without(texts[i], own)
            cleaned.append(pa.array(texts, pa.binary()))
        text = left[text_col]
        cleaned = pa.chunked_array(cleaned, pa.binary()).cast(text.type)
        text = pc.if_else(text.is_valid(), cleaned, pa.scalar(None, text.type))
        left = left.set_column(left.column_names.index(text_col), text_col, text).drop_columns([BUNDLE])
        return left.append_column("n_words", pa.array(n_words, pa.int64())) \
            .append_column("n_removed", pa.array(n_removed, pa.int64()))

    by_bundle = placed.groupBy(BUNDLE)
    probes = by_bundle.applyInArrow(probe, "bundle int, cell int, digests binary, marks binary")
    anchors = probes.groupBy("cell").applyInArrow(_repeated(np.uint32, True), f"{BUNDLE} int, digests binary")
    windows = by_bundle.cogroup(anchors.groupBy(BUNDLE)).applyInArrow(
        extend, "bundle int, cell int, digests binary, marks binary")
    repeats = windows.groupBy("cell").applyInArrow(_repeated(np.uint64, False), f"{BUNDLE} int, digests binary")
    return by_bundle.cogroup(repeats.groupBy(BUNDLE)).applyInArrow(cut, schema)


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` less the words flagged in ``gone`` and the white space that
    follows each of them."""
    spans = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    out = [text[:spans[0]]]
    kept = np.flatnonzero(~gone)
    if len(kept):
        breaks = np.flatnonzero(np.diff(kept) > 1)
        firsts, lasts = np.append(kept[0], kept[breaks + 1]), np.append(kept[breaks], kept[-1])
        out += [text[spans[a]:spans[b + 1]] for a, b in zip(firsts, lasts)]
    return b"".join(out)


def run_repeated_passages(spark, data_dir: str) -> DataFrame:
    """What is left of each document after the removal of repeated passages:
    word counts and the digest of the kept words joined by single spaces."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
