"""Runs: stretches of words that repeat with a fixed period at least four times.

Block convolution: at each dyadic scale the words are cut into blocks, and an
exact number-theoretic transform of the squared differences between a block
and the words that follow it gives every distance at which the block recurs
without a mismatch.  Each such distance is the period of a possible run and
seeds an extension, word by word, to the maximal stretch.

A run with period ``q`` holds a whole block of the scale that serves ``q``, and
that block recurs ``q`` words later, so no run is missed.  Blocks with a word
that does not recur soon enough cannot seed a run and are not transformed,
which leaves almost nothing to do in ordinary prose."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.word_bpe import text_groups
from lakeworks.llm.words import column_bytes, ready_for_texts, with_fields

#: A run repeats its period this often, and has this many words, at least.
MIN_REPEATS, MIN_WORDS = 4, 6
#: 3 * 2^30 + 1 is prime, and 5 generates its residues: room for transforms of 2^30 numbers.
_PRIME, _GENERATOR = 3 * 2 ** 30 + 1, 5
_P = np.uint64(_PRIME)
#: Numbers transformed at a time.
_AT_ONCE = 1 << 19
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(_GENERATOR, (_PRIME - 1) // size, _PRIME)
    root = pow(root, -1, _PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while 2 * len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), _PRIME)) % _P])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P * _roots(2 * half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def _back(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, _PRIME)) % _P


def block_recurrences(ids: np.ndarray, starts: np.ndarray, size: int, nearest: int,
                      farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` (a power of two) numbers recur at a distance
    from ``nearest`` to ``farthest``, which may differ by ``size`` at most: the
    start and the distance of each recurrence.  Sums are exact modulo a prime,
    so a few places without a true recurrence may be among them."""
    padded = np.concatenate([ids, np.zeros(farthest + size, np.uint64)])
    shifts = farthest - nearest + 1
    found = [(np.empty(0, np.int64),) * 2]
    step = max(1, _AT_ONCE // (2 * size))
    for first in range(0, len(starts), step):
        own = starts[first:first + step]
        block = padded[own[:, None] + np.arange(size)]
        after = np.zeros((len(own), 2 * size), np.uint64)
        after[:, :shifts + size - 1] = padded[own[:, None] + np.arange(nearest, farthest + size)]
        turned = np.zeros_like(after)  # the block backwards, so that the product correlates
        turned[:, 0], turned[:, size + 1:] = block[:, 0], block[:, :0:-1]
        products = _back(_transform(turned) * _transform(after) % _P)[:, :shifts]
        squares = np.zeros((len(own), 2 * size + 1), np.uint64)
        np.cumsum(after * after % _P, axis=1, out=squares[:, 1:])
        sums = (block * block % _P).sum(axis=1)[:, None] + squares[:, size:size + shifts] - squares[:, :shifts]
        row, shift = np.nonzero(sums % _P == 2 * products % _P)
        found.append((own[row], shift + nearest))
    return tuple(np.concatenate(part) for part in zip(*found))


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading numbers of ``a`` and ``b`` are equal."""
    limit, at, step = min(len(a), len(b)), 0, 64
    while at < limit:
        end = min(at + step, limit)
        wrong = a[at:end] != b[at:end]
        if wrong.any():
            return at + int(wrong.argmax())
        at, step = end, 2 * step
    return limit


def find_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of positive numbers: start, length and smallest
    period of each, by start and period."""
    n, runs = len(ids), []
    ids = ids.astype(np.uint64)
    order = np.argsort(ids, kind="stable")
    ranked = ids[order]
    to_next = np.full(n, n, np.int64)
    same = ranked[1:] == ranked[:-1]
    to_next[order[:-1][same]] = np.diff(order)[same]
    size, slowest = 2, to_next[:n // 2 * 2].reshape(-1, 2).max(axis=1)
    while len(slowest) and (nearest := -(-(2 * size - 1) // 3)) * MIN_REPEATS <= n:
        farthest = -(-(4 * size - 1) // 3) - 1
        starts = np.flatnonzero(slowest <= farthest) * size
        known = sorted((s, s + length) for s, length, _ in runs)
        opened = np.array([s for s, _ in known], np.int64)
        closed = np.maximum.accumulate(np.array([0] + [e for _, e in known], np.int64))

        def covered(start, distance):
            """Whether a run of a shorter period explains the recurrence."""
            return closed[np.searchsorted(opened, start, side="right")] >= start + distance + size

        starts = starts[~covered(starts, farthest)]
        if len(starts):
            at, distance = block_recurrences(ids, starts, size, nearest, farthest)
            fresh = ~covered(at, distance)
            at, distance = at[fresh], distance[fresh]
            order = np.lexsort((at, distance))
            period, end = 0, 0
            for start, d in zip(at[order].tolist(), distance[order].tolist()):
                if d == period and start + d + size <= end:
                    continue
                ahead = _agreement(ids[start:], ids[start + d:])
                if ahead < size:
                    continue
                first = start - _agreement(ids[:start][::-1], ids[:start + d][::-1])
                period, end = d, start + d + ahead
                # the largest distance of a scale may be twice the smallest
                halved = d == 2 * nearest and (ids[first:first + nearest] == ids[first + nearest:first + d]).all()
                if end - first >= max(MIN_WORDS, MIN_REPEATS * d) and not halved:
                    runs.append((first, end - first, d))
        pairs = len(slowest) // 2
        slowest, size = slowest[:2 * pairs].reshape(-1, 2).max(axis=1), 2 * size
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _text_runs(texts: list[bytes]) -> list[tuple[int, list[dict], bytes]]:
    """The number of words, the runs and the collapsed text of each text."""
    words = [t.split() for t in texts]
    number = {w: i for i, w in enumerate(set().union(*words), len(texts) + 1)}
    ids, starts = [], []
    for i, own in enumerate(words, 1):  # a number of its own parts a text from the next
        starts.append(len(ids))
        ids += map(number.__getitem__, own)
        ids.append(i)
    runs = [[] for _ in texts]
    places = find_runs(np.array(ids, np.int64))
    owners = np.searchsorted(starts, [s for s, _, _ in places], side="right") - 1
    for owner, (start, length, period) in zip(owners.tolist(), places):
        runs[owner].append({"start": start - starts[owner], "length": length, "period": period})
    out = []
    for own, found in zip(words, runs):
        n = len(own)
        if found:
            dropped = np.zeros(n + 1, np.int64)
            for r in found:
                dropped[r["start"] + r["period"]] += 1
                dropped[r["start"] + r["length"]] -= 1
            own = [own[i] for i in np.flatnonzero(np.cumsum(dropped[:n]) == 0).tolist()]
        out.append((n, found, b" ".join(own)))
    return out


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find the runs of every text and what is left when each is collapsed to
    its first period.

    All columns are kept; ``n_words`` (long), ``runs`` (an array of ``start``,
    ``length`` and ``period`` in words, by start and period) and ``collapsed``
    (the kept words joined by single spaces) are added and replace columns of
    those names.  Words are parted by ASCII white space.  A null text counts
    as empty: no words, no runs, an empty ``collapsed``.  Repeated rows are
    treated each on their own, and an empty table gives an empty table."""
    ready_for_texts(docs.sparkSession)
    docs = docs.drop("n_words", "runs", "collapsed")
    schema = with_fields(docs, n_words="long", runs="array<struct<start:long,length:long,period:long>>",
                         collapsed="string")

    def find(batches):
        for batch in batches:
            found = [r for texts in text_groups(column_bytes(batch, text_col)) for r in _text_runs(texts)]
            counts, runs, texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(runs, _RUNS),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                [*batch.schema.names, "n_words", "runs", "collapsed"])

    return docs.mapInArrow(find, schema)


def run_digests(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its number of runs, the longest run (the first, and
    of the shorter period, among equals; null without a run) with its exponent in
    thousandths, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = periodic_runs(docs).select(id_col, F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                                       F.sha2(listed, 256).alias("runs_sha256"),
                                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        id_col, "n_runs", (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
