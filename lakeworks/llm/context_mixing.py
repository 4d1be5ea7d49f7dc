"""Language-model scores by online logistic context mixing.

Text is predicted bit by bit.  Several predictors look at contexts of different
length inside the current word: the last one to four bytes and all of it so
far.  Each reads how often 0 and 1 followed its context from a table of hashed
contexts.  A gate, chosen by how much evidence the long contexts have, picks
the weights that mix the predictions; weights are learned online, each step
from words whose own occurrence is taken out of the tables.  A last table
adapts the mixed probability to what really followed.  The bits' logarithms add
up to the score of the word.

Contexts start with the class of the document, such as its language, whose own
probability is part of the score.  Within a document the score also adapts to
the words it has used already, and to how often each word followed the one
before it in the other training texts.  How far to trust those counts of pairs
is settled by how well they predict the document.

A word's bits depend on word and class alone, so they are worked out once for
the corpus.  Bundles of documents ask the cells of the vocabulary for the counts and
scores of their distinct words, and further cells for the counts of their
distinct pairs, as described in ``words``.  A pair travels as 32 bits of its
digest beside those that name its cell: in a cell of five million pairs about one
in a thousand shares its count with another.  Words travel in full."""

from __future__ import annotations

import itertools
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.words import (BUNDLE, cell_bounds, column_bytes, corpus_bytes, in_bundles,
                                 ready_for_texts, sequence_digests, share_count, with_fields, word_digests)
from lakeworks.session import job_dir
from lakeworks.sources.tables import read_table

#: Slots of the table of hashed contexts (two 4-byte counts each).
SLOTS = 1 << 21
#: Bytes of context per predictor; the last sees the whole word so far.
ORDERS = (0, 1, 2, 3, 4, None)
_GATES, _STEPS = 40, 33
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_REQUESTS = "bundle int, cell int, words binary, counts binary"
_WORDS = 50_000  # words whose bits are worked out together
#: Classes told apart, the most frequent ones; the others share one more.
CLASSES = 100
_MARK = 128  # first of the bytes that stand for a class before a word
#: Largest share of a word's probability that comes from the document so far,
#: and the number of words at which half of it is reached.
CACHE_SHARE, CACHE_WORDS = 0.2, 10
#: How many occurrences of the word before the score without pairs weighs as
#: much as; a document is scored with each, and without pairs.
PAIR_PRIORS = (1, 10, 100, 1000)


@dataclass
class MixingModel:
    """Counts after each hashed context, mixing weights per gate, and the final
    adaptation: observed rate of ones per byte prefix and mixed prediction."""

    zeros: np.ndarray
    ones: np.ndarray
    weights: np.ndarray
    adapted: np.ndarray | None = None


def _contexts(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The bytes of all tokens, where each token starts, and one digest per
    byte and predictor of the bytes before it in its token."""
    raw = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.array([len(t) for t in tokens])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(raw)) - np.repeat(starts, sizes)
    value = raw.astype(np.uint64) + np.uint64(1)
    out, digest = [], np.zeros(len(raw), np.uint64)
    for order in range(max(o for o in ORDERS if o) + 1):
        if order:  # bring in the byte that many places back
            back = np.zeros(len(raw), np.uint64)
            back[order:] = value[:-order] if order < len(raw) else back[order:]
            back[place < order] = 0
            digest = (digest + back) * np.uint64(0x9E3779B97F4A7C15)
        if order in ORDERS:
            out.append(digest ^ np.uint64(order << 56))
    whole, at, live = np.zeros(len(raw), np.uint64), np.zeros(len(tokens), np.uint64), np.arange(len(tokens))
    for i in range(int(sizes.max(initial=0))):  # all tokens side by side, byte by byte
        live = live[sizes[live] > i]
        whole[starts[live] + i] = at[live]
        at[live] = (at[live] + value[starts[live] + i]) * np.uint64(0xD6E8FEB86659FD93)
    return raw, starts, [*out, whole ^ np.uint64(0xFF << 56)]


def _bits(raw: np.ndarray, contexts: list[np.ndarray]):
    """For each of a byte's eight bits: the bits before it (with a leading
    one), the bit, and the table slot of every predictor."""
    for j in range(8):
        prefix = (raw.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - j)
        slots = []
        for c in contexts:
            h = (c + prefix) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            slots.append((h >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64))
        yield prefix.astype(np.int64), (raw >> (7 - j)) & 1, slots


def count_contexts(tokens: list[bytes], counts: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> None:
    """Add tokens seen ``counts`` times to the context tables.  Words seen once
    tell the whole-word predictor nothing about other words and stay out."""
    raw, starts, contexts = _contexts(tokens)
    weight = np.repeat(counts, np.diff(np.append(starts, len(raw)))).astype(np.float32)
    weight[starts] = 0  # the class is given, not predicted
    weight = weight.astype(zeros.dtype)
    often = np.where(weight > 1, weight, 0)
    for _, bit, slots in _bits(raw, contexts):
        for table, at in ((ones, np.flatnonzero(bit)), (zeros, np.flatnonzero(bit == 0))):
            for slot in slots[:-1]:
                np.add.at(table, slot[at], weight[at])
            np.add.at(table, slots[-1][at], often[at])


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))


def _mixed(weights: np.ndarray, inputs: list[np.ndarray], longest: np.ndarray, whole: np.ndarray):
    """The gate, which depends on how often the longest context and the whole
    word so far were seen, and the mixed log-odds of a one."""
    gate = np.minimum(np.log2(1 + whole), 7).astype(np.int64) * 5 \
        + np.minimum(np.log2(1 + longest) / 3, 4).astype(np.int64)
    return gate, np.clip(sum(weights[:, k][gate] * x for k, x in enumerate(inputs)), -12, 12)


def _step(odds: np.ndarray) -> np.ndarray:
    return np.rint((odds + 12) * (_STEPS - 1) / 24).astype(np.int64)


def learn_weights(model: MixingModel, tokens: list[bytes], counts: np.ndarray, outcomes: np.ndarray) -> None:
    """One online pass: after each group of words, move the weights of every
    gate against the error and note in ``outcomes`` what followed each
    prediction."""
    for a in range(0, len(tokens), 2000):
        own = counts[a:a + 2000]
        raw, starts, contexts = _contexts(tokens[a:a + 2000])
        seen = np.repeat(own, np.diff(np.append(starts, len(raw))))
        weight = seen.copy()
        weight[starts] = 0
        for prefix, bit, slots in _bits(raw, contexts):
            inputs = []
            for k, slot in enumerate(slots):  # the word's own occurrence does not predict it
                taken = (seen > (k == len(slots) - 1)).astype(np.float32)
                one = np.maximum(model.ones[slot] - taken * bit, 0)
                zero = np.maximum(model.zeros[slot] - taken * (1 - bit), 0)
                inputs.append(_log_odds(zero, one))
                longest, whole = (whole if k else None), one + zero
            gate, odds = _mixed(model.weights, inputs, longest, whole)
            error = (bit - 1 / (1 + np.exp(-odds))) * weight
            scale = np.bincount(gate, weight * sum(x * x for x in inputs), _GATES) + 50
            for k, x in enumerate(inputs):
                model.weights[:, k] += np.bincount(gate, error * x, _GATES) / scale
            place = np.ravel_multi_index((prefix, _step(odds), bit), outcomes.shape)
            outcomes += np.bincount(place, weight, outcomes.size).reshape(outcomes.shape)


def score_tokens(model: MixingModel, tokens: list[bytes]) -> np.ndarray:
    """log10 of the probability of each token after its first byte, the class."""
    out, log_odds = [np.empty(0)], _log_odds(model.zeros, model.ones)
    for a in range(0, len(tokens), _WORDS):
        raw, starts, contexts = _contexts(tokens[a:a + _WORDS])
        total = np.zeros(len(raw))
        for prefix, bit, slots in _bits(raw, contexts):
            longest, whole = (model.zeros[slot] + model.ones[slot] for slot in slots[-2:])
            _, odds = _mixed(model.weights, [log_odds[slot] for slot in slots], longest, whole)
            chance = 1 / (1 + np.exp(-odds))
            if model.adapted is not None:
                chance = (chance + model.adapted[prefix, _step(odds)]) / 2
            total += np.log10(np.where(bit == 1, chance, 1 - chance))
        total[starts] = 0
        out.append(np.add.reduceat(total, starts))
    return np.concatenate(out)


def _numbered(texts: list[bytes], marks: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct tokens, each behind the mark of its document's class, and
    for each text the numbers of its tokens: lower-cased words and the end of
    the text, the empty word."""
    number, known, own = itertools.count(), {}, []
    for text, mark in zip(texts, marks):
        if mark not in known:
            known[mark] = defaultdict(number.__next__)
        words = [*text.translate(_LOWER).split(), b""]
        own.append(np.fromiter(map(known[mark].__getitem__, words), np.int64, len(words)))
    words = [b""] * next(number)
    for mark, numbers in known.items():
        for word, i in numbers.items():
            words[i] = mark + word
    return words, own


def _spelled(words: list[bytes]) -> list[bytes]:
    """Words as they are predicted: closed by a space, the end as a newline."""
    return [w + b" " if len(w) > 1 else w + b"\n" for w in words]


def _by_cell(words: list[bytes], cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digest of each marked word without its mark, an order of the words
    that all parties can repeat, and where the words of each cell start in it."""
    digests = word_digests([w[1:] for w in words])
    order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
    order = order[np.argsort(digests[order], kind="stable")]
    return digests, order, cell_bounds(digests[order], cells)


def _packed(counts: np.ndarray) -> bytes:
    """Their number, then compressed: counts in a byte each; those of 255 or
    more follow in full."""
    short = np.minimum(counts, 255).astype(np.uint8)
    return len(counts).to_bytes(8, "little") + zstandard.compress(
        short.tobytes() + counts[short == 255].astype(np.int64).tobytes(), 1)


def _unpacked(blobs: list[bytes]) -> list[np.ndarray]:
    out = []
    for blob in blobs:
        size, sent = int.from_bytes(blob[:8], "little"), zstandard.decompress(blob[8:])
        counts = np.frombuffer(sent[:size], np.uint8).astype(np.int64)
        counts[counts == 255] = np.frombuffer(sent[size:], np.int64)
        out.append(counts)
    return out


def _merged(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of a cell, their counts, and the place of every
    requested word among them."""
    index: dict[bytes, int] = {}
    places = [index.setdefault(w, len(index)) for blob in table["words"].to_pylist() for w in blob.split(b"\n")]
    counts = np.concatenate(_unpacked(table["counts"].to_pylist()))
    return list(index), np.bincount(places, counts, len(index)).astype(np.int64), np.array(places, np.int64)


def _over_classes(words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """For each marked word the count of the word under all marks."""
    index: dict[bytes, int] = {}
    places = [index.setdefault(w[1:], len(index)) for w in words]
    return np.bincount(places, counts, len(index)).astype(np.int64)[places]


def _pairs(digests: np.ndarray) -> np.ndarray:
    """An even digest for every token and the one before it, from those of all
    texts' tokens; before the first stands an end."""
    return sequence_digests(np.concatenate([word_digests([b""]), digests]), 2) & ~np.uint64(1)


def _repeats(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each value occurs in its text before its place, and in all."""
    keys = text * (values.max() + 1) + values
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    before, total = np.empty((2, len(keys)))
    before[order] = np.arange(len(keys)) - np.repeat(first, sizes)
    total[order] = np.repeat(sizes, sizes)
    return before, total


def _text_scores(sizes: np.ndarray, words: np.ndarray, scores: np.ndarray, counts: np.ndarray, pairs: np.ndarray,
                 pair_counts: np.ndarray, held: np.ndarray) -> np.ndarray:
    """log10 of the probability of each of several texts of ``sizes`` tokens.

    ``words`` and ``pairs`` name each token and the pair that it ends; ``scores``,
    ``counts`` and ``pair_counts`` belong to the tokens.  A word's own probability
    is mixed with how often the words before it in the text were the same, then
    with how often it followed the word before it in other training texts."""
    starts, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(words)) - starts[text]
    share = CACHE_SHARE * at / (at + CACHE_WORDS)
    before, total = _repeats(words, text)
    alone = np.log(1 - share) + scores * np.log(10)
    again = np.flatnonzero(before)
    alone[again] = np.log(np.exp(alone[again]) + share[again] * before[again] / at[again])
    last = np.arange(len(words)) - 1
    last[starts] = starts + sizes - 1  # before the first word stands an end
    learned = ~held[text]  # only other texts tell what follows a word
    after = counts[last] - learned * total[last]
    both = pair_counts - learned * _repeats(pairs, text)[1]
    known = np.flatnonzero(both)
    chance = np.exp(alone[known])
    totals = [np.add.reduceat(alone, starts)]
    for k in PAIR_PRIORS:
        mixed = alone + np.log(k)
        mixed[known] = np.log(both[known] + k * chance)
        totals.append(np.add.reduceat(mixed - np.log(after + k), starts))
    return (np.logaddexp.reduce(totals) - np.log(len(totals))) / np.log(10)


def _fit(counted: DataFrame) -> MixingModel:
    """Fill the context tables from all counted words, then learn the mixing
    weights over them.  Tasks send their tables in slices that are added up;
    the driver receives one table of fixed size."""
    spark = counted.sparkSession
    few = counted.select("words", "counts").coalesce(spark.sparkContext.defaultParallelism)
    piece = SLOTS // 16

    def words_of(batches):
        for batch in batches:
            for blob, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, counts = blob.split(b"\n"), np.frombuffer(counts, np.int64)
                for a in range(0, len(words), _WORDS):
                    yield _spelled(words[a:a + _WORDS]), counts[a:a + _WORDS]

    def tables(batches):
        zeros, ones = np.zeros(SLOTS), np.zeros(SLOTS)
        for words, counts in words_of(batches):
            count_contexts(words, counts, zeros, ones)
        for i in range(16):
            part = slice(i * piece, (i + 1) * piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), pa.array([zeros[part].astype(np.float32).tobytes()]),
                 pa.array([ones[part].astype(np.float32).tobytes()])],
                ["piece", "zeros", "ones"])

    def add(table: pa.Table) -> pa.Table:
        zeros, ones = (sum(np.frombuffer(v, np.float32) for v in table[c].to_pylist()) for c in ("zeros", "ones"))
        return pa.table([table["piece"][:1], [zeros.tobytes()], [ones.tobytes()]], ["piece", "zeros", "ones"])

    kind = "piece int, zeros binary, ones binary"
    parts = few.mapInArrow(tables, kind).groupBy("piece").applyInArrow(add, kind).orderBy("piece").collect()
    weights = np.tile(np.array([0, 0.05, 0.1, 0.2, 0.3, 0.35]), (_GATES, 1))
    if not parts:
        return MixingModel(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32), weights)
    model = MixingModel(*[np.frombuffer(b"".join(p[c] for p in parts), np.float32) for c in ("zeros", "ones")], weights)
    sent = spark.sparkContext.broadcast(model)

    def learn(batches):
        own = MixingModel(sent.value.zeros, sent.value.ones, sent.value.weights.copy())
        outcomes, total = np.zeros((256, _STEPS, 2)), 0
        for words, counts in words_of(batches):
            used = np.flatnonzero(counts)
            learn_weights(own, [words[i] for i in used], counts[used], outcomes)
            total += int(counts.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array([total], pa.int64()), pa.array([own.weights.tobytes()]), pa.array([outcomes.tobytes()])],
            ["total", "weights", "outcomes"])

    learned = few.mapInArrow(learn, "total long, weights binary, outcomes binary").where("total > 0").collect()
    if learned:
        model.weights = np.average([np.frombuffer(r["weights"]).reshape(weights.shape) for r in learned], axis=0,
                                   weights=[r["total"] for r in learned])
        outcomes = sum(np.frombuffer(r["outcomes"]).reshape(256, _STEPS, 2) for r in learned)
        middle = 1 / (1 + np.exp(-np.linspace(-12, 12, _STEPS)))
        model.adapted = (outcomes[:, :, 1] + 20 * middle) / (outcomes.sum(axis=2) + 20)
    sent.unpersist()
    return model


def _class_marks(docs: DataFrame, class_col: str | None) -> tuple[dict, dict]:
    """The mark of each frequent class, and log10 of the share of each mark in
    the training texts."""
    if not class_col:
        return {}, {_MARK: 0.0}
    rows = docs.where(~F.col("_held")).groupBy(F.col(class_col).alias("c")).count() \
        .orderBy(F.desc("count"), "c").limit(CLASSES).collect()
    total = docs.where(~F.col("_held")).count()
    marks = {r["c"]: _MARK + 1 + i for i, r in enumerate(rows)}
    rest = total - sum(r["count"] for r in rows)
    counts = {_MARK: rest} | {marks[r["c"]]: r["count"] for r in rows}
    return marks, {m: float(np.log10((c + 1) / (total + len(counts)))) for m, c in counts.items()}


def score_texts(docs: DataFrame, held_out: Column, text_col: str = "text",
                class_col: str | None = None) -> DataFrame:
    """Learn from the texts where ``held_out`` is false and score all of them.

    Added columns (existing ones of these names are replaced): ``held_out``;
    ``n_tokens`` (words and one end), ``n_known`` (of them in the training
    texts), ``train_tokens``; ``base_score``, the text's log10 probability by
    smoothed word counts; ``score``, by the mixing model; ``bits_per_byte`` of
    the model.  A null text is the empty text: its only token is the end.  A
    null ``held_out`` counts as false.  Repeated rows are counted and scored
    each; with no training text at all the model predicts even bits.  Texts of a
    null or rare class, or all without a ``class_col``, form one class."""
    spark = docs.sparkSession
    ready_for_texts(spark)
    added = {"held_out": "boolean", "n_tokens": "long", "n_known": "long", "train_tokens": "long",
             "base_score": "double", "score": "double", "bits_per_byte": "double"}
    docs = docs.withColumn("_held", F.coalesce(held_out, F.lit(False))).drop(*added)
    marks, class_scores = _class_marks(docs, class_col)
    total = corpus_bytes(docs, text_col)
    cells = share_count(docs, total, 64 << 20)
    placed = in_bundles(docs, text_col, share_count(docs, total, 16 << 20))

    def marks_of(table: pa.Table) -> list[bytes]:
        if not class_col:
            return [bytes([_MARK])] * table.num_rows
        return [bytes([marks.get(c, _MARK)]) for c in table[class_col].to_pylist()]

    def request(table: pa.Table) -> pa.Table:
        words, own = _numbered(column_bytes(table, text_col), marks_of(table))
        digests, order, bounds = _by_cell(words, cells)
        learned = np.repeat(np.logical_not(table["_held"].to_pylist()), [len(o) for o in own])
        own = np.concatenate(own)
        numbers = np.bincount(own, learned, len(words)).astype(np.int64)[order]
        rows = [(c, b"\n".join([words[i] for i in order[a:b].tolist()]), _packed(numbers[a:b]))
                for c, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        pairs = np.sort(_pairs(digests[own]) | learned)  # the last bit tells whether to count it
        first = np.flatnonzero(np.append(True, pairs[1:] >> np.uint64(1) != pairs[:-1] >> np.uint64(1)))
        numbers = np.add.reduceat(pairs & np.uint64(1), first).astype(np.int64)
        pairs = pairs[first] & ~np.uint64(1)
        bounds = cell_bounds(pairs, cells)
        rows += [(cells + c, (pairs[a:b] >> np.uint64(1)).astype(np.uint32).tobytes(), _packed(numbers[a:b]))
                 for c, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        used, asked, counted = zip(*rows)
        return pa.table([pa.array([table[BUNDLE][0].as_py()] * len(used), pa.int32()), pa.array(used, pa.int32()),
                         pa.array(asked, pa.binary()), pa.array(counted, pa.binary())],
                        ["bundle", "cell", "words", "counts"])

    def count(table: pa.Table) -> pa.Table:
        words, counts, _ = _merged(table)
        return pa.table([pa.array([b"\n".join(words)]), pa.array([counts.tobytes()]), pa.array([int(counts.sum())]),
                         pa.array([len({w[1:] for w, c in zip(words, counts.tolist()) if c})])], ["words", "counts", "tokens", "types"])

    folder = job_dir(spark, "language_scores")
    placed.groupBy(BUNDLE).applyInArrow(request, _REQUESTS).write.parquet(f"{folder}/requests")
    requests = spark.read.parquet(f"{folder}/requests")
    about_words, about_pairs = requests.where(F.col("cell") < cells), requests.where(F.col("cell") >= cells)
    about_words.groupBy("cell").applyInArrow(count, "words binary, counts binary, tokens long, types long") \
        .write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    n, v = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("types")).first())
    model = spark.sparkContext.broadcast(_fit(counted))

    def answer(table: pa.Table) -> pa.Table:
        words, counts, places = _merged(table)
        scores = score_tokens(model.value, _spelled(words))
        counts = _over_classes(words, counts)
        ends = np.cumsum([int.from_bytes(b[:8], "little") for b in table["counts"].to_pylist()])[:-1]
        return pa.table([table["bundle"], table["cell"],
                         pa.array([_packed(counts[p]) for p in np.split(places, ends)]),
                         pa.array([scores[p].astype(np.float32).tobytes() for p in np.split(places, ends)])],
                        [BUNDLE, "cell", "counts", "scores"])

    def answer_pairs(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(b, np.uint32) for b in table["words"].to_pylist()]
        _, places = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(places, np.concatenate(_unpacked(table["counts"].to_pylist()))).astype(np.int64)
        ends = np.cumsum([len(a) for a in asked])[:-1]
        return pa.table([table["bundle"], table["cell"], pa.array([_packed(counts[p]) for p in np.split(places, ends)]),
                         pa.array([b""] * len(asked))], [BUNDLE, "cell", "counts", "scores"])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        texts, own_marks = column_bytes(left, text_col), marks_of(left)
        words, numbered = _numbered(texts, own_marks)
        digests, order, _ = _by_cell(words, cells)
        right = right.sort_by("cell")
        counts = np.concatenate(_unpacked(right["counts"].to_pylist()))
        counts, pair_counts = counts[:len(words)], counts[len(words):]
        _, pair_places = np.unique(_pairs(digests[np.concatenate(numbered)]), return_inverse=True)
        base = np.log10((counts + 1) / (n + v + 1))
        scores = np.concatenate([np.frombuffer(b, np.float32) for b in right["scores"].to_pylist()])
        place, rows, at = np.argsort(order), [], 0
        held, sizes = np.array(left["_held"].to_pylist()), np.array([len(o) for o in numbered])
        group = (np.cumsum(sizes) - sizes) // _WORDS
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
            own, sized = place[np.concatenate([numbered[i] for i in some])], sizes[some]
            pairs = pair_places[at:at + len(own)]
            at += len(own)
            starts = np.cumsum(sized) - sized
            found = _text_scores(sized, own, scores[own], counts[own], pairs, pair_counts[pairs], held[some])
            found += [class_scores[own_marks[i][0]] for i in some]
            rows += zip(held[some].tolist(), sized.tolist(), np.add.reduceat((counts[own] > 0).astype(np.int64), starts).tolist(),
                        [n] * len(some), np.add.reduceat(base[own], starts).tolist(), found.tolist(),
                        (-found / np.log10(2) / [len(texts[i]) + 1 for i in some]).tolist())
        left = left.drop_columns([BUNDLE, "_held"])
        for name, column in zip(added, zip(*rows)):
            left = left.append_column(name, pa.array(column))
        return left

    schema = with_fields(placed.drop(BUNDLE, "_held"), **added)
    kind = f"{BUNDLE} int, cell int, counts binary, scores binary"
    answers = about_words.groupBy("cell").applyInArrow(answer, kind).unionByName(
        about_pairs.groupBy("cell").applyInArrow(answer_pairs, kind))
    return placed.groupBy(BUNDLE).cogroup(answers.groupBy(BUNDLE)).applyInArrow(score, schema)


def run_language_scores(spark, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen every seventh."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, held_out, class_col="lang").drop("lang", "text")
