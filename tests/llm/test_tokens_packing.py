"""Encoding, packing and token attribution against the tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from lakeworks.llm.packing import pack_documents, pack_pieces, run_pack_documents
from lakeworks.llm.pair_index_bpe import PairIndexBpe, encode_texts, run_encode_documents
from lakeworks.llm.token_counts import (TokenSpans, attribute, default_rank_file, field_token_counts,
                                        run_token_counts, section_token_counts)
from lakeworks.llm.word_bpe import WordBpe, read_tokenizer

ODD = [None, "", " \n", "a<|endoftext|>b <|startoftext|>", "İstanbul ΣΑΣ Σ", "é ́x", "a\x1cb\x1d c\x85d\xa0e　g",
       "中文字 한국어", "don't I'VE x'S", "a" * 4000, "ab" * 3000, "1234 5.6", "½ ² Ⅷ", "x\x00y", "then, " * 3000]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_str(read_tokenizer(None))


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("kind", [WordBpe, PairIndexBpe])
def test_ids_equal_the_library(library, kind):
    rng = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("aaabcdeinrst.,!0$éèß", k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randint(32, 127), rng.randint(0, 0x2FFF)])) for _ in range(40)) for _ in range(500)]
    for text, got in zip(texts, kind(read_tokenizer(None)).encode([t.encode() for t in texts])):
        assert np.frombuffer(got, "<u4").tolist() == ids(library, text), text[:80]


def test_encode_and_decode(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    for r in encode_texts(docs).collect():
        assert r.ids == ids(library, ODD[r.doc_id])
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)


def test_encode_whole_table(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    for r in run_encode_documents(spark, sf001).collect():
        own = ids(library, texts[r.doc_id])
        decoded = library.decode(own, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(own), hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest())


def check_places(rows, most=4096):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= most
    return len(by_sequence)


def test_pack_whole_table(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows, total = run_pack_documents(spark, sf001).collect(), 0
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for i, text in texts.items():
        own = np.array(ids(library, text) + [1], "<u4")
        total += len(own)
        for piece, start in enumerate(range(0, len(own), 4096)):
            part, r = own[start:start + 4096], pieces.pop((i, piece))
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    assert check_places(rows) <= -(-total // 4096) + 1


def test_pack_under_every_capacity(spark):
    rng = random.Random(2)
    pieces = spark.createDataFrame([(i, rng.randint(1, 100), 0) for i in range(2000)], "id long, length long, offset int")
    packed = pack_pieces(pieces.where("length <= 70"), 3, 100, 4, 5500).collect()
    check_places(packed, 100)
    for s in {r.sequence_id for r in packed}:
        own = [r.length for r in packed if r.sequence_id == s]
        assert len(own) <= 4 and sum(x * x for x in own) <= 5500
    odd = spark.createDataFrame([(1, None), (1, None), (None, "a")], "doc_id long, text string")
    assert sorted((r.length, r.ids) for r in pack_documents(odd).collect())[:2] == [(1, b"\1\0\0\0")] * 2
    assert pack_documents(odd.limit(0)).collect() == []


def test_packed_ids_are_those_of_the_text(spark, library):
    texts = ["", "one two", "word " * 9000, "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs).collect()
    check_places(rows)
    for i, text in enumerate(texts):
        own = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert b"".join(b for _, b in own) == np.array(ids(library, text) + [1], "<u4").tobytes()


def test_clashing_column_stays(spark):
    pieces = spark.createDataFrame([(5, "mine")], "length long, _group string")
    assert pack_pieces(pieces, 1).first().asDict() == {"length": 5, "_group": "mine", "sequence_id": 0, "offset": 0}


def test_crossing_tokens_go_to_the_larger_part():
    starts, ends = np.array([0, 4, 8, 10]), np.array([4, 8, 10, 12])
    assert attribute(starts, ends, [(0, 5), (5, 9), (9, 10)]).tolist() == [1, 2, 0, 1]
    assert attribute(starts, ends, []).tolist() == [4]


def test_sections_against_single_characters(spark):
    rng = random.Random(3)
    with open(default_rank_file(), "rb") as f:
        spans = TokenSpans(f.read())
    rows = []
    for i in range(200):
        text = "".join(rng.choices(["the ", "é", "🙂", "\n", "token", " ", "中", "x"], k=rng.randint(0, 60)))
        cuts = sorted(rng.choices(range(len(text) + 1), k=6))
        rows.append((i, text, [(a, b) for a, b in zip(cuts[::2], cuts[1::2])], 1))
    rows += [(-1, None, [(0, 0)], 1), (-2, "abc", None, 1)]
    docs = spark.createDataFrame(rows, "id long, text string, parts array<struct<a:int,b:int>>, n_tokens int")
    for r in section_token_counts(docs, "parts").collect():
        want = [0] * (len(r.parts or []) + 1)
        starts, ends = spans(r.text or "")
        for a, b in zip(starts.tolist(), ends.tolist()):
            held = [len(range(max(a, p.a), min(b, p.b))) for p in r.parts or []]
            want[held.index(max(held)) if held and max(held) else -1] += 1
        assert (r.section_tokens, r.other_tokens, r.n_tokens) == (want[:-1], want[-1], len(starts))


def test_fields(spark, sf0001):
    docs = spark.createDataFrame([("src", None, "Hello world")], "source string, lang string, text string")
    r = field_token_counts(docs, ["source", "lang", "text"]).first()
    assert r.lang_tokens == 0 and r.source_tokens + r.text_tokens + r.other_tokens == r.n_tokens
    total = run_token_counts(spark, sf0001)
    assert total.where(F.expr("source_tokens + lang_tokens + text_tokens + other_tokens != n_tokens")).count() == 0
    assert total.count() == 200
    assert field_token_counts(docs.limit(0), ["text"]).collect() == []
