"""Token counts per section of a document from a single encoding of the whole.

The document is encoded once.  Token lengths in bytes give the character span
of each token, and an interval join of the sorted spans with the sections
attributes every token.  A token that crosses a boundary goes to the section
that holds most of its characters, on a tie to the earlier one; a token that
touches no section is counted apart."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.words import ready_for_texts, with_fields
from lakeworks.sources.tables import read_table

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenSpans:
    """Encodes texts and tells the characters that each token touches."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("spans", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last."""
        ends = np.cumsum(self.sizes[np.array(self.encoding.encode_ordinary(text), np.int64)])
        starts = np.append(0, ends[:-1])[:len(ends)]
        if text.isascii():
            return starts, ends
        raw = np.frombuffer(text.encode(), np.uint8)
        char = np.cumsum((raw & 0xC0) != 0x80)  # number of the character at each byte, from 1
        return char[starts] - 1, char[ends - 1]


def attribute(starts: np.ndarray, ends: np.ndarray, sections: list[tuple[int, int]]) -> np.ndarray:
    """How many tokens go to each section (ordered, not overlapping); the last
    entry counts the tokens outside all of them."""
    counts = np.zeros(len(sections) + 1, np.int64)
    if not len(starts):
        return counts
    if not sections:
        counts[-1] = len(starts)
        return counts
    first, last = np.array(sections, np.int64).T
    low = np.searchsorted(last, starts, side="right")  # first section that ends after the token starts
    high = np.searchsorted(first, ends, side="left")  # sections that start before the token ends
    single = high - low == 1
    counts += np.bincount(low[single], minlength=len(counts))
    counts[-1] += int((high <= low).sum())
    for t in np.flatnonzero(high - low > 1):
        held = np.minimum(ends[t], last[low[t]:high[t]]) - np.maximum(starts[t], first[low[t]:high[t]])
        if held.max() > 0:
            counts[low[t] + int(np.argmax(held))] += 1
        else:
            counts[-1] += 1
    return counts


def section_token_counts(docs: DataFrame, sections_col: str, text_col: str = "text",
                         rank_file: str | None = None) -> DataFrame:
    """Add ``n_tokens`` (long, of the whole text), ``section_tokens`` (array of
    long, one entry per section) and ``other_tokens`` (long, in no section).

    ``sections_col`` is an array of structs whose first two fields are a start
    and an end (exclusive) in characters, in order and without overlap; other
    fields are kept.  A null text has no tokens, a null array no sections, and
    an empty section gets none.  Columns of the added names are replaced."""
    ready_for_texts(docs.sparkSession)
    with open(rank_file or default_rank_file(), "rb") as f:
        rank_lines = f.read()
    docs = docs.drop("n_tokens", "section_tokens", "other_tokens")
    schema = with_fields(docs, n_tokens="long", section_tokens="array<long>", other_tokens="long")

    def count(batches):
        spans = TokenSpans(rank_lines)
        for batch in batches:
            sections = batch.column(sections_col)
            edges = sections.flatten()
            first, last = (edges.field(i).to_pylist() for i in (0, 1))
            at, totals, own, other = 0, [], [], []
            sizes = [v or 0 for v in pc.list_value_length(sections).to_pylist()]
            for text, n in zip(batch.column(text_col), sizes):
                starts, ends = spans(text.as_py() or "")
                filled = [i for i in range(n) if first[at + i] < last[at + i]]
                counts = attribute(starts, ends, [(first[at + i], last[at + i]) for i in filled])
                full = np.zeros(n, np.int64)
                full[filled] = counts[:-1]
                at += n
                totals.append(len(starts))
                own.append(full)
                other.append(counts[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(totals, pa.int64()), pa.array(own, pa.list_(pa.int64())),
                 pa.array(other, pa.int64())], schema.names)

    return docs.mapInArrow(count, schema)


def field_token_counts(docs: DataFrame, fields: list[str], separator: str = "\n",
                       rank_file: str | None = None) -> DataFrame:
    """Encode each row's fields as one record, joined by ``separator``, and add
    ``n_tokens``, ``<field>_tokens`` per field and ``other_tokens`` (tokens of
    separators alone).  A null field is an empty one."""
    record, spans, at = [], [], F.lit(0)
    for i, field in enumerate(fields):
        value = F.coalesce(F.col(field).cast("string"), F.lit(""))
        record += [F.lit(separator), value] if i else [value]
        at = at + len(separator) if i else at
        spans.append(F.struct(at.alias("start"), (at + F.char_length(value)).alias("end")))
        at = at + F.char_length(value)
    counted = section_token_counts(
        docs.drop("_record", "_fields").withColumns({"_record": F.concat(*record), "_fields": F.array(*spans)}),
        "_fields", "_record", rank_file)
    return counted.withColumns({f"{c}_tokens": F.col("section_tokens")[i] for i, c in enumerate(fields)}) \
        .drop("_record", "_fields", "section_tokens")


def run_token_counts(spark, data_dir: str) -> DataFrame:
    """What source, language and text contribute to the tokens of each
    document's record."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return field_token_counts(docs, ["source", "lang", "text"]).drop("source", "lang", "text")
