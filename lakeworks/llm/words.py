"""Words, word-sequence digests and document bundles shared by the text
operators.

A word is a run of characters other than ASCII white space.  Texts are
handled as UTF-8 bytes, whose ``split()`` cuts at exactly those characters.

A *bundle* is a bounded group of documents that one task handles together.
Operators that compare a corpus with itself let each bundle state what it
holds once (however often it occurs in the bundle), so a passage or word found
in a third of all documents costs one entry per bundle, not one per document.
The statements go to *cells*, each owning a range of digests, and the answers
come back to the bundles."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import ship_package

BUNDLE = "_bundle"
#: Text handed to a Python worker at a time.
BATCH_BYTES = "8MB"
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(_BASE)
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def ready_for_texts(spark: SparkSession) -> None:
    """Make this package known to Python workers, and bound the bytes they get
    at a time: Spark's default counts rows, and 10,000 long texts would fill a
    worker's memory.  A bound that the session already has stays."""
    ship_package(spark)
    bound = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(bound, None) is None:
        spark.conf.set(bound, BATCH_BYTES)


def column_bytes(table: pa.Table | pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null is the empty text."""
    return [v or b"" for v in table.column(name).cast(pa.binary()).to_pylist()]


def with_fields(df: DataFrame, **added: str) -> T.StructType:
    """The schema of ``df`` and more columns (name and type)."""
    schema = T.StructType(list(df.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, T.DataType.fromDDL(kind))
    return schema


def keeping_columns(*names: str) -> Callable:
    """For operators on a table that use columns called ``names`` inside: a
    column of the caller with such a name is set aside and comes back."""
    def guard(operator: Callable) -> Callable:
        @wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            moved = {n: n + "_" * max(map(len, docs.columns)) for n in names if n in docs.columns}
            out = operator(docs.withColumnsRenamed(moved), *args, **kwargs)
            return out.withColumnsRenamed({v: k for k, v in moved.items()})
        return run
    return guard


def word_digests(words: list[bytes]) -> np.ndarray:
    """A 64-bit digest per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit digests evenly, so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def sequence_digests(digests: np.ndarray, size: int) -> np.ndarray:
    """The digest of every run of ``size`` consecutive words, in order."""
    n = len(digests) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    if size <= 8:
        out = digests[:n].copy()
        for j in range(1, size):
            out = out * _STEP + digests[j:j + n]
        return mix(out)
    powers = np.full(len(digests), _BACK)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(digests) + 1, np.uint64)
    np.cumsum(digests * powers, out=sums[1:])
    forward = np.full(n, _STEP)
    forward[0] = 1
    np.multiply.accumulate(forward, out=forward)
    return mix((sums[size:] - sums[:n]) * forward)


def corpus_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0


def share_count(docs: DataFrame, total_bytes: int, bytes_each: int) -> int:
    """How many bundles or cells of about ``bytes_each`` a corpus needs; at
    least a few per core, so that small inputs use all of them."""
    return max(-(-total_bytes // bytes_each), 4 * docs.sparkSession.sparkContext.defaultParallelism)


def in_bundles(docs: DataFrame, text_col: str, count: int) -> DataFrame:
    """``docs`` with the number of the bundle of each document.  The text
    decides, so that documents with null or repeated ids spread out too."""
    seed = F.struct(*[F.col(c) for c, t in docs.dtypes if t in ("bigint", "int", "string")])
    return docs.withColumn(BUNDLE, F.pmod(F.xxhash64(seed), F.lit(count)).cast("int"))


@lru_cache(maxsize=2)
def cell_edges(cells: int) -> np.ndarray:
    """The smallest digest of each cell."""
    return np.fromiter(((i << 64) // cells for i in range(cells)), np.uint64, cells)


def cell_bounds(digests: np.ndarray, cells: int) -> np.ndarray:
    """Where the range of each cell starts in ascending ``digests``."""
    return np.append(np.searchsorted(digests, cell_edges(cells)), len(digests))
