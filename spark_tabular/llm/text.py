"""Small helpers shared by the corpus operators: tables, words and Arrow batches.

A word is a run of bytes other than the ASCII white space ``\\x20\\x09-\\x0D``, which is what
``bytes.split()`` splits on. Texts travel as binary, so that no text fails to decode.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def lower_words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return text.translate(_LOWER).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


# Odd multipliers, one for each place of a word in a shingle or window.
_PLACES = np.random.default_rng(0x5EED).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive words; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n] * _PLACES[0]
    for k in range(1, size):
        out += hashes[k : k + n] * _PLACES[k]
    return out ^ (out >> np.uint64(29))


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores as it takes to differ from all columns, whatever their case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_id(name: str) -> Column:
    """crc32 of an id written as text, by which rows are held out of training."""
    return F.crc32(F.col(name).cast("string").cast("binary"))


def binary_text(name: str = "text") -> Column:
    """A text column as bytes, null as the empty text."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias(name)


def slices(batch: pa.RecordBatch, max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have at most ``max_bytes`` together; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for k, size in enumerate(sizes.tolist()):
        if k > start and total + size > max_bytes:
            yield batch.slice(start, k - start)
            start, total = k, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], dict | None], schema: str, max_bytes: int | None = None,
                column: str = "text") -> DataFrame:
    """Run ``each`` on every Arrow batch; it returns the output columns by name, or None for no rows.

    With ``max_bytes``, a batch comes in slices of at most so many bytes of text (or of another binary ``column``), which
    bounds what ``each`` holds."""
    kinds = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in _parse(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes, column) if max_bytes else (batch,):
                if part.num_rows and (out := each(part)) is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in kinds], schema=kinds)
        batch = part = out = None
        pa.default_memory_pool().release_unused()  # this process waits for other tasks and would keep it meanwhile

    return df.mapInArrow(run, schema)


_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
}


def _parse(schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema)
