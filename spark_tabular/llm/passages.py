"""Passages that occur more than once, by prefix-partitioned suffix trees.

A suffix is the run of words from one position of a document to its end. Two suffixes that share a long
beginning show a repeated passage, and in a suffix tree they meet at a deep node. One tree over all suffixes
would fit no machine, so suffixes are split by their first words: common beginnings by more words, rare ones by
fewer, until each group fits in memory. Each group's subtree is built by itself.

A leaf carries 64 bits of its path: the low 48 tell suffixes apart at the passage length, the high 16 half-way
there. In order of these numbers, neighbours that agree in all bits meet at a node deep enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.components import saved
from spark_tabular.llm.text import binary_text, hash_words, map_batches, read_table

# The numbers of words that a group's common beginning may have; beyond them, the whole passage length.
PREFIXES = (1, 2, 4, 8, 16)
SLOTS = 4096
_SLICE = 6 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in this order."""
    x = (a ^ (b >> np.uint64(31)) ^ (b * _MIX)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Beginnings:
    """Hashes of the first words of every suffix that has ``length`` words or more, within a run of documents."""

    def __init__(self, texts: list[bytes], length: int):
        words = [t.split() for t in texts]
        self.words = np.array([len(w) for w in words])
        first = np.concatenate([hash_words(w) for w in words]) if words else np.zeros(0, np.uint64)
        starts = np.cumsum(self.words) - self.words
        able = np.maximum(self.words - length + 1, 0)
        self.places = np.arange(able.sum()) + np.repeat(starts - np.cumsum(able) + able, able)
        self._by_size = {1: first}

    def __call__(self, size: int) -> np.ndarray:
        return self._all(size)[self.places]

    def _all(self, size: int) -> np.ndarray:
        """The hash of ``size`` words from every position on, by joining two overlapping halves."""
        if size not in self._by_size:
            half = 1 << (size - 1).bit_length() - 1
            left = self._all(half)
            right = np.zeros_like(left)
            right[: max(len(left) - (size - half), 0)] = left[size - half :]
            self._by_size[size] = _mixed(left, right)
        return self._by_size[size]


def count_beginnings(texts: DataFrame, length: int) -> np.ndarray:
    """How many suffixes there are for each prefix length and slot of its hash: a table of fixed size."""

    def each(batch: pa.RecordBatch) -> dict:
        found = Beginnings(batch["text"].to_pylist(), length)
        counts = np.stack([np.bincount((found(p) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS) for p in PREFIXES if p < length] or [np.zeros(SLOTS, np.int64)])
        prefix, slot = np.nonzero(counts)
        return {"prefix": prefix, "slot": slot, "n": counts[prefix, slot]}

    rows = map_batches(texts, each, "prefix int, slot int, n bigint", _SLICE).groupBy("prefix", "slot").agg(F.sum("n").alias("n"))
    counts = np.zeros((len(PREFIXES), SLOTS), np.int64)
    for row in rows.collect():
        counts[row["prefix"], row["slot"]] = row["n"]
    return counts


def groups_of(found: Beginnings, length: int, counts: np.ndarray, group_suffixes: int) -> np.ndarray:
    """The group of each suffix: by the shortest of its beginnings that is not too common, else by all its words.

    The choice depends on the first ``length`` words alone, so equal passages always meet.
    """
    groups = max(32, 2 * int(counts[0].sum()) // group_suffixes)
    out = found(length) % np.uint64(groups)
    for k, size in reversed(list(enumerate(p for p in PREFIXES if p < length))):
        hashes = found(size)
        rare = counts[k][(hashes % np.uint64(SLOTS)).astype(np.int64)] <= group_suffixes // 2
        out[rare] = _mixed(hashes[rare], np.uint64(size)[None]) % np.uint64(groups)
    return out.astype(np.int64)


def paths(found: Beginnings, length: int) -> np.ndarray:
    """Each leaf's way down: 16 bits of its first half and 48 of all ``length`` words."""
    half = found((length + 1) // 2) >> np.uint64(48) << np.uint64(48)
    return half | found(length) >> np.uint64(16)


def deep_leaves(leaves: np.ndarray) -> np.ndarray:
    """Which leaves of a subtree hang below a node as deep as the passage length: a neighbour goes the same way."""
    order = np.argsort(leaves)
    same = np.zeros(len(leaves) + 1, bool)
    same[1:-1] = leaves[order][1:] == leaves[order][:-1]
    deep = np.empty(len(leaves), bool)
    deep[order] = same[1:] | same[:-1]
    return deep


def _packed(places: np.ndarray) -> bytes:
    """Ascending positions as compressed steps."""
    return zstandard.compress(np.diff(places, prepend=0).astype(np.uint32).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint32), dtype=np.int64)


def _plant(length: int, counts, group_suffixes: int):
    """For each slice of documents: a row for each group with its leaves there, and one with the documents.

    Suffixes that begin alike within the slice are known to be repeated. The other slices only need to see one of
    them, so a passage that most documents have takes a leaf for each slice, not for each document.
    """

    def each(batch: pa.RecordBatch) -> dict:
        found = Beginnings(batch["text"].to_pylist(), length)
        keys = batch["key"].to_numpy()
        name = xxhash.xxh3_64_intdigest(keys.tobytes() + found.words.tobytes()) >> 1
        ways = paths(found, length)
        order = np.argsort(ways)
        new = np.ones(len(ways), bool)
        new[1:] = ways[order][1:] != ways[order][:-1]
        lone = np.ones(len(ways), bool)
        lone[order] = new & np.append(new[1:], True)
        first = np.zeros(len(ways), bool)
        first[order] = new
        group = groups_of(found, length, counts.value, group_suffixes)
        out = {"group": [name % 32], "slice": [name], "places": [_packed(found.places[~lone])], "ways": [None], "others": [None], "keys": [keys.tobytes()], "words": [found.words.tobytes()]}
        chosen = np.flatnonzero(first)
        chosen = chosen[np.argsort(group[chosen], kind="stable")]
        ends = np.searchsorted(group[chosen], np.arange(group.max(initial=0) + 2))
        for g in np.unique(group[chosen]).tolist():
            own = chosen[ends[g] : ends[g + 1]]
            single, several = own[lone[own]], own[~lone[own]]
            row = (g, name, _packed(found.places[single]), ways[single].tobytes(), ways[several].tobytes(), None, None)
            for column, value in zip(out.values(), row, strict=True):
                column.append(value)
        return out

    return each


_LEAVES = "group bigint, slice bigint, places binary, ways binary, others binary, keys binary, words binary"


def _grow(key, table):
    """Build one group's subtree and return, for each slice, the positions below deep nodes. Documents pass through."""
    rows = table.to_pylist()
    leaves = [r for r in rows if r["ways"] is not None]
    out = [(r["slice"], r["places"], r["keys"], r["words"]) for r in rows if r["ways"] is None]
    if leaves:
        deep = deep_leaves(np.concatenate([np.frombuffer(r[c], np.uint64) for c in ("ways", "others") for r in leaves]))
        at = 0
        for r in leaves:
            own = deep[at : at + len(r["ways"]) // 8]
            at += len(own)
            if own.any():
                out.append((r["slice"], _packed(_unpacked(r["places"])[own]), None, None))
    names = {"slice": pa.int64(), "places": pa.binary(), "keys": pa.binary(), "words": pa.binary()}
    return pa.table({name: pa.array([r[k] for r in out], kind) for k, (name, kind) in enumerate(names.items())})


def _spans(length: int):
    """Bring a slice's repeated positions together: for each document, where its repeated passages start and end."""

    def each(key, table):
        rows = table.to_pylist()
        heads = [r for r in rows if r["keys"] is not None]
        if not heads:
            raise RuntimeError("the documents came in another order when a lost task ran again; write them to a table first")
        keys, words = np.frombuffer(heads[0]["keys"], np.int64), np.frombuffer(heads[0]["words"], np.int64)
        edges = np.zeros(int(words.sum()) + 1, np.int32)
        for r in rows:
            at = _unpacked(r["places"])
            edges[at] += 1
            edges[at + length] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        ends = np.cumsum(words)
        # A passage never goes over the end of its document, but two may meet there.
        edge = np.zeros(len(covered) + 1, bool)
        edge[[0, -1]] = True
        edge[ends] = True
        starts = np.flatnonzero(covered & (edge[:-1] | ~np.append(False, covered[:-1])))
        stops = np.flatnonzero(covered & (edge[1:] | ~np.append(covered[1:], False))) + 1
        owner = np.searchsorted(ends, starts, side="right")
        offset = (ends - words)[owner]
        values = np.stack([starts - offset, stops - offset], 1).ravel()
        docs, first = np.unique(owner, return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(2 * first, len(values)), pa.int32()), pa.array(values, pa.int64()))
        return pa.table({"key": keys[docs], "spans": lists})

    return each


def row_key() -> Column:
    """One number for each id and text; rows that agree in both have the same passages."""
    return F.xxhash64("doc_id", "text")


def repeated_passages(docs: DataFrame, length: int = 35, group_suffixes: int = 4_000_000) -> DataFrame:
    """``key`` (see ``row_key``) and ``spans`` of documents with words in a repeated passage.

    A passage is repeated if at least ``length`` words of it start at another position too, in the same document
    or another. ``spans`` lists word positions: a start, the end after it, the next start and so on; these are
    the maximal repeats, overlapping ones joined. Null texts and those with fewer words have none.
    """
    texts = docs.select(row_key().alias("key"), binary_text())
    counts = docs.sparkSession.sparkContext.broadcast(count_beginnings(texts, length))
    leaves = map_batches(texts, _plant(length, counts, group_suffixes), _LEAVES, _SLICE)
    deep = leaves.groupBy("group").applyInArrow(_grow, "slice bigint, places binary, keys binary, words binary")
    found = deep.groupBy("slice").applyInArrow(_spans(length), "key bigint, spans array<bigint>")
    return found.groupBy("key").agg(F.first("spans").alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed, spans and kept for each row of ``docs``: the text without its repeated passages.

    ``kept`` has the remaining words joined by one space. Every copy of a passage goes, the first one too. A null text
    counts as empty. Rows that repeat an id and a text repeat each other.
    """
    spans = saved(repeated_passages(docs, length), "repeated-passages").withColumnRenamed("key", "span_key")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text(), row_key().alias("key"))

    def pack(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "key": batch["key"], "text": [zstandard.compress(t.as_py(), 3) for t in batch["text"]]}

    def cut(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch["doc_id"], "spans": batch["spans"], "n_words": [], "n_removed": [], "kept": []}
        for text, gaps in zip(batch["text"], batch["spans"], strict=True):
            words = zstandard.decompress(text.as_py()).split()
            bounds = [0, *(gaps.as_py() or []), len(words)]
            kept = [w for k in range(0, len(bounds), 2) for w in words[bounds[k] : bounds[k + 1]]]
            for name, value in zip(("n_words", "n_removed", "kept"), (len(words), len(words) - len(kept), b" ".join(kept)), strict=True):
                out[name].append(value)
        return out

    packed = map_batches(rows, pack, "doc_id bigint, key bigint, text binary")
    joined = packed.join(spans, F.col("key") == F.col("span_key"), "left").select("doc_id", "text", "spans")
    found = map_batches(joined, cut, "doc_id bigint, n_words bigint, n_removed bigint, spans array<bigint>, kept binary", _SLICE)
    return found.withColumn("kept", F.col("kept").cast("string"))


def passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat anywhere in the corpus; kept texts are reported by their SHA-256."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
