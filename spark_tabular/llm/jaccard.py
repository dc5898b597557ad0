"""Near-duplicate documents by a Jaccard join over word n-grams, with vertical partitioning.

The global order of n-grams (that of their hashes) is cut into fragments. What two sets have in
common is counted in each fragment separately and summed. This happens twice:

1. For every document, fragments count how many of its n-grams any other document has too. A link
   needs at least the threshold's share of them, so most documents drop out here, without a pair
   being formed.
2. The remaining sets fall into clusters: two linked sets share one of their rarest n-grams.
   Inside a cluster, blocks of sets are compared as 0/1 matrices, fragment by fragment. Only a
   spanning forest of the links leaves a task, not the pairs.

Documents with equal sets are joined into one at the start. No link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.components import connected, saved
from spark_tabular.llm.text import binary_text, free_name, hash_windows, hash_words, lower_words, map_batches, read_table

_BROADCAST_ROWS = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
# Texts taken at once: their n-grams, with the arrays that sort them, need about nine times as much memory.
_SLICE = 8 << 20


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams. Fewer words than ``size`` count as one
    n-gram; without a word the set is empty."""
    words = hash_words(lower_words(text))
    return np.unique(hash_windows(words, min(size, max(1, len(words)))) + np.uint64(min(size, len(words))))


def fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """Which of so many equal ranges of the order each hash lies in."""
    return ((hashes >> _HALF) * np.uint64(fragments)) >> _HALF


def _postings(size: int, fragments: int):
    """For each run of documents: a row for each fragment with the n-grams that it holds, and one with the sets' sizes.

    An n-gram that several documents of the run have is known to be shared; the other runs
    only need to see it once, so a very common one takes a place in each run, not in each document.
    """

    def each(batch: pa.RecordBatch) -> dict:
        ids = np.array(batch["doc_id"].to_pylist(), np.int64)
        sets = [shingles(t, size) for t in batch["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        marks = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(hashes)
        same = np.zeros(len(hashes) + 1, bool)
        same[1:-1] = hashes[order][1:] == hashes[order][:-1]
        shared, first = np.empty(len(hashes), bool), np.empty(len(hashes), bool)
        shared[order], first[order] = same[1:] | same[:-1], ~same[:-1]
        known = np.bincount(owner[shared], minlength=len(sets))
        out = {"fragment": [int(ids[0]) % fragments], "ids": [ids.tobytes()], "counts": [known.tobytes()], "hashes": [None], "sizes": [sizes.tobytes()], "marks": [b"".join(marks)]}
        for lone in (True, False):
            chosen = np.flatnonzero(~shared if lone else shared & first)
            part = fragment_of(hashes[chosen], fragments).astype(np.uint32)
            chosen = chosen[np.argsort(part, kind="stable")]
            ends = np.cumsum(np.bincount(part, minlength=fragments))
            for f in np.unique(part):
                own = chosen[ends[f - 1] if f else 0 : ends[f]]
                docs, counts = np.unique(owner[own], return_counts=True) if lone else (own[:0], own[:0])
                row = (int(f), ids[docs].tobytes(), counts.tobytes(), (hashes[own] & _LOW).astype(np.uint32).tobytes(), None, None)
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
        return out

    return each


def _shared_counts(key, table):
    """In one fragment: how many n-grams of each document other batches have too; sizes pass through."""
    rows = table.to_pylist()
    found = [r for r in rows if r["hashes"] is not None]
    ids, counts, sizes, marks = [], [], [], []
    if found:
        hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint32) for r in found])
        order = np.argsort(hashes, kind="stable")
        same = np.zeros(len(hashes) + 1, bool)
        same[1:-1] = hashes[order][1:] == hashes[order][:-1]
        shared = np.empty(len(hashes), np.int64)
        shared[order] = same[1:] | same[:-1]
        at = 0
        for r in found:
            own, n = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["counts"], np.int64)
            if len(own):
                total = np.add.reduceat(shared[at : at + n.sum()], np.append(0, np.cumsum(n)[:-1]))
                ids.append(own[total > 0])
                counts.append(total[total > 0])
            at += len(r["hashes"]) // 4
    blank = sum(map(len, ids))
    for r in rows:
        if r["hashes"] is None:
            ids.append(np.frombuffer(r["ids"], np.int64))
            counts.append(np.frombuffer(r["counts"], np.int64))
            sizes += np.frombuffer(r["sizes"], np.int64).tolist()
            marks += [r["marks"][k : k + 16] for k in range(0, len(r["marks"]), 16)]
    flat = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
    return pa.table({"doc_id": flat(ids), "shared": flat(counts), "n": pa.array([None] * blank + sizes, pa.int64()), "mark": pa.array([None] * blank + marks, pa.binary())})


def measure_sets(docs: DataFrame, size: int, fragment_shingles: int = 4_000_000) -> DataFrame:
    """doc_id, n (size of its set), mark (equal for equal sets) and shared (n-grams that others have too).

    ``shared`` may be a little too high, as a fragment compares 32 bits of a hash; never too low.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text()).where("doc_id is not null")
    total = text.agg(F.sum(F.length("text"))).first()[0] or 0
    fragments = max(32, total // (6 * fragment_shingles))
    posted = map_batches(text, _postings(size, fragments), "fragment int, ids binary, counts binary, hashes binary, sizes binary, marks binary", _SLICE)
    counted = posted.groupBy("fragment").applyInArrow(_shared_counts, "doc_id bigint, shared bigint, n bigint, mark binary")
    return counted.groupBy("doc_id").agg(F.sum("shared").alias("shared"), F.max("n").alias("n"), F.max("mark").alias("mark"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many n-grams each left set has in common with each right set, summed over fragments of the order."""
    def flat(sets):
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, row_a), (b, row_b) = flat(left), flat(right)
    common = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    place_a, place_b = np.searchsorted(common, a), np.searchsorted(common, b)
    hit_a, hit_b = (common[np.minimum(p, len(common) - 1)] == x if len(common) else np.zeros(len(x), bool) for p, x in ((place_a, a), (place_b, b)))
    place_a, row_a, place_b, row_b = place_a[hit_a], row_a[hit_a], place_b[hit_b], row_b[hit_b]
    order_a, order_b = np.argsort(place_a, kind="stable"), np.argsort(place_b, kind="stable")
    for at in range(0, len(common), width):
        parts = []
        for place, row, order, n in ((place_a, row_a, order_a, len(left)), (place_b, row_b, order_b, len(right))):
            lo, hi = np.searchsorted(place, (at, at + width), sorter=order)
            own = order[lo:hi]
            matrix = np.zeros((n, min(width, len(common) - at)), np.float32)
            matrix[row[own], place[own] - at] = 1
            parts.append(matrix)
        out += parts[0] @ parts[1].T
    return out


def _links(percent: int):
    """Compare the two blocks of one group: each document's smallest partner here, direct or not, and its links."""

    def each(key, table):
        table = table.sort_by("doc_id")
        ids, block, copies = (table[c].to_numpy() for c in ("doc_id", "block", "copies"))
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
        i, j = key[1].as_py(), key[2].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(left) or not len(right):
            return pa.table({"doc_id": ids[:0], "partner": ids[:0], "links": ids[:0]})
        size = np.array([len(s) for s in sets])
        both = overlaps([sets[k] for k in left], [sets[k] for k in right]).astype(np.int64)
        linked = 100 * both >= percent * (size[left][:, None] + size[right][None, :] - both)
        linked &= left[:, None] != right[None, :]
        links = np.zeros(len(ids), np.int64)
        links[left] += linked @ copies[right]
        if i != j:
            links[right] += copies[left] @ linked
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before = label.copy()
            label[left] = np.minimum(label[left], np.where(linked, label[right][None, :], len(ids)).min(1))
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], len(ids)).min(0))
            label = label[label]
        return pa.table({"doc_id": ids, "partner": ids[label], "links": links}).filter(pa.array(links > 0))

    return each


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``doc_id``: the n - ceil(t * n) + 1 n-grams of each set that fewest sets have.

    Two linked sets share one of them, as all sets keep to one order. The counts are exact: common n-grams taken for
    rare ones would chain unrelated sets together, and ever more of them as the corpus grows.
    """

    def each(batch: pa.RecordBatch) -> dict:
        own = [np.frombuffer(x, np.uint64) for x in batch["hashes"].to_pylist()]
        sizes = np.array([len(x) for x in own])
        taken = sizes + (-percent * sizes) // 100 + 1
        return {"key": np.concatenate(own).view(np.int64), "doc_id": np.repeat(np.array(batch["doc_id"]), sizes), "taken": np.repeat(taken, sizes)}

    every = map_batches(sets.select("doc_id", "hashes"), each, "key bigint, doc_id bigint, taken int", _SLICE, "hashes")
    counted = every.withColumn("owners", F.count("*").over(Window.partitionBy("key")))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("owners", "key"))
    return counted.withColumn("place", place).where("place <= taken").select("key", "doc_id")


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of sets joined by common rare n-grams: a superset of the linked ones."""
    keys = saved(rarest(sets, percent), "rare-shingles")
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    return connected(keys.join(hubs, "key").where("doc_id != hub").select("doc_id", "hub").distinct())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block_rows: int = 1024, block_shingles: int = 1 << 20) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links for every document of ``docs`` (doc_id, text).

    Two documents link when their sets of ``size``-word n-grams have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest doc_id reachable by links. A null text or one
    without words has an empty set and no link. Rows with a null doc_id are left out; rows that
    repeat a doc_id count as one document, with the larger set.
    """
    measured = saved(measure_sets(docs, size), "shingle-sets")
    alike = measured.where("n > 0").groupBy("n", "mark").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.max("shared").alias("shared"))
    able = saved(alike.where(F.col("shared") * 100 >= F.col("n") * percent), "shingle-classes")
    chosen = able.select(F.col("first").alias("doc_id"), "copies", "mark")
    if able.count() <= _BROADCAST_ROWS:
        chosen = F.broadcast(chosen)

    def pack(batch: pa.RecordBatch) -> dict:
        sets = [shingles(t, size) for t in batch["text"].to_pylist()]
        same = [xxhash.xxh3_128_digest(s.tobytes()) == mark for s, mark in zip(sets, batch["mark"].to_pylist(), strict=True)]
        return batch.select(["doc_id", "copies"]).append_column("hashes", pa.array([s.tobytes() for s in sets], pa.binary())).filter(pa.array(same)).to_pydict()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text()).join(chosen, "doc_id")
    sets = saved(map_batches(texts, pack, "doc_id bigint, copies bigint, hashes binary", _SLICE).dropDuplicates(["doc_id"]), "shingle-hashes")

    members = saved(_clusters(sets, percent), "clusters").withColumnRenamed("node", "doc_id").withColumnRenamed("component", "cluster")
    sized = members.join(sets.select("doc_id", (F.length("hashes") / 8).alias("n")), "doc_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / block_rows, F.sum("n") / block_shingles)).cast("int").alias("blocks"))
    dealt = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sets, "doc_id")
    grouped = paired.select("doc_id", "copies", "hashes", "block", "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    links = saved(grouped.groupBy("cluster", "i", "j").applyInArrow(_links(percent), "doc_id bigint, partner bigint, links bigint"), "links")

    joined = connected(links.select("doc_id", "partner")).withColumnRenamed("node", "first")
    counted = links.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links"))
    classes = able.select("n", "mark", "first", "copies").join(joined, "first", "left").join(counted, "first", "left")
    found = measured.join(classes.where("copies > 1 or links > 0"), ["n", "mark"], "left")
    return found.select(
        "doc_id", F.coalesce("n", F.lit(0)).alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each doc_id, that with the longest text; rows with a null doc_id all stay."""
    name = free_name(docs, "repeated_id")
    counts = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias(name)).agg(F.count("*").alias("n"))
    repeated = saved(counts.where("n > 1").select(name), "repeated-ids")
    if repeated.isEmpty():
        return docs
    same = F.col("doc_id") == F.col(name)
    rows = docs.join(repeated, same, "left_semi").select("doc_id", "text", F.struct("*").alias("row"))
    longest = rows.groupBy("doc_id").agg(F.max_by("row", F.struct(F.length("text"), "text")).alias("row"))
    return docs.join(repeated, same, "left_anti").union(longest.select("row.*"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without repeats of a doc_id and without those near duplicates that a smaller doc_id
    stands for, columns unchanged, whatever their names. Rows with a null doc_id, and null and empty texts, stay."""
    docs = one_row_each(docs)
    name = free_name(docs, "dropped_id")
    dropped = near_duplicates(docs, size, percent).where("doc_id != component_id").select(F.col("doc_id").alias(name))
    return docs.join(dropped, F.col("doc_id") == F.col(name), "left_anti")


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all documents whose four-word n-grams are similar to at least 0.85."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), size=4, percent=85)
