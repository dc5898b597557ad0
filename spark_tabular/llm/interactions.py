"""How text filters interact: what each one removes in every order in which they could run.

Each document gets a bit mask of the filters that it fails. All that any order of filters does follows from
the number of documents with each mask, so the corpus is judged once and only those counts are combined.

One filter needs the whole table: a text that an earlier document has too. A counting Bloom filter over all
texts clears those that surely occur once; only the others are shuffled and compared in full.
"""

from __future__ import annotations

import json
import math
import string
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.components import saved
from spark_tabular.llm.text import binary_text, map_batches, read_table

FILTERS = "ABCDE"
_UPPER, _SYMBOLS, _CONTINUED = string.ascii_uppercase.encode(), b"#$%&*|", bytes(range(0x80, 0xC0))
_BITMAP = 1 << 15


def failures(text: bytes) -> int:
    """The mask of the filters that a text fails by itself: A (bit 0) few words, B repetitive, C shouting, D symbols."""
    words = text.split()
    upper = len(text) - len(text.translate(None, _UPPER))
    points = len(text.translate(None, _CONTINUED))
    failed = len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * upper > 10 * points, len(text.translate(None, _SYMBOLS)) < len(text)
    return sum(bit << k for k, bit in enumerate(failed))


def slot_columns(mark: Column, slots: int, hashes: int = 3) -> list[Column]:
    """The counters that a text's 64-bit hash belongs to."""
    high, low = F.shiftrightunsigned(mark, 32), mark.bitwiseAND(0xFFFFFFFF)
    return [(low + F.lit(k) * high).bitwiseAND(slots - 1) for k in range(1, hashes + 1)]


def possible_repeats(marks: DataFrame, max_slots: int = 1 << 28):
    """A test of hashes: false where a text surely occurs once. ``marks`` has one row with a ``mark`` for each text.

    Every task adds up its own counters before they are merged. Only one bit for each counter, whether it passed
    one, leaves the executors: 16 for each text, at most ``max_slots`` (32 MB by default). A fuller filter
    clears fewer texts, and the exact comparison does the rest.
    """
    slots = 1 << min(max_slots.bit_length() - 1, max(16, math.ceil(math.log2(16 * marks.count() + 1))))
    counters = marks.select(F.explode(F.array(*slot_columns(F.col("mark"), slots))).alias("slot")).groupBy("slot").count()
    bitmaps = counters.where("count > 1").groupBy(F.shiftright("slot", 15).alias("part")).agg(F.expr("bitmap_construct_agg(slot & 32767)").alias("bits"))
    bits = np.zeros(max(slots, _BITMAP) // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        bits[row["part"] * _BITMAP // 8 :][: _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    known = marks.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def counted_twice(*places: pa.Array) -> pa.Array:
        found = np.ones(len(places[0]), bool)
        for place in places:
            at = place.to_numpy(zero_copy_only=False)
            found &= known.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
        return pa.array(found)

    return lambda mark: counted_twice(*slot_columns(mark, slots))


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language, empty if null) and mask for each row of ``docs``.

    Bit 4 (E) is set where a smaller doc_id has the same text, null and empty texts being the same. A row without a
    doc_id never fails E and makes no other fail it; of rows that repeat the smallest id, none fails.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), binary_text(), F.xxhash64(text).alias("mark"))

    def each(batch: pa.RecordBatch) -> dict:
        return {c: batch[c] for c in ("doc_id", "part", "mark")} | {"mask": [failures(t.as_py()) for t in batch["text"]]}

    flags = saved(map_batches(rows, each, "doc_id bigint, part string, mark bigint, mask int"), "filter-flags")
    possible = possible_repeats(flags)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).where("doc_id is not null").where(possible(F.xxhash64("text")))
    firsts = texts.groupBy("text").agg(F.min("doc_id").alias("first")).select("first", F.xxhash64("text").alias("first_mark"))
    marked = flags.withColumn("possible", possible(F.col("mark")) & F.col("doc_id").isNotNull())
    found = marked.join(firsts.distinct(), (F.col("doc_id") == F.col("first")) & (F.col("mark") == F.col("first_mark")), "left")
    repeat = F.col("possible") & F.col("first").isNull()
    return found.select("doc_id", "part", F.col("mask").bitwiseOR(F.when(repeat, 16).otherwise(0)).alias("mask"))


def mask_counts(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, documents, good and toxic: the only counts that the audit needs.

    ``labels`` (doc_id, quality, toxic) may lack documents; of several rows for one, the highest values count.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return flags.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def every_order(filters: str = FILTERS) -> list[dict]:
    """Each step of each order: the filter's own bit, and the mask of those that ran before it."""
    bit = {name: 1 << k for k, name in enumerate(filters)}
    return [
        {"filter_order": "".join(order), "step": k + 1, "own": bit[order[k]], "before": sum(bit[x] for x in order[:k])}
        for order in permutations(filters)
        for k in range(len(filters))
    ]


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The audit: one row for each part, order of filters and step. See ``filter_audit`` for its columns.

    What a set of filters lets through is the sum of the counts whose mask has none of its bits.
    """
    every = (1 << len(filters)) - 1
    through = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(every))).alias("set")).where(F.col("mask").bitwiseAND(F.col("set")) == 0)
    sums = through.groupBy("part", "set").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])
    by_part = sums.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("set", F.struct("documents", "good", "toxic")))).alias("sums"))
    steps = F.from_json(F.lit(json.dumps(every_order(filters))), "array<struct<filter_order: string, step: int, own: int, before: int>>")

    def passing(names: Column, what: str = "documents") -> Column:
        return F.coalesce(F.col("sums")[names][what], F.lit(0))

    own, before = F.col("own"), F.col("before")
    after = own.bitwiseOR(before)
    removed = passing(before) - passing(after)
    rows = by_part.select("*", F.inline(steps)).select(
        "part", "filter_order", "step", "own", passing(after).alias("kept"), removed.alias("removed"),
        (passing(F.lit(0)) - passing(own) - removed).alias("redundant"),
        (passing(F.lit(every).bitwiseXOR(own)) - passing(F.lit(every))).alias("unique_fails"),
        (passing(before, "good") - passing(after, "good")).alias("good_lost"),
        (passing(before, "toxic") - passing(after, "toxic")).alias("toxic_lost"),
    )
    total = rows.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return rows.join(total, ["part", "own"]).drop("own")


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit five filters by language, over all documents and every order.

    kept and removed: documents after this step and lost in it; redundant: fail its filter but went earlier;
    unique_fails: fail this filter only; good_lost and toxic_lost: removed here and labelled so; shapley: what
    the filter removes, summed over all orders.
    """
    return interactions(mask_counts(judged(read_table(spark, sf_dir, "documents")), read_table(spark, sf_dir, "labels")))
