"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1
(as they come) and normalised. The exponent is bisected until the weights reach a target entropy
or no source repeats more than a limit allows. The stream is as long as it must be to read every
source at least once, so no document is dropped; smaller sources are read again.

The weights become a reading plan: each source's documents lie in blocks, each pass over a source
reads its blocks in a new order, and a last partial pass ends at the source's token budget.
Everything here is DataFrame operations.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.text import read_table
from spark_tabular.session import scratch_path

_SEED = 42


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def token_count(text: Column) -> Column:
    """Words of a text, the tokens by which sources are weighed; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float | None = 2.0, min_entropy_bits: float | None = None, passes: int = 6) -> float:
    """The largest exponent whose weights reach ``min_entropy_bits``, unless a source would then be
    read more than ``max_repeats`` times: then the smallest exponent that keeps to that limit.

    ``sources`` has one row with ``tokens`` for each source. Every pass over it evaluates the 15
    midpoints that the next four halvings can ask for.
    """
    sized = sources.where("tokens > 0")
    least, most, total = sized.agg(F.min("tokens"), F.max("tokens"), F.sum("tokens")).first()
    if not total:
        return 1.0

    def bisect(enough) -> float:
        """The end of the interval at which ``enough(exponents)`` turns from true (low) to false (high)."""
        low, high = 0.0, 1.0
        for _ in range(passes):
            grid = [low + (high - low) * k / 16 for k in range(17)]
            hits = enough(grid[1:16])
            last = max((k + 1 for k, hit in enumerate(hits) if hit), default=0)
            low, high = grid[last], grid[last + 1]
        return low

    def entropy_reached(exponents: list[float]) -> list[bool]:
        share = F.col("tokens") / F.lit(float(total))
        sums = [f(F.pow(share, F.lit(a))) for a in exponents for f in (F.sum, lambda w: F.sum(w * F.log2(share)))]
        found = sized.agg(*(x.alias(f"s{k}") for k, x in enumerate(sums))).first()
        return [log2(found[2 * k]) - a * found[2 * k + 1] / found[2 * k] >= min_entropy_bits for k, a in enumerate(exponents)]

    def repeats_exceeded(exponents: list[float]) -> list[bool]:
        return [(least / most) ** (a - 1) > max_repeats for a in exponents]

    spread = bisect(entropy_reached) if min_entropy_bits is not None else 0.0
    return max(spread, bisect(repeats_exceeded) + 16.0**-passes if max_repeats is not None and least / most < 1 / max_repeats else 0.0)


def reading_plan(sizes: DataFrame, exponent: float, n_blocks: int) -> DataFrame:
    """One row for each time that a block is read: source, block, pass and ``place``.

    ``sizes`` has source, block and tokens of each document. ``place`` is where in the stream the
    block begins, from 0 to 1; by it, all sources run through the stream evenly. Running sums are
    taken in two levels, over 1,024 ranges of a source's blocks and within a range, so that no
    task needs all blocks of a source.
    """
    blocks = sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    most = sources.agg(F.max("source_tokens")).first()[0] or 1
    ratio = F.greatest(F.col("source_tokens"), F.lit(1)) / F.lit(float(most))
    repeats = F.when(F.col("source_tokens") > 0, F.greatest(F.lit(1.0), F.pow(ratio, F.lit(exponent - 1.0)))).otherwise(1.0)
    sources = sources.withColumn("repeats", repeats)
    passes = F.explode(F.sequence(F.lit(1), F.ceil(F.col("repeats") - 1e-9).cast("int")))
    drawn = F.pmod(F.xxhash64("source", "block", "pass", F.lit(_SEED)), F.lit(1 << 40))
    read = blocks.join(sources, "source").withColumn("pass", passes).withColumn("drawn", drawn).withColumn("range", F.shiftright("drawn", 30))

    ranges = read.groupBy("source", "pass", "range").agg(F.sum("tokens").alias("range_tokens"))
    before = Window.partitionBy("source", "pass").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "pass", "range", F.coalesce(F.sum("range_tokens").over(before), F.lit(0)).alias("before_range"))
    within = Window.partitionBy("source", "pass", "range").orderBy("drawn", "block").rowsBetween(Window.unboundedPreceding, -1)
    read = read.withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(ranges, ["source", "pass", "range"])

    start = (F.col("pass") - 1) * F.col("source_tokens") + F.col("before") + F.col("before_range")
    budget = F.col("repeats") * F.col("source_tokens")
    whole = F.col("pass") <= F.floor(F.col("repeats") + 1e-9)
    return read.where(whole | (start + F.col("tokens") <= budget)).select(
        "source", "block", "pass", F.coalesce(F.try_divide(start, budget), F.lit(0.0)).alias("place")
    )


def _planned(keyed: DataFrame, max_repeats: float | None, min_entropy_bits: float | None, block_tokens: int) -> tuple[DataFrame, DataFrame, int]:
    """Sizes and plan of documents given as doc_id, source, tokens."""
    sizes = _saved(keyed, "mix-sizes")
    n_blocks = max(64, -(-(sizes.agg(F.sum("tokens")).first()[0] or 0) // block_tokens))
    sizes = sizes.withColumn("block", _block(F.col("doc_id"), n_blocks))
    sources = _saved(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    exponent = find_exponent(sources, max_repeats, min_entropy_bits)
    return sizes, _saved(reading_plan(sizes, exponent, n_blocks), "mix-plan"), n_blocks


def _block(doc_id: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(_SEED)), F.lit(n_blocks))


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")


def mix_plan(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy_bits: float | None = None, block_tokens: int = 1 << 20) -> DataFrame:
    """Every reading of every document: doc_id, source, n_tokens, pass, block, place.

    Reading in order of ``place`` gives the mixed stream. A null source counts as the empty name,
    a null text as empty; both stay in the stream, as do repeated rows.
    """
    keyed = docs.select("doc_id", _source(), token_count(F.col("text")).alias("tokens"))
    sizes, plan, _ = _planned(keyed, max_repeats, min_entropy_bits, block_tokens)
    return sizes.join(plan, ["source", "block"]).select("doc_id", "source", F.col("tokens").alias("n_tokens"), "pass", "block", "place")


def mix_documents(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy_bits: float | None = None, block_tokens: int = 1 << 20) -> DataFrame:
    """The rows of ``docs``, repeated as the plan says, with their columns unchanged.

    Each partition holds blocks from all over the stream, in the order of the stream.
    """
    keyed = docs.select("doc_id", _source(), token_count(F.col("text")).alias("tokens"))
    _, plan, n_blocks = _planned(keyed, max_repeats, min_entropy_bits, block_tokens)
    rows = docs.select(F.struct("*").alias("row"), _source(), _block(F.col("doc_id"), n_blocks).alias("block"))
    return rows.join(plan, ["source", "block"]).sortWithinPartitions("place").select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the reading of all documents with no source read more than twice."""
    return mix_plan(read_table(spark, sf_dir, "documents"))
