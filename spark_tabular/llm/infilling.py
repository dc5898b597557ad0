"""Fill-in-the-middle training texts, cut with an indexable skip list.

A text is cut at two ranks, counted in units (characters, words or whatever a pattern matches), and its
middle is moved to the end behind marks, so that a model learns to fill gaps. The ranks come from a hash of
the document's id, so a run gives the same texts on any cluster.

The skip list finds a rank's place in the text. Every node of a lane carries how many units and how many
code points lie between it and the next one; a search adds up widths from the fastest lane downwards.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.text import map_batches, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHARACTER = r"(?s)."


def unit_widths(text: str, unit: str = CHARACTER) -> np.ndarray:
    """The code points of each unit. A unit reaches from its match to the next one; the first also takes what
    stands before it. A text without a match is one unit, the empty text none."""
    if unit == CHARACTER:
        return np.ones(len(text), np.int32)
    starts = [m.start() for m in re.finditer(unit, text)]
    return np.diff([0, *starts[1:], len(text)]).astype(np.int32) if text else np.zeros(0, np.int32)


class SkipList:
    """Units of a text with express lanes above them.

    Each node of a lane stays in the lane above by chance, one in ``spacing``; the first always does. A lane has
    three arrays: the units and the code points up to the next node, and each node's place in the lane below.
    """

    def __init__(self, widths: np.ndarray, spacing: int = 16, seed: int = 0):
        draws = np.random.default_rng(seed)
        self.units, self.points = len(widths), int(widths.sum())
        self.lanes = [(np.ones(len(widths), np.int32), widths, None)]
        while (length := len(self.lanes[-1][0])) > 2 * spacing:
            units, points, _ = self.lanes[-1]
            up = np.flatnonzero(draws.integers(0, spacing, length, dtype=np.uint8) == 0)
            up = np.append(0, up[up > 0])
            self.lanes.append((np.add.reduceat(units, up), np.add.reduceat(points, up), up))

    def code_point(self, rank: int) -> int:
        """Where in the text the first ``rank`` units end, in code points."""
        if not 0 <= rank <= self.units:
            raise IndexError(f"rank {rank} is outside of a text of {self.units} units")
        node = passed = at = 0
        for units, points, down in reversed(self.lanes):
            while node < len(units) and passed + units[node] <= rank:
                passed, at, node = passed + int(units[node]), at + int(points[node]), node + 1
            if down is None or passed == rank:
                break
            node = int(down[node])
        return at


def hashed_ranks(seed: int = 1) -> Column:
    """Four unsigned integers for each row from the SHA-256 of the seed and ``doc_id``; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def rearrange(text: str, draws: list[int], rate: int, suffix_first: int, unit: str) -> tuple:
    """units, form, code points of prefix and middle (None if plain) and the training text."""
    widths = unit_widths(text, unit)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= rate:
        return len(widths), "plain", None, None, text
    places = SkipList(widths)
    a, b = (places.code_point(rank) for rank in sorted(d % (places.units + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return places.units, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return places.units, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, unit: str = CHARACTER, seed: int = 1) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output for each row of ``docs``.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix in front
    (``spm``, else ``psm``). Empty and null texts, and those that hold one of the marks, stay ``plain``: their
    output is the text itself, and both widths are null. Rows that repeat an id and a text give equal rows.
    """

    def each(batch: pa.RecordBatch) -> dict:
        rows = [rearrange(t.as_py(), d.as_py(), rate, suffix_first, unit) for t, d in zip(batch["text"], batch["draws"], strict=True)]
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return {"doc_id": batch["doc_id"]} | dict(zip(names, zip(*rows, strict=True), strict=True))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), hashed_ranks(seed).alias("draws"))
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return map_batches(rows, each, schema, max_bytes=8 << 20)


def original_text(form: str = "form", output: str = "output") -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange every document and rebuild it; the texts are reported by their SHA-256."""
    cut = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )
