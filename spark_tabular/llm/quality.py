"""Quality rules by distribution divergence.

Every language gets a reference: the shares of its character classes and of its common
words over all labelled documents. A document is compared with each reference by the
Jensen-Shannon distance (base 2, 0 to 1), and the closest language counts, so a wrong or
missing language label does no harm. Texts too short for a stable histogram pass that rule.

Plain counts come with the verdict: words, symbols, repeated lines and repeated passages.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_tabular.llm.text import binary_text, hash_windows, hash_words, lower_words, map_batches, read_table

# Character classes by byte. Bytes from 0xC0 on begin a character outside ASCII; 0x80-0xBF continue one.
CLASSES = ["lower", "upper", "digit", "space", "newline", "stop", "mark", "bracket", "symbol", "other", "wide"]
_SPACE = np.array([9, 10, 11, 12, 13, 32])
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def _class_table() -> np.ndarray:
    """A 0/1 matrix that turns 256 byte counts into counts of the classes."""
    groups = {
        "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t", "newline": b"\n\r",
        "stop": b".,", "mark": b";:?!'\"-", "bracket": b"()[]{}", "symbol": b"#*$%&|<>@^_=+~/\\`", "wide": range(192, 256),
    }
    table = np.zeros((256, len(CLASSES)))
    for name, members in groups.items():
        table[list(members), CLASSES.index(name)] = 1
    table[:128, CLASSES.index("other")] = 1 - table[:128].sum(1)
    return table


_TABLE = _class_table()


def byte_counts(text: bytes) -> np.ndarray:
    """How often each byte occurs; counted in slices, so a very long text needs little memory."""
    out = np.zeros(256, np.int64)
    for at in range(0, len(text), 1 << 20):
        out += np.bincount(np.frombuffer(text, np.uint8, min(1 << 20, len(text) - at), at), minlength=256)
    return out


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text, the first included."""
    windows = hash_windows(hash_words(words), size)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[starts + k] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class References:
    """For each language the class shares, the common words and their shares (last: all other words)."""

    languages: list[str]
    classes: np.ndarray
    words: list[dict[bytes, int]]
    shares: list[np.ndarray]


def fit_references(docs: DataFrame, common_words: int = 64) -> References:
    """Count classes and words of every document that names its language.

    Counts are summed within a batch before they are shuffled. Only the classes and the
    ``common_words`` most frequent words of each language reach the driver. Documents with a
    null text or language are left out; without any, there are no references.
    """

    def count(batch: pa.RecordBatch) -> dict:
        classes: dict[str, np.ndarray] = {}
        words: dict[str, Counter] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            classes[lang] = classes.get(lang, 0) + byte_counts(text) @ _TABLE
            words.setdefault(lang, Counter()).update(lower_words(text))
        rows = [(lang, k, None, int(n)) for lang, x in classes.items() for k, n in enumerate(x)]
        rows += [(lang, -1, None, x.total()) for lang, x in words.items()]
        rows += [(lang, None, word, n) for lang, x in words.items() for word, n in x.items()]
        lang, kind, word, n = zip(*rows, strict=True)
        return {"lang": lang, "class": kind, "word": word, "n": n}

    labelled = docs.where("text is not null and lang is not null").select(binary_text(), F.col("lang").cast("string").alias("lang"))
    counts = map_batches(labelled, count, "lang string, class int, word binary, n bigint").groupBy("lang", "class", "word").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.desc("n"), "word", "class")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= max(common_words, len(CLASSES) + 1)).collect()

    found = References(sorted({r["lang"] for r in top}), np.zeros((len({r["lang"] for r in top}), len(CLASSES))), [], [])
    for k, lang in enumerate(found.languages):
        own = [r for r in top if r["lang"] == lang]
        total = next(r["n"] for r in own if r["class"] == -1)
        for r in own:
            if r["class"] is not None and r["class"] >= 0:
                found.classes[k, r["class"]] = r["n"]
        common = sorted((r for r in own if r["word"] is not None and r["place"] <= common_words), key=lambda r: r["place"])
        found.words.append({bytes(r["word"]): i for i, r in enumerate(common)})
        shares = np.array([r["n"] for r in common], float)
        found.shares.append(np.append(shares, total - shares.sum()) / max(total, 1))
    found.classes[:] /= np.maximum(found.classes.sum(1, keepdims=True), 1)
    return found


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, between distributions along the last axis."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.maximum(parts.sum(-1) / 2, 0))


def distances(bytes_seen: np.ndarray, words: list[bytes], references: References) -> tuple[float, float, int]:
    """Class distance and word distance to the closest language, and its index."""
    classes = bytes_seen @ _TABLE
    by_class = js_distance(classes / max(classes.sum(), 1), references.classes)
    seen = Counter(words)
    by_word = np.ones(len(references.languages))
    for k, (places, shares) in enumerate(zip(references.words, references.shares, strict=True)):
        own = np.array([seen.get(w, 0) for w in places] + [0], float)
        own[-1] = len(words) - own.sum()
        by_word[k] = js_distance(own / max(len(words), 1), shares)
    best = int(np.argmin(by_class + by_word))
    return float(by_class[best]), float(by_word[best]), best


@dataclass(frozen=True)
class Rules:
    """Limits of the verdict. The guards say from which length on a histogram counts."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_class_distance: float = 0.28
    max_word_distance: float = 0.43
    guard_chars: int = 200
    guard_words: int = 50


def judge(text: bytes, references: References, rules: Rules = Rules()) -> tuple:
    """All measures and the verdict of one text, in the order of ``MEASURES``."""
    seen, words = byte_counts(text), text.split()
    n, repeated = len(words), repeated_words(words)
    chars = int(seen[:128].sum() + seen[192:].sum() - seen[_SPACE].sum())
    failed = n < rules.min_words or 100 * repeated > rules.max_repeated_percent * n
    by_class = by_word = lang = None
    if references.languages and n:
        by_class, by_word, best = distances(seen, lower_words(text), references)
        lang = references.languages[best]
    strange = lang is not None and (
        chars >= rules.guard_chars and by_class > rules.max_class_distance or n >= rules.guard_words and by_word > rules.max_word_distance
    )
    return n, chars, int(seen[_SYMBOLS].sum()), repeated_lines(text), repeated, failed, not failed and not strange, by_class, by_word, lang


MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
    "kept boolean, class_distance double, word_distance double, closest_lang string"
)


def quality_report(docs: DataFrame, references: References, rules: Rules = Rules()) -> DataFrame:
    """One row for each row of ``docs``: doc_id, the counts, both distances and the verdict.

    A null text counts as the empty text, which has no words and fails. Only ``doc_id`` and
    ``text`` are read, so other columns may have any name.
    """
    names = [x.split()[0] for x in MEASURES.split(", ")]
    known = docs.sparkSession.sparkContext.broadcast(references)

    def measure(batch: pa.RecordBatch) -> dict:
        rows = [judge(text, known.value, rules) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"]} | dict(zip(names, zip(*rows, strict=True), strict=True))

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text()), measure, f"doc_id bigint, {MEASURES}")


def keep_good(docs: DataFrame, references: References, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged."""
    known = docs.sparkSession.sparkContext.broadcast(references)

    def passing(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([judge(t or b"", known.value, rules)[6] for t in texts], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document against references learned from all documents."""
    docs = read_table(spark, sf_dir, "documents")
    return quality_report(docs, fit_references(docs))
