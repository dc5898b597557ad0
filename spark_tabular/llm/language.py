"""Language identification by word-first backoff.

A known word counts with its log frequency in every language. An unseen word falls back to its
character n-grams: the longest length at which any of them is known, from five down to one. The
model is fitted on a bounded sample of labelled documents, so it stays small at any corpus size.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.text import binary_text, map_batches, read_table, text_id

_RUNS = re.compile(r"[^\W\d_]+")
LONGEST = 5


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text; what only counts as a number, such as a half or a circled digit, is none."""
    found = _RUNS.findall(text)
    return found if all(map(str.isalpha, found)) else "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams(word: str, length: int) -> list[str]:
    """The character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """``known[0]`` has whole words, ``known[n]`` n-grams; each maps to a row of ``scores``, the log
    frequencies by language."""

    languages: list[str]
    known: list[dict[str, int]]
    scores: np.ndarray

    def word(self, word: str) -> np.ndarray:
        if (found := self.known[0].get(word)) is not None:
            return self.scores[found]
        for length in range(LONGEST, 0, -1):
            if found := [row for g in grams(word, length) if (row := self.known[length].get(g)) is not None]:
                return self.scores[found].mean(0)
        return np.zeros(len(self.languages))

    @cached_property
    def scorer(self) -> LanguageScorer:
        """The scorer of this process; what it remembers serves all tasks that run here.

        It gets a model of its own: if the two referred to each other, both would outlive their last task."""
        return LanguageScorer(LanguageModel(self.languages, self.known, self.scores))


def even_shares(sizes: dict[str, int], total: int) -> dict[str, float]:
    """The share of each group to draw for ``total`` rows: the same number of each, and what small groups leave over goes to the larger ones."""
    shares, left = {}, total
    for k, (name, size) in enumerate(sorted(sizes.items(), key=lambda x: x[1])):
        drawn = min(size, left / (len(sizes) - k))
        shares[name] = drawn / size
        left -= drawn
    return shares


def fit_languages(docs: DataFrame, max_docs: int = 10_000, min_count: int = 3) -> LanguageModel:
    """Learn from about ``max_docs`` documents with a text and a ``lang``, chosen by a hash of ``doc_id``.
    Each language has its own share, so a rare one is learned from as many documents as a common one, if it has them.

    Words and n-grams seen less than ``min_count`` times in the sample are left to the backoff.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    shares = even_shares({r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}, max_docs)
    limits = F.from_json(F.lit(json.dumps({lang: int(share * (1 << 30)) for lang, share in shares.items()})), "map<string, bigint>")
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limits[F.col("lang")])

    def count(batch: pa.RecordBatch) -> dict:
        seen: dict[tuple, int] = Counter()
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            seen.update((lang, w) for w in letter_runs(text.decode("utf-8", "replace").lower()))
        out: dict[tuple, int] = Counter()
        for (lang, word), n in seen.items():
            out[lang, 0, word] += n
            for length in range(1, LONGEST + 1):
                for g in grams(word, length):
                    out[lang, length, g] += n
        lang, length, gram = zip(*out, strict=True) if out else ((), (), ())
        return {"lang": lang, "length": length, "gram": gram, "n": list(out.values())}

    counts = map_batches(sample.select(binary_text(), "lang"), count, "lang string, length int, gram string, n bigint")
    found = counts.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).toArrow()
    languages = sorted(set(found["lang"].unique().to_pylist()))
    known: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    keys = zip(found["length"].to_pylist(), found["gram"].to_pylist(), strict=True)
    lengths = found["length"].to_numpy()
    rows = np.fromiter((k for k in _numbered(keys, known)), np.int64, found.num_rows)
    scores = np.full((int(rows.max(initial=-1)) + 1, len(languages)), 0.5)
    place = {lang: k for k, lang in enumerate(languages)}
    np.add.at(scores, (rows, [place[x] for x in found["lang"].to_pylist()]), found["n"].to_numpy())
    for length in range(LONGEST + 1):
        own = np.unique(rows[lengths == length])
        scores[own] = np.log(scores[own] / scores[own].sum(0))
    return LanguageModel(languages, known, scores)


def _numbered(keys, known: list[dict[str, int]]):
    """A row number for each (length, gram), the same for all languages."""
    count = 0
    for length, gram in keys:
        at = known[length].setdefault(gram, count)
        count += at == count
        yield at


class LanguageScorer:
    """Sums the word scores of whole texts. Each distinct run between white space is scored once;
    ``memory`` bounds how many are remembered."""

    def __init__(self, model: LanguageModel, memory: int = 500_000):
        self.model, self._memory = model, memory
        self._known: dict[bytes, int] = {}
        self._rows = np.zeros((memory, len(model.languages) + 1))

    def _learn(self, chunk: bytes) -> int:
        words = letter_runs(chunk.decode("utf-8", "replace").lower())
        at = self._known[chunk] = len(self._known)
        self._rows[at] = 0
        for word in words:
            self._rows[at, :-1] += self.model.word(word)
        self._rows[at, -1] = len(words)
        return at

    def __call__(self, text: bytes, evidence: int = 25) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter.

        At most ``evidence`` words' worth of mean score counts, so long texts don't all get 1.
        """
        total = np.zeros(len(self.model.languages) + 1)
        chunks = text.split()
        for start in range(0, len(chunks), 100_000):
            part = chunks[start : start + 100_000]
            if len(self._known) + len(part) > self._memory:
                self._known.clear()
            rows = list(map(self._known.get, part))
            at = -1
            for _ in range(rows.count(None)):
                at = rows.index(None, at + 1)
                rows[at] = found if (found := self._known.get(part[at])) is not None else self._learn(part[at])
            total += self._rows[rows].sum(0)
        if not total[-1] or not self.model.languages:
            return "und", 0.0
        scores = total[:-1] / total[-1] * min(total[-1], evidence)
        shares = np.exp(scores - scores.max())
        best = int(np.argmax(shares))
        return self.model.languages[best], float(shares[best] / shares.sum())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row; a null text or one without letters is ``und``, 0."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        found = [known.value.scorer(t) for t in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text()), predict, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in one of the learned languages with at least ``min_score``, columns unchanged."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches):
        for batch in batches:
            found = [known.value.scorer(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array([lang != "und" and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(identified, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model that never sees a quarter of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = text_id("doc_id") % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
