"""Subword lattice likelihood of documents.

A word's probability is the sum over all ways to write it with the pieces of an existing
vocabulary, found by a forward recursion in log space. The vocabulary's own scores are the first
piece probabilities; expected counts over all distinct training words fit them to the corpus. A
word seen in training is one more piece, which spans it whole; what these weigh against the rest is
the share of new words among all words met so far. A document's score is the log10 probability of
its words and its end.

Beside it stands the usual unigram score with add-one smoothing, as a base to compare with.

Word counts of a corpus have no bound, so they are joined, not sent around: only words that make up
more than a fixed share of all words, of which there can be few, are broadcast.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.components import saved
from spark_tabular.llm.text import binary_text, lower_words, map_batches, read_table, text_id

_START = b" "  # stands before each word, as pieces that begin one are written
_BROADCAST_WORDS = 1 << 19


@dataclass(frozen=True)
class Pieces:
    """Natural log probabilities of the pieces. Beginnings of longer pieces that are none themselves have 0."""

    scores: dict[bytes, float]

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Pieces:
        total = math.log(sum(weights.values()))
        beginnings = {p[:k]: 0.0 for p in weights for k in range(1, len(p))}
        return cls(beginnings | {p: math.log(w) - total for p, w in weights.items()})

    def edges(self, text: bytes) -> list[tuple[int, int, float]]:
        """All pieces in a marked word: start, end, log probability; starts ascend."""
        get, n, out = self.scores.get, len(text) + 1, []
        for i in range(n - 1):
            for j in range(i + 1, n):
                score = get(text[i:j])
                if score is None:
                    break
                if score:
                    out.append((i, j, score))
        return out

    def log_probability(self, word: bytes) -> float:
        """Log of the summed probability of all segmentations of a word, by a forward recursion."""
        text, none, exp, log1p = _START + word, -math.inf, math.exp, math.log1p
        forward = [0.0] + [none] * len(text)
        for i, j, score in self.edges(text):
            new, old = forward[i] + score, forward[j]
            if old == none:
                forward[j] = new
            elif new > none:
                forward[j] = new + log1p(exp(old - new)) if new > old else old + log1p(exp(new - old))
        return forward[-1]

    def expected(self, word: bytes, part: int = 32) -> dict[bytes, float]:
        """How often each piece is expected in a word, over all its segmentations.

        Probabilities are scaled by a factor for each byte, which cancels out; words of more than
        ``part`` bytes are taken in parts, so that none comes near the limits of a float.
        """
        out: dict[bytes, float] = {}
        marked = _START + word
        for at in range(0, len(marked), part):
            text = marked[at : at + part]
            edges = [(i, j, math.exp(score + 2.0 * (j - i))) for i, j, score in self.edges(text)]
            forward, backward = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
            for i, j, p in edges:
                forward[j] += forward[i] * p
            for i, j, p in reversed(edges):
                backward[i] += backward[j] * p
            total = forward[-1]
            for i, j, p in edges:
                if (share := forward[i] * p * backward[j] / total) > 1e-9:
                    piece = text[i:j]
                    out[piece] = out.get(piece, 0.0) + share
        return out


@dataclass(frozen=True)
class CommonWords:
    """Frequent words and a row of values for each; a last row of zeros stands for all other words."""

    words: list[bytes]
    values: np.ndarray

    @cached_property
    def places(self) -> dict[bytes, int]:
        return dict(zip(self.words, range(len(self.words)), strict=True))


def read_pieces(path: str | None = None) -> dict[bytes, float]:
    """Weights of a vocabulary's pieces from its scores; by default ``piece_bpe_32k.model`` in the
    folder TOKENIZER_DIR. Scores of a merge vocabulary are ranks, whose weight is taken as one over the
    rank. Every single byte is a piece too, so any word has a segmentation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in normal}
    ranked = min(scores.values()) < -1000
    weights = {bytes([b]): 1e-6 for b in range(256)}
    return weights | {p: 1 / (1 - s) if ranked else math.exp(s) for p, s in scores.items()}


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """``word``, its count ``n`` in all documents and ``known``, that in training documents."""

    def count(batch: pa.RecordBatch) -> dict:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for text, train in zip(batch["text"].to_pylist(), batch["training"].to_pylist(), strict=True):
            seen[bool(train)].update(lower_words(text))
        words = [*seen[True], *(w for w in seen[False] if w not in seen[True])]
        return {"word": words, "n": [seen[True][w] + seen[False][w] for w in words], "known": [seen[True][w] for w in words]}

    counted = map_batches(docs.select(binary_text(), training.alias("training")), count, "word binary, n bigint, known bigint")
    return saved(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")), "word-counts")


def fit_pieces(words: DataFrame, weights: dict[bytes, float], rounds: int = 1) -> Pieces:
    """Fit the piece probabilities to the training words by expected counts, each distinct word once."""
    pieces = Pieces.of(weights)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def expect(batch: pa.RecordBatch) -> dict:
            total: dict[bytes, float] = {}
            for word in batch["word"].to_pylist():
                for piece, share in shared.value.expected(word).items():
                    total[piece] = total.get(piece, 0.0) + share
            return {"piece": list(total), "n": list(total.values())}

        found = map_batches(words.where("known > 0").select("word"), expect, "piece binary, n double").groupBy("piece").agg(F.sum("n")).collect()
        counts = dict.fromkeys(weights, 0.01) | {bytes(p): n + 0.01 for p, n in found}
        pieces = Pieces.of(counts)
    return pieces


def score_documents(docs: DataFrame, training: Column, weights: dict[bytes, float], rounds: int = 1) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``.

    Tokens are the words in lower case and one end. ``training`` says which rows the counts may learn
    from. A null text has only its end.
    """
    sc = docs.sparkSession.sparkContext
    words = count_words(docs, training)
    documents = docs.where(training).count()
    total, known, distinct = words.agg(F.sum("n"), F.sum("known"), F.count_if(F.col("known") > 0)).first()
    total, tokens, distinct = total or 0, (known or 0) + documents, distinct + bool(documents)
    shared = sc.broadcast(fit_pieces(words, weights, rounds))
    new = (distinct + 1) / (tokens + distinct + 2)  # the share of words that are new
    seen = (1 - new) / (tokens + 1)  # the weight of one sighting

    def likelihood(batch: pa.RecordBatch) -> dict:
        lattice = np.array([shared.value.log_probability(w) for w in batch["word"].to_pylist()]) + math.log(new)
        with np.errstate(divide="ignore"):
            whole = np.log(np.array(batch["known"]) * seen)
        return {"word": batch["word"], "n": batch["n"], "known": batch["known"], "score": np.logaddexp(lattice, whole) / math.log(10)}

    scored = saved(map_batches(words, likelihood, "word binary, n bigint, known bigint, score double"), "word-scores")
    frequent = F.col("n") * _BROADCAST_WORDS > total
    table = scored.where(frequent).select("word", "known", "score").toArrow()
    values = np.zeros((table.num_rows + 1, 3))
    values[:-1] = np.column_stack([table["known"].to_numpy() > 0, np.log10(table["known"].to_numpy() + 1.0), table["score"].to_numpy()])
    common = sc.broadcast(CommonWords(table["word"].to_pylist(), values))

    def look_up(batch: pa.RecordBatch) -> dict:
        """A row of sums for each document, and one for each of its words that is not among the common ones."""
        places, values = common.value.places, common.value.values
        sums, rare, owner = [], [], []
        for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
            own = lower_words(text)
            at = np.fromiter((places.get(w, -1) for w in own), np.int64, len(own))
            sums.append([len(own), *values[at].sum(0)])
            missing = np.flatnonzero(at < 0).tolist()
            rare += [own[k] for k in missing]
            owner += [row] * len(missing)
        filler = [None] * len(rare)
        columns = np.array(sums).T.tolist()
        keys = [b"%d " % row for row in batch["row"].to_pylist()]  # holds a space, so it is no word
        out = {"row": batch["row"].to_pylist() + owner, "doc_id": batch["doc_id"].to_pylist() + filler, "word": keys + rare}
        return out | {"words": [int(x) for x in columns[0]] + filler} | dict(zip(("found", "base", "lattice"), (c + filler for c in columns[1:]), strict=True))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), binary_text())
    parts = map_batches(rows, look_up, "row bigint, doc_id bigint, word binary, words bigint, found double, base double, lattice double")
    rare = scored.where(~frequent).select("word", (F.col("known") > 0).cast("double").alias("r_found"), F.log10(F.col("known") + 1.0).alias("r_base"), F.col("score").alias("r_lattice"))
    sums = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), (F.sum("words") + 1).alias("n_tokens"),
        *(F.sum(F.coalesce(f"r_{c}", c, F.lit(0.0))).alias(c) for c in ("found", "base", "lattice")),
    )
    base = F.col("base") + math.log10(documents + 1) - F.col("n_tokens") * math.log10(tokens + distinct + 1)
    return sums.select(
        "doc_id", "n_tokens", (F.col("found") + int(documents > 0)).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("lattice") + math.log10((documents + 1) * seen)).alias("score"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model that learns from six sevenths of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = text_id("doc_id") % 7 == 2
    scores = score_documents(docs, ~held_out, read_pieces())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
