"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A word enters as its own vector, if the training sample knows it, and as the mean vector of its
character trigrams, so misspelt and unseen words count too. The network reads windows that overlap by
half, runs over each in both directions and pools the states by attention. A text is as toxic as its
worst window; how many windows it had enters the final probability, so long texts aren't at a
disadvantage. Training is plain numpy on a bounded sample; scoring covers every window of every text.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.text import binary_text, lower_words, map_batches, read_table, text_id

WINDOW, STEP = 32, 16
UNITS, WIDTH, TRIGRAMS = 8, 8, 4096
_EDGES = string.punctuation.encode()


def trigram_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the character trigrams of all marked words in a row, and where each word begins."""
    data = np.frombuffer(b"".join(b"<%b>" % (w or b".") for w in words), np.uint8).astype(np.int64)
    sizes = np.array([len(w or b".") for w in words])
    inside = np.arange(sizes.sum()) + np.repeat(2 * np.arange(len(words)), sizes)
    codes = (data[inside] * 31 + data[inside + 1]) * 131 + data[inside + 2]
    return codes * 2654435761 % 2**32 % TRIGRAMS, np.append(0, np.cumsum(sizes)[:-1])


def windows(n: int) -> np.ndarray:
    """Word places of all windows of a text of n words, one row each; -1 pads the last."""
    starts = np.arange(0, max(1, n - WINDOW + STEP), STEP)
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < n, places, -1)


@dataclass
class Network:
    """Weights by name, the known words, and the final step from worst window to probability."""

    weights: dict[str, np.ndarray]
    words: dict[bytes, int]
    final: np.ndarray

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer of this process; what it remembers serves all tasks that run here."""
        return Scorer(self)

    def inputs(self, words: list[bytes]) -> np.ndarray:
        codes, starts = trigram_codes(words)
        sizes = np.diff(np.append(starts, len(codes)))[:, None]
        own = self.weights["word"][[self.words.get(w, 0) for w in words]]
        return np.hstack([own, np.add.reduceat(self.weights["char"][codes], starts) / sizes]).astype(np.float32)

    def probability(self, worst: float, count: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.final @ [worst, np.log(count), 1], -30, 30))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _run(driven: np.ndarray, there: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction. ``driven`` is what the inputs add to the three gates, by step and window."""
    steps, n, _ = driven.shape
    h, states = np.zeros((n, UNITS), np.float32), np.empty((steps, n, UNITS), np.float32)
    for t in range(steps):
        back = h @ recurrent
        gates = _sigmoid(driven[t, :, : 2 * UNITS] + back[:, : 2 * UNITS])
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(driven[t, :, 2 * UNITS :] + reset * back[:, 2 * UNITS :])
        if trace is not None:
            trace.append((h, back, keep, reset, new))
        h = np.where(there[t][:, None], new + keep * (h - new), h)
        states[t] = h
    return states


def _attend(w: dict[str, np.ndarray], states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    energy = np.where(there, states @ w["attend"], np.float32(-1e9))
    share = np.exp(energy - energy.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tn,tnu->nu", share, states)
    return pooled @ w["out"] + w["bias"], share, pooled


def window_scores(w: dict[str, np.ndarray], driven: np.ndarray, there: np.ndarray) -> np.ndarray:
    """One logit for each window, from gate inputs of both directions (step, window, 6 * UNITS)."""
    ahead = _run(driven[..., : 3 * UNITS], there, w["ahead"])
    behind = _run(driven[::-1, :, 3 * UNITS :], there[::-1], w["behind"])[::-1]
    return _attend(w, np.concatenate([ahead, behind], axis=2), there)[0]


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss by back-propagation through time; "x" has those of the inputs."""
    driven = x @ w["input"] + w["shift"]
    traces: tuple[list, list] = ([], [])
    ahead = _run(driven[..., : 3 * UNITS], there, w["ahead"], traces[0])
    behind = _run(driven[::-1, :, 3 * UNITS :], there[::-1], w["behind"], traces[1])[::-1]
    states = np.concatenate([ahead, behind], axis=2)
    logits, share, pooled = _attend(w, states, there)
    slope = (_sigmoid(logits) - labels) / len(labels)
    d_pooled = slope[:, None] * w["out"]
    d_share = np.einsum("nu,tnu->tn", d_pooled, states)
    d_energy = share * (d_share - (share * d_share).sum(0))
    d_states = share[..., None] * d_pooled + d_energy[..., None] * w["attend"]
    out = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True), "attend": np.einsum("tn,tnu->u", d_energy, states)}
    d_driven = np.zeros_like(driven)
    for name, trace, turn, at in (("ahead", traces[0], 1, 0), ("behind", traces[1], -1, 1)):
        own, here = d_states[::turn, :, at * UNITS : (at + 1) * UNITS], there[::turn]
        into = d_driven[::turn, :, 3 * UNITS * at : 3 * UNITS * (at + 1)]
        out[name], carried = np.zeros_like(w[name]), 0
        for t in range(len(trace) - 1, -1, -1):
            h, back, keep, reset, new = trace[t]
            total = own[t] + carried
            live = total * here[t][:, None]
            d_new = live * (1 - keep) * (1 - new**2)
            gates = np.hstack([live * (h - new) * keep * (1 - keep), d_new * back[:, 2 * UNITS :] * reset * (1 - reset), d_new])
            into[t] = gates
            d_back = np.hstack([gates[:, : 2 * UNITS], d_new * reset])
            out[name] += h.T @ d_back
            carried = total - live + live * keep + d_back @ w[name].T
    flat = d_driven.reshape(-1, 6 * UNITS)
    out |= {"input": x.reshape(-1, x.shape[-1]).T @ flat, "shift": flat.sum(0), "x": d_driven @ w["input"].T}
    return out


def train(texts: list[list[bytes]], labels: np.ndarray, epochs: int = 8, seed: int = 7) -> Network:
    """Fit the network to texts given as words. Each text is learned from the window whose words tell the
    classes apart most, and from one drawn at random if it isn't toxic."""
    rng = np.random.default_rng(seed)
    seen = [Counter(), Counter()]
    for words, label in zip(texts, labels, strict=True):
        seen[int(label)].update(set(words))
    known = sorted(w for w in seen[0] | seen[1] if seen[0][w] + seen[1][w] >= 3)
    n = np.bincount(labels.astype(int), minlength=2)
    odds = {w: np.log((seen[1][w] + 0.5) / (n[1] + 1)) - np.log((seen[0][w] + 0.5) / (n[0] + 1)) for w in known}
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    w = {
        "word": np.vstack([np.zeros((1, WIDTH), np.float32), draw(len(known), WIDTH) * 0.1]), "char": draw(TRIGRAMS, WIDTH),
        "input": draw(2 * WIDTH, 6 * UNITS), "shift": np.zeros(6 * UNITS, np.float32), "ahead": draw(UNITS, 3 * UNITS), "behind": draw(UNITS, 3 * UNITS),
        "attend": draw(2 * UNITS), "out": draw(2 * UNITS), "bias": np.zeros(1, np.float32),
    }
    w["word"][1:, 0] = [odds[x] / 4 for x in known]
    network = Network(w, {x: k + 1 for k, x in enumerate(known)}, np.array([1.0, 0.0, 0.0]))

    chosen, target = [], []
    for words, label in zip(texts, labels, strict=True):
        places = windows(len(words))
        weight = np.append([odds.get(x, 0.0) for x in words], -9.0)
        best = [int(np.argmax(weight[places].max(1)))] + ([int(rng.integers(len(places)))] if not label else [])
        for k in best:
            chosen.append([words[p] if p >= 0 else None for p in places[k]])
            target.append(float(label))
    vocabulary = sorted({x for row in chosen for x in row if x is not None})
    number = {x: k for k, x in enumerate(vocabulary)}
    rows = np.array([[number.get(x, -1) for x in row] for row in chosen])
    target_ = np.array(target, np.float32)
    ids = np.array([network.words.get(x, 0) for x in vocabulary])
    codes, starts = trigram_codes(vocabulary)
    ends = np.append(starts[1:], len(codes))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 128):
            batch = rows[order[at : at + 128]].T
            there, used = batch >= 0, np.unique(batch[batch >= 0])
            if not len(used):
                continue
            table = network.inputs([vocabulary[k] for k in used])
            place = np.searchsorted(used, np.maximum(batch, used[0]))
            grads = _gradients(w, table[place] * there[..., None], there, target_[order[at : at + 128]])
            by_word = np.zeros_like(table)
            np.add.at(by_word, place[there], grads.pop("x")[there])
            grads["word"], grads["char"] = np.zeros_like(w["word"]), np.zeros_like(w["char"])
            np.add.at(grads["word"], ids[used], by_word[:, :WIDTH])
            grads["word"][0] = 0
            sizes = (ends - starts)[used]
            spread = np.repeat(by_word[:, WIDTH:] / sizes[:, None], sizes, axis=0)
            np.add.at(grads["char"], np.concatenate([codes[starts[k] : ends[k]] for k in used]), spread)
            step += 1
            for k, g in grads.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                w[k] -= (0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)

    scorer = Scorer(network)
    worst = np.array([[*scorer.worst([words])[0], 1.0] for words in texts])
    worst[:, 1] = np.log(worst[:, 1])
    final = np.array([1.0, 0.0, 0.0])
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = _sigmoid(np.clip(worst @ final, -30, 30))
        curve = (worst * (p * (1 - p))[:, None]).T @ worst + np.eye(3) * 0.1
        final = final - np.linalg.solve(curve, worst.T @ (p - labels) + 0.1 * (final - [1.0, 0.0, 0.0]))
    network.final = final
    return network


class Scorer:
    """Scores texts window by window. What a distinct word adds to the gates is worked out once;
    ``memory`` bounds how many words are remembered."""

    def __init__(self, network: Network, memory: int = 300_000):
        self.network, self._memory = network, memory
        self._known: dict[bytes, int] = {}
        self._driven = np.zeros((memory + 1, 6 * UNITS), np.float32)  # the last row pads

    def _places(self, words: list[bytes]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if len(self._known) + len(new) > self._memory:
            self._known.clear()
            new = list(dict.fromkeys(words))
        if new:
            at, w = len(self._known), self.network.weights
            self._driven[at : at + len(new)] = self.network.inputs([x.strip(_EDGES) for x in new]) @ w["input"] + w["shift"]
            self._known.update(zip(new, range(at, at + len(new)), strict=True))
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def worst(self, texts: list[list[bytes]], most: int = 4096) -> list[tuple[float, int]]:
        """The highest window logit of each text and its number of windows."""
        found = [[-np.inf, 0] for _ in texts]
        rows, owner = [], []

        def flush() -> None:
            places = np.concatenate(rows)
            scores = window_scores(self.network.weights, self._driven[places.T], (places != self._memory).T)
            for k, top in zip(*_group_max(np.concatenate(owner), scores), strict=True):
                found[k][0] = max(found[k][0], float(top))
            rows.clear(), owner.clear()

        for k, words in enumerate(texts):
            for start in range(0, max(1, len(words)), STEP * most):  # a very long text in parts that overlap as windows do
                part = words[start : start + STEP * (most - 1) + WINDOW]
                if rows and len(self._known) + len(part) > self._memory:
                    flush()
                places = np.append(self._places(part), self._memory)[windows(len(part))]
                found[k][1] += len(places)
                rows.append(places)
                owner.append(np.full(len(places), k))
                if sum(map(len, rows)) >= most:
                    flush()
        if rows:
            flush()
        return [(top, n) for top, n in found]


def _group_max(owner: np.ndarray, values: np.ndarray) -> tuple[list[int], np.ndarray]:
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    return owner[starts].tolist(), np.maximum.reduceat(values, starts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_words: int = 5000) -> Network | None:
    """Train on about ``max_docs`` rows of ``labels`` (doc_id, toxic), half of them toxic if there are as many,
    chosen by a hash of doc_id, with their texts from ``docs``. Texts of more than ``max_words`` words are left
    out of training only. The sample is drawn before the texts are looked up, so no text is shuffled.

    Without texts of both classes there is nothing to tell apart, and no network."""
    usable = labels.where("toxic in (0, 1)")
    n = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = [min(1.0, max_docs / 2 / max(1, n.get(k, 0))) for k in (0, 1)]
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sample = usable.where(drawn < F.when(F.col("toxic") == 1, int(share[1] * (1 << 30))).otherwise(int(share[0] * (1 << 30))))
    texts = docs.where(F.length("text") <= 20 * max_words).select("doc_id", binary_text())
    short = texts.join(F.broadcast(sample.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id").toArrow()
    texts = [[w.strip(_EDGES) for w in lower_words(t)] for t in short["text"].to_pylist()]
    kept = [k for k, t in enumerate(texts) if 0 < len(t) <= max_words]
    classes = short["toxic"].to_numpy()[kept].astype(float)
    return train([texts[k] for k in kept], classes) if len(set(classes)) == 2 else None


def score_toxicity(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row; an empty or null text is scored as one empty window.
    Without a network every score is 0."""
    if network is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batch: pa.RecordBatch) -> dict:
        found = shared.value.scorer.worst([lower_words(t) for t in batch["text"].to_pylist()])
        return {"doc_id": batch["doc_id"], "score": [shared.value.probability(*x) for x in found]}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text()), score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a network that learns from the labels of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out: Column = text_id("doc_id") % 5 == 0
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    network = fit_toxicity(docs, labels)
    return score_toxicity(docs, network).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
