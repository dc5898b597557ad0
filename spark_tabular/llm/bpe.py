"""BPE encoding and decoding by forced boundaries.

A merge only ever joins bytes that stand side by side inside some vocabulary token. Where two
bytes of a word never do, no merge can cross, so the word is cut there. The fragments are
encoded on their own, each distinct one once, and their ids are concatenated. The result is
the tokenizer's own, for any text.

Words come from the tokenizer's own rules: its special tokens, its normalizer and its
pre-tokenizer. None of these looks across white space, so each distinct run of other
characters is encoded once and then looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.text import binary_text, map_batches, read_table

# White space of the tokenizer's patterns; str.split() would also split at U+001C to U+001F.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")

# Texts encoded at once: their ids, and copies on the way to Spark, need several times as much memory.
_SLICE = 4 << 20

# Words and fragments of more characters than this are long: joined with a heap, and encoded anew each time.
_LONG = 100

# Byte-level vocabularies write a printable byte as its own character and the others as U+0100 onwards.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class ForcedBoundaryBpe:
    """Encoder and decoder for the JSON file of a byte-level BPE tokenizer that marks word ends.

    ``memory`` bounds the entries of each lookup table; a full table starts anew. Long words and fragments are never
    kept, so the tables are bounded in bytes too.
    """

    def __init__(self, spec: str, memory: int = 300_000):
        from tokenizers import Tokenizer

        rules, model = Tokenizer.from_str(spec), json.loads(spec)["model"]
        self._rules = rules
        pattern = next(x["pattern"]["Regex"] for x in json.loads(spec)["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self._latin_words = regex.compile(pattern).findall
        self._ids = model["vocab"]
        self._end = model["end_of_word_suffix"] or ""
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merges = [(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in merges]
        self._rank = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self._joined = [new for _, _, new in merges]
        bare = (t.removesuffix(self._end) if self._end else t for t in self._ids)
        self._inside = {t[i : i + 2] for t in bare for i in range(len(t) - 1)}
        added = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._added = added
        names = {i: t for t, i in chain(self._ids.items(), added.items())}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]
        self._memory, self._chunks, self._fragments = memory, {}, {}

    def _words(self, text: str) -> list[str]:
        """The words of a text without white space, each byte written as the vocabulary writes it.

        Latin letters need no normalizing but lower case; all other text goes through the tokenizer's own rules.
        """
        if text.isascii() and text.isprintable():
            return self._latin_words(text.lower())
        if max(text) < "\u0250":
            words = self._latin_words(text.lower())
            return [w.encode().decode("latin-1").translate(_BYTE_NAMES) for w in words]
        return [w for w, _ in self._rules.pre_tokenizer.pre_tokenize_str(self._rules.normalizer.normalize_str(text))]

    def fragments(self, word: str) -> list[str]:
        """Cut a word wherever two neighbours never stand side by side inside a token."""
        if self._inside.issuperset(map(add, word, word[1:])):
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self._inside]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def _merge(self, fragment: str, last: bool) -> list[int]:
        """Join the leftmost pair of the lowest rank until no pair has one."""
        ids = [self._ids[c] for c in fragment]
        if last and self._end:
            ids[-1] = self._ids[fragment[-1] + self._end]
        if len(ids) > _LONG:
            return self._merge_long(ids)
        rank, joined, none = self._rank.get, self._joined, len(self._joined)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            ids[i : i + 2] = [joined[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same joins, found by a heap of pairs over linked neighbours: n log n steps for n ids."""
        rank, joined, n = self._rank.get, self._joined, len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # A pair is its rank and place in one number, so the heap gives the leftmost pair of the lowest rank.
        heap = [r * n + i for i, pair in enumerate(zip(ids, ids[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        while heap:
            best, i = divmod(heappop(heap), n)
            j = after[i]
            if ids[i] < 0 or j == n or rank((ids[i], ids[j])) != best:
                continue  # one of the two has been joined with another neighbour since
            ids[i], ids[j], after[i] = joined[best], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := rank((ids[i], ids[after[i]]))) is not None:
                    heappush(heap, r * n + i)
            if i and (r := rank((ids[before[i]], ids[i]))) is not None:
                heappush(heap, r * n + before[i])
        return [x for x in ids if x >= 0]

    def _encode_word(self, word: str) -> bytes:
        """The ids of one word: those of its fragments, each encoded once."""
        parts, out = self.fragments(word), []
        for k, part in enumerate(parts):
            key = (part, k == len(parts) - 1)
            if len(part) > _LONG:
                out.append(array("I", self._merge(*key)).tobytes())
                continue
            if key not in self._fragments:
                if len(self._fragments) >= self._memory:
                    self._fragments.clear()
                self._fragments[key] = array("I", self._merge(*key)).tobytes()
            out.append(self._fragments[key])
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit integers."""
        known, out = self._chunks, []
        for part in self._special.split(text) if self._special else [text]:
            if part in self._added:
                out.append(array("I", [self._added[part]]).tobytes())
                continue
            chunks = _SPACE.split(part) if _SEPARATORS.search(part) else part.split()
            ids, at = list(map(known.get, chunks)), -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                ids[at] = b"".join(map(self._encode_word, self._words(chunks[at]))) if chunks[at] else b""
                if len(chunks[at]) <= _LONG:
                    if len(known) >= self._memory:
                        known.clear()
                    known[chunks[at]] = ids[at]
            out += ids
        return np.frombuffer(b"".join(out), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones included, joined by a space as this kind of tokenizer does."""
        return " ".join(map(self._names.__getitem__, ids.tolist()))


_READY: dict[str, ForcedBoundaryBpe] = {}


def _ready(spec: str) -> ForcedBoundaryBpe:
    """The encoder of this process; its lookup tables serve all tasks that run here."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _READY:
        _READY.clear()
        _READY[key] = ForcedBoundaryBpe(spec)
    return _READY[key]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and the token ids of every row's whole text, as little-endian 32-bit integers.

    A null text counts as the empty text, which has no tokens. Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batch: pa.RecordBatch) -> dict:
        own = _ready(shared.value)
        ids = [own.encode(t.decode("utf-8", "replace")) for t in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "n_tokens": [len(x) for x in ids], "ids": [x.tobytes() for x in ids]}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text()), encode, "doc_id bigint, n_tokens bigint, ids binary", _SLICE)


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the decoded ``text`` after its columns."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def decode(batch: pa.RecordBatch) -> dict:
        own = _ready(shared.value)
        texts = [own.decode(np.frombuffer(x, "<u4")) for x in batch["ids"].to_pylist()]
        return {"doc_id": batch["doc_id"], "n_tokens": batch["n_tokens"], "ids": batch["ids"], "text": texts}

    return map_batches(encoded.select("doc_id", "n_tokens", "ids"), decode, "doc_id bigint, n_tokens bigint, ids binary, text string")


def round_trip_digests(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 digests of every row's token ids and of the text decoded from them.

    A null text counts as the empty text. Ids and decoded texts live for one row only, so little memory is needed
    beside the lookup tables.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def digest(batch: pa.RecordBatch) -> dict:
        own, rows = _ready(shared.value), []
        for text in batch["text"]:
            ids = own.encode(text.as_py().decode("utf-8", "replace"))
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        return {"doc_id": batch["doc_id"]} | dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*rows, strict=True), strict=True))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text())
    return map_batches(rows, digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encoded_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and SHA-256 digests of ids and decoded texts."""
    return round_trip_digests(read_table(spark, sf_dir, "documents"), read_tokenizer())
