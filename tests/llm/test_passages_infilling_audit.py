"""Infilling, repeated passages and the filter audit against brute force. All texts here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from spark_tabular.llm import infilling, interactions, passages
from spark_tabular.llm.text import free_name

SCHEMA = "doc_id long, text string, lang string, key string, spans string, mask int, part string, draws string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé🙂", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, shared passages, null and empty texts, a very long one, marks in a text, repeated and null ids."""
    shared = made_up(1, 40)
    texts = [made_up(k, 60) for k in range(10, 30)]
    texts += [f"{made_up(50, 30)}\n{shared}\t{made_up(51, 7)}", f"{shared} {made_up(52, 90)} {shared}", texts[3], texts[3], "x " * 50, "y " * 34]
    texts += [None, "", " \n ", None, "a <P> b", "<", made_up(99, 30_000) + " " + shared, "SHOUT #1 " * 60, "\x85\xa0 \x1c" * 40]
    out = [(k, t, "en" if k % 3 else None) for k, t in enumerate(texts)]
    return out + [out[5], out[20], (5, made_up(77, 80), "de"), (None, texts[4], "de"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "k", "s", 3, "p", "d") for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_skip_list_finds_every_rank():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 33, 700, 5000):
        widths = rng.integers(1, 9, n).astype(np.int32)
        ends = np.append(0, np.cumsum(widths))
        places = infilling.SkipList(widths)
        assert [places.code_point(k) for k in range(n + 1)] == ends.tolist()
        with pytest.raises(IndexError):
            places.code_point(n + 1)


def test_units_cover_the_text():
    text = "  one two\n three"
    assert infilling.unit_widths(text, r"\S+").tolist() == [6, 5, 5] and infilling.unit_widths("", r"\S+").tolist() == []
    assert infilling.unit_widths(text, "z").tolist() == [len(text)] and infilling.unit_widths(text).sum() == len(text)


def by_hand(doc_id, text, unit=None):
    """The rearranged text, cut without a skip list."""
    ends = [0, *[m.start() for m in re.finditer(unit, text)][1:], len(text)] if unit and text else list(range(len(text) + 1))
    n, digest = len(ends) - 1, hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("unit", [None, r"\S+"])
def test_infilling_matches_a_plain_cut_and_can_be_undone(docs, rows, no_docs, unit):
    found = infilling.fill_in_middle(docs, **({"unit": unit} if unit else {}))
    got = found.withColumn("text", infilling.original_text()).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(by_hand(i, t or "", unit) for i, t, _ in rows)
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((i, t or "") for i, t, _ in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"} and infilling.fill_in_middle(no_docs).count() == 0


def without_repeats(rows, length):
    texts = [WORD.findall(t or "") for _, t, _ in rows]
    windows = Counter(tuple(w[k : k + length]) for w in texts for k in range(len(w) - length + 1))
    for (doc_id, _, _), words in zip(rows, texts, strict=True):
        gone = {k + j for k in range(len(words) - length + 1) if windows[tuple(words[k : k + length])] > 1 for j in range(length)}
        yield doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("length", [1, 2, 7, 35])
def test_repeated_passages_match_brute_force(docs, rows, length):
    found = passages.remove_repeats(docs, length).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found) == Counter(without_repeats(rows, length))
    assert all(r["n_removed"] == sum(r["spans"][1::2]) - sum(r["spans"][::2]) for r in found if r["spans"])


def test_common_beginnings_take_more_words(docs, rows, monkeypatch):
    """Tiny groups and slices: every prefix length is in use, and passages meet across slices."""
    monkeypatch.setattr(passages, "_SLICE", 2000)
    text = passages.binary_text()
    counts = passages.count_beginnings(docs.select(text), 7)
    found = passages.Beginnings([(t or "").encode() for _, t, _ in rows], 7)
    assert counts[0].sum() == len(found.places)
    assert len(np.unique(passages.groups_of(found, 7, counts, 64))) > 100
    got = passages.repeated_passages(docs, 7, group_suffixes=64)
    spans = {r["key"]: r["spans"] for r in got.collect()}
    keyed = docs.select("doc_id", passages.row_key().alias("found_key"), "text").collect()
    removed = Counter((r["doc_id"], sum(x[1::2]) - sum(x[::2])) for r in keyed for x in [spans.get(r["found_key"], [])])
    assert removed == Counter((i, gone) for i, _, gone, _ in without_repeats(rows, 7))


def test_no_passages_in_an_empty_table(no_docs):
    assert passages.remove_repeats(no_docs).count() == 0


def failed(rows):
    """Part and failed filters of each row, by hand."""
    least = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    for doc_id, text, lang in rows:
        text, words = text or "", WORD.findall(text or "")
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": doc_id is not None and least[text] < doc_id,
        }
        yield doc_id, lang or "", {k for k, v in tests.items() if v}


def test_audit_matches_filters_run_in_every_order(spark, docs, rows):
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 40, 3)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (3, 0, None)], "doc_id long, quality int, toxic int")
    found = interactions.interactions(interactions.mask_counts(interactions.judged(docs), table)).collect()
    expected, total = {}, Counter()
    for order in permutations("ABCDE"):
        left = list(failed(rows))
        for step, name in enumerate(order):
            for part in {p for _, p, _ in left} | {p for _, p, _ in failed(rows)}:
                own = [x for x in left if x[1] == part]
                lost = [x for x in own if name in x[2]]
                all_failing = [x for x in failed(rows) if x[1] == part and name in x[2]]
                marked = [labels.get(x[0], (0, 0)) for x in lost]
                expected[part, "".join(order), step + 1] = [
                    len(own) - len(lost), len(lost), len(all_failing) - len(lost), sum(x[2] == {name} for x in all_failing), sum(q for q, _ in marked), sum(t for _, t in marked)
                ]
                total[part, name] += len(lost)
            left = [x for x in left if name not in x[2]]
    for (part, order, step), row in expected.items():
        row.append(total[part, order[step - 1]])
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in found} == expected
    assert len(found) == len(expected) == 600 * 3


def test_audit_of_an_empty_table(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions.interactions(interactions.mask_counts(interactions.judged(no_docs), labels)).count() == 0


def test_a_full_filter_still_lets_repeats_through(spark):
    marks = spark.range(3000).selectExpr("xxhash64(id % 2000) as mark")
    for slots in (1 << 16, 1 << 8):
        possible = interactions.possible_repeats(marks, max_slots=slots)
        kept = marks.distinct().where(possible(interactions.F.col("mark"))).count()
        assert 1000 <= kept < 1100 if slots > 1 << 8 else kept == 2000


def test_free_names():
    class Table:
        columns = ["dropped_id", "Dropped_ID_"]

    assert free_name(Table, "dropped_id") == "dropped_id__"
