"""The corpus operators against brute force, round trips and held-out rows. All texts here are made up for the tests."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spark_tabular.llm import bpe, components, jaccard, language, licenses, likelihood, mixing, quality, topk, toxicity, warc
from spark_tabular.llm.text import hash_windows, hash_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, block string"
SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "su", "vo", "pel"]


def prose(seed: int, words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    own = [" ".join(rng.choices(["the", "of", "and", "".join(rng.choices(syllables, k=3))], [3, 2, 2, 5])[0] for _ in range(9)) for _ in range(words // 9 + 1)]
    return ".\n".join(own)[: words * 6]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, null columns, repeated rows, a very long text, and columns named like working ones."""
    rows = [(k, prose(k, 150), "en", f"s{k % 3}", 1, True, "x") for k in range(30)]
    rows += [(30, None, "en", None, None, None, None), (31, "", None, "s1", 0, None, None), (32, " \n\t ", "en", "s1", 3, None, None), (33, "12 34 !!", None, None, None, None, None)]
    rows += [(34, prose(3, 150), "en", "s0", 1, True, "x"), (35, prose(35, 60_000), "en", "s0", 1, True, "x"), rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_words_match_brute_force():
    rng = random.Random(1)
    for n in [0, 1, 7, 8, 9, 40, 200]:
        words = [rng.choice([b"a", b"b"]) for _ in range(n)]
        seen = Counter(tuple(words[i : i + 8]) for i in range(n - 7))
        covered = {i + k for i in range(n - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_measures_and_verdict(odd_docs, no_docs):
    known = quality.fit_references(odd_docs)
    rows = quality.quality_report(odd_docs, known).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["kept"] and not by_id[30]["kept"] and by_id[31]["n_words"] == 0 and by_id[33]["n_symbols"] == 0
    shouted = " ".join(w.upper() + "###" for w in prose(99, 150).split()).encode()
    assert not quality.judge(shouted, known)[6]
    assert quality.keep_good(odd_docs, known).columns == odd_docs.columns
    assert quality.quality_report(no_docs, quality.fit_references(no_docs)).count() == 0


def test_distance_is_a_distance():
    p, q = np.array([0.5, 0.5, 0]), np.array([0, 0, 1.0])
    assert quality.js_distance(p, p) == 0 and quality.js_distance(p, q) == pytest.approx(1)


def test_bpe_equals_the_tokenizer():
    from tokenizers import Tokenizer

    spec = bpe.read_tokenizer()
    own, library, rng = bpe.ForcedBoundaryBpe(spec, memory=200), Tokenizer.from_str(spec), random.Random(2)
    letters = "abcdehinrst THEIR'sll're 0129.,!?éèüßñΣσİı́  \x1c\x1d\x85\t\n中文한국🙂½Å<|endoftext|>"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["a" * 3000, "", "<|endoftext|>x<|startoftext|>", "ΑΣ ΟΔΟΣ", "ab" * 500]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = own.encode(text)
        assert ids.tolist() == expected.ids, text
        assert own.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_bpe_of_long_unbroken_words():
    from tokenizers import Tokenizer

    spec, rng = bpe.read_tokenizer(), random.Random(4)
    own, library = bpe.ForcedBoundaryBpe(spec), Tokenizer.from_str(spec)
    texts = ["".join(rng.choices("etaoinshr", k=80_000)), "a" * 5001, "the" * 700 + " " + "the" * 700, "".join(rng.choices("ab", k=999)), "é" * 333]
    start = time.perf_counter()
    found = [own.encode(text).tolist() for text in texts]
    assert time.perf_counter() - start < 5
    assert found == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert not any(len(word) > 100 for word in own._chunks)


def test_bpe_on_rows(odd_docs, no_docs):
    spec = bpe.read_tokenizer()
    rows = {r["doc_id"]: r for r in bpe.decode_documents(bpe.encode_documents(odd_docs, spec), spec).collect()}
    assert rows[30]["n_tokens"] == rows[31]["n_tokens"] == 0 and rows[35]["n_tokens"] > 60_000
    assert bpe.encode_documents(no_docs, spec).count() == 0


def test_languages_on_held_out_rows(spark, no_docs):
    other = ["sch", "ung", "ein", "ver", "keit", "zu"]
    rows = [(k, prose(k, 60, other if k % 2 else SYLLABLES), "de" if k % 2 else "en") for k in range(80)] + [(80, None, "en"), (81, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 60"))
    found = {r["doc_id"]: r for r in language.predict_languages(docs, model).collect()}
    assert all(found[k]["lang_pred"] == ("de" if k % 2 else "en") for k in range(60, 80))
    assert found[80]["lang_pred"] == found[81]["lang_pred"] == "und"
    assert model.word("scheinung").argmax() == model.languages.index("de")
    assert language.keep_identified(docs, model).count() == 80
    assert language.predict_languages(docs, language.fit_languages(no_docs)).where("lang_pred != 'und'").count() == 0


def test_numbers_in_other_scripts_are_no_letters():
    assert language.letter_runs("½ ² ①② ⓐ Ⅷ") == [] and language.letter_runs("x²y été b1") == ["x", "y", "été", "b"]


def test_a_rare_language_is_learned_from_a_bounded_sample(spark):
    rare = ["sch", "ung", "ein", "ver", "keit", "zu"]
    rows = [(k, prose(k, 60, rare if k % 50 == 0 else SYLLABLES), "de" if k % 50 == 0 else "en") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 800"), max_docs=16)
    assert {(r["doc_id"] % 50 == 0, r["lang_pred"]) for r in language.predict_languages(docs.where("doc_id >= 800"), model).collect()} == {(True, "de"), (False, "en")}


def test_shares_of_a_bounded_sample():
    assert language.even_shares({"a": 1000, "b": 10, "c": 100}, 90) == {"a": 0.04, "b": 1.0, "c": 0.4}
    assert language.even_shares({"a": 1000, "b": 10}, 5000) == {"a": 1.0, "b": 1.0}


def test_mixing_reads_everything_and_keeps_its_limit(spark, odd_docs, no_docs):
    rows = [(k, "a b c d", "big" if k % 10 else f"small{k % 3}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, max_repeats=2.0).groupBy("source", "doc_id").count().groupBy("source").agg(F.min("count").alias("least"), F.max("count").alias("most"), F.sum("count").alias("n")).collect()
    assert all(r["least"] >= 1 and r["most"] <= 2 for r in plan) and sum(r["n"] for r in plan) > 3000
    assert {r["source"]: r["most"] for r in plan}["big"] == 1
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and {r["doc_id"] for r in mixed.select("doc_id").collect()} == set(range(36))
    assert mixing.mix_plan(no_docs).count() == 0


def test_exponent_reaches_the_target_entropy(spark):
    tokens = [1000, 100, 10, 1]
    sources = spark.createDataFrame([(t,) for t in tokens], "tokens long")
    a = mixing.find_exponent(sources, max_repeats=None, min_entropy_bits=1.5)
    weights = np.array(tokens, float) ** a / (np.array(tokens, float) ** a).sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.5, abs=1e-3)
    b = mixing.find_exponent(sources, max_repeats=5.0)
    assert (1 / 1000) ** (b - 1) == pytest.approx(5.0, rel=1e-3)


def test_network_gradients():
    rng = np.random.default_rng(0)
    w = {k: v.astype(float) for k, v in toxicity.train([[b"a", b"b"] * 4, [b"bad"] * 40] * 3, np.array([0, 1.0] * 3), epochs=1).weights.items()}
    x, there, y = rng.normal(size=(5, 4, 2 * toxicity.WIDTH)), rng.random((5, 4)) < 0.8, np.array([0, 1, 1, 0.0])
    there[0] = True

    def loss():
        logits = toxicity.window_scores(w, x @ w["input"] + w["shift"], there)
        return np.mean(np.log1p(np.exp(logits)) - y * logits)

    slopes = toxicity._gradients(w, x, there, y)
    for name in ("input", "ahead", "behind", "attend", "out", "bias", "shift"):
        at = tuple(rng.integers(0, n) for n in w[name].shape)
        value, sides = w[name][at], []
        for step in (0.01, -0.01):
            w[name][at] = value + step
            sides.append(loss())
        w[name][at] = value
        assert (sides[0] - sides[1]) / 0.02 == pytest.approx(float(slopes[name][at]), abs=2e-4)


def test_toxicity_on_held_out_rows(spark, no_docs):
    rows = [(k, prose(k, 40 + 13 * k % 200) + (" you utter dunce" if k % 3 == 0 else "") + prose(k + 999, 30), int(k % 3 == 0)) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, 0), (401, "", None)], "doc_id long, text string, toxic int")
    network = toxicity.fit_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, network).collect()}
    right = sum((found[k] >= 0.5) == (k % 3 == 0) for k in range(300, 400))
    assert right >= 95 and 0 <= found[400] <= 1 and found[400] == found[401]
    assert toxicity.score_toxicity(no_docs, network).count() == 0


def test_every_word_lies_in_a_window():
    for n in [0, 1, 31, 32, 33, 100, 1000]:
        assert set(toxicity.windows(n)[toxicity.windows(n) >= 0].tolist()) == set(range(n))


def test_lattice_sums_all_segmentations():
    weights = {b" a": 2.0, b"b": 1.0, b" ab": 1.0, b" ": 0.5, b"a": 0.5}
    pieces = likelihood.Pieces.of(weights)
    expected = (1.0 + 2.0 * 1.0 / 5 + 0.5 * 0.5 * 1.0 / 25) / 5
    assert np.exp(pieces.log_probability(b"ab")) == pytest.approx(expected)
    assert sum(len(p) * n for p, n in pieces.expected(b"ab").items()) == pytest.approx(3)


def test_base_likelihood_matches_brute_force(odd_docs, no_docs):
    docs = odd_docs.where("doc_id < 34")
    training = F.col("doc_id") % 4 != 1
    rows = likelihood.score_documents(docs, training, likelihood.read_pieces()).collect()
    tokens = lambda t: [*(t or "").lower().split(), None]
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    counts = Counter(x for k, t in texts if k % 4 != 1 for x in tokens(t))
    total = counts.total() + len(counts) + 1
    expected = sorted((k, len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), round(sum(np.log10((counts[x] + 1) / total) for x in tokens(t)), 6)) for k, t in texts)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows) == expected
    assert all(r["score"] < 0 and r["train_tokens"] == counts.total() for r in rows)
    assert likelihood.score_documents(no_docs, training, likelihood.read_pieces()).count() == 0


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-200, 200, (400, 6))
    x[50:200] = x[7]  # ties
    vectors = spark.createDataFrame([(k, [float(v) / 256 for v in row]) for k, row in enumerate(x)] + [(900, None), (950, [1.0, float("nan")]), (1000, [None, 1.0])], "vec_id long, embedding array<float>")
    whole = topk.quantized(vectors)
    assert whole.count() == 400
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.top_scores(whole.where("vec_id % 50 = 0"), whole, 5, 64).collect()}
    for q in range(0, 400, 50):
        best = sorted((-int(x[k] @ x[q]), k) for k in range(400) if k != q)[:5]
        assert [found[q, r + 1] for r in range(5)] == [(k, -s) for s, k in best]


def test_sorted_lists_are_seldom_read_to_the_end(spark):
    rows = topk.quantized(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/embeddings.parquet")).orderBy("vec_id").collect()
    x = np.array([r["vector"] for r in rows])
    read = topk.bounded_top(x[::50], x, 6)
    for q, (able, _) in zip(x[::50], read, strict=True):
        scores = x @ q
        assert set(np.flatnonzero(scores >= np.sort(scores)[-6])) <= set(able)
    assert np.mean([depth <= len(x) / 2 for _, depth in read]) > 0.9


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_scores(topk.quantized(none), topk.quantized(none)).count() == 0


def test_the_template_that_saves_most_bytes_wins():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)
    names = [name for name, texts in licenses.TEMPLATES.items() for _ in texts]
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            words = licenses.words_of(text.encode())
            best = max(scanner.saved(words, k)[0] for k in range(len(names)))
            assert name in {names[k] for k in range(len(names)) if scanner.saved(words, k)[0] == best}
            assert [n[0] for n in scanner.notices(f"see below {text} and so on".encode(), 0.2)] == [name]


def test_licenses(odd_docs, spark):
    mit = licenses.TEMPLATES["MIT"][1].replace("free of charge", "at no cost")
    docs = spark.createDataFrame([(1, f"{prose(1, 30)}\nReleased under the MIT License.\n{prose(2, 30)}"), (2, f"Copyright 2001 A. Writer\n{mit}"), (3, "His driving licence was new."), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert set(found) == {1, 2} and found[1]["license"] == found[2]["license"] == "MIT"
    assert found[1]["differences"] == "" and found[2]["differences"] == "-free of charge+at no cost"
    assert licenses.scan_licenses(odd_docs).count() == 0


def test_every_notice_of_a_block_is_found(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.\n\nLicensed under the Apache License, Version 2.0.")], "doc_id long, text string")
    assert [r["license"] for r in licenses.scan_licenses(docs).collect()] == ["MIT", "Apache-2.0"]


def test_notices_beside_each_other():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES)
    names = lambda text: [(n[0], n[3]) for n in scanner.notices(text.encode(), 0.2)]
    short = {name: texts[0] for name, texts in licenses.TEMPLATES.items()}
    apache, mit = licenses.TEMPLATES["Apache-2.0"][1], licenses.TEMPLATES["MIT"][1]
    both = f"{short['MIT']}\n\n{short['Apache-2.0']}"
    assert len(licenses.candidate_blocks(both.encode(), scanner.vocabulary)) == 1
    assert names(both) == [("MIT", 0), ("Apache-2.0", 0)]
    assert names(" ".join(short.values())) == [(name, 0) for name in short]
    assert names(f"{prose(1, 9000)} {short['CC-BY-4.0']} {prose(2, 9000)} {mit}") == [("CC-BY-4.0", 0), ("MIT", 0)]
    # One long notice with a changed word is one notice, though a short template fits its start exactly.
    assert names(apache.replace("obtain", "get")) == [("Apache-2.0", 1)]
    assert names(f"{mit.replace('free of charge', 'at no cost')} {mit.replace('MERCHANTABILITY', 'USE')}") == [("MIT", 3), ("MIT", 1)]
    assert names(" ".join([short["MIT"]] * 2000)) == [("MIT", 0)] * 2000


def near_copies(seed: int = 5) -> list[tuple[int, str]]:
    rng, rows = random.Random(seed), []
    for base in range(6):
        words = prose(base, 120).split()
        for _ in range([1, 2, 3, 25, 40, 5][base]):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(SYLLABLES)
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    return rows + [(1000, rows[9][1].upper()), (1001, "one two"), (1002, "One Two"), (1003, "two one"), (1004, ""), (1005, None)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_match_brute_force(spark, size, percent):
    rows = near_copies()
    sets = {}
    for k, text in rows:
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    linked = {(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in jaccard.near_duplicates(docs, size, percent, block_rows=16).collect()}
    assert found == {k: (len(s), group[k], sum(k in pair for pair in linked)) for k, s in sets.items()}


def test_texts_are_encoded_in_slices(odd_docs, monkeypatch):
    bounds = []
    monkeypatch.setattr(bpe, "map_batches", lambda df, each, schema, max_bytes=None: bounds.append(max_bytes))
    bpe.encode_documents(odd_docs, "{}")
    assert bounds[0] and bounds[0] <= 8 << 20


def test_a_common_ngram_joins_no_clusters(spark):
    """Made-up hashes that differ only in their upper half: 7 pairs of equal sets, and one n-gram that all sets have."""
    own = {k: np.array([1, *range(10 * (k // 2) + 10, 10 * (k // 2) + 19)], np.uint64) << np.uint64(32) for k in range(14)}
    sets = spark.createDataFrame([(k, 1, bytearray(h.tobytes())) for k, h in own.items()], "doc_id long, copies long, hashes binary")
    assert {r["node"]: r["component"] for r in jaccard._clusters(sets, 85).collect()} == {k: k - k % 2 for k in own}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    kept = jaccard.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(range(36)) - {34})
    assert jaccard.near_duplicates(no_docs).count() == 0


def test_one_row_for_each_id(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b c", "y"), (2, None, "x"), (2, None, "x"), (None, "a", "x"), (None, "a", "x"), (3, "d", "z")], "doc_id long, text string, row string")
    assert sorted(map(str, jaccard.one_row_each(docs).collect())) == sorted(map(str, docs.where("row != 'x' or doc_id is null").union(docs.where("doc_id = 2").limit(1)).collect()))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 100), (7, 7)], "a long, b long")
    assert {r["node"]: r["component"] for r in components.connected(edges).collect()} == dict.fromkeys(range(41), 0) | {90: 90, 100: 90}


def test_archives_round_trip(spark, tmp_path):
    big, small = "é<p>" * 400, "<p>hi"
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", small), (4, "http://d", small), (5, "http://e", None), (6, "http://f", "x\r\n\r\ny" * 300), (7, "http://g", big)]
    folder = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, frame_bytes=1500)
    found = {r["page_id"]: r for r in warc.index_archives(spark, folder).collect()}
    for k, _, html in rows:
        body = (html or "").encode()
        assert (found[k]["payload_bytes"], found[k]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert found[k]["refers_to"] == (7 if k in (1, 2) else None)
    one = found[6]
    with open(one["path"].removeprefix("file:"), "rb") as f:
        bundle = f.read()
    frame = warc.read_frame(bundle, *warc.frame_table(bundle)[one["frame"]])
    assert warc.parse_record(frame, one["offset"])[1].endswith(rows[5][2].encode())


def test_pipeline_keeps_its_columns(spark, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = components.saved(stage(spark, docs, ""), "test-stage")
        assert docs.columns == odd_docs.columns and docs.where("doc_id = 1").count() >= 1
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("n_tokens > 0").count() == docs.count()


def test_window_hashes_tell_order_apart():
    words = hash_words([b"a", b"b", b"a", b"b"])
    ab, ba, again = hash_windows(words, 2)
    assert ab == again != ba


def test_queries_run_on_the_small_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert quality.document_quality(spark, folder).count() == 200
    assert licenses.document_licenses(spark, folder).columns[0] == "doc_id"


def test_toxicity_without_labels(spark, odd_docs, no_docs):
    for labels in ([], [(1, None)], [(1, 1), (2, 1)]):
        network = toxicity.fit_toxicity(odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert network is None
    assert {r["score"] for r in toxicity.score_toxicity(odd_docs, None).collect()} == {0.0}


def test_near_duplicates_with_clashing_columns(spark):
    text = prose(4, 100)
    docs = spark.createDataFrame([(1, text, 7, 8), (2, text, 7, 8), (3, prose(5, 100), 7, 8), (3, "a", 7, 8)], "doc_id long, text string, dropped_id int, repeated_id int")
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
