"""Every corpus operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from benchlake.llm import exact_dedup, fingerprints, language_model, license_scan, mixing, near_dedup, packing, secret_scan, token_counts, toxicity

LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
# Texts and the credential in them are made up for these tests.
ROWS = [
    (1, "the cat sat on the mat. Released under the MIT License", "a"), (2, "The cat sat on the  mat. released under the MIT license", "b"),
    (3, "", "a"), (4, None, None), (5, " \n", "a"), (6, LONG, "a"), (7, LONG + " end", "b"), (8, LONG, None),
    (9, "idiot", "c"), (9, "idiot", "c"), (None, "token = 'abcdefghij0123456789'", "c"), (10, "thecatsat", "b"), (11, "the cat sat", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, "x", 0, "y") for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int, _id string").repartition(3).cache()


def _by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_exact_copies(docs):
    found = exact_dedup.duplicates(docs)
    assert found.count() == len(ROWS)
    keep = _by_id(found, "keep_id")
    assert (keep[3], keep[4], keep[5], keep[8], keep[10], keep[7]) == (5, 5, 5, 6, 11, 7)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 5, 6, 7, 9, 11]


def test_repeated_rows_with_long_texts_are_counted_each(spark):
    rows = spark.createDataFrame([(1, LONG), (1, LONG), (None, LONG), (None, LONG)], "doc_id long, text string")
    assert [r.group_size for r in exact_dedup.duplicates(rows).collect()] == [4] * 4


def test_small_blocks_give_the_same_names(docs):
    small, large = (_by_id(exact_dedup.duplicates(docs, n), "keep_id", "group_size") for n in (5000, 100_000))
    assert small == large


def test_near_copies(docs):
    found = _by_id(near_dedup.classes(docs), "n_shingles", "component_id", "kept")
    assert found[2][1] == 1 and found[7][1] == 6 and found[8][1] == 6
    assert found[3] == (0, 3, True) and found[4] == (0, 4, True) and found[9] == (1, 9, True)
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_pipeline_drops_texts_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:90] + ["x"] * 2 + [f"v{i}" for i in range(8)]))]  # 86 of 106 shingles shared
    pair = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_dedup.classes(pair).where("kept").count() == 2
    assert [r.doc_id for r in corpus_pipeline.distinct(spark, pair, "").collect()] == [1]


def test_mix(docs):
    rows = mixing.documents_taken(mixing.pieces(mixing.measured(docs))).collect()
    assert len(rows) == len(ROWS) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    totals = {}
    for r in rows:
        totals.setdefault((r.source, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in totals.items())
    assert mixing.mix(docs).columns == docs.columns


def test_mix_follows_the_schedule(spark):
    # Made-up documents of 200 words: the weights 1, 2 and 3 ask for a sixth, a third and a half of every stretch.
    rows = [(i, f"d{i} " * 200, "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = [r.source for r in mixing.mix(docs, block_words=200).collect()]
    assert len(order) == 900
    for start in range(0, 900, 60):
        part = Counter(order[start : start + 60])
        assert abs(part["a"] - 10) <= 3 and abs(part["b"] - 20) <= 3 and abs(part["c"] - 30) <= 3
    cut = mixing.documents_taken(mixing.pieces(mixing.measured(docs), 200)).collect()
    taken = sorted((slot, r.source) for r in cut for slot in r.slots)
    edges = {"a": (0, 1 / 6), "b": (1 / 6, 1 / 2), "c": (1 / 2, 1)}
    assert all(edges[source][0] <= (slot + 0.5) * 0.6180339887498949 % 1 < edges[source][1] for slot, source in taken)


def test_repeated_rows_without_words_stay_apart_in_the_mix(spark):
    docs = spark.createDataFrame([(1, ""), (1, ""), (2, "a b")], "doc_id long, text string").selectExpr("*", "'s' source")
    assert sorted((r.doc_id, r.taken) for r in mixing.documents_taken(mixing.pieces(mixing.measured(docs))).collect()) == [(1, 0), (1, 0), (2, 2)]


def test_secrets_and_licences(docs):
    spans = secret_scan.find_secrets(docs).collect()
    assert [(s.doc_id, s.kind, s.start, s.end) for s in spans if s.kind == "assign"] == [(None, "assign", 0, 29)]
    found = license_scan.find_notices(docs).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "MIT")}


def test_every_notice_is_found_and_told_from_the_others(spark):
    texts = [(i, f"so {text} so") for i, (_, text) in enumerate(license_scan.NOTICES)]
    found = license_scan.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, licence) for i, (licence, _) in enumerate(license_scan.NOTICES)]


def test_short_notices_are_found(spark):
    rows = [(1, "(c) 2020 Somebody. All Rights Reserved."), (2, "all rights are reserved"), (3, "x " * 200 + "all rights reserved")]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _by_id(found, "licence", "first_word") == {1: ("LicenseRef-All-Rights-Reserved", 3), 3: ("LicenseRef-All-Rights-Reserved", 200)}


def test_notices_equal_a_plain_search(spark):
    # Made-up licences of 1 to 2,000 words, whole or with every n-th word changed, between other words.
    rng = random.Random(8)
    notices = [(f"L{n}", " ".join(f"n{rng.randrange(400)}" for _ in range(n))) for n in (1, 3, 5, 6, 12, 33, 300, 2000)]
    runs = lambda words, width: [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    texts, want = [], set()
    for i in range(120):
        licence, notice = notices[i % len(notices)]
        words, every = notice.split(), rng.choice([10**6, 60, 40, 9])
        inside = [f"changed{k}" if k % every == every - 1 else w for k, w in enumerate(words)]
        around = [[f"o{rng.randrange(400)}" for _ in range(rng.randrange(300))] for _ in range(2)]
        texts.append((i, " ".join(around[0] + inside + around[1])))
        for name, text in notices:
            width = min(len(text.split()), 5)
            known = set(runs(text.split(), width))
            if len(known & set(runs(inside, width))) >= 0.8 * len(known):
                want.add((i, name))
    found = license_scan.find_notices(spark.createDataFrame(texts, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.licence) for r in found} == want and len(want) > 60


def test_notices_are_retrieved_by_their_bands(spark, monkeypatch):
    text = spark.createDataFrame([(1, "Released under the MIT License")], "doc_id long, text string")
    assert license_scan.find_notices(text).count() == 1
    monkeypatch.setattr(license_scan, "_bands", lambda shingles: F.array().cast("array<long>"))
    assert license_scan.find_notices(text).count() == 0


def test_a_notice_of_one_run_is_found_among_any_other_words(spark):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(110)) + " Released under the MIT License") for i in range(3000)]
    found = license_scan.find_notices(spark.createDataFrame(texts, "doc_id long, text string"), [("MIT", "Released under the MIT License")])
    assert found.count() == len(texts)


def test_texts_are_counted_packed_and_compared(docs):
    folder = os.environ["TOKENIZER_DIR"]
    counted = token_counts.count_tokens(docs, os.path.join(folder, token_counts.MODEL)).collect()
    assert len(counted) == len(ROWS) and {r.n_tokens for r in counted if r.doc_id in (3, 4)} == {0}
    packed = packing.pack(docs, os.path.join(folder, packing.TOKENIZER)).collect()
    assert sum(r.length for r in packed if r.doc_id == 6) == next(r.doc_tokens for r in packed if r.doc_id == 6)
    compared = fingerprints.compare_neighbours(docs)
    assert compared.count() == len(ROWS)


def test_scores(spark, docs):
    scored = language_model.score_texts(docs).collect()
    assert len(scored) == len(ROWS) and all(r.score < 0 and r.base_score < 0 for r in scored)
    labels = spark.createDataFrame([(9, 1), (1, 0), (2, None)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_base_scores_equal_a_plain_count(docs, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_KEYS", 3000)  # many ranges, several parts
    texts = [(r[0], (r[1] or "").lower().split() + [""]) for r in ROWS]
    held = [doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in texts]
    counts = Counter(w for (_, words), out in zip(texts, held) if not out for w in words)
    level = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    want = [(d or 0, out, len(w), sum(x in counts for x in w), sum(counts.values()), sum(math.log10(counts[x] + 0.5) - level for x in w)) for (d, w), out in zip(texts, held)]
    found = [(r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in language_model.score_texts(docs).collect()]
    for a, b in zip(sorted(found), sorted(want), strict=True):
        assert a[:5] == b[:5] and math.isclose(a[5], b[5], rel_tol=1e-9)


def test_language_model_learns_which_rare_words_follow_each_other(spark):
    # Made-up texts of word pairs: every word is rare and has one ending, so only its neighbour tells it.
    rng = random.Random(7)
    pairs = [(i, " ".join(f"a{k}xx b{k}xx" for k in rng.choices(range(300), k=50))) for i in range(600)]
    scored = language_model.score_texts(spark.createDataFrame(pairs, "doc_id long, text string")).where("held_out").collect()
    assert sum(r.score - r.base_score for r in scored) / sum(r.n_tokens for r in scored) > 1


def test_empty_table(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        exact_dedup.drop_duplicates(none), near_dedup.classes(none), mixing.mix(none), secret_scan.find_secrets(none),
        license_scan.find_notices(none), fingerprints.compare_neighbours(none), language_model.score_texts(none),
        toxicity.drop_toxic(none, labels), packing.pack(none, os.path.join(folder, packing.TOKENIZER)),
        token_counts.count_tokens(none, os.path.join(folder, token_counts.MODEL)),
    ):
        assert result.count() == 0
