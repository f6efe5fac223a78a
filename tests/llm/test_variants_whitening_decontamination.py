"""Spelling variants, whitened vectors and benchmark passages against plain computations over a few odd rows."""

import random
import re
from collections import Counter

import numpy as np

from matchlens.llm import decontamination, spelling_variants, whitening

LATIN = re.compile("[A-Za-zÀ-ÿ]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark):
    pick = random.Random(4)
    stems = ["".join(pick.choice("abceé÷") for _ in range(pick.randint(4, 7))) for _ in range(60)] + ["x" * 31, "ab" * 20, "É" * 9000]
    words = []
    for stem in stems:
        words += [stem] * pick.randint(3, 40)
        for _ in range(3):
            at = pick.randrange(len(stem))
            words += [stem[:at] + pick.choice(["", "b", "Ab", stem[at] * 2]) + stem[at + 1 :]] * pick.randint(1, 9)
    pick.shuffle(words)
    texts = [" ".join(words[i::5]) for i in range(5)] + ["1".join(words[:50]), None, "", " — "]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    n = {w: c for w, c in Counter(w for t in texts for w in LATIN.findall(lower(t))).items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: b for w in n if near[w] and n[b := min(near[w], key=lambda v: (-n[v], v))] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    got = [tuple(r) for r in spelling_variants.spelling_variants(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(len(w) > 8000 and near[w] for w in n) and len(set(map(root, n))) < len(n)


def test_no_words_no_variants(docs):
    assert spelling_variants.spelling_variants(docs.where("doc_id < 0")).count() == 0


def whitened(spark, rows):
    vectors = whitening.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(3))
    return whitening.whiten_vectors(vectors, 4).toPandas().sort_values(["vec_id", "component"])


def test_whitening_equals_dense_computation(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    table[50:90] = table[7]
    rows = [(i, list(map(float, v)), 0) for i, v in enumerate(table)]
    rows += [(900, None, 0), (901, [1.0, None], 0), (902, [float("nan")] * 6, 0), (903, [float("inf")] * 6, 0), (904, [0.5], 0), (None, [0.5], 0)]
    got = whitened(spark, rows)
    x = np.floor(64 * np.vstack([table, [0.5, 0, 0, 0, 0, 0], [0.5, 0, 0, 0, 0, 0]])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (x - fit.mean(0)) @ vectors / np.sqrt(values)
    z = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(z), np.abs(want), atol=1e-7)
    assert got.n.unique().tolist() == [len(fit)] and got.identity_error.max() < 1e-9
    assert (got.deviation.to_numpy()[::4] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1)).all()
    assert np.allclose(got.explained[:4], values / np.cov(fit.T, bias=True).trace())


def test_whitening_of_large_single_and_missing_vectors(spark):
    far = whitened(spark, [(i, [4e7 * (i % 7), float(i % 5), -9e9 * (i % 3)], 0) for i in range(200)])
    assert far.identity_error.max() < 1e-6 and far.deviation.isna().any()
    one = whitened(spark, [(1, [0.5, 2.0], 0), (2, [0.5, 2.0], 0)])
    assert len(one) == 4 and one.whitened.isna().all() and one.deviation.eq(0).all()
    assert len(whitened(spark, [(1, None, 0), (2, [], 0)])) == 0


def test_benchmark_passages_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "TEXT_PER_INDEX", 1500)
    pick = random.Random(6)
    prose = lambda n, k=40: " ".join(pick.choice(["the", "Été", "x1", *map(str, range(k))]) for _ in range(n))
    items = [(i, prose(pick.randint(10, 40))) for i in range(30)]
    items += [(100, "Only three words"), (101, "漢字"), (102, None), (103, "--- !"), (3, prose(12)), (None, prose(15)), (104, items[4][1]), (105, "the " * 30)]
    texts = [f"{prose(30)} {t or ''}, {prose(9)}" for _, t in items] + [f"only-THREE words {prose(700)} {items[2][1][:60]}", "漢字", None, "", "the " * 900, prose(3000, 2), " ".join(t or "" for _, t in items)]
    got = {r.doc_id: r for r in decontamination.benchmark_passages(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int").repartition(2), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, hit, ids = ITEM_WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            own = ITEM_WORD.findall(lower(passage))
            k = min(10, len(own))
            windows = {tuple(own[a : a + k]) for a in range(len(own) - k + 1)} if k else set()
            for a in range(len(words) - k + 1):
                if tuple(words[a : a + k]) in windows:
                    hit |= set(range(a, a + k))
                    ids |= {str(item)} - {"None"}
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(ids))
        inside = [w for s in got[i].spans for w in ITEM_WORD.findall(lower(text.encode()[s.start : s.end].decode()))]
        assert inside == [words[a] for a in sorted(hit)]


def test_no_items_or_no_documents(docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_passages(docs, none).where("n_hit > 0 or size(item_ids) > 0").count() == 0
    assert decontamination.benchmark_passages(docs.where("doc_id < 0"), none).count() == 0
