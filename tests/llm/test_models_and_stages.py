"""Learned models and pipeline stages: plain computations, held-out accuracy, and made-up texts whose fate is known."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from matchlens.llm import boosted_trees, language_model, quality_classifier, quality_rules, secret_scan, stages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def discount(n):
    y = n[1] / (n[1] + 2 * n[2])
    return [0.0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3))]


def test_language_model_equals_plain_computation(docs, rows, spark):
    texts = {i: [*WORD.findall(lower(t)), "\n"] for i, t in rows}
    learned = [t for i, t in texts.items() if i % 3]
    pairs = Counter(p for t in learned for p in zip(["\n", *t], t))
    words = Counter(w for t in learned for w in t)
    after, kinds = defaultdict(list), Counter(v for _, v in pairs)
    for (u, _), c in pairs.items():
        after[u].append(c)
    d, e = discount(Counter(pairs.values())), discount(Counter(kinds.values()))
    left = sum(e[min(k, 3)] for k in kinds.values()) / len(pairs)

    def probability(v, u):
        single = left / (len(words) + 1) + max(kinds[v] - e[min(kinds[v], 3)], 0) / len(pairs)
        total = sum(after[u])
        if not total:
            return single
        return max(pairs[u, v] - d[min(pairs[u, v], 3)], 0) / total + sum(d[min(c, 3)] for c in after[u]) / total * single

    for u in ("\n", learned[0][0], "never seen"):
        assert sum(probability(v, u) for v in [*words, "unknown"]) == pytest.approx(1)
    got = {r.doc_id: r for r in language_model.score_texts(docs, language_model.fit(docs.where("doc_id % 3 != 0"))).collect()}
    n = sum(words.values())
    for i, text in texts.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(w in words for w in text), n)
        assert got[i].score == pytest.approx(sum(math.log10(probability(v, u)) for u, v in zip(["\n", *text], text)))
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 0.5) / (n + 0.5 * (len(words) + 1))) for w in text))


def test_counts_beyond_32_bits_are_kept():
    assert all(np.dtype(kind).itemsize == 8 for kinds in (language_model.WORDS, language_model.PAIRS, language_model.CONTEXTS) for kind in kinds)


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up prose (quality 1) and junk of symbols and repeats (quality 0), with odd rows."""
    pick = random.Random(9)
    words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 9))) for _ in range(400)]
    good = lambda: ". ".join(" ".join(pick.choice(words) for _ in range(9)).capitalize() for _ in range(6))
    junk = lambda: " ".join(pick.choice(["$$$", "BUY", "#1", "***", "now", "now now"]) for _ in range(60))
    table = [(i, good() if i % 2 else junk(), i % 2, "made up") for i in range(240)]
    table += [(900, None, None, "null"), (901, "", None, "empty"), (902, good() * 200, 1, "long"), (None, good(), None, "no id")]
    docs = spark.createDataFrame([(i, t, s, 0.5) for i, t, _, s in table], "doc_id long, text string, source string, score double").repartition(3).checkpoint()
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in table], "doc_id long, quality int")
    return docs, labels


def test_quality_rules_hold_for_unseen_documents(judged):
    docs, labels = judged
    model = quality_classifier.fit_quality_model(docs, labels.where("doc_id % 3 != 0"))
    got = {r.doc_id: r for r in quality_classifier.classify_quality(docs, model).collect()}
    assert len(got) == 244 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(got[i].predicted == i % 2 for i in range(240)) and got[902].predicted == 1
    assert got[900].score == got[901].score


def test_quality_without_documents_or_labels(judged):
    docs, labels = judged
    none = quality_classifier.fit_quality_model(docs, labels.where("false"))
    assert quality_classifier.classify_quality(docs, none).select("score").distinct().count() == 1
    assert quality_classifier.classify_quality(docs.where("false"), none).count() == 0
    assert quality_rules.apply_quality_rules(docs.where("false"), None).count() == 0


def test_text_counts_equal_plain_counts(docs, rows):
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, None).collect()}
    for i, text in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[a : a + 5]) for a in range(len(words) - 4)]
        often, repeated = Counter(windows), set()
        for a, w in enumerate(windows):
            if often[w] > 1:
                repeated |= set(range(a, a + 5))
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(4)
    x = rng.uniform(size=(3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) - x[:, 2] + rng.normal(0, 0.15, 3000) > 0).astype(float)
    trees = boosted_trees.fit(x[:2000], y[:2000], np.array([1, 0, -1]))
    assert ((trees.score(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.85
    steps = np.linspace(-0.1, 1.1, 200)
    for row in x[:50]:
        for feature, sign in ((0, 1), (2, -1)):
            line = np.repeat(row[None], 200, 0)
            line[:, feature] = steps
            assert (sign * np.diff(trees.score(line)) >= 0).all()


def test_secret_spans_equal_plain_patterns(spark):
    """Invented credentials between fragments that look like them."""
    pick = random.Random(11)
    parts = ["password", "ToKen", "api_key", "apikey", '"', "'", " ", " = ", ":", "AKIA", "ABCDEF0123456789XY", "abcdef0123456789" * 2, "é", "漢", "\n", "secret", "x9/+", "K", "ſecret"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 40))) for _ in range(300)]
    plain = [
        ("assign", r"""((?ia:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = 0
    for r in secret_scan.scan_secrets(docs).collect():
        spans = [(m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(plain) for m in re.finditer(p, texts[r.doc_id]) if len(m[g]) >= n]
        counts = Counter(plain[k][0] for _, k, _ in spans)
        text = ",".join(f"{plain[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        found += len(spans)
    assert found > 100


def test_stages_keep_columns_and_clean_documents(judged, spark):
    docs, labels = judged
    kept = stages.drop_low_quality(docs, labels)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} >= {i for i in range(240) if i % 2}
    assert not {r.doc_id for r in kept.collect()} & {i for i in range(240) if i % 2 == 0}
    clean = docs.where("source = 'made up' and doc_id % 2 = 1").checkpoint()
    text = clean.where("doc_id = 1").first().text
    copies = spark.createDataFrame([(1001, text, "copy", 0.0), (1002, f"{text} end", "near copy", 0.0), (1003, f"{text[:250]} {clean.where('doc_id = 3').first().text[::-1]}", "passage", 0.0)], docs.schema)
    unique = stages.drop_near_duplicates(clean.unionByName(copies))
    assert unique.columns == docs.columns
    assert {r.doc_id for r in unique.collect()} == {r.doc_id for r in clean.collect()} | {1003}
    cut = {r.doc_id: r.text for r in stages.cut_repeated_passages(unique).collect()}
    assert text[:250] not in cut[1003] and len(cut[1003]) > 200
    assert all(cut[r.doc_id] == r.text for r in clean.collect())
    for stage in (stages.drop_near_duplicates, stages.cut_repeated_passages, stages.hide_secrets):
        assert stage(docs.where("false")).count() == 0
    assert stages.drop_low_quality(docs.where("false"), labels).count() == 0


def test_pipeline_packs_what_is_left(judged, spark, tmp_path):
    docs, labels = judged
    docs.where("doc_id is not null").write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert packed >= {i for i in range(240) if i % 2} and not packed & {i for i in range(240) if i % 2 == 0}
