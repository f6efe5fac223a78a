"""Each operator against a plain computation over a few odd texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from matchlens.llm import byte_bpe, language_model, near_duplicates, packing, passages, quality_rules, secret_scan, stages, token_files, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def library_ids(name, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_bpe_equals_library_and_decodes(docs, rows):
    encoded = byte_bpe.encode_texts(docs).checkpoint()
    got, back = by_id(encoded), by_id(byte_bpe.decode_ids(encoded))
    for i, text in rows:
        assert got[i].ids == library_ids("byte_bpe_50k.json", text)
        assert back[i].text == (text or "")


def test_token_files_round_trip(docs, rows, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path))
    got, start = by_id(token_files.read_token_files(files, with_ids=True)), 0
    for i, text in rows:
        ids = library_ids("byte_bpe_50k.json", text) + [2]
        assert (got[i].start, got[i].ids) == (start, ids)
        start += len(ids)


def test_blocks_keep_outliers():
    ids = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint32)
    ids[::100] = 2**32 - 1
    writer = token_files.Writer()
    writer.add(np.array([4, 5]), ids, np.array([0, 700, 3000]))
    reader = token_files.Reader(np.frombuffer(b"".join(p.tobytes() for p in writer.parts()), np.uint8))
    assert (reader.ids(0, 3000) == ids).all() and (reader.ids(699, 701) == ids[699:701]).all()


def test_packing_fills_sequences_without_gaps(docs, rows):
    got = packing.pack_documents(docs, 512).toPandas().sort_values(["sequence_id", "offset"])
    before = got.groupby("sequence_id").length.cumsum() - got.length
    assert (before == got.offset).all() and got.groupby("sequence_id").length.sum().max() <= 512
    for i, text in rows:
        ids = library_ids("word_bpe_49k.json", text) + [1]
        for r in got[got.doc_id == i].itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        assert got[got.doc_id == i].length.sum() == len(ids)


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(2).integers(1, 60, 500)
    bins, _ = packing.best_fit(lengths, (100, 4, 5000), rule)
    for weights, most in ((lengths, 100), (np.ones(500), 4), (lengths**2, 5000)):
        assert np.bincount(bins, weights).max() <= most


def test_repeated_passages(docs, rows):
    first, got = {}, by_id(passages.repeated_passages(docs))
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i].n_removed, got[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_common_passage_leaves_each_task_once(spark, monkeypatch):
    """A made-up passage that all documents hold is not sent to its shard once for each of them."""
    sent, build = [], passages.build

    def counted(rows, *rest):
        sent.append(sum(len(r.c1) // 8 for r in rows.select("c1").collect()))
        return build(rows, *rest)

    monkeypatch.setattr(passages, "build", counted)
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(i, text) for i in range(400)], "doc_id long, text string").repartition(2)
    got = passages.repeated_passages(docs).collect()
    assert sum(r.n_removed == r.n_bytes for r in got) == 399
    assert sent[0] <= 2 * 2 * len(text)


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {i: set(zip(w, w[1:], w[2:])) or {tuple(w)} for i, t in rows if (w := WORD.findall((t or "").lower()))}
    root = {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_duplicates.near_duplicate_groups(docs, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == root


def test_near_duplicates_within_a_template(spark):
    """Made-up letters share all but ten words, and each has one partner that is nearly the same."""
    pick = random.Random(8)
    prose = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    template, texts = prose(290), []
    for _ in range(300):
        letter = template + prose(10)
        changed = letter.copy()
        changed[pick.randrange(290)] = "changed"
        texts += [letter, changed]
    pick.shuffle(texts)
    sets = [set(zip(t, t[1:], t[2:])) for t in texts]
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            same = len(sets[a] & sets[b])
            if 100 * same >= 95 * (len(sets[a]) + len(sets[b]) - same) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, 3, 95).collect()
    assert len(set(root)) == 300
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_language_model_is_a_distribution_and_beats_word_counts(docs):
    model = language_model.fit(docs)
    scorer = model.scorer()
    text = b"zzzunknown"
    out = scorer.score(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert out["n_known"][0] == 1 and out["n_tokens"][0] == 2 and np.isfinite(out["score"][0])
    got = language_model.score_texts(docs, model).groupBy().sum("score", "base_score").first()
    assert got[0] > got[1]


def test_secrets_are_found_and_hidden(docs):
    found = by_id(secret_scan.scan_secrets(docs))
    assert [i for i, r in found.items() if r.spans] == [i for i, r in found.items() if r.n_assign == 1]
    hidden = stages.hide_secrets(docs)
    assert hidden.columns == docs.columns
    assert hidden.where("text = '[secret]\"'").count() == 1


def test_quality_rules_without_labels_apply_limits(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.fit_quality_trees(docs, labels) is None
    for r in quality_rules.apply_quality_rules(docs, None).collect():
        assert r.kept == (r.n_words >= 10 and 100 * r.n_repeat_words <= 20 * r.n_words)


def test_vector_search_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(60)]
    rows += [(60 + i, rows[1][1]) for i in range(30)] + [(200, None), (201, [float("nan")]), (202, [None])]
    got = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=5).collect()
    whole = {i: np.floor(64 * np.array(x)).astype(int) for i, x in rows[:90]}
    want = [(q, n + 1, i, -s) for q in whole if q % 20 == 0 for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("large", [4e7, 3e6])
def test_vector_search_with_large_components(spark, large):
    """Scores beyond 2 ** 53 stay exact: neighbours differ by the smallest step."""
    rng = np.random.default_rng(7)
    rows = [(i, [large if i % 3 else -large, *map(float, rng.integers(-9, 9, 3)), i / 64]) for i in range(200)]
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    got = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=4).collect()
    want = [(q, n + 1, i, -s) for q in range(0, 200, 20) for n, (s, i) in enumerate(sorted((-int(whole[q].astype(object) @ v), i) for i, v in enumerate(whole.astype(object)) if i != q)[:4])]
    assert sorted(map(tuple, got)) == want


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    for job in (byte_bpe.round_trip_digests, packing.pack_documents, passages.repeated_passages, near_duplicates.near_duplicate_groups, secret_scan.scan_secrets, token_files.token_file_index):
        assert job(none).count() == 0
    assert language_model.score_texts(none, language_model.fit(none)).count() == 0
