import random

import numpy as np
import pytest

from matchlens.llm import hash_arrays, near_duplicates
from matchlens.llm.flat_text import mix
from matchlens.session import new_work_path, ship_code


def _counted(spark, keys: int, shards: int, folder: str):
    """Count the keys 0, 1, 2, ... twice each; returns (stored table, rows that the tasks sent)."""
    def send(batches):
        for batch in batches:
            key = mix(batch.column("id").to_numpy().astype(np.uint64))
            yield from hash_arrays.blocks(hash_arrays.shard_of(key, shards), width, key, np.full(len(key), 2, np.uint32))

    def store(shard, key, counts):
        key, counts = hash_arrays.summed(key, counts)
        return [key, counts.astype(np.uint64)], [counts.sum()]

    width = hash_arrays.width_of(shards)
    rows = spark.range(0, keys, 1, keys // 500).mapInArrow(send, hash_arrays.block_schema(2))
    return hash_arrays.build(rows, folder, shards, [np.uint64, np.uint32], store, 1), rows.count()


@pytest.mark.parametrize("shards", [1, 7, 30])
def test_every_key_reaches_its_shard(spark, monkeypatch, shards):
    monkeypatch.setattr(hash_arrays, "FAN_OUT", 3)
    ship_code(spark)
    folder = new_work_path(spark, "keys")
    stored, _ = _counted(spark, 2000, shards, folder)
    found = stored.orderBy("shard").collect()
    assert [x["shard"] for x in found] == list(range(shards))
    assert sum(x["n"] for x in found) == 2000 and sum(x["f0"] for x in found) == 4000
    table = hash_arrays.Table(folder, [np.uint64, np.uint64])
    keys = mix(np.arange(2100, dtype=np.uint64))
    known, _, (counts,) = table.find(hash_arrays.shard_of(keys, shards), keys)
    assert known.tolist() == [True] * 2000 + [False] * 100 and set(counts[:2000].tolist()) == {2}


def test_blocks_grow_with_the_data_not_its_square(spark, monkeypatch):
    monkeypatch.setattr(hash_arrays, "FAN_OUT", 8)
    ship_code(spark)
    for keys in (2000, 4000, 8000):
        _, sent = _counted(spark, keys, keys // 100, new_work_path(spark, "keys"))
        assert sent <= 8 * (keys // 500)


def test_no_values_at_all_leave_empty_shards(spark):
    ship_code(spark)
    rows = spark.createDataFrame([], hash_arrays.block_schema(1))
    folder = new_work_path(spark, "keys")
    stored = hash_arrays.build(rows, folder, 3, [np.uint64], lambda shard, key: ([key], []))
    assert [x["n"] for x in stored.collect()] == [0, 0, 0]
    assert not hash_arrays.Table(folder, [np.uint64]).find(np.array([2]), np.array([5], np.uint64))[0].any()


def test_texts_of_few_words_do_not_all_become_pairs(spark, monkeypatch):
    """Made-up texts of twelve words from a vocabulary of six: nearly all share their rarest shingles with many others."""
    made, seen = near_duplicates.pairs_apart, []

    def counted(*args):
        pairs = made(*args).checkpoint()
        seen.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "pairs_apart", counted)
    pick = random.Random(5)
    texts = [" ".join(pick.choice("abcdef") for _ in range(12)) for _ in range(1600)]
    for n in (800, 1600):
        docs = spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string").repartition(4)
        near_duplicates.near_duplicate_groups(docs, 3, 80).count()
    assert seen[0] <= 800 and seen[1] <= 1600
