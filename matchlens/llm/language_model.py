"""An interpolated Kneser-Ney bigram model with modified discounts, counted in Spark and mapped into memory to score.

Words get numbers by their place in a sorted array of word hashes, and pairs of numbers are the keys of the counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from matchlens.llm.flat_text import LOWER, distinct_spans, hashes, mix, per_row, slices, word_spans
from matchlens.llm.hash_arrays import Table, Tally, block_schema, blocks, build, shard_count, shard_of, summed, width_of
from matchlens.llm.shared_files import mapped, write_parts
from matchlens.session import new_work_path, ship_code

#: The end of a text is a word of its own, and what stands before the first word.  No other word holds a line break.
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))

#: Keys with what one task has counted, which 32 bits hold: a task tells its counts before it has seen so many words.
SENT = [np.uint64, np.uint32]
WORDS = [np.uint64, np.uint64]
CONTEXTS = [np.uint64, *[np.uint64] * 5]
PAIRS = [np.uint64, np.uint64]


def text_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lower-case words of flat text with an end after each row: (number of each token, hashes, row bounds)."""
    low = LOWER[data]
    starts, ends = word_spans(low, bounds)
    codes, strings = distinct_spans(low, starts, ends)
    words = np.searchsorted(starts, bounds)
    used = np.unique(codes)
    keys = np.append(hashes(strings.take(pa.array(used))) if len(used) else np.zeros(0, np.uint64), END)
    tokens = np.insert(np.searchsorted(used, codes), words[1:], len(used))
    return tokens, keys, words + np.arange(len(words))


def before(tokens: np.ndarray, bounds: np.ndarray, end) -> np.ndarray:
    """The token before each one; the end stands before the first of a row."""
    out = np.empty_like(tokens)
    out[1:] = tokens[:-1]
    out[bounds[:-1]] = end
    return out


def discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many things occur once to four times."""
    if not n[0] or not n[1]:
        return np.array([0, 0.5, 0.75, 0.75])
    y = n[0] / (n[0] + 2 * n[1])
    steps = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] else (k + 1) * y for k in range(3)]
    return np.array([0.0, *(float(np.clip(d, 0.05, k + 0.95)) for k, d in enumerate(steps))])


@dataclass(frozen=True)
class Model:
    """Where the model's arrays lie, and the few numbers that hold for all of it."""

    folder: str
    shards: int
    words: int
    tokens: int
    pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    unseen: float

    def scorer(self) -> "Scorer":
        return _scorer(self)


class Scorer:
    """Looks up words and pairs of a model in its mapped arrays."""

    def __init__(self, model: Model):
        self.model, self.firsts = model, mapped(f"{model.folder}/firsts").view(np.int64)
        self.words = Table(f"{model.folder}/words", WORDS)
        self.contexts = Table(f"{model.folder}/contexts", CONTEXTS)
        self.pairs = Table(f"{model.folder}/pairs", PAIRS)

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word hash, -1 for an unknown one, and its count."""
        shard = shard_of(keys, self.model.shards)
        found, place, (count,) = self.words.find(shard, keys)
        return np.where(found, self.firsts[shard] + place, -1), count.astype(np.int64)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Sums of log10 probabilities and counts of tokens for each row."""
        m = self.model
        tokens, keys, rows = text_tokens(data, bounds)
        number, count = self.numbers(keys)
        word, context = np.array(m.word_discounts), np.array(m.pair_discounts)
        # Word probabilities from the number of different words before each one.
        _, _, (kinds, total, one, two, more) = self.contexts.find(shard_of(keys, m.shards), keys)
        kinds, total = kinds.astype(float), total.astype(float)
        single = m.unseen / (m.words + 1) + np.maximum(kinds - word[np.minimum(kinds, 3).astype(int)], 0) / max(m.pairs, 1)
        held_back = np.where(total > 0, (context[1] * one + context[2] * two + context[3] * more) / np.maximum(total, 1), 1.0)

        previous = before(tokens, rows, len(keys) - 1)
        joint, which = np.unique(previous.astype(np.int64) * len(keys) + tokens, return_inverse=True)
        left, right = joint // len(keys), joint % len(keys)
        known = (number[left] >= 0) & (number[right] >= 0)
        pair = number[left[known]].astype(np.uint64) << np.uint64(32) | number[right[known]].astype(np.uint64)
        times = np.zeros(len(joint))
        _, _, (found,) = self.pairs.find(shard_of(mix(pair), m.shards), pair)
        times[known] = found
        seen = np.maximum(times - context[np.minimum(times, 3).astype(int)], 0) / np.maximum(total[left], 1)
        logs = np.log10(seen + held_back[left] * single[right])
        base = np.log10((count + 0.5) / (m.tokens + 0.5 * (m.words + 1)))
        sums = lambda x: np.add.reduceat(x, rows[:-1]) if len(x) else np.zeros(0)
        return {"n_tokens": np.diff(rows), "n_known": per_row((count > 0)[tokens], rows), "base_score": sums(base[tokens]), "score": sums(logs[which])}


@lru_cache(1)
def _scorer(model: Model) -> Scorer:
    return Scorer(model)


def fit(docs: DataFrame) -> Model:
    """Count all words and pairs of neighbours in ``docs``; a null text counts as empty.

    The word numbers take 32 bits, so more than four billion different words are an error.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shards, folder = shard_count(docs), new_work_path(spark, "language-model")
    width = width_of(shards)

    def count_words(batches):
        tally = Tally()
        for _, data, bounds in slices(batches):
            tokens, keys, _ = text_tokens(data, bounds)
            if tally.add(keys, np.bincount(tokens, minlength=len(keys))):
                keys, counts = tally.take()
                yield from blocks(shard_of(keys, shards), width, keys, counts.astype(np.uint32))
        keys, counts = tally.take()
        yield from blocks(shard_of(keys, shards), width, keys, counts.astype(np.uint32))

    def store_words(shard, keys, counts):
        keys, counts = summed(keys, counts)
        return [keys, counts.astype(np.uint64)], [counts.sum()]

    stored = build(docs.select("text").mapInArrow(count_words, block_schema(2)), f"{folder}/words", shards, SENT, store_words, 1)
    sizes = stored.orderBy("shard").toArrow()
    firsts = np.concatenate([[0], np.cumsum(sizes.column("n").to_numpy())]).astype(np.int64)
    if firsts[-1] >= 2**32:
        raise ValueError(f"{firsts[-1]} different words are more than 32 bits can number")
    write_parts(f"{folder}/firsts", [firsts])
    tokens = int(sizes.column("f0").to_numpy().sum())
    draft = Model(folder, shards, int(firsts[-1]), tokens, 0, (0.0,) * 4, (0.0,) * 4, 1.0)

    def count_pairs(batches):
        scorer, tally = draft.scorer(), Tally()
        for _, data, bounds in slices(batches):
            codes, keys, rows = text_tokens(data, bounds)
            number = scorer.numbers(keys)[0].astype(np.uint64)
            number = number[codes]
            pairs = before(number, rows, scorer.numbers(np.array([END]))[0][0]) << np.uint64(32) | number
            if tally.add(*summed(pairs, np.ones(len(pairs), np.int64))):
                pairs, counts = tally.take()
                yield from blocks(shard_of(mix(pairs), shards), width, pairs, counts.astype(np.uint32))
        pairs, counts = tally.take()
        yield from blocks(shard_of(mix(pairs), shards), width, pairs, counts.astype(np.uint32))

    def store_pairs(shard, pairs, counts):
        pairs, counts = summed(pairs, counts)
        return [pairs, counts.astype(np.uint64)], [(counts == k).sum() for k in (1, 2, 3, 4)]

    held = build(docs.select("text").mapInArrow(count_pairs, block_schema(2)), f"{folder}/pairs", shards, SENT, store_pairs, 4)
    facts = held.groupBy().sum("n", "f0", "f1", "f2", "f3").first()

    def describe(batches):
        """For each word: how often it stands first in a pair, with how many words once, twice and more; and last."""
        table = Table(f"{folder}/pairs", PAIRS)
        firsts = draft.scorer().firsts
        for batch in batches:
            for shard in batch.column("shard").to_pylist():
                pairs, counts = table.arrays(shard)
                left, right = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
                begin = np.flatnonzero(np.append(True, left[1:] != left[:-1]))
                word = left[begin].astype(np.int64)
                sums = [np.add.reduceat(x.astype(np.int64), begin).astype(np.uint64) for x in (counts, counts == 1, counts == 2, counts > 2)]
                yield from blocks(np.searchsorted(firsts, word, "right") - 1, width, np.zeros(len(word), np.uint8), word.astype(np.uint32), *sums)
                word, kinds = np.unique(right, return_counts=True)
                word, none = word.astype(np.int64), np.zeros(len(word), np.uint64)
                yield from blocks(np.searchsorted(firsts, word, "right") - 1, width, np.ones(len(word), np.uint8), word.astype(np.uint32), kinds.astype(np.uint64), none, none, none)

    def store_contexts(shard, last, word, *sums):
        """Arrays beside those of the words: kinds of words before, and the total of pairs after, with those seen once, twice and more."""
        scorer = draft.scorer()
        keys = scorer.words.arrays(shard)[0]
        at = word.astype(np.int64) - scorer.firsts[shard]
        out = np.zeros((5, len(keys)), np.uint64)
        for total, (side, x) in zip(out, ((1, sums[0]), *((0, x) for x in sums))):
            np.add.at(total, at[last == side], x[last == side])
        return [keys, *out], [(out[0] == k).sum() for k in (1, 2, 3, 4)]

    parts = held.where("n > 0").select("shard").repartition(max(1, shards), "shard").mapInArrow(describe, block_schema(6))
    kinds = build(parts, f"{folder}/contexts", shards, [np.uint8, np.uint32, *[np.uint64] * 4], store_contexts, 4).groupBy().sum("f0", "f1", "f2", "f3").first()
    pairs = int(facts[0] or 0)
    word_discounts = discounts([int(x or 0) for x in kinds])
    once, twice = int(kinds[0] or 0), int(kinds[1] or 0)
    unseen = (word_discounts[1] * once + word_discounts[2] * twice + word_discounts[3] * (draft.words - once - twice)) / max(pairs, 1)
    return Model(folder, shards, draft.words, tokens, pairs, tuple(discounts([int(x or 0) for x in facts[1:]]).tolist()), tuple(word_discounts.tolist()), float(unseen) if pairs else 1.0)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text with its end: ``base_score`` by smoothed word counts alone,
    ``score`` by the model.  A null or empty text is just an end.  ``10 ** (-score / n_tokens)`` is the perplexity.
    """
    ship_code(docs.sparkSession)

    def work(batches):
        for rows, data, bounds in slices(batches):
            found = model.scorer().score(data, bounds)
            columns = [pa.array(found[x]) for x in ("n_tokens", "n_known", "base_score", "score")]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns, pa.array(np.full(rows.num_rows, model.tokens))], ["doc_id", "n_tokens", "n_known", "base_score", "score", "train_tokens"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_tokens long, n_known long, base_score double, score double, train_tokens long")
