"""Group documents whose sets of word shingles are nearly the same.

Each distinct set gets a MinHash signature.  An LSH forest sorts the signatures in several orders.  Neighbours in an
order share a prefix, the longer the more alike they are, so no fixed number of hashes decides who meets.  Within a
region of equal prefixes every member is also compared with the one that is most typical of the region, which finds the
original that many copies go back to.  The number of candidates grows with the documents, not with the pairs in a group.
Every candidate link is confirmed on the full sets.

The forest joins most groups but can miss a link, above all among texts that share much of their content.  Texts that
it leaves apart therefore also meet in their rarest shingles, of which any two linked texts have one in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.flat_text import LOWER, distinct_spans, flat, hashes, mix, slices, word_spans
from matchlens.llm.hash_arrays import Table, Tally, block_schema, blocks, build, shard_count, shard_of, summed, width_of
from matchlens.session import new_work_path, ship_code

HASHES = 64
TREES = 12
DEPTH = 6
SHARED = 2
MARGIN = 0.2
COUNTS = [np.uint32, np.uint32]
ODD = ["odd0", "odd1", "odd2", "odd3"]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, as (row, hash) in order; a text with fewer words is one shingle."""
    low = LOWER[data]
    starts, ends = word_spans(low, bounds)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes, strings = distinct_spans(low, starts, ends)
    used = np.unique(codes)
    word = hashes(strings.take(pa.array(used)))[np.searchsorted(used, codes)]
    edges = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
    left = edges[row + 1] - np.arange(len(word))
    first = np.arange(len(word)) == edges[row]
    size = np.minimum(left, words)
    key = mix(word)
    for k in range(1, words):
        more = np.flatnonzero(size > k)
        key[more] = mix(key[more] * np.uint64(3) ^ word[more + k])
    chosen = (size == words) | first
    row, key = row[chosen], key[chosen]
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))
    return row[new], key[new]


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """For each text: doc_id, n_shingles, two numbers that name its set, its MinHash values and a sketch of the set.

    Every shingle flips one of the sketch's 256 bits, so the bits in which two sketches differ are no more than the
    shingles that only one of the sets has.
    """
    factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def work(batches):
        for rows, data, bounds in slices(batches):
            row, key = shingle_sets(data, bounds, words)
            count = np.bincount(row, minlength=rows.num_rows)
            filled, begin = np.flatnonzero(count), (np.cumsum(count) - count)[count > 0]
            names, low = np.zeros((2 + len(ODD), rows.num_rows), np.uint64), np.zeros((rows.num_rows, HASHES), ">u4")
            if len(filled):
                names[0][filled] = np.add.reduceat(key, begin)
                names[1][filled] = np.add.reduceat(mix(key), begin)
                bit, part = np.uint64(1) << (key & np.uint64(63)), key >> np.uint64(6) & np.uint64(3)
                for k in range(len(ODD)):
                    names[2 + k][filled] = np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), begin)
                for k, factor in enumerate(factors):
                    low[filled, k] = np.minimum.reduceat((key * factor) >> np.uint64(32), begin)
            packed = low.tobytes()
            packed = pa.array([packed[a : a + 4 * HASHES] for a in range(0, len(packed), 4 * HASHES)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(count), *(pa.array(n.view(np.int64)) for n in names), packed], ["doc_id", "n_shingles", "set_a", "set_b", *ODD, "low"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id long, n_shingles long, set_a long, set_b long, {', '.join(f'{x} long' for x in ODD)}, low binary")


def _orders() -> np.ndarray:
    """Which MinHash values each tree sorts by; every one serves in some trees."""
    return np.stack([np.random.default_rng(tree).permutation(HASHES)[:DEPTH] for tree in range(TREES)])


def _region_pairs(sketch: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row of a region with its most typical row, then do the same with the rows that are unlike it."""
    rest, left, right = np.arange(len(sketch)), [], []
    while len(rest) > 1:
        part = sketch[rest]
        counts = np.zeros((HASHES, 256), np.int64)
        for k in range(HASHES):
            counts[k] = np.bincount(part[:, k], minlength=256)
        typical = int((part == counts.argmax(1)).sum(1).argmax())
        alike = (part == part[typical]).mean(1) >= least
        alike[typical] = True
        members = rest[alike & (np.arange(len(rest)) != typical)]
        left.append(members)
        right.append(np.full(len(members), rest[typical]))
        rest = rest[~alike]
        if len(members) == 0 and len(rest) > 8:
            break  # a region of unlike texts; its neighbours are compared all the same
    return (np.concatenate(left), np.concatenate(right)) if left else (rest[:0], rest[:0])


def candidates(sets: DataFrame, least: float) -> DataFrame:
    """Pairs of (doc_id, low) rows that may be alike: (a, b, hub), where hub tells typical rows from neighbours."""
    orders = _orders()

    def plant(batches):
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column("low").to_pylist()), ">u4").reshape(-1, HASHES)
            sketch = data.astype(np.uint8)
            packed = pa.array([x.tobytes() for x in sketch], pa.binary())
            for tree, order in enumerate(orders):
                keys = np.ascontiguousarray(data[:, order])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(data), tree, np.int32)), pa.array([x.tobytes() for x in keys], pa.binary()), batch.column("doc_id"), packed], ["tree", "path", "doc_id", "sketch"])

    def compare(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        tree, ids = table.column("tree").to_numpy(), table.column("doc_id").to_numpy()
        path = np.frombuffer(b"".join(table.column("path").to_pylist()), ">u4").reshape(-1, DEPTH)
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
        together = np.append(False, (path[1:, :SHARED] == path[:-1, :SHARED]).all(1) & (tree[1:] == tree[:-1]))
        found = []
        region = np.cumsum(~together)
        for lag in (1, 2):
            at = np.flatnonzero(region[lag:] == region[:-lag])
            at = at[(sketch[at] == sketch[at + lag]).mean(1) >= least]
            found.append((at, at + lag, False))
        begin = np.flatnonzero(~together)
        end = np.append(begin[1:], len(together))
        for a, b in zip(begin[end - begin > 2].tolist(), end[end - begin > 2].tolist()):
            left, right = _region_pairs(sketch[a:b], least)
            found.append((a + left, a + right, True))
        a, b = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        hub = np.concatenate([np.full(len(x[0]), x[2]) for x in found])
        yield pa.RecordBatch.from_pydict({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b]), "hub": hub})

    planted = sets.select("doc_id", "low").mapInArrow(plant, "tree int, path binary, doc_id long, sketch binary")
    ordered = planted.repartitionByRange("tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")
    pairs = ordered.mapInArrow(compare, "a long, b long, hub boolean").where("a < b")
    return pairs.groupBy("a", "b").agg(F.max("hub").alias("hub"))


def rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rarest shingles of each text, as far as several texts hold them: (doc_id, key, size, left).

    Every text puts its ``size`` shingles in the same order, by the number of texts that hold them.  ``left`` counts
    those from this one on.  Two texts share no more than that from their first common shingle on, so linked texts
    have one in common where ``left`` is at least ``percent`` of ``size``.
    """
    shards, folder = shard_count(docs), new_work_path(docs.sparkSession, "shingles")
    width = width_of(shards)

    def count(batches):
        tally = Tally()
        for _, data, bounds in slices(batches):
            _, key = shingle_sets(data, bounds, words)
            if tally.add(key, np.ones(len(key), np.int64)):
                key, counts = tally.take()
                yield from blocks(shard_of(key, shards), width, key.astype(np.uint32), counts.astype(np.uint32))
        key, counts = tally.take()
        yield from blocks(shard_of(key, shards), width, key.astype(np.uint32), counts.astype(np.uint32))

    def store(shard, key, counts):
        key, counts = summed(key, counts)
        return [key[counts > 1], counts[counts > 1].astype(np.uint32)], []

    build(docs.select("text").mapInArrow(count, block_schema(2)), folder, shards, COUNTS, store)

    def choose(batches):
        table = Table(folder, COUNTS)
        for rows, data, bounds in slices(batches):
            row, key = shingle_sets(data, bounds, words)
            several, _, (texts,) = table.find(shard_of(key, shards), key.astype(np.uint32))
            order = np.lexsort((key, texts, row))
            sizes = np.bincount(row, minlength=rows.num_rows)
            size, left = sizes[row], np.cumsum(sizes)[row] - np.arange(len(row))
            at = np.flatnonzero(several[order] & (100 * left >= percent * size))
            columns = [rows.column("doc_id").take(pa.array(row[at])), *(pa.array(x) for x in (key[order][at].view(np.int64), size[at], left[at]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "size", "left"])

    return docs.select("doc_id", "text").mapInArrow(choose, "doc_id long, key long, size long, left long")


def pairs_apart(rare: DataFrame, roots: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts with different roots that meet in a rare shingle and can be linked: (a, b).

    Texts of the most frequent root of a shingle are only paired with those of other roots, so a large group that is
    joined already costs no more than its size.  Pairs whose sketches differ in more bits than linked sets can differ in
    shingles are left out at once, so that texts of few common words do not all become pairs.
    """
    placed = rare.join(roots, rare["doc_id"] == roots["node"], "left").select(rare["*"], F.coalesce("root", "doc_id").alias("root")).checkpoint()
    main = placed.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", "count").alias("main"), F.count("*").alias("roots"))
    placed = placed.join(main.where("roots > 1").checkpoint(), "key").join(sketches, "doc_id").withColumn("other", F.col("root") != F.col("main")).checkpoint()
    # The smaller text of a linked pair has enough left for a partner of its own size.
    one = placed.where(F.col("left") * (100 + percent) >= 2 * percent * F.col("size"))
    one = one.select("key", F.col("other").alias("side"), *(F.col(c).alias(f"{c}_1") for c in ("doc_id", "root", "size", "left", *ODD)))
    sides = F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    two = placed.select("key", F.explode(sides).alias("side"), "doc_id", "root", "size", "left", *ODD)
    enough = F.least("left", "left_1") * (100 + percent) >= percent * (F.col("size") + F.col("size_1"))
    differing = sum(F.bit_count(F.col(x).bitwiseXOR(F.col(f"{x}_1"))) for x in ODD)
    alike = differing * (100 + percent) <= (F.col("size") + F.col("size_1")) * (100 - percent)
    met = one.join(two, ["key", "side"]).where((F.col("root") != F.col("root_1")) & enough & alike)
    return met.select(F.least("doc_id", "doc_id_1").alias("a"), F.greatest("doc_id", "doc_id_1").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""

    def work(batches):
        for batch in batches:
            for rows, _, _ in slices([batch], "text_a"):
                sets = [shingle_sets(*flat(rows.column(c)), words) for c in ("text_a", "text_b")]
                row, key = (np.concatenate([s[k] for s in sets]) for k in (0, 1))
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                same = np.bincount(row[1:][(row[1:] == row[:-1]) & (key[1:] == key[:-1])], minlength=rows.num_rows)
                union = np.bincount(row, minlength=rows.num_rows) - same
                linked = pa.array((100 * same >= percent * union) & (same > 0))
                yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], ["a", "b"]).filter(linked)

    one, two = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.select("a", "b").join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(work, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root).

    Every round hangs the neighbours of a node on the smallest of them, first the larger ones, then the others, until
    nothing changes.  Each round's links are written to the shared folder.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = small.union(low.select("u", "m")).distinct().checkpoint()


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between texts whose shingle sets share ``percent`` of their union or more.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that links lead to, the own one included) and kept
    (doc_id is component_id).  Texts that are null or have no words are linked with nothing.  Rows that share a doc_id
    count as one document.  A row without a doc_id is linked with nothing, has no component_id and is kept.
    """
    ship_code(docs.sparkSession)
    least = percent / 100 - MARGIN
    signed = signatures(docs, words).checkpoint()
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("low").alias("low"), *(F.first(x).alias(x) for x in ODD))
    pairs = candidates(classes, least).checkpoint()
    rare = rare_shingles(docs.where("doc_id is not null"), words, percent).join(classes.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    met = rare.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key").checkpoint()
    rare = rare.join(met, "key", "left_semi").checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(rare.select("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").checkpoint()
    links = confirmed(pairs.where("hub"), texts, words, percent).checkpoint()
    roots = components(links)
    # Neighbours are compared only where the links so far do not join them yet.
    side = lambda x: roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}"))
    apart = pairs.where("not hub").join(side("a"), "a", "left").join(side("b"), "b", "left")
    apart = apart.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    more = confirmed(apart, texts, words, percent)
    roots = components(links.union(more))
    more = confirmed(pairs_apart(rare, roots, classes.select("doc_id", *ODD), percent), texts, words, percent)
    # Stored first, so that Spark can split the join where one set has very many copies.
    firsts = usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")).checkpoint()
    equal = usable.join(firsts, ["set_a", "set_b"])
    first = equal.groupBy("doc_id").agg(F.min("first_id").alias("first_id"), F.max("first_id").alias("last_id"))
    # A doc_id with several texts joins their groups.
    joined = first.where("first_id < last_id").select(F.col("first_id").alias("a"), F.col("last_id").alias("b"))
    roots = components(roots.toDF("a", "b").union(more).union(joined))
    placed = first.join(roots, first["first_id"] == roots["node"], "left").select("doc_id", F.coalesce("root", "first_id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles").join(placed, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
