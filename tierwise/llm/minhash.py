"""Near-duplicate documents through MinHash signatures, with every link confirmed.

1. Each document's set of word n-grams gets a signature of minima under many hash
   functions, cut into bands. Sets that share a band are candidates. The number of bands
   follows from the chosen probability of missing a pair at the least similarity.
2. A pair's signatures are compared in batches. After each batch the matches so far
   give a posterior for the similarity, and the pair is dropped once it reaches the
   threshold with less than that same probability.
3. Survivors are compared on their full sets.

Documents with equal sets count as one. In each band bucket, all others are first
compared with one document; what that links needs no further comparison. Only documents
that are still apart are compared among each other, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.graph import components, least_ids
from tierwise.llm.similar import keyed_sets, set_names, shingle_sets
from tierwise.llm.storage import stored
from tierwise.llm.words import cut_words, joined, lists, mixed, slices
from tierwise.sources.tables import read_table

SHINGLE = 4
PERCENT = 80
#: Probability of missing a pair at the least similarity, in the bands and again in the comparison.
MISS = 1e-6
ROWS = 5
BATCH = 32
CHUNK = 2000


def band_count(percent: int, miss: float = MISS) -> int:
    """Bands of ``ROWS`` minima that a pair at the threshold misses altogether with probability ``miss``."""
    return ceil(log(miss) / log(1 - (percent / 100) ** ROWS))


def least_matches(size: int, percent: int, miss: float = MISS) -> list[tuple[int, int]]:
    """``(compared, matches)``: a pair with fewer matches among so many minima is dropped.

    With a uniform prior, the similarity after ``m`` matches of ``n`` is at least ``t``
    with the probability that ``n + 1`` draws at ``t`` give ``m`` successes or fewer.
    """
    t, out = percent / 100, []
    for n in [*range(BATCH, size, BATCH), size]:
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def signatures(grams: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """``n`` minima for each set that isn't empty, one row a set."""
    at = np.concatenate([[0], np.cumsum(sizes[sizes > 0])[:-1]]).astype(np.int64)
    folded = (grams >> np.uint64(32)).astype(np.uint32)
    factors = mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32) | np.uint32(1)
    return np.stack([np.minimum.reduceat(folded * f, at) for f in factors], axis=1)


def _sign(n: int, bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = cut_words(batch.column("text"), lower=True)
            grams, text = shingle_sets(words, n)
            sizes = np.bincount(text, minlength=words.n_texts)
            full = np.flatnonzero(sizes)
            keys, marks = np.zeros(0, np.int64), [None] * len(sizes)
            if len(full):
                minima = signatures(grams, sizes, bands * ROWS)
                rows = minima.reshape(len(full), bands, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands))
                for k in range(ROWS):
                    key = joined(key, rows[:, :, k], 11)
                keys = key.ravel().view(np.int64)
                low = (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                for row, i in enumerate(full):
                    marks[i] = low[row].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(set_names(grams, sizes)),
                 pa.array(marks, pa.binary()), lists(keys, np.where(sizes > 0, bands, 0), pa.int64())],
                ["doc_id", "row", "n_shingles", "node", "marks", "keys"])
    return sign


def _matrix(marks: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(marks), size)


def _likely(limits: list[tuple[int, int]]):
    """Drop pairs batch by batch of their signatures."""
    size = limits[-1][0]

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _matrix(batch.column("marks_u"), size), _matrix(batch.column("marks_v"), size)
            left, matches, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
            for n, least in limits:
                matches = matches + (a[left, done:n] == b[left, done:n]).sum(1)
                left, matches, done = left[matches >= least], matches[matches >= least], n
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(left)) for c in ("u", "v")], ["u", "v"])
    return likely


def _likely_in_tile(table: pa.Table, limits: list[tuple[int, int]], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Likely pairs of rows in one bucket that no link connects yet, some at a time."""
    marks = _matrix(table.column("marks").combine_chunks(), limits[-1][0])
    group, sizes, key, chunk, i, j = (
        table.column(c).to_numpy() for c in ("component", "n_shingles", "key", "chunk", "i", "j"))
    order = np.argsort(key, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        left = rows[chunk[rows] == i[rows]]
        right = left if i[rows[0]] == j[rows[0]] else rows[chunk[rows] == j[rows]]
        for k in range(0, len(left), 64):
            a, b = np.repeat(left[k:k + 64], len(right)), np.tile(right, len(left[k:k + 64]))
            small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            fits = (group[a] < group[b]) if right is left else (group[a] != group[b])
            fits &= small * 100 >= large * percent
            a, b = a[fits], b[fits]
            matches, done = np.zeros(len(a), np.int64), 0
            for n, least in limits:
                matches = matches + (marks[a, done:n] == marks[b, done:n]).sum(1)
                fits = matches >= least
                a, b, matches, done = a[fits], b[fits], matches[fits], n
            yield a, b


def _tile_nodes(limits: list[tuple[int, int]], percent: int):
    """Documents of a tile that are in a likely pair."""
    def tile_nodes(table: pa.Table) -> pa.Table:
        paired = np.zeros(len(table), bool)
        for a, b in _likely_in_tile(table, limits, percent):
            paired[a] = paired[b] = True
        return table.select(["place", "node"]).filter(pa.array(paired)).group_by(["place", "node"]).aggregate([])
    return tile_nodes


def _tile_links(limits: list[tuple[int, int]], percent: int):
    """Compare the full sets of a tile's likely pairs, but for those that its earlier links connect."""
    def tile_links(table: pa.Table) -> pa.Table:
        node, flat = table.column("node").to_numpy(), table.column("grams").combine_chunks()
        values, at = np.asarray(flat.flatten()), np.asarray(flat.offsets)
        grams = [values[x:y] for x, y in zip(at - at[0], at[1:] - at[0])]
        known, group = np.unique(table.column("component").to_numpy(), return_inverse=True)
        above, group, links = list(range(len(known))), group.tolist(), []

        def root(x: int) -> int:
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        for pairs in _likely_in_tile(table, limits, percent):
            for a, b in zip(*(rows.tolist() for rows in pairs)):
                top, other = root(group[a]), root(group[b])
                if top == other:
                    continue
                both = len(np.intersect1d(grams[a], grams[b], assume_unique=True))
                if both * (100 + percent) >= (len(grams[a]) + len(grams[b])) * percent:
                    above[top] = other
                    links.append((node[a], node[b]))
        return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})
    return tile_links


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity."""
    for end in ("u", "v"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("grams").alias(f"grams_{end}")), end)
    both = F.size(F.array_intersect("grams_u", "grams_v")).cast("long")
    total = F.size("grams_u").cast("long") + F.size("grams_v")
    return pairs.where(both * (100 + percent) >= total * percent).select("u", "v")


def _labelled(live: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one group; buckets with equal members are kept once."""
    labelled = live.join(groups.withColumnRenamed("component", "label"), "node", "left").select(
        "key", "node", F.coalesce("label", "node").alias("component"))
    buckets = labelled.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("print")).where("low < high")
    once = buckets.groupBy("low", "high", "members", "print").agg(F.min("key").alias("key"))
    return labelled.join(once.select("key", "members", "low", "high"), "key")


def resembling_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT,
                      miss: float = MISS, chunk: int = CHUNK) -> DataFrame:
    """Group documents that links connect, directly or through others.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are not read.
    Two documents link if their sets of word n-grams have a Jaccard similarity of
    ``percent`` or more; each such pair is overlooked with a probability of at most
    about twice ``miss``, and no other pair ever links. Returns ``doc_id, n_shingles,
    component_id, kept`` for each input row: the size of the set, the least id in the
    group, and whether it is the row's own. Case is ignored for A to Z. Null texts and
    texts without words have no n-grams, link with nothing and are kept. Rows without
    an id take part; their group has the least id of the others, or null. Different
    texts under one id are judged apart, equal rows alike. Texts are read whole at any
    length. An empty table gives an empty one.
    """
    bands = band_count(percent, miss)
    limits = least_matches(bands * ROWS, percent, miss)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    signed = stored(docs.mapInArrow(
        _sign(shingle, bands), "doc_id long, row long, n_shingles long, node long, marks binary, keys array<long>"), "signatures")
    nodes = stored(signed.where("n_shingles > 0").select("node", "row", "n_shingles", "marks", "keys")
                   .dropDuplicates(["node"]), "distinct-sets")
    listed = nodes.select("node", F.explode("keys").alias("key"))
    shared = listed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    live = stored(listed.join(shared.select("key", "first"), "key"), "buckets")

    # The list of candidates grows with the documents, so it is never sent to all tasks.
    holders = nodes.select("node", "row").join(live.select("node").distinct().hint("merge"), "node")
    sets = stored(docs.join(holders.hint("merge"), "row").select("node", "text")
                  .mapInArrow(keyed_sets(shingle), "node long, grams array<long>").dropDuplicates(["node"]), "shingle-sets")
    marks = nodes.select("node", "marks")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for end in ("u", "v"):
            pairs = pairs.join(marks.select(F.col("node").alias(end), F.col("marks").alias(f"marks_{end}")), end)
        return stored(_confirmed(pairs.mapInArrow(_likely(limits), "u long, v long"), sets, percent), "links")

    links = confirmed(live.where("node != first").select(F.col("first").alias("u"), F.col("node").alias("v")).distinct())
    groups = components(links)
    apart = stored(_labelled(live, groups), "still-apart")
    for turn in count():
        # Compare with one more document of another group as long as that connects many.
        ends = apart.groupBy("key").agg(F.min(_of("low", turn)).alias("a"), F.min(_of("high", turn)).alias("b"))
        pairs = apart.join(ends, "key").select(
            "node", F.when(F.col("component") == F.col("low"), F.col("b.node")).otherwise(F.col("a.node")).alias("other"))
        more = confirmed(pairs.select(F.least("node", "other").alias("u"), F.greatest("node", "other").alias("v")).distinct())
        before, found = apart.count(), not more.isEmpty()
        if found:
            links = links.unionByName(more)
            groups = components(links)
            apart = stored(_labelled(live, groups), "still-apart")
        if not found or apart.count() * 2 > before:
            break

    tiles = (apart.join(nodes.select("node", "n_shingles", "marks"), "node")
             .withColumn("chunks", F.ceil(F.col("members") / chunk).cast("int"))
             .withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumn("i", F.least("chunk", "with")).withColumn("j", F.greatest("chunk", "with")))
    packs = max(1, apart.count() // chunk)
    # Small buckets share a place; every tile of a larger one has its own.
    place = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("key"), F.lit(packs))).otherwise(F.xxhash64("key", "i", "j"))
    tiles = tiles.withColumn("place", place).drop("members", "low", "high", "chunks", "with")
    # Only documents in a likely pair bring their whole sets.
    needed = stored(tiles.groupBy("place").applyInArrow(_tile_nodes(limits, percent), "place long, node long"), "likely")
    last = (tiles.join(needed, ["place", "node"]).join(sets, "node")
            .groupBy("place").applyInArrow(_tile_links(limits, percent), "u long, v long"))
    groups = components(links.unionByName(stored(last, "links")))

    rows = least_ids(signed.select("doc_id", "n_shingles", "node"), groups)
    return rows.select("doc_id", "n_shingles", "component_id",
                       F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _of(end: str, turn: int) -> Column:
    """The member of the lowest or highest group of a bucket that comes first by hash."""
    return F.when(F.col("component") == F.col(end), F.struct(F.xxhash64("node", F.lit(turn)).alias("h"), F.col("node")))


def resembling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which document stands for it."""
    return resembling_groups(read_table(spark, data_dir, "documents"))
