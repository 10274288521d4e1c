"""Documents whose sets of word n-grams overlap almost wholly.

Two documents are linked when the Jaccard similarity of their sets reaches a
percentage. The join is exact and runs in three steps:

1. Blocking. Sets that may be linked differ in at most ``d`` n-grams, ``d`` following
   from their sizes. Each set is dealt by hash into more than ``d`` parts, so linked
   sets have equal parts, and a set may leave out its weakest ones: the strongest
   equal part is then still listed by both. A part is weak if few of its n-grams are
   rare, so that a passage found in many documents makes no block of them; the order of
   strength changes the blocks, never the links. Documents that list an equal part, also
   through others, form a block. Tasks settle equal parts within their slice of texts and
   pass on one document for each part, packed by range of keys, in a single exchange.
2. Signature trees. In a block, documents are leaves of a tree; each node has the
   OR of the bitmaps of n-grams below and the range of their set sizes. Two trees are
   walked together, and a pair of nodes whose largest possible overlap is too small
   is left with all below it. What remains is compared n-gram by n-gram.
3. Links become components. Pairs that links already connect need no comparison.

Documents with equal sets count as one. Blocks of any size are cut into tiles, pairs of chunks of bounded size. A tile of a
large block is compared alone and small blocks are compared together, so no task holds
a whole large block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.graph import components, least_ids
from tierwise.llm.storage import stored
from tierwise.llm.words import Words, cut_words, joined, lists, mixed, slices
from tierwise.sources.tables import read_table

SHINGLE = 3
PERCENT = 90
#: Sets and n-grams of a chunk.
CHUNK, CHUNK_GRAMS = 4000, 1 << 21
BAND = 1.4
BITMAP_BYTES = 512
FANOUT = 8
#: Keys that one task compares.
BUCKET_KEYS = 1 << 20
#: Counters that n-grams are dealt to by hash, and how many of them one task adds up.
COUNTERS, COUNTER_RANGE = 1 << 22, 1 << 16
#: Bits of the table that tells which rows may be in a block: 8 MB.
MEMBER_BITS = 1 << 26


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text and their texts, in order.

    A text with fewer words has its whole sequence as the only one.
    """
    names, firsts = words.hashes(), words.firsts()
    count = np.diff(firsts)
    grams = joined(names, 0, 7)
    for k in range(1, n):
        grams[:-k] = np.where(words.text_of[k:] == words.text_of[:-k],
                              joined(grams[:-k], names[k:], 7), grams[:-k])
    place = np.arange(len(names)) - firsts[words.text_of]
    own = (place == 0) | (place + n <= count[words.text_of])
    grams, text = grams[own], words.text_of[own]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], text[new]


def _counters(grams: np.ndarray) -> np.ndarray:
    return (mixed(grams + np.uint64(41)) >> np.uint64(42)).astype(np.int64)


def _count_grams(n: int):
    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in slices(batches):
            grams, _ = shingle_sets(cut_words(batch.column("text"), lower=True), n)
            total += np.bincount(_counters(grams), minlength=COUNTERS).astype(np.int32)
        if total.any():
            ranges = np.minimum(total, 255).astype(np.uint8).reshape(-1, COUNTER_RANGE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(ranges))), pa.array([r.tobytes() for r in ranges], pa.binary())],
                ["range", "counts"])
    return count_grams


def _high_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the counters far above the median of their range."""
    total, place = np.zeros(COUNTER_RANGE, np.int64), None
    for batch in batches:
        place = batch.column("range")[:1]
        for counts in batch.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint8)
    usual = np.median(total)
    high = np.packbits(total > usual + 5 * np.sqrt(usual) + 5)
    yield pa.RecordBatch.from_arrays([place, pa.array([high.tobytes()], pa.binary())], ["range", "high"])


def common_grams(texts: DataFrame, n: int) -> np.ndarray:
    """Whether the n-grams of each counter are common: one bit for each of ``COUNTERS``.

    Each task hands on one byte a counter, and the driver gets half a megabyte,
    whatever the number of texts.
    """
    counts = texts.mapInArrow(_count_grams(n), "range long, counts binary")
    high = np.zeros((COUNTERS // COUNTER_RANGE, COUNTER_RANGE // 8), np.uint8)
    for row in counts.groupBy("range").applyInArrow(_high_counters, "range long, high binary").collect():
        high[row["range"]] = np.frombuffer(row["high"], np.uint8)
    return high.ravel()


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(sizes, 1) + 0.5) / np.log(BAND)).astype(np.int64)


def _part_keys(grams: np.ndarray, text: np.ndarray, sizes: np.ndarray,
               percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which linked sets have one in common, and the text of each.

    A set is listed for its own band of sizes and for that of the largest set it
    could be linked with.
    """
    keys, owners = [], []
    counter = _counters(grams)
    rare = common[counter >> 3] >> (7 - (counter & 7)).astype(np.uint8) & 1 == 0
    own, next_ = _band(sizes), _band(sizes * 100 // percent)
    for band, listed in ((own, sizes > 0), (next_, (sizes > 0) & (next_ != own))):
        top = np.ceil(BAND ** (band + 1.0)).astype(np.int64)
        differ = 2 * top * (100 - percent) // (100 + percent)
        spare = (differ + 1) // 2
        parts = np.where(listed, differ + 1 + spare, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        mine = listed[text]
        of, gram = text[mine], mixed(grams[mine] + np.uint64(17))
        part = ((gram >> np.uint64(32)) * parts[of].astype(np.uint64)) >> np.uint64(32)
        slot = first[of] + part.astype(np.int64)
        strength = np.bincount(slot, minlength=first[-1])
        telling = np.bincount(slot[rare[mine]], minlength=first[-1])
        content = np.zeros(first[-1], np.uint64)
        np.add.at(content, slot, gram)
        owner = np.repeat(np.arange(len(sizes)), parts)
        content = joined(content, np.arange(first[-1]) - first[owner], 8)
        order = np.lexsort((content, strength, telling, owner))
        strong = order[np.arange(first[-1]) - first[owner] >= spare[owner]]
        keys.append(joined(content[strong], band[owner[strong]], 9))
        owners.append(owner[strong])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], owners[order]


def set_names(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set; 0 for an empty one."""
    total = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        total[full] = mixed(np.add.reduceat(mixed(grams + np.uint64(29)), at) + sizes[full].astype(np.uint64))
    return total.view(np.int64)


def _describe(n: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = cut_words(batch.column("text"), lower=True)
            grams, text = shingle_sets(words, n)
            sizes = np.bincount(text, minlength=words.n_texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()),
                 pa.array(set_names(grams, sizes))], ["doc_id", "row", "n_shingles", "node"])
    return describe


def _first_of_key(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One node for each key, and the links of the other nodes to it."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = nodes[new][np.cumsum(new) - 1] if len(keys) else nodes
    links = np.unique(np.stack([nodes, first], axis=1)[nodes != first], axis=0)
    return keys[new], nodes[new], links[:, 0], links[:, 1]


def _packed_keys(n: int, percent: int, buckets: int, common: np.ndarray):
    def packed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = cut_words(batch.column("text"), lower=True)
            grams, text = shingle_sets(words, n)
            sizes = np.bincount(text, minlength=words.n_texts)
            names = set_names(grams, sizes)
            keys, owners = _part_keys(grams, text, sizes, percent, common)
            keys, nodes, u, v = _first_of_key(keys, names[owners])
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            own, counts = np.unique(bucket, return_counts=True)
            # Links found here travel with the first pack.
            found = np.zeros(len(own), np.int64)
            found[:1] = len(u)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), *(lists(x, c, pa.int64()) for x, c in (
                    (keys.view(np.int64), counts), (nodes, counts), (u, found), (v, found)))],
                ["bucket", "keys", "nodes", "u", "v"])
    return packed_keys


def _key_links(table: pa.Table) -> pa.Table:
    keys, nodes, u, v = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "nodes", "u", "v"))
    _, _, more_u, more_v = _first_of_key(keys, nodes)
    return pa.table({"u": np.concatenate([u, more_u]), "v": np.concatenate([v, more_v])})


def keyed_sets(n: int, *kept: str):
    """The sets of texts whose ``node`` names them, with some columns of their rows."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = cut_words(batch.column("text"), lower=True)
            grams, text = shingle_sets(words, n)
            sizes = np.bincount(text, minlength=words.n_texts)
            out = pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("node", *kept)] + [lists(grams.view(np.int64), sizes, pa.int64())],
                ["node", *kept, "grams"])
            yield out.filter(pa.array(set_names(grams, sizes) == np.asarray(batch.column("node"))))
    return sets


class SignatureTree:
    """Levels of nodes over sets in order of size; level 0 holds the sets."""

    def __init__(self, sets: list[np.ndarray], numbers: np.ndarray):
        self.numbers = numbers
        sizes = np.array([len(sets[i]) for i in numbers])
        bits = np.zeros((len(numbers), BITMAP_BYTES * 8), bool)
        for row, i in enumerate(numbers):
            bits[row, sets[i] % np.uint64(BITMAP_BYTES * 8)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        # Several n-grams may share a bit: that many more can be common than bits are.
        hidden = sizes - np.bitwise_count(maps).sum(1)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FANOUT)
            _, low, high, hidden = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(hidden, at)))

    def pairs(self, other: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may be linked, some thousand at a time."""
        top = max(len(self.levels), len(other.levels)) - 1
        todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, a, b = todo.pop()
            mine, its = (t.levels[min(level, len(t.levels) - 1)] for t in (self, other))
            least = (mine[1][a] + its[1][b]) * percent
            fits = np.minimum(mine[2][a], its[2][b]) * (100 + percent) >= least
            a, b, least = a[fits], b[fits], least[fits]
            common = np.bitwise_count(mine[0][a] & its[0][b]).sum(1) + np.minimum(mine[3][a], its[3][b])
            fits = common * (100 + percent) >= least
            a, b = a[fits], b[fits]
            if not level:
                yield self.numbers[a], other.numbers[b]
                continue
            a, b = self._below(level, a, b, other)
            for k in range(0, len(a), 4096):
                todo.append((level - 1, a[k:k + 4096], b[k:k + 4096]))

    def _below(self, level: int, a: np.ndarray, b: np.ndarray, other: SignatureTree):
        step = np.arange(FANOUT)

        def children(tree: SignatureTree, x: np.ndarray) -> np.ndarray:
            if level >= len(tree.levels):
                return np.where(step == 0, x[:, None], -1)
            below = x[:, None] * FANOUT + step
            return np.where(below < len(tree.levels[level - 1][1]), below, -1)

        left = np.repeat(children(self, a), FANOUT, axis=1).ravel()
        right = np.tile(children(other, b), FANOUT).ravel()
        keep = (left >= 0) & (right >= 0)
        if self is other:
            keep &= left <= right
        return left[keep], right[keep]


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which any links between left and right connect."""
    label = np.arange(len(sets))
    found = []
    tree = SignatureTree(sets, left)
    other = tree if right is left else SignatureTree(sets, right)
    for a, b in tree.pairs(other, percent):
        while len(a):
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            for k, (x, y) in enumerate(zip(a, b)):
                same = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if same * (100 + percent) >= percent * (len(sets[x]) + len(sets[y])):
                    found.append((x, y))
                    label[label == label[y]] = label[x]
                    a, b = a[k + 1:], b[k + 1:]
                    break
            else:
                break
    return found


def _tile_links(percent: int):
    def tile_links(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        flat = table.column("grams").combine_chunks()
        values, at = np.asarray(flat.flatten()).view(np.uint64), np.asarray(flat.offsets)
        sets = [values[x:y] for x, y in zip(at - at[0], at[1:] - at[0])]
        tile = np.stack([table.column(c).to_numpy() for c in ("block", "i", "j")], axis=1)
        chunk = table.column("chunk").to_numpy()
        size = np.asarray([len(s) for s in sets])
        order = np.lexsort((size, *tile.T))
        cuts = np.flatnonzero((tile[order][1:] != tile[order][:-1]).any(1)) + 1
        out = []
        for rows in np.split(order, cuts):
            _, i, j = tile[rows[0]]
            left = rows[chunk[rows] == i]
            right = left if i == j else rows[chunk[rows] == j]
            if len(left) and len(right):
                own = np.concatenate([left, right]) if i != j else left
                near = [sets[k] for k in own]
                a = np.arange(len(left))
                b = a if i == j else np.arange(len(left), len(own))
                out += [(ids[own[x]], ids[own[y]]) for x, y in _links(near, a, b, percent)]
        return pa.table({"u": pa.array([x for x, _ in out], pa.int64()),
                         "v": pa.array([y for _, y in out], pa.int64())})
    return tile_links


def _perhaps_among(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Leave out most rows of ``docs`` whose ``row`` is not in ``members``, and none of the others.

    All tasks get a table of ``MEMBER_BITS`` bits at most, whatever the number of rows.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(MEMBER_BITS)) + 1
    bits = members.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    return (docs.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
            .where(found).select(*docs.columns))


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT,
                   chunk: int = CHUNK) -> DataFrame:
    """Group documents that links connect, directly or through others.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are not
    read. Returns ``doc_id, n_shingles, component_id`` for each input row, the last
    being the least id in its group. ``percent`` (75 to 99) is the least similarity.
    Case is ignored for A to Z. Null texts and texts without words have no n-grams,
    link with nothing and are their own group. Rows without an id take part; their
    group has the least id of the others, or null. Different texts under one id are
    judged apart, equal rows alike. Texts are read whole at any length. An empty table
    gives an empty one.
    """
    groups = similar_rows(docs.withColumn("row", F.xxhash64("doc_id", "text")), shingle, percent, chunk)
    return groups.select("doc_id", "n_shingles", "component_id")


def similar_rows(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, chunk: int = CHUNK) -> DataFrame:
    """As ``similar_groups`` for documents with a column ``row`` (long) that names each row.

    Equal rows may share a name. Returns ``row`` and ``group`` too, the same number for
    all rows of a group and null for rows without words.
    """
    if not 75 <= percent <= 99:
        raise ValueError("percent must be from 75 to 99")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "row")
    described = stored(docs.mapInArrow(
        _describe(shingle), "doc_id long, row long, n_shingles long, node long"), "shingle-counts")
    # A set lists a key for about half of its n-grams at the lowest percentage.
    listed = described.agg(F.sum("n_shingles")).first()[0] or 0
    packs = docs.select("text").mapInArrow(
        _packed_keys(shingle, percent, max(1, listed * 5 * (100 - percent) // 200 // BUCKET_KEYS),
                     common_grams(docs.select("text"), shingle)),
        "bucket long, keys array<long>, nodes array<long>, u array<long>, v array<long>")
    blocks = components(packs.groupBy("bucket").applyInArrow(_key_links, "u long, v long"))
    blocks = blocks.select("node", F.col("component").alias("block"))
    holders = described.where("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"), F.min("n_shingles").alias("size"))
    blocks = stored(blocks.join(holders, "node"), "blocks")
    sizes = blocks.groupBy("block").agg(F.greatest(
        F.ceil(F.count("*") / chunk), F.ceil(F.sum("size") / CHUNK_GRAMS)).cast("int").alias("chunks"))
    placed = blocks.join(sizes, "block").withColumn(
        "chunk", F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).cast("int"))
    # The list of blocks grows with the documents, so it is never sent to all tasks.
    sets = _perhaps_among(docs, blocks).join(placed.hint("merge"), "row").select("node", "block", "chunk", "chunks", "text").mapInArrow(
        keyed_sets(shingle, "block", "chunk", "chunks"), "node long, block long, chunk int, chunks int, grams array<long>")
    tiles = (stored(sets, "shingle-sets").dropDuplicates(["node"])
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumn("i", F.least("chunk", "with")).withColumn("j", F.greatest("chunk", "with")))
    held = blocks.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    packs = max(1, held[0] // chunk, held[1] // CHUNK_GRAMS)
    # Blocks of one chunk share a pack; every other tile is a group of its own.
    links = (tiles.withColumn("pack", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("block"), F.lit(packs))))
             .withColumn("large", F.when(F.col("chunks") > 1, F.col("block")))
             .select("pack", "large", "node", "block", "i", "j", "chunk", "grams")
             .groupBy("pack", "large", "i", "j").applyInArrow(_tile_links(percent), "u long, v long"))
    return least_ids(described, components(links))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))
