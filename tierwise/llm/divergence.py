"""How far the word use of a language's sources differs, and in which terms.

The texts are read twice. The first pass counts in how many documents each term stands
and keeps the terms of at least a few. These are hashed perfectly, in shards of bounded
size that Spark tasks build and all tasks receive. The second pass then adds up each
group's terms in a dense array, one number a slot; the stored keys turn other words away.
All figures are whole numbers, so results don't depend on the order of summation.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm.perfect_hash import PerfectHash
from tierwise.llm.storage import stored
from tierwise.llm.words import Words, cut_words, slices, strings
from tierwise.sources.tables import read_table

MIN_DOCS = 3
TOP_TERMS = 200
#: Shares of a group's words are counted in parts of a billion.
SCALE = 1_000_000_000
SHARD_TERMS = 50_000
#: Hashes sent to the tasks at once; a larger vocabulary takes more passes over the texts.
BROADCAST_BYTES = 64 << 20
#: Slots that a task counts in before it hands on what it has.
CELLS = 8_000_000

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
_TERM_BYTE = np.zeros(256, bool)
_TERM_BYTE[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _terms(texts: pa.Array) -> Words:
    return cut_words(texts, lower=True, word_byte=_TERM_BYTE)


def _numbered(*columns: pa.Array) -> tuple[list[tuple], np.ndarray]:
    """The distinct rows of some short text columns, and each row's number among them."""
    rows = list(zip(*(c.to_pylist() for c in columns)))
    known = {row: i for i, row in enumerate(dict.fromkeys(rows))}
    return list(known), np.array([known[r] for r in rows], np.int64)


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order, and how often each occurs."""
    codes = np.sort(codes)
    at = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[at], np.diff(np.append(at, len(codes)))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = _terms(batch.column("text"))
        _, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if not len(first):
            continue
        langs, lang = _numbered(batch.column("lang"))
        once, _ = _counted(words.text_of * len(first) + number)
        code, docs = _counted(lang[once // len(first)] * len(first) + once % len(first))
        yield pa.RecordBatch.from_arrays(
            [pa.array([langs[i][0] for i in code // len(first)], pa.string()),
             strings(words, first[code % len(first)]), pa.array(docs, pa.int64())], ["lang", "term", "docs"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = _terms(batch.column("term")).hashes()
        part = prints % np.asarray(batch.column("parts")).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(part.astype(np.int64) + np.asarray(batch.column("first"))),
             batch.column("term"), pa.array(prints.view(np.int64))], ["lang", "shard", "term", "print"])


def _hash_shard(table: pa.Table) -> pa.Table:
    made = PerfectHash(table.column("term").combine_chunks(), table.column("print").to_numpy().view(np.uint64))
    return pa.table({"lang": table.column("lang")[:1], "shard": table.column("shard")[:1],
                     "terms": pa.array([table.num_rows], pa.int64()),
                     "hash": pa.array([pickle.dumps(made)], pa.binary())})


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, made in zip(*(batch.column(c).to_pylist() for c in ("shard", "hash"))):
            keys = pickle.loads(made).keys
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), shard)), pa.array(np.arange(len(keys))), keys], ["shard", "slot", "term"])


def _recount(hashes: Broadcast):
    """Occurrences of each known term in each group, by slot."""
    def flush(dense: dict) -> Iterator[pa.RecordBatch]:
        for (source, shard), counts in dense.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(source, pa.string()), len(slot)), pa.array(np.full(len(slot), shard)),
                 pa.array(slot), pa.array(counts[slot])], ["source", "shard", "slot", "n"])
        dense.clear()

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense, cells = {}, 0
        for batch in slices(batches):
            words = _terms(batch.column("text"))
            prints, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
            if not len(first):
                continue
            terms = strings(words, first)
            groups, group = _numbered(batch.column("lang"), batch.column("source"))
            code, n = _counted(group[words.text_of] * len(first) + number)
            cuts = np.searchsorted(code, np.arange(len(groups) + 1) * len(first))
            found: dict[int, np.ndarray] = {}
            for g, (lang, source) in enumerate(groups):
                start, parts, known = hashes.value.get(lang, (0, 1, {}))
                term, times = code[cuts[g]:cuts[g + 1]] - g * len(first), n[cuts[g]:cuts[g + 1]]
                for shard, made in known.items():
                    if shard not in found:
                        found[shard] = np.full(len(first), -1, np.int64)
                        mine = np.flatnonzero(prints % np.uint64(parts) == shard - start)
                        found[shard][mine] = made.slots(terms.take(pa.array(mine)), prints[mine])
                    slot = found[shard][term]
                    if (source, shard) not in dense:
                        if cells > CELLS:
                            yield from flush(dense)
                            cells = 0
                        dense[source, shard] = np.zeros(len(made.keys), np.int64)
                        cells += len(made.keys)
                    dense[source, shard][slot[slot >= 0]] += times[slot >= 0]
        yield from flush(dense)
    return recount


def _counts(docs: DataFrame, hashed: DataFrame, langs: dict[str, tuple[int, int]]) -> DataFrame:
    """``source, shard, slot, n``: one pass over the texts for each bounded set of shards."""
    spark = docs.sparkSession
    rounds, used = [[]], 0
    for row in hashed.select("shard", F.length("hash").alias("bytes")).orderBy("shard").collect():
        if rounds[-1] and used + row.bytes > BROADCAST_BYTES:
            rounds.append([])
            used = 0
        rounds[-1].append(row.shard)
        used += row.bytes
    total = None
    for shards in rounds:
        known: dict[str, tuple[int, int, dict]] = {}
        for row in hashed.where(F.col("shard").between(shards[0], shards[-1]) if shards else F.lit(False)).collect():
            known.setdefault(row.lang, (*langs[row.lang], {}))[2][row.shard] = pickle.loads(row.hash)
        sent = spark.sparkContext.broadcast(known)
        counts = docs.mapInArrow(_recount(sent), "source string, shard long, slot long, n long")
        counts = stored(counts.groupBy("shard", "slot", "source").agg(F.sum("n").alias("n")), "slot-counts")
        sent.destroy()
        total = counts if total is None else total.unionByName(counts)
    return total


def _share(n: Column) -> Column:
    """Parts of a billion that a term with ``n`` occurrences has, each term counted once more."""
    wide = "decimal(38,0)"
    return F.lit(1) + F.call_function("div", (n.cast(wide) + 1).cast("decimal(27,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                                      (F.col("total") + F.col("vocabulary")).cast(wide))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Sum of the gaps over one shard's terms, for each two sources of the language."""
    sources = groups.column("source").to_pylist()
    number = {s: i for i, s in enumerate(sources)}
    row = np.array([number[s] for s in counts.column("source").to_pylist()], np.int64)
    slot, share = counts.column("slot").to_numpy(), counts.column("share").to_numpy()
    order = np.argsort(slot, kind="stable")
    row, slot, share = row[order], slot[order], share[order]
    terms, absent = groups.column("terms")[0].as_py(), groups.column("absent").to_numpy()
    total = np.zeros((len(sources), len(sources)), np.int64)
    step = max(1, 1_000_000 // len(sources))
    for start in range(0, terms, step):
        a, b = np.searchsorted(slot, [start, start + step])
        shares = np.repeat(absent[:, None], min(step, terms - start), axis=1)
        shares[row[a:b], slot[a:b] - start] = share[a:b]
        for i, own in enumerate(shares):
            gap = own - shares
            total[i] += (gap * gap // shares).sum(1)
    i, j = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.repeat(groups.column("lang")[0], len(i)),
                     "source": pa.array([sources[k] for k in i], pa.string()),
                     "item": pa.array([sources[k] for k in j], pa.string()), "value": pa.array(total[i, j])})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"),
                       F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of each language's sources with one another and with the language.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns are not read, and
    nulls in these three count as empty text. A language keeps the terms that stand in
    ``min_docs`` of its documents. With shares p and q of a term, in parts of a billion
    and smoothed by one occurrence of each term, its gap is (p - q)^2 / q, rounded down.

    Returns ``lang, source, part, item, value, rank`` with two parts for each source:
    ``pair`` has every other source of the language and the sum of gaps to it over all
    terms, and ``term`` the ``top`` terms that the source uses more than its language does.
    Ties go to the lesser item. Repeated rows count each time; texts are read whole at
    any length. Languages without terms have pairs of value 0; an empty table gives an
    empty one.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    groups = stored(docs.groupBy("lang", "source").agg(F.count("*").alias("docs")), "groups")
    vocabulary = stored(docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
                        .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs),
                        "vocabulary")
    # One row a language.
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("vocabulary")).withColumn(
        "parts", F.ceil(F.col("vocabulary") / SHARD_TERMS))
    sizes = stored(sizes.withColumn("first", F.sum("parts").over(Window.orderBy("lang")) - F.col("parts")), "languages")
    hashed = stored(vocabulary.join(sizes, "lang").select("lang", "term", "parts", "first")
                    .mapInArrow(_shards, "lang string, shard long, term string, print long").groupBy("shard")
                    .applyInArrow(_hash_shard, "lang string, shard long, terms long, hash binary"), "perfect-hashes")
    counts = (_counts(docs, hashed, {r.lang: (r.first, r.parts) for r in sizes.collect()})
              .join(hashed.select("lang", "shard"), "shard"))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "vocabulary"))), "groups")
    shares = stored(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "shard", "slot", "n", _share(F.col("n")).alias("share")), "shares")

    of_shard = groups.where("vocabulary > 0").join(hashed.select("lang", "shard", "terms"), "lang").select(
        "lang", "shard", "source", "terms", _share(F.lit(0)).alias("absent"))
    sums = (shares.select("shard", "source", "slot", "share").groupBy("shard")
            .cogroup(of_shard.groupBy("shard"))
            .applyInArrow(_pair_sums, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0))))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("vocabulary").alias("vocabulary"))
    terms = (shares.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n")).join(whole, "lang")
             .select("shard", "slot", _share(F.col("n")).alias("usual"))
             .join(hashed.select("shard", "hash").mapInArrow(_slots, "shard long, slot long, term string"), ["shard", "slot"]))
    telling = (shares.join(terms, ["shard", "slot"]).where("share > usual")
               .select("lang", "source", F.col("term").alias("item"), _gap(F.col("share"), F.col("usual")).alias("value")))
    return _ranked(pairs, "pair").unionByName(_ranked(telling, "term").where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language and the terms that set each apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))
