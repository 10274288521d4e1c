"""Packing documents into token sequences of equal length.

Documents are dealt at random into groups, and each group is packed on its own:
whole sequences are cut off long documents, what is left goes first-fit decreasing
into the first sequence with room for it. A tournament tree over the sequences' free
places finds that one in a logarithmic number of steps. As documents may be cut, the
emptiest sequences are then poured into the gaps of the others, and the last one is
cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.tokens import word_tokenizer
from tierwise.sources.tables import read_table

SEQUENCE = 4096
END_ID = 2
#: Text of one group; a longer document is a group's only large one.
GROUP_BYTES = 8 << 20
TOKENIZER_FILE = "word_bpe_49k.json"


class FreePlaces:
    """A tournament tree: each node knows the most free places of the bins below."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._most = [capacity] * (2 * self._leaves)

    def put(self, size: int) -> int:
        """Take ``size`` places in the first bin that has them, and return its number."""
        node = 1
        while node < self._leaves:
            node *= 2
            node += self._most[node] < size
        found = node - self._leaves
        self._most[node] -= size
        while node > 1:
            node //= 2
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])
        return found


def pack(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, size)`` that hold every token once."""
    full = [[(d, s, length)] for d, size in enumerate(sizes) for s in range(0, size - length + 1, length)]
    rest = sorted(((size % length, d) for d, size in enumerate(sizes) if size % length), reverse=True)
    bins: list[list[tuple[int, int, int]]] = [[] for _ in rest]
    tree = FreePlaces(len(rest), length)
    for size, d in rest:
        bins[tree.put(size)].append((d, sizes[d] - size, size))
    bins = sorted((b for b in bins if b), key=lambda b: -sum(p[2] for p in b))
    room = [length - sum(p[2] for p in b) for b in bins]
    to = 0
    while to < len(bins):
        if not room[to]:
            to += 1
        elif to == len(bins) - 1:
            break
        else:
            d, start, size = bins[-1].pop()
            part = min(size, room[to])
            bins[to].append((d, start, part))
            room[to] -= part
            if part < size:
                bins[-1].append((d, start + part, size - part))
            elif not bins[-1]:
                bins.pop()
                room.pop()
    if bins and room[-1]:
        bins += _powers_of_two(bins.pop())
    return full + bins


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    total, out = sum(p[2] for p in pieces), []
    pieces = pieces[::-1]
    while total:
        want = 1 << total.bit_length() - 1
        total -= want
        out.append([])
        while want:
            d, start, size = pieces.pop()
            part = min(size, want)
            out[-1].append((d, start, part))
            want -= part
            if part < size:
                pieces.append((d, start + part, size - part))
    return out


def _pack_group(path: str, length: int, end_id: int):
    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, sizes = word_tokenizer(path).encode(table.column("text").combine_chunks())
        ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id)).astype("<u4")
        sizes += 1
        first = np.cumsum(sizes) - sizes
        rows = [(d, start, size, number, offset)
                for number, pieces in enumerate(pack(sizes.tolist(), length))
                for (d, start, size), offset in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]))]
        doc, start, size, number, offset = (np.array(x, np.int64) for x in zip(*rows))
        group = table.column("group")[0].as_py()
        return pa.table({
            "doc_id": table.column("doc_id").take(pa.array(doc)), "start": start, "length": size,
            "ids": pa.array([ids[a:a + n].tobytes() for a, n in zip(first[doc] + start, size)], pa.binary()),
            "doc_tokens": sizes[doc],
            "sequence_id": (group << 32) + number, "offset": offset})
    return pack_group


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE,
                   end_id: int = END_ID, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Cut documents into pieces and place them in sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are not read.
    ``tokenizer`` is a file that every executor can read, by default one in the folder
    that TOKENIZER_DIR names. Returns for each piece ``doc_id, start, length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset``. Each document
    ends with ``end_id``, so null and empty texts have one token. Rows with equal or
    null ids are packed each on its own. Texts are read whole at any length. An empty
    table gives an empty one.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes + 1
    # Equal rows of different partitions go to different groups.
    return (docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(groups)))
            .groupBy("group").applyInArrow(
                _pack_group(path, length, end_id),
                "doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed; ids as their CRC-32."""
    out = pack_documents(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                      "doc_tokens", "sequence_id", "offset")
