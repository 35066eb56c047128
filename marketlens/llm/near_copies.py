"""Near-duplicate documents by SimHash fingerprints and an index of byte positions.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles, repeats included.  Two fingerprints that differ in at most four
bits share at least four of their eight bytes.  The inverted index lists
fingerprints under three positional bytes at a time, over the 20 position
triples of which any four positions contain one: far shorter lists than one
byte gives, and still no pair is missed.  Within a list, the shared positional
bytes of each pair are tallied, pairs below the guaranteed number dropped, and
the rest verified by their bit distance.

Equal fingerprints are compared once, and a list gives only the links that
connect its members, at most one per member, not all pairs.  A crowded list is
compared in parts that share a fourth byte, which gives at most five.

Defined cases: texts without words, null included, have fingerprint zero and
are linked like any other; repeated rows are copies of each other; an empty
table gives an empty result; a component of null ids has the id null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import saved, table
from marketlens.operators.graph import component_labels

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
BYTES = 8
# Longer lists are split by a fourth positional byte.
CROWDED = 1024


def position_triples() -> list[tuple[int, int, int]]:
    """20 triples of the eight byte positions such that any four positions contain one of them.

    The positions form three classes in a ring; a triple lies in one class, or
    has two positions in one class and the third in the next.
    """
    return [t for t in combinations(range(BYTES), 3)
            if any(sum(p % 3 == c for p in t) == 3 or (sum(p % 3 == c for p in t) == 2 and sum(p % 3 == (c + 1) % 3 for p in t) == 1)
                   for c in range(3))]


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit integer; only A to Z are lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(1, len(words) - shingle_words + 1)
    first = np.r_[0, ends[:-1] + 1][:count].tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(first[at:at + (1 << 16)], last[at:at + (1 << 16)])], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > count).view(">i8")[0])


def with_fingerprints(docs: DataFrame, keys: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keys`` of ``docs`` and the ``fingerprint`` of its ``text``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((simhash(t.as_py() or "", shingle_words) for t in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), prints], names=[*keys, "fingerprint"])

    schema = docs.select(*keys).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return docs.select(*keys, "text").mapInArrow(hashed, schema)


def connecting_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``most_bits`` differing bits that connect all fingerprints such links can connect.

    A fingerprint is only compared with those that nothing has reached yet, so a
    large group of near copies takes far fewer comparisons than it has pairs.
    """
    links, waiting, reached = [], prints, []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        this = reached.pop()
        differing = waiting ^ this
        shared_bytes = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = (shared_bytes >= BYTES - most_bits) & (np.bitwise_count(differing.view(np.uint64)) <= most_bits)
        if near.any():
            found = waiting[near]
            links += [(int(this), int(x)) for x in found]
            reached += list(found)
            waiting = waiting[~near]
    return links


def list_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """The connecting links of one list of the index, whose members share three positional bytes.

    Near ones share a fourth, so they meet in one of the parts of a crowded list.
    """
    places = prints.view(np.uint8).reshape(-1, BYTES)
    open_places = np.flatnonzero((places != places[0]).any(axis=0))
    # With fewer open places all members share four bytes already.
    if len(prints) <= CROWDED or len(open_places) < BYTES - 3:
        return connecting_links(prints, most_bits)
    links = []
    for place in open_places:
        order = np.argsort(places[:, place], kind="stable")
        for part in np.split(prints[order], np.flatnonzero(np.diff(places[order, place])) + 1):
            links += connecting_links(part, most_bits)
    return links


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``a, b``: links between the distinct values of ``fingerprint`` that connect all near ones."""
    if not 0 <= most_bits <= 4:
        raise ValueError("the index finds fingerprints that differ in at most 4 bits")
    byte = lambda p: F.shiftright("fingerprint", 8 * p).bitwiseAND(255)
    postings = [byte(i) + byte(j) * (1 << 8) + byte(k) * (1 << 16) + F.lit(n << 24) for n, (i, j, k) in enumerate(position_triples())]
    index = prints.select("fingerprint").distinct().select(F.explode(F.array(*postings)).alias("posting"), "fingerprint")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("posting", "fingerprint")])
            rows = np.concatenate([rest, rows], axis=1)
            # The last list may go on in the next batch.
            whole = np.searchsorted(rows[0], rows[0, -1])
            rest = rows[:, whole:]
            yield from batch_links(rows[:, :whole])
        yield from batch_links(rest)

    def batch_links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.flatnonzero(np.diff(rows[0], append=-1))
        first = np.r_[0, ends[:-1] + 1]
        links = [x for a, b in zip(first[ends > first], ends[ends > first] + 1) for x in list_links(rows[1, a:b], most_bits)]
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return index.repartition("posting").sortWithinPartitions("posting").mapInArrow(linked, "a long, b long")


def components(prints: DataFrame, representative: str, most_bits: int = MOST_BITS) -> DataFrame:
    """``fingerprint, component``: the smallest ``representative`` among all documents that links reach.

    ``prints`` (saved) has the columns ``fingerprint`` and ``representative``.
    """
    labels = component_labels(fingerprint_links(prints, most_bits), "a", "b")
    known = (prints.groupBy("fingerprint").agg(F.min(representative).alias("least"))
             .join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("label", F.coalesce("label", "fingerprint")))
    return (known.join(known.groupBy("label").agg(F.min("least").alias("component")), "label")
            .select("fingerprint", "component"))


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one of smallest ``doc_id``."""
    identity = F.struct("doc_id", F.xxhash64(*docs.columns).alias("content"))
    prints = saved(with_fingerprints(docs.withColumn("_identity", identity), ["_identity"], shingle_words))
    kept = components(prints, "_identity", most_bits).select(F.col("component").alias("_identity")).distinct()
    # Rows that are equal in every column can't be told apart: they are kept together and then made one.
    copies = saved(prints.join(kept, "_identity", "left_semi").groupBy("_identity").count()
                   .select(F.col("_identity.doc_id").alias("_id"), F.col("_identity.content").alias("_content"), F.col("count").alias("_copies")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(*docs.columns) == F.col("_content"))
    single = docs.join(copies.where("_copies = 1"), same, "left_semi")
    return single.unionByName(docs.join(copies.where("_copies > 1"), same, "left_semi").distinct())


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    prints = saved(with_fingerprints(table(spark, data_dir, "documents"), ["doc_id"]))
    return prints.join(components(prints, "doc_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
