"""Pack tokenised documents into fixed-length sequences by cutting-stock column generation.

Each document becomes full pieces of ``capacity`` tokens and one remainder, so
it is cut only where it is too long.  Lengths are rounded up to ``GRAIN`` tokens,
and how many pieces there are of each length is all that the packing plan
depends on: a linear program over patterns (multisets of lengths that fit one
sequence) whose columns a knapsack dynamic program prices.
Rounded down, the patterns serve most pieces; the few left over, at most a
basis of patterns, go where they fit best.  Pieces are then numbered within
their length, and the plan says which sequence and offset each number has.

The plan's size depends on ``capacity`` alone, so it is worked out on the
driver and sent to all tasks.  Defined cases: null and empty texts are the end
token alone; repeated rows are packed each; an empty table gives an empty
result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import numbered, saved, table
from marketlens.llm.token_counts import merge_table, small_batches, vocabulary_text
from marketlens.session import scratch_path

CAPACITY = 1024
END_TOKEN = 0
# The linear program ends once it needs at most this part more sequences than its optimum.
GAP = 0.002
# Lengths a few tokens apart count as one; finer grains save little padding and slow the program down.
GRAIN = 8


def best_pattern(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths within ``capacity``, and how often it holds each length."""
    worth = np.zeros(capacity + 1)
    worth[lengths] = values
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for c in range(1, capacity + 1):
        total = worth[1:c + 1] + best[c - 1::-1] if c > 1 else worth[1:2]
        last[c] = total.argmax() + 1
        best[c] = total[last[c] - 1]
    counts, c = np.zeros(capacity + 1), capacity
    while c > 0 and best[c] > 0:
        counts[last[c]] += worth[last[c]] > 0
        c -= last[c]
    return best[capacity], counts[lengths]


def fractional_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, for nearly the fewest sequences."""
    patterns = np.diag(capacity // lengths).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    uses = inverse @ demand
    least = lengths @ demand / capacity
    while True:
        # Repeated updates lose precision, which a Newton step now and then restores.
        for _ in range(500):
            value, pattern = best_pattern(inverse.sum(axis=0), lengths, capacity)
            # No plan uses fewer sequences than these prices, scaled to fit every pattern, are worth.
            least = max(least, uses.sum() / value)
            if uses.sum() <= (1 + GAP) * least:
                return patterns, np.maximum(uses, 0)
            change = inverse @ pattern
            with np.errstate(divide="ignore", invalid="ignore"):
                limit = np.where(change > 1e-7, uses / change, np.inf)
            out = limit.argmin()
            step = max(limit[out], 0)
            uses -= step * change
            uses[out] = step
            patterns[:, out] = pattern
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        error = np.eye(len(lengths)) - np.einsum("ij,jk->ik", patterns, inverse)
        inverse += np.einsum("ij,jk->ik", inverse, error)
        uses = inverse @ demand


def best_fit(left: dict[int, int], capacity: int) -> list[list[int]]:
    """Sequences of lengths for the pieces left over, longest first, each where it leaves the least room."""
    rooms: dict[int, list[list[int]]] = {}
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            room = min((r for r, open_ in rooms.items() if r >= length and open_), default=None)
            sequence = rooms[room].pop() if room is not None else []
            sequence.append(length)
            rooms.setdefault((capacity if room is None else room) - length, []).append(sequence)
    return [s for open_ in rooms.values() for s in open_]


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are of each.

    A row sends the pieces of ``length`` numbered from ``first`` up to the next row's ``first``
    to consecutive sequences from ``sequence`` on, in ``place`` of the sequence's pieces.
    """
    if not counts:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("length", "first", "sequence", "place")})
    lengths = np.array(sorted(counts))
    demand = np.array([counts[n] for n in lengths.tolist()], float)
    patterns, uses = fractional_patterns(lengths, demand, capacity)
    whole = np.floor(uses + 1e-9).astype(np.int64)
    runs = []
    left = demand.astype(np.int64)
    for pattern, times in zip(patterns.T.astype(np.int64), whole):
        # Rounding errors must not serve more pieces than there are.
        times = min([times, *(left[pattern > 0] // pattern[pattern > 0])])
        if times > 0:
            runs.append((np.repeat(lengths, pattern)[::-1].tolist(), int(times)))
            left -= times * pattern
    runs += [(s, 1) for s in best_fit(dict(zip(lengths.tolist(), left.tolist())), capacity)]
    rows, sequence, served = [], 0, dict.fromkeys(counts, 0)
    for pieces, times in runs:
        for place, length in enumerate(pieces):
            # A pattern may hold a length more than once; each time serves as many pieces.
            rows.append((length, served[length], sequence, place))
            served[length] += times
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "place"]).sort_values(["length", "first"], ignore_index=True)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens``: each document's tokens and an end token, in pieces.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = merge_table(held.value)
        for batch in batches:
            for part, texts in small_batches(batch):
                symbols, counts = tokens.encode(texts)
                ids = np.insert(symbols, np.cumsum(counts), END_TOKEN).astype("<u4")
                sizes = counts + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, sizes[doc] - start)
                ends = np.r_[0, np.cumsum(length) * 4].astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), data, pa.array(sizes[doc])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``.

    ``pieces`` is saved and has a distinct integer ``piece`` and a ``length`` from 1 to ``capacity``.

    Pieces lie in their sequence without gaps from 0; what is left of ``capacity`` is padding.
    Pieces of the same length take their places in order of ``piece``.
    """
    if capacity % GRAIN:
        raise ValueError(f"the capacity must be a multiple of {GRAIN}")
    grains = F.ceil(F.col("length") / GRAIN)
    counts = {r["n"]: r["count"] for r in pieces.groupBy(grains.alias("n")).count().collect()}
    plan = packing_plan(counts, capacity // GRAIN)
    held = pieces.sparkSession.sparkContext.broadcast({c: plan[c].to_numpy(np.int64) for c in plan})

    @F.pandas_udf("sequence_id long, place long")
    def assigned(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        rows = held.value
        # One sorted key for both; there are far fewer than 2 ** 43 pieces of a length.
        keys, wanted = (rows["length"] << 43) + rows["first"], (length.to_numpy() << 43) + number.to_numpy()
        at = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": rows["sequence"][at] + number.to_numpy() - rows["first"][at], "place": rows["place"][at]})

    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered(pieces.drop("sequence_id", "offset").withColumn("_grains", grains), ["_grains"], "_number", "piece", 33)
            .withColumn("_to", assigned("_grains", "_number"))
            .withColumns({"sequence_id": F.col("_to.sequence_id"), "_place": F.col("_to.place")})
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .drop("_grains", "_number", "_to", "_place"))


def packed(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences of ``docs`` (``doc_id, text``), a row per piece, with its token ids.

    The ids are written once to the shared checkpoint folder and moved once, to
    their place; planning moves numbers only.
    """
    path = scratch_path(docs.sparkSession, "token-pieces")
    (token_pieces(docs, vocabulary, capacity).withColumn("piece", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    pieces = docs.sparkSession.read.parquet(path)
    return pieces.join(pack(pieces.select("piece", "length"), capacity).drop("length"), "piece").select(
        "sequence_id", "offset", "doc_id", "start", "length", "ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence, offset and token checksum of every piece of every document."""
    pieces = token_pieces(table(spark, data_dir, "documents"), vocabulary_text())
    return pack(saved(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                    F.monotonically_increasing_id().alias("piece"))))
