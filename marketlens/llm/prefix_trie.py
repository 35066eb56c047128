"""A trie over conversations that are put together from others, without building their texts.

A rebuilt conversation is the head of one conversation and the tail of another.
A sequence of turns has the fingerprint ``sum(x[i] * base ** i)`` over its turns' hashes
``x``, modulo a prime, and these compose: that of a joined sequence
follows from those of its parts and their lengths, and a tail's from the
whole's and the head's.  So every rebuilt prefix gets its fingerprint from sums
over the original turns, and a prefix holds no text, only a reference to its last turn.

Equal fingerprints are verified: turns with equal hashes must have equal texts,
and the prefixes of a node must have equal parents and refer to equal turns.  If any
does not, all is worked out anew with other hashes.

Sums within a node, down a conversation and into subtrees are taken in parts
that are then added up, so neither a very common beginning nor a very long conversation
has to fit one task.  A node's subtree is summed over its members: each node
counts with its smallest member only, at its depth.

Defined cases: null roles and texts are empty; turns are ordered by number with
null first, ties by role and text; repeated rows are turns of their own;
an empty table gives no nodes; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import saved, table

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 69_069, 1_664_525)
# Rows of one conversation or node that are summed together: 2 to this power.
CHUNK_BITS = 10
MOST_HEAD = 5
SALTS = 64


def times(a: Column, b: Column) -> Column:
    """The product modulo the prime; both factors are below it."""
    return a * b % PRIME


def power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo the prime, for exponents from 0 to 2 ** 32 - 1, from the powers of each byte."""
    result = F.lit(1).cast("long")
    for shift in (0, 8, 16, 24):
        powers = F.lit([pow(base, k << shift, PRIME) for k in range(256)]).cast("array<long>")
        result = times(result, F.get(powers, F.shiftright(exponent, shift).bitwiseAND(255).cast("int")))
    return result


def running(rows: DataFrame, group: str, chunk: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums within ``group``, in the order of ``chunk`` and then ``order``.

    Each chunk is summed by itself and then gets the sums of the chunks before it.
    """
    within = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_chunk", chunk)
    firsts = (placed.groupBy(group, "_chunk").agg(*(F.sum(value).alias(f"_{name}") for name, value in sums.items()))
              .select(group, "_chunk", *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums)))
    return (placed.withColumns({name: F.sum(value).over(within) for name, value in sums.items()}).join(firsts, [group, "_chunk"])
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop("_chunk", *(f"_{name}" for name in sums)))


def turn_hashes(seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed + i), "role", "text"), F.lit(PRIME)).alias(f"x{i}") for i in range(len(BASES))]


def turn_chain(turns: DataFrame, seed: int) -> DataFrame:
    """The turns in order: ``conv_id, at`` (from 1), ``x`` (hashes), ``chars`` and ``f``, the fingerprint up to the turn."""
    # Null turns come first, before the smallest number there can be.
    chunk = F.coalesce(F.shiftright(F.col("turn").cast("long"), CHUNK_BITS), F.lit(-1 << 62))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    numbered = running(turns, "conv_id", chunk, order, {"at": F.lit(1)})
    lanes = range(len(BASES))
    hashed = numbered.select("conv_id", "at", F.char_length("text").cast("long").alias("chars"), *turn_hashes(seed))
    summed = running(hashed, "conv_id", F.shiftright("at", CHUNK_BITS), [F.col("at")],
                     {f"f{i}": times(F.col(f"x{i}"), power(BASES[i], F.col("at"))) for i in lanes})
    return summed.select("conv_id", "at", "chars", F.array(*(F.col(f"x{i}") for i in lanes)).alias("x"),
                         F.array(*(F.col(f"f{i}") % PRIME for i in lanes)).alias("f"))


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """All prefixes of the rebuilt conversations: ``conv_id, depth, node`` and of the last turn ``x, chars``; ``is_end`` for whole ones.

    Conversation ``c`` takes the first ``head`` (at most ``MOST_HEAD``) turns of ``base`` and its own turns after as many.
    """
    turn = F.struct("at", "x", "chars", "f")
    heads = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(F.col("at") <= MOST_HEAD, turn))).alias("first"),
                                         F.count("*").alias("n_turns"))
    owned = heads.select("conv_id", base.alias("base_id"), head.alias("head"), F.col("first").alias("own"), "n_turns")
    lent = heads.select(F.col("conv_id").alias("base_id"), F.col("first").alias("lent"))
    joined = saved(owned.join(lent, "base_id", "left").select(
        "conv_id", "head", "own", "n_turns", F.slice(F.coalesce("lent", F.array().cast(lent.schema["lent"].dataType)), F.lit(1), F.col("head")).alias("taken"))
        .withColumn("n_taken", F.size("taken")).withColumn("length", F.col("n_taken") + F.greatest(F.col("n_turns") - F.col("head"), F.lit(0))))
    zeros = F.array(*(F.lit(0).cast("long") for _ in BASES))
    root = F.struct(F.lit(0).cast("long").alias("at"), zeros.alias("x"), F.lit(0).cast("long").alias("chars"), zeros.alias("f"))
    begun = (joined.select("conv_id", "length", F.explode(F.concat(F.array(root), "taken")).alias("t"))
             .select("conv_id", "length", F.col("t.at").alias("depth"), F.col("t.f").alias("node"), F.col("t.x").alias("x"), F.col("t.chars").alias("chars")))

    # The tail's turns move from behind the own head to behind the one taken.
    def moved(i: int) -> Column:
        tail = F.pmod(F.col("f")[i] - F.coalesce(F.get(F.col("before"), F.lit(i)), F.lit(0)), F.lit(PRIME))
        back = F.get(F.lit([pow(BASES[i], -k, PRIME) for k in range(MOST_HEAD + 1)]).cast("array<long>"), F.col("head") - F.col("n_taken"))
        return (times(tail, back) + F.coalesce(F.get(F.col("behind"), F.lit(i)), F.lit(0))) % PRIME

    ends = joined.select("conv_id", "head", "n_taken", "length", F.get("own", F.col("head") - 1)["f"].alias("before"),
                         F.get("taken", F.col("n_taken") - 1)["f"].alias("behind"))
    followed = (turns.join(ends, "conv_id").where("at > head")
                .select("conv_id", "length", (F.col("at") - F.col("head") + F.col("n_taken")).alias("depth"),
                        F.array(*(moved(i) for i in range(len(BASES)))).alias("node"), "x", "chars"))
    return begun.unionByName(followed).withColumn("is_end", F.col("depth") == F.col("length")).drop("length")


def parent(depth: Column, node: Column, x: Column) -> Column:
    """The fingerprint without its last turn."""
    return F.array(*(F.pmod(node[i] - times(x[i], power(BASES[i], depth)), F.lit(PRIME)) for i in range(len(BASES))))


def joined_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values in ascending order, joined by commas.

    The numbers are first joined in chunks, and the chunks pass through the hash one after the other.
    """
    part = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    chunks = ends.groupBy("depth", "node", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(part.alias("part"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, rows = None, None, []

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.list_(pa.int64()), pa.string()))],
                                              names=["depth", "node", "ends_sha256"])

        for batch in batches:
            for depth, node, part in zip(*(batch.column(name).to_pylist() for name in ("depth", "node", "part"))):
                if key != (depth, node):
                    if key:
                        rows.append((*key, digest.hexdigest()))
                    key, digest = (depth, node), hashlib.sha256(part.encode())
                else:
                    digest.update(b"," + part.encode())
            yield batch_of(rows)
            rows = []
        if key:
            yield batch_of([(*key, digest.hexdigest())])

    return (chunks.repartition("depth", "node").sortWithinPartitions("depth", "node", "chunk").select("depth", "node", "part")
            .mapInArrow(hashed, "depth long, node array<long>, ends_sha256 string"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``.

    A node can have very many children.  They look it up in ``SALTS`` groups, one row of which meets the node itself.
    """
    children = nodes.withColumn("_salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)))
    known = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    groups = children.where("depth > 0").select("depth", "parent", "_salt").distinct().join(known, ["depth", "parent"])
    return children.join(groups, ["depth", "parent", "_salt"], "left").drop("_salt")


def differing(rows: DataFrame, keys: list[str], value: Column) -> bool:
    """Whether rows with equal keys differ in ``value``."""
    return not rows.groupBy(*keys).agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low != high").isEmpty()


def verified_prefixes(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The prefixes by the first hashes that tell all different turns and prefixes apart."""
    empty = F.lit("")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    for seed in count(step=len(BASES)):
        if differing(turns.select("role", "text", *turn_hashes(seed)), [f"x{i}" for i in range(len(BASES))], F.struct("role", "text")):
            continue
        prefixes = saved(rebuilt_prefixes(saved(turn_chain(turns, seed)), base, head)
                         .withColumn("parent", F.when(F.col("depth") > 0, parent(F.col("depth"), F.col("node"), F.col("x")))))
        if not differing(prefixes, ["depth", "node"], F.struct("parent", "x")):
            return prefixes


def trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The nodes of the trie over the rebuilt ``conversations`` (``conv_id, turn, role, text``)."""
    prefixes = verified_prefixes(conversations, base, head)
    at = ["depth", "node"]
    nodes = prefixes.groupBy(*at).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                      F.min("chars").alias("chars"), F.min("parent").alias("parent"))
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children")))
    nodes = saved(with_parents(nodes).join(children, at, "left").fillna(0, ["n_children"]))
    # What each node adds to its subtree stands with its smallest member; the node's own depth and above count it.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaf"))
    placed = prefixes.select("conv_id", *at).join(own, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    upward = running(placed, "conv_id", -F.shiftright("depth", CHUNK_BITS), [F.desc("depth")],
                     {"below": F.col("saved"), "leaves": F.col("leaf")})
    subtrees = upward.groupBy(*at).agg(F.sum("leaves").alias("n_leaves"), F.sum("below").alias("saved_tokens"))
    return (nodes.join(subtrees, at).join(joined_hashes(prefixes.where("is_end")), at, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie over conversations that begin like the first one of their hundred."""
    conv_id = F.col("conv_id")
    return trie(table(spark, data_dir, "conversations"), conv_id - conv_id % 100, (F.crc32(conv_id.cast("string")) % 6).cast("int"))
