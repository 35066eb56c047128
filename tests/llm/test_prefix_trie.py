"""The trie over rebuilt conversations against one built from their texts."""

import hashlib
import os
import tempfile
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.llm import prefix_trie
from tests.conftest import data_dir


def plain_trie(rows):
    """Nodes as a list of tuples, from the rebuilt conversations themselves."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt = tuple(turns.get(c - c % 100, [])[:h] + turns[c][h:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
        ends[rebuilt].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        chars = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, chars + sum(below[c][1] for c in children[node]))
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), *below[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def write(rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kinds = {"conv_id": pa.int64(), "turn": pa.int32(), "role": pa.string(), "text": pa.string()}
    columns = {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())}
    clashing = {name: pa.array(["x"] * len(rows)) for name in ("depth", "node", "at", "chars", "x", "parent")}
    pq.write_table(pa.table(columns | clashing), os.path.join(folder, "conversations.parquet"))
    return folder


def nodes(spark, folder):
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.conversation_trie(spark, folder).collect())


# Made-up chats: a missing first chat, nulls, ties, repeated rows, one long chat and many copies.
CHATS = ([(c, t, "user" if t % 2 == 0 else "assistant", f"say {t * c % 3}") for c in range(100, 160) for t in range(c % 9)]
         + [(c, 0, "user", "hello") for c in range(250, 330)] + [(300, None, None, None), (301, 1, None, "b"), (301, 1, None, "a"), (301, 1, None, "a")]
         + [(100, t, "user", "on and on" * (t % 2)) for t in range(9, 60)] + [(700, 0, "", "é\U0001f600"), (701, 0, None, "é\U0001f600")])


def test_nodes_equal_those_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_BITS", 3)
    assert nodes(spark, write(CHATS)) == plain_trie(CHATS)


def test_nodes_of_the_sample_equal_those_of_the_texts(spark):
    folder = data_dir("odd")
    rows = pq.read_table(os.path.join(folder, "conversations.parquet"), columns=["conv_id", "turn", "role", "text"]).to_pylist()
    assert nodes(spark, folder) == plain_trie([tuple(r.values()) for r in rows])


def test_an_empty_table_has_no_nodes(spark):
    assert nodes(spark, write([])) == []


def test_powers_and_clashes(spark):
    exponents = [0, 1, 255, 256, 70_000, (1 << 32) - 1]
    got = spark.createDataFrame([(e,) for e in exponents], "e long").select("e", prefix_trie.power(69_069, F.col("e"))).collect()
    assert {tuple(r) for r in got} == {(e, pow(69_069, e, prefix_trie.PRIME)) for e in exponents}
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c")], "k int, v string")
    assert prefix_trie.differing(rows, ["k"], F.col("v")) and not prefix_trie.differing(rows.where("k = 1"), ["k"], F.col("v"))


def test_clashing_hashes_are_replaced(spark, monkeypatch):
    plain = F.xxhash64
    # The first hashes are made to be equal for all turns.
    seeds = []

    def weak(*columns):
        if len(columns) == 3:
            seeds.append(columns)
            if len(seeds) <= len(prefix_trie.BASES):
                return F.lit(5).cast("long")
        return plain(*columns)

    monkeypatch.setattr(prefix_trie.F, "xxhash64", weak)
    chats = CHATS[:60]
    assert nodes(spark, write(chats)) == plain_trie(chats)
