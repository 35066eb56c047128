"""Chat formatting: conversations that begin alike share their first turns in a prefix tree.

Conversations are sorted by their turns, which is the depth-first order of the
tree: each one only adds the turns that it does not share with the one before.
Shared turns are so written once per training sequence, and every turn says which
earlier tokens it may attend to (those of its ancestors, as intervals) and its
tokens carry the positions they have in their own conversation.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts a
backslash goes between ``<`` and ``|``, and one more where some stand already,
so no text can pass for a control string and all can be read back.

A tree larger than a sequence goes on in the next, which repeats only the path to
its first conversation.  One conversation is one training example and is held
in one task; any number of conversations may share their turns.  Defined cases:
null texts and roles are empty; turns are in order of ``turn``, then role and text,
null first; repeated rows are repeated turns; a null id is an id; an empty table gives an
empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.token_counts import merge_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
SEQUENCE_CHARS = 200_000
SEQUENCE_CONVERSATIONS = 2_000

SPANS = "array<struct<start:int,end:int>>"
SCHEMA = (f"token_ids array<int>, position_ids array<int>, turns array<struct<start:int,end:int,attends:{SPANS}>>, "
          f"loss {SPANS}, conversations array<struct<conv_id:bigint,turn:int>>")
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
ARROW = pa.schema([
    ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", SPAN_TYPE)]))),
    ("loss", SPAN_TYPE), ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])))])


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = [turn.split(TEXT) for turn in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN)]
    return [(unescaped(role), unescaped(text)) for role, text in turns]


class Tree:
    """The turns of one training sequence in depth-first order."""

    def __init__(self):
        self.turns: list[tuple[str, str]] = []
        self.parents: list[int] = []
        self.path: list[int] = []
        self.conversations: list[tuple[int | None, int]] = []
        self.chars = 0

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.turns[self.path[shared]] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self.parents.append(self.path[-1] if self.path else -1)
            self.path.append(len(self.turns))
            self.turns.append(turn)
            self.chars += len(turn[0]) + len(turn[1])
        self.conversations.append((conv_id, self.path[-1]))

    def written(self, vocabulary: str) -> pa.RecordBatch:
        parts = [p for role, text in self.turns for p in (TURN + escaped(role) + TEXT, escaped(text), END)]
        ids, sizes = merge_table(vocabulary).encode(pa.array(parts, pa.string()))
        ends = np.cumsum(sizes).reshape(-1, 3)
        starts = np.r_[0, ends[:-1, 2]]
        depth, attends = np.zeros(len(starts), np.int64), []
        for i, parent in enumerate(self.parents):
            seen = []
            if parent >= 0:
                depth[i] = depth[parent] + ends[parent, 2] - starts[parent]
                seen = list(attends[parent])
                if seen and seen[-1][1] == starts[parent]:
                    seen[-1] = (seen[-1][0], ends[parent, 2])
                else:
                    seen.append((starts[parent], ends[parent, 2]))
            attends.append(seen)
        positions = np.arange(len(ids)) + np.repeat(depth - starts, ends[:, 2] - starts)
        spans = lambda pairs: [{"start": int(a), "end": int(b)} for a, b in pairs]
        row = {
            "token_ids": ids, "position_ids": positions,
            "turns": [{"start": int(a), "end": int(b), "attends": spans(seen)} for a, b, seen in zip(starts, ends[:, 2], attends)],
            "loss": spans((a, b) for (role, _), a, b in zip(self.turns, ends[:, 0], ends[:, 1]) if role == LEARNED_ROLE),
            "conversations": [{"conv_id": c, "turn": t} for c, t in self.conversations]}
        return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in ARROW], schema=ARROW)


def formatted(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Training sequences of ``rows`` (``conv_id, turn, role, text``), with the columns of ``SCHEMA``.

    ``turns`` lists each turn's tokens and the intervals of its ancestors';
    ``loss`` the tokens to learn, which are the texts of the assistant; and
    ``conversations`` the last turn of each.
    """
    held = rows.sparkSession.sparkContext.broadcast(vocabulary)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
               .withColumn("path", F.transform("said", lambda t: F.xxhash64(t["role"], t["text"]))))
    # The id sets apart equal conversations, so any number of them can be dealt out.
    ordered = grouped.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree()
        for batch in batches:
            for conv_id, said in zip(batch.column("conv_id"), batch.column("said")):
                if tree.chars >= SEQUENCE_CHARS or len(tree.conversations) >= SEQUENCE_CONVERSATIONS:
                    yield tree.written(held.value)
                    tree = Tree()
                tree.add(conv_id.as_py(), [(t["role"], t["text"]) for t in said.as_py()])
        if tree.turns:
            yield tree.written(held.value)

    return ordered.select("conv_id", "said").mapInArrow(merged, SCHEMA)


def read_back(sequences: DataFrame, vocabulary: str) -> DataFrame:
    """Each conversation's turns and learned texts as digests, read from the tokens it may attend to."""
    held = sequences.sparkSession.sparkContext.broadcast(vocabulary)
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = Tokenizer.from_str(held.value).decode
        for batch in batches:
            for sequence in batch.to_pylist():
                ids, loss = sequence["token_ids"], sequence["loss"]
                loss_starts = [s["start"] for s in loss]
                out = []
                for conversation in sequence["conversations"]:
                    last = sequence["turns"][conversation["turn"]]
                    spans = [*last["attends"], last]
                    text = "".join(decode(ids[s["start"]:s["end"]], skip_special_tokens=False) for s in spans)
                    learned = [loss[i] for s in spans for i in range(*np.searchsorted(loss_starts, (s["start"], s["end"])))]
                    learned = "".join(unescaped(decode(ids[s["start"]:s["end"]], skip_special_tokens=False)) for s in learned)
                    turns = read_turns(text)
                    said = "".join(f"{role}\n{words}\n" for role, words in turns)
                    out.append((conversation["conv_id"], len(turns), sha256(said.encode()).hexdigest(),
                                len(learned), sha256(learned.encode()).hexdigest(), len(text)))
                types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=list(names))

    return sequences.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
