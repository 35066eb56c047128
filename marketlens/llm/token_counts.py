"""Token counts by rank-synchronous merging of ragged byte arrays.

A byte-level BPE vocabulary joins, inside each pre-token, the adjacent pair of
lowest rank until none is left.  Here all pre-tokens of a batch lie behind each
other in one numpy array; each step finds every pre-token's lowest-ranked pair
and joins all its occurrences at once.  That equals the one-at-a-time order
because each merge of such a vocabulary makes a symbol of its own, so no pair
that a merge creates can rank below it; vocabularies without this property are
refused.

Texts are cut at each space that a non-space follows, where a pre-token always
starts, and only words not seen before are merged.  The words seen are kept per
Python worker, up to ``MAX_WORDS``; then the store starts anew.

Null and empty texts have 0 bytes and 0 tokens, repeated rows stay repeated, an
empty table gives an empty result, and other columns of the input are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.corpus import table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MAX_WORDS = 300_000
BATCH_BYTES = 4 << 20
NO_RANK = np.iinfo(np.int32).max
# A space before more white space or the end of the text does not begin a word.
LOOSE_SPACE = r" [\s\x0b\x1c-\x1f\x{85}\p{Z}]| \z"
WORD_START = re.compile(r"(?= \S)")
# How byte-level vocabularies split texts.  From U+0530 on, this library and the
# tokenizer's differ on some new letters, so texts with such characters go to the latter.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
OTHER_SCRIPT = re.compile("[\u0530-\U0010ffff]")


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself, or one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """The merge ranks of a byte-level vocabulary, and the symbols of the words merged so far."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, pre = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without normalisation are supported")
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        joined = np.array([ids[a + b] for a, b in pairs], np.int32)
        if len(np.unique(joined)) < len(joined):
            raise ValueError("two merges make the same symbol, so merging at once would not be exact")
        # A pair must not rank before the merges that make its parts, or joining at once would take it too late.
        made = {symbol: rank for rank, symbol in enumerate(joined.tolist())}
        if any(made.get(ids[part], -1) >= rank for rank, pair in enumerate(pairs) for part in pair):
            raise ValueError("a merge comes before those that make its parts")
        self.size = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys, self.joined = keys[self.ranks], joined
        self.bytes = np.zeros(256, np.int32)
        for char, byte in printable_bytes().items():
            self.bytes[byte] = ids[char]
        every = np.repeat(self.bytes, 256), np.tile(self.bytes, 256)
        self.byte_ranks = self.pair_ranks(np.stack(every, axis=1).ravel(), np.repeat(np.arange(1 << 16), 2), np.arange(0, 1 << 17, 2))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.loose = "|".join([LOOSE_SPACE, *(re.escape(t) for t in self.special)])
        self.pre_tokenize = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str
        self.forget()

    def forget(self) -> None:
        """Drop all stored words but the special ones, which are single symbols."""
        self.slots = {word: i for i, word in enumerate(self.special)}
        self.symbols = np.fromiter(self.special.values(), np.int32, len(self.special))
        self.ends = np.arange(len(self.special) + 1)

    def pair_ranks(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of each symbol at ``at`` with the one after it, if both are of one sequence."""
        after = np.minimum(at + 1, len(ids) - 1)
        key = ids[at].astype(np.int64) * self.size + ids[after]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        is_pair = (self.keys[place] == key) & (owner[at] == owner[after]) & (at != after)
        return np.where(is_pair, self.ranks[place], NO_RANK)

    def merge(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The surviving symbols of consecutive byte sequences of these lengths, and how many each has."""
        ids, owner = self.bytes[raw], np.repeat(np.arange(len(lengths)), lengths)
        rank = self.byte_ranks[(raw.astype(np.int32) << 8) + np.r_[raw[1:], raw[:1]]]
        rank[np.cumsum(lengths) - 1] = NO_RANK
        done = [(ids[:0], owner[:0])]
        while len(ids):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            going = lowest != NO_RANK
            done.append((ids[~going], owner[~going]))
            hits = np.flatnonzero(going & (rank == lowest))
            # Within a run like "aaaa" every second pair overlaps the one before it.
            new_run = np.diff(hits, prepend=-2) > 1
            hits = hits[(np.arange(len(hits)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]) % 2 == 0]
            ids[hits] = self.joined[rank[hits]]
            going[hits + 1] = False
            merged = np.zeros(len(ids), bool)
            merged[hits] = True
            merged = merged[going]
            ids, owner, rank = ids[going], owner[going], rank[going]
            stale = np.flatnonzero(merged | np.r_[merged[1:], False])
            rank[stale] = self.pair_ranks(ids, owner, stale)
        ids, owner = (np.concatenate(part) for part in zip(*done))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))

    def token_chars(self, text: str) -> list[int]:
        """The lengths of the pre-tokens of a text."""
        if OTHER_SCRIPT.search(text):
            return [b - a for _, (a, b) in self.pre_tokenize(text)]
        return list(map(len, PRE_TOKEN.findall(text)))

    def add(self, words: list[str]) -> None:
        """Merge and store new words, each of which starts where a pre-token starts."""
        # Only words that begin with a space and a non-space stay apart when they are joined.
        apart = [bool(WORD_START.match(w)) for w in words]
        joined = [w for w, is_apart in zip(words, apart) if is_apart]
        alone = [w for w, is_apart in zip(words, apart) if not is_apart]
        token_chars = np.array([n for text in ("".join(joined), *alone) for n in self.token_chars(text)], np.int64)
        words = joined + alone
        raw = np.frombuffer("".join(words).encode(), np.uint8)
        char_starts = np.r_[np.flatnonzero((raw & 0xC0) != 0x80), len(raw)]
        token_ends = np.cumsum(token_chars)
        symbols, counts = self.merge(raw, np.diff(char_starts[token_ends], prepend=0))
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        upto = np.r_[0, np.cumsum(counts)][np.searchsorted(token_ends, word_ends, side="right")]
        self.slots.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ends = np.r_[self.ends, self.ends[-1] + upto]
        self.symbols = np.r_[self.symbols, symbols]

    def slots_of(self, words: list[str]) -> np.ndarray:
        """Where the symbols of distinct words are stored."""
        new = [w for w in words if w not in self.slots]
        if len(self.slots) + len(new) > MAX_WORDS:
            self.forget()
            new = [w for w in words if w not in self.slots]
        if new:
            self.add(new)
        return np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))

    def words(self, text: str) -> list[str]:
        """``text`` in pieces that do not influence each other's tokens."""
        parts = self.special_parts.split(text)
        return [w for part in parts for w in ([part] if part in self.special else WORD_START.split(part))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All symbols of the texts (without nulls) behind each other, and how many each text has."""
        # Where each space begins a word, Arrow splits the texts; the others are split one by one.
        loose = pc.match_substring_regex(texts, self.loose)
        lists = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        counts = np.diff(lists.offsets.to_numpy())
        coded = lists.flatten().dictionary_encode()
        is_first = np.zeros(len(coded), bool)
        is_first[np.cumsum(counts) - counts] = True
        codes, values = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        leading, place = np.unique(codes[is_first], return_inverse=True)
        odd = [self.words(t) for t in texts.filter(loose).to_pylist()]
        words = [" " + v for v in values] + [values[i] for i in leading] + list(chain(*odd))
        slots = self.slots_of(words)
        number = codes.astype(np.int64)
        number[is_first] = len(values) + place
        if odd:
            # An odd text stands there as one empty word, which its own words replace.
            sizes = np.fromiter(map(len, odd), np.int64, len(odd))
            at = np.flatnonzero(loose.to_numpy(zero_copy_only=False))
            number = np.insert(number, np.repeat(np.cumsum(counts)[at], sizes), len(values) + len(leading) + np.arange(sizes.sum()))
            counts[at] += sizes
        used = slots[number]
        sizes = self.ends[used + 1] - self.ends[used]
        before = np.cumsum(sizes) - sizes
        symbols = self.symbols[np.arange(sizes.sum()) + np.repeat(self.ends[used] - before, sizes)]
        return symbols, np.diff(np.r_[0, np.cumsum(sizes)][np.cumsum(counts)], prepend=0)


@lru_cache(maxsize=1)
def merge_table(vocabulary: str) -> MergeTable:
    return MergeTable(vocabulary)


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's content, a few MB, which travels to the executors with the task."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def small_batches(batch: pa.RecordBatch, most_bytes: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of ``batch`` of at most ``most_bytes``, or one row, with their texts (null: empty)."""
    texts = pc.fill_null(batch.column("text"), "")
    upto = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        read = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, read + most_bytes, side="right")))
        yield batch.slice(start, end - start), texts.slice(start, end - start)
        start = end


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (``doc_id, text``) as ``doc_id, n_bytes, n_tokens``; ``vocabulary`` is a file's content."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = merge_table(held.value)
        for batch in batches:
            for part, texts in small_batches(batch):
                _, counts = tokens.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary_text()).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
