"""Token ids in length-delimited binary files, with an offset index for shuffled reads.

A document's ids are one record:

    8 bytes   length of the content, little-endian like all numbers here
    4 bytes   masked CRC-32 of these 8 bytes
    content   bytes in an id (1 byte), whether the document has a key (1 byte), the key (8 bytes), the ids
    4 bytes   masked CRC-32 of the content
    1 byte    line feed

A masked checksum is turned by 15 bits and has a constant added, so that data which
hold checksums themselves are checked as well as others.  Spark's text writer puts the records
into files: it ends each with the line feed, and lost or doubled tasks leave no files behind.

``records/`` holds the files, in ascending order of keys by name and within each;
``index/`` holds a row per record: ``file, offset, length, doc_id, start, n_tokens``.
A reader in random order seeks to ``offset`` and reads ``length`` bytes.

Defined cases: null and empty texts are the end id alone; null keys come first;
rows with equal keys are separate records, in an order that depends on their texts alone;
an empty table gives no records; other columns of the input are ignored.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.corpus import saved, table
from marketlens.llm.token_counts import small_batches, vocabulary_text
from marketlens.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
# Text bytes that go into one file; ids take about half of that.
FILE_TEXT_BYTES = 32 << 20
MAX_WORDS = 300_000
# Words that the tokenizer gets at a time, and those that are one word to it: Latin letters, small or with an accent.
JOINED_WORDS = 10_000
PLAIN_WORD = re.compile("[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
LENGTH, CHECKSUM, HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<B?q")
FRAME_BYTES = LENGTH.size + 2 * CHECKSUM.size + 1
MASK = 0xA282EAD8
INDEX = "file string, offset long, length long, doc_id long, start long, n_tokens long"


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return CHECKSUM.pack(((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF)


def record(key: int | None, ids: np.ndarray) -> bytes:
    """A record without its line feed; ``ids`` are unsigned and of 2 or 4 bytes each."""
    length_and_content = HEAD.pack(ids.itemsize, key is not None, key or 0) + ids.astype(ids.dtype.newbyteorder("<")).tobytes()
    length = LENGTH.pack(len(length_and_content))
    return length + masked_checksum(length) + length_and_content + masked_checksum(length_and_content)


def read_record(data: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Key and ids of the record at ``offset``, and the offset after it; raises ``ValueError`` if it is damaged."""
    view = memoryview(data).cast("B")
    start = offset + LENGTH.size + CHECKSUM.size
    length = bytes(view[offset:offset + LENGTH.size])
    if len(view) < start or masked_checksum(length) != view[start - CHECKSUM.size:start]:
        raise ValueError(f"damaged record length at byte {offset}")
    end = start + LENGTH.unpack(length)[0]
    content = view[start:end]
    if len(view) <= end + CHECKSUM.size or masked_checksum(content) != view[end:end + CHECKSUM.size]:
        raise ValueError(f"damaged record content at byte {offset}")
    width, has_key, key = HEAD.unpack_from(content)
    return key if has_key else None, np.frombuffer(content, f"<u{width}", offset=HEAD.size), end + CHECKSUM.size + 1


class WordIds:
    """Encodes texts with a tokenizer, each different word once.

    For vocabularies that drop white space and the case of letters, and whose words are runs of letters and end in a
    symbol of their own kind.  Then a text's ids are those of its words, and plain words can be encoded as one text.
    """

    def __init__(self, vocabulary: str):
        # The tasks of a job share the cores; a tokenizer's own threads would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        suffix = spec["model"].get("end_of_word_suffix")
        self.special = "|".join(re.escape(token["content"]) for token in spec.get("added_tokens", [])) or "^$"
        ids = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("a, b", "A", ",", "b")]
        if not suffix or ids[0] != [*ids[1], *ids[2], *ids[3]]:
            raise ValueError("the vocabulary encodes white space or case, or does not mark the ends of words")
        size = self.tokenizer.get_vocab_size()
        self.type = np.uint16 if size <= 1 << 16 else np.uint32
        self.is_end = np.zeros(size, bool)
        self.is_end[[i for symbol, i in self.tokenizer.get_vocab().items() if symbol.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, self.type), np.zeros(1, np.int64)

    def store(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))
        self.ends = np.r_[self.ends, self.ends[-1] + ends]
        self.ids = np.r_[self.ids, ids]

    def add(self, words: list[str]) -> None:
        """Encode and store new words."""
        plain, others = [], []
        for word in words:
            (plain if PLAIN_WORD.fullmatch(word) else others).append(word)
        for at in range(0, len(plain), JOINED_WORDS):
            part = plain[at:at + JOINED_WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, self.type)
            self.store(part, ids, np.flatnonzero(self.is_end[ids]) + 1)
        for at in range(0, len(others), JOINED_WORDS):
            part = others[at:at + JOINED_WORDS]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self.store(part, np.fromiter(chain(*found), self.type), np.cumsum(list(map(len, found))))

    def slots_of(self, words: list[str]) -> np.ndarray:
        """Where the ids of distinct words are stored."""
        new = [w for w in words if w not in self.slots]
        if len(self.slots) + len(new) > MAX_WORDS:
            self.forget()
            new = words
        self.add(new)
        return np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (without nulls)."""
        # Fewer words differ without capitals and commas; special symbols are only known as they are written.
        same = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([,.;:!?])", r"\1 \2")
        lists = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, self.special, ignore_case=True), texts, same))
        words = lists.flatten().dictionary_encode()
        used = self.slots_of(words.dictionary.to_pylist())[words.indices.to_numpy()]
        sizes = self.ends[used + 1] - self.ends[used]
        upto = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.ends[used] - upto[:-1], sizes)]
        offsets = lists.offsets.to_numpy()
        return np.split(ids, upto[offsets[1:-1] - offsets[0]])


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id, text``) into ``folder/records``; ``vocabulary`` is a tokenizer file's content.

    Texts are sorted once, over as many tasks as there are files, and encoded on their way into them.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(held.value)
        end = np.array([end_id], words.type)
        for batch in batches:
            for part, texts in small_batches(batch):
                rows = [record(key, np.r_[ids, end]) for key, ids in zip(part.column("doc_id").to_pylist(), words.encode(texts))]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["record"])

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(1 + text_bytes // FILE_TEXT_BYTES, *order).sortWithinPartitions(*order)
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.text(os.path.join(folder, "records")))


def file_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records, checked: ``file, offset, length, doc_id, before, ids``.

    ``before`` counts the ids before the record in its file, and ``ids`` holds unsigned 32-bit little-endian numbers.
    """
    schema = "file string, offset long, length long, doc_id long, before long, ids binary"

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                data, offset, before, rows = content.as_buffer(), 0, 0, []
                while offset < len(data):
                    key, ids, after = read_record(data, offset)
                    rows.append((name, offset, after - offset, key, before, ids.astype("<u4").tobytes()))
                    offset, before = after, before + len(ids)
                    if len(rows) == 1000 or offset >= len(data):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                            names=["file", "offset", "length", "doc_id", "before", "ids"])
                        rows = []

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(os.path.join(folder, "records"))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(parsed, schema)


def write_index(spark: SparkSession, folder: str) -> None:
    """Write ``folder/index`` from the records as they lie in the files."""
    rows = saved(file_records(spark, folder).withColumn("n_tokens", F.octet_length("ids").cast("long") / 4).drop("ids"))
    # One row per file is sorted here.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("file").agg(F.sum("n_tokens").alias("_sum")).select("file", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("first"))
    (rows.join(firsts, "file").withColumn("start", F.col("first") + F.col("before"))
     .select(*(F.col(name).cast(kind) for name, kind in (column.split() for column in INDEX.split(", "))))
     .write.parquet(os.path.join(folder, "index")))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records in any order: ``doc_id, start, ids``; ``start`` counts the ids of all records before."""
    index = spark.read.schema(INDEX).parquet(os.path.join(folder, "index"))
    firsts = index.where("offset = 0").select("file", F.col("start").alias("first"))
    return file_records(spark, folder).join(firsts, "file").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "ids")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the files, how many they are, and their checksum."""
    folder = scratch_path(spark, "token-files")
    write_records(table(spark, data_dir, "documents"), folder, vocabulary_text(name=VOCABULARY))
    write_index(spark, folder)
    return read_records(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
