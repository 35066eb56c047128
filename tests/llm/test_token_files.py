"""Token files: ids equal the tokenizer's, files come back as written, damage is noticed."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import token_files
from marketlens.llm.corpus import table
from marketlens.llm.token_counts import vocabulary_text
from marketlens.session import scratch_path
from tests.llm.conftest import ROWS


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))


def with_end(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]


def test_files_hold_every_text_in_key_order(spark, documents_dir, tokenizer):
    got = sorted(token_files.document_token_files(spark, documents_dir).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    want = sorted((i is not None, i or 0, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
                  for i, ids in ((r[0], with_end(tokenizer, r[1])) for r in ROWS))
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got) == want
    starts = np.cumsum([0] + [r.n_tokens for r in got])
    assert [r.start for r in got] == starts[:-1].tolist()


def test_an_empty_table_gives_no_records(spark, empty_dir):
    assert token_files.document_token_files(spark, empty_dir).collect() == []


def test_the_index_leads_to_each_record(spark, documents_dir, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 2000)
    folder = scratch_path(spark, "token-files")
    token_files.write_records(table(spark, documents_dir, "documents"), folder, vocabulary_text(name=token_files.VOCABULARY))
    token_files.write_index(spark, folder)
    index = spark.read.parquet(os.path.join(folder, "index")).orderBy(F.rand(1)).collect()
    texts = {r[0]: r[1] for r in ROWS}
    assert len(index) == len(ROWS) and len({r.file for r in index}) > 1
    for r in index:
        with open(os.path.join(folder, "records", r.file), "rb") as f:
            f.seek(r.offset)
            key, ids, end = token_files.read_record(f.read(r.length))
        assert (key, end) == (r.doc_id, r.length) and ids.tolist() == with_end(tokenizer, texts[key])


def test_words_alone_have_the_ids_they_have_in_a_text(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_WORDS", 3000)
    pieces = ["a", "It's", " ", "  ", "\n", "\t", "\xa0", "　", "<|endoftext|>", "<|EndOfText|>", "It,", "b.!c", "Ärger", "é", "é", "́", "中", "12", "!", "...", "\x1c", "\x85", "\x0b", "Σ", "İ", "​", "</w>"]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(pieces, rng.integers(0, 20))) for _ in range(3000)] + ["", "word " * 3000]
    words = token_files.WordIds(vocabulary_text(name=token_files.VOCABULARY))
    got = [ids.tolist() for at in range(0, len(texts), 500) for ids in words.encode(pa.array(texts[at:at + 500]))]
    assert got == [with_end(tokenizer, t)[:-1] for t in texts]


def test_damage_is_noticed():
    data = token_files.record(7, np.arange(5, dtype=np.uint16)) + b"\n"
    assert token_files.read_record(data)[0] == 7
    for at in range(len(data) - 1):
        with pytest.raises(ValueError):
            token_files.read_record(data[:at] + bytes([data[at] ^ 1]) + data[at + 1:])
    with pytest.raises(ValueError):
        token_files.read_record(data[:-3])


def test_a_vocabulary_that_encodes_white_space_is_refused():
    with pytest.raises(ValueError):
        token_files.WordIds(vocabulary_text())
