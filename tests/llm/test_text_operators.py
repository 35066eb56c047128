"""Token counts, packing, rules, shards and the source mix against plain versions, on odd rows."""

import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import mixing, packing, quality_rules, sharding, token_counts
from marketlens.llm.corpus import in_file_order
from marketlens.session import scratch_path
from tests.llm.conftest import ROWS, write_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_tokenizer(spark, documents_dir, tokenizer):
    got = token_counts.document_token_counts(spark, documents_dir).collect()
    assert Counter(map(tuple, got)) == Counter(
        (i, len((t or "").encode()), len(ids_of(tokenizer, t)), len(ids_of(tokenizer, t)) > 512) for i, t, *_ in ROWS)


def test_random_mixtures_of_characters_have_the_same_ids(tokenizer):
    pieces = ["a", "aa", " ", "  ", "\n", "\t", "\xa0", "　", "<|endoftext|>", "'s", "é", "中", "1", "!", "...", "՘", "\U0001f600", " of", "\x1c", "\x85", "​", "="]
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(pieces, rng.integers(0, 20))) for _ in range(3000)] + ["a" * 3000, " " * 999]
    table = token_counts.MergeTable(token_counts.vocabulary_text())
    symbols, counts = table.encode(pa.array(texts))
    assert [s.tolist() for s in np.split(symbols, np.cumsum(counts)[:-1])] == [ids_of(tokenizer, t) for t in texts]


def test_the_word_store_starts_anew_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_WORDS", 50)
    table = token_counts.MergeTable(token_counts.vocabulary_text())
    for start in range(0, 300, 30):
        texts = [f"number {i} of many" for i in range(start, start + 30)]
        assert table.encode(pa.array(texts))[0].tolist() == [x for t in texts for x in ids_of(tokenizer, t)]
    assert len(table.slots) < 100


def test_a_vocabulary_with_two_ways_to_a_symbol_is_refused():
    spec = json.loads(token_counts.vocabulary_text())
    spec["model"]["merges"].append(spec["model"]["merges"][0])
    with pytest.raises(ValueError):
        token_counts.MergeTable(json.dumps(spec))


def test_a_vocabulary_with_merges_out_of_order_is_refused():
    spec = json.loads(token_counts.vocabulary_text())
    merges = spec["model"]["merges"]
    merges.insert(0, merges.pop())
    with pytest.raises(ValueError):
        token_counts.MergeTable(json.dumps(spec))


def test_packing_keeps_each_token_once_and_leaves_no_gap(spark, documents_dir, tokenizer):
    got = packing.packed_documents(spark, documents_dir).collect()
    want = Counter()
    for i, text, *_ in ROWS:
        ids = np.array([*ids_of(tokenizer, text), 0], "<u4")
        want.update((i, at, len(ids[at:at + 1024]), zlib.crc32(ids[at:at + 1024].tobytes()), len(ids)) for at in range(0, len(ids), 1024))
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == want
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and sorted(ends) == list(range(len(ends)))


def test_a_packing_plan_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(4)
    lengths = Counter(rng.integers(1, 129, 20_000).tolist())
    plan = packing.packing_plan(lengths, 128)
    assert plan.sequence.max() + 1 <= 1.02 * sum(n * k for n, k in lengths.items()) / 128 + 200


def plain_rules(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_rules_equal_the_plain_counts(spark, documents_dir):
    got = quality_rules.document_rules(spark, documents_dir).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((i, *plain_rules(t)) for i, t, *_ in ROWS)
    kept = {r.doc_id for r in got if r.kept}
    assert {1, 2, 10} <= kept and not kept & {3, 4, 5, 6, 8, 9}


def test_stop_words_are_asked_of_known_languages_only(spark):
    # Made-up words without any stop word.
    text = " ".join(f"kala{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text, "fi"), (2, text, "en"), (3, text, None), (4, "#" * 60, "fi")], "doc_id int, text string, lang string")
    assert {r.doc_id: r.rules.kept for r in quality_rules.judged(rows).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_the_key_may_be_a_column_that_is_replaced(spark):
    rows = spark.range(2000).select(F.col("id").alias("shard"), F.col("id").alias("row"))
    got = sharding.assign_shards(rows, "shard", 7).select("row", "shard", "grown_shard").collect()
    want = spark.range(2000).select("id", sharding.jump_shard(F.col("id"), 7), sharding.jump_shard(F.col("id"), 8)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20_000).select("id", sharding.jump_shard(sharding.F.col("id"), 7).alias("a"), sharding.jump_shard(sharding.F.col("id"), 8).alias("b")).collect()
    assert all(r.b in (r.a, 7) for r in rows)
    assert max(Counter(r.b for r in rows).values()) < 1.1 * 20_000 / 8
    assert {r.a for r in rows} == set(range(7))


def test_shards_hold_every_document_without_gaps(spark, documents_dir):
    got = sharding.document_shards(spark, documents_dir).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in ROWS)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def plain_targets(sizes):
    """Targets by giving out what is left again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_the_mix_meets_its_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(6)
    rows = ROWS + [(100 + i, "word " * int(rng.integers(0, 400)), "en", "abcde"[int(rng.integers(5))]) for i in range(400)]
    folder = write_documents(rows)
    got = mixing.mixed_documents(spark, folder).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    target = plain_targets(sizes)
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((i, len(WORD.findall(t or ""))) for i, t, *_ in rows)
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert all(r.source_size == sizes[source] and abs(r.target - target[source]) < 1e-6 * max(1, r.target) for r in mine)
        assert abs(sum(r.taken for r in mine) - target[source]) <= max(1, 0.01 * target[source])
    assert all(r.taken <= 3 * r["size"] for r in got)
    again = mixing.mixed_documents(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_the_schedule_holds_every_source_throughout(spark):
    plan = spark.createDataFrame([(0, 100, 600), (1, 50, 300), (2, 7, 100)], "source_no int, blocks long, takes long")
    drawn = [r.source_no for r in mixing.schedule(plan).orderBy("slot").collect()]
    assert Counter(drawn) == {0: 600, 1: 300, 2: 100}
    for start in range(0, 800, 100):
        assert abs(drawn[start:start + 100].count(1) - 30) <= 5


def test_a_written_mix_holds_every_source_throughout(spark):
    # Sources of very different sizes; the mix takes 5, 2 and 1 parts of them.
    rows = [(i, f"word{i} " * 20, "en", "abc"[(i > 400) + (i > 800)]) for i in range(1200)]
    docs = spark.read.parquet(f"{write_documents(rows)}/documents.parquet")
    path = scratch_path(spark, "mix")
    mixing.mixed(docs).write.parquet(path)
    order = [r.source for r in in_file_order(spark.read.parquet(path)).select("source", F.monotonically_increasing_id().alias("n")).orderBy("n").collect()]
    share = {s: n / len(order) for s, n in Counter(order).items()}
    assert abs(share["a"] - 5 / 8) < 0.02 and abs(share["c"] - 1 / 8) < 0.02
    for at in range(0, len(order) - 200, 200):
        part = Counter(order[at:at + 200])
        assert all(abs(part[s] / 200 - share[s]) < 0.06 for s in share)


def test_the_first_slot_follows_the_schedule(spark):
    rows = [(i, "word " * 16, "en", "ab"[i % 2]) for i in range(600)]
    docs, spans = mixing.mix(spark.read.parquet(f"{write_documents(rows)}/documents.parquet"))
    slots = {r.slot: r.source for r in spans.join(docs, "row").select("slot", "source").distinct().collect()}
    # Golden-ratio points: every source's slots are spread, so no stretch lacks either.
    drawn = [slots[s] for s in sorted(slots)]
    upto = Counter()
    for n, source in enumerate(drawn, 1):
        upto[source] += 1
        assert abs(upto["a"] - n * drawn.count("a") / len(drawn)) < 4


def test_a_capacity_that_pieces_do_not_fill_is_refused(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 5)], "piece long, length long"), 100)


@pytest.mark.parametrize("job", [token_counts.document_token_counts, packing.packed_documents, quality_rules.document_rules,
                                 sharding.document_shards, mixing.mixed_documents])
def test_no_documents_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
