"""How far the sources of a language differ in their words, from an index built in one pass.

Each task indexes texts in memory, with how often and in how many documents each language's
sources have a term, until ``BLOCK_BYTES`` of text fill it, and then spills the postings
as a run in order of terms, cut by hash into shards.
A task for each shard merges its runs with a heap: as all counts of a term meet there, it
also knows in how many documents of a language the term is, and keeps it or not.

A group (a language's source, or the whole language) gives each of the language's ``V`` kept terms
``p = 1 + floor(SCALE * (count + SMOOTHING) / (N + SMOOTHING * V))``, with ``N`` its occurrences of kept terms.
Two groups differ by the sum of ``abs(p - q)``.  Most terms are missing in most sources, where ``p`` is a
group's lowest value ``z``.  So a pair of sources starts from ``V * abs(z - z')``, and only
occurring terms correct it: those of one source by how many have which ``p``, those
of both one by one, as a stream that keeps a sum for each pair.

Arithmetic is exact.  Defined cases: null texts, languages and sources are empty ones; repeated
rows are separate documents; a group without terms takes part with its ``z``, or 0 where a language
keeps no term; an empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import saved, table
from marketlens.llm.token_counts import small_batches

LEAST_DOCUMENTS = 30
SCALE = 1_000_000_000
SMOOTHING = 5
TOP_TERMS = 50
# Text that a task indexes before it spills, entries (a term in a source) that a row of a run
# holds at most, and entries that are merged at a time at least.
BLOCK_BYTES = 16 << 20
SEGMENT_ENTRIES = 1024
MERGED_ENTRIES = 1 << 17
# Sums of pairs that a task holds before it passes them on.
HELD_PAIRS = 1 << 20
# The rows of a language are dealt to this many tasks when they meet its sources.
SALTS = 32
# Letters in lower case and all bytes beyond ASCII stay; the rest parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
ENTRY = pa.struct([("term", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
RUN = "shard int, first string, last string, entries array<struct<term: string, lang: string, source: string, n: long, docs: long>>"


def term_lists(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of the texts (without nulls) behind each other, some of them empty, and the place of each one's text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2].to_pybytes()[offsets[0]:offsets[-1]] if offsets[-1] else b""
    spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data.translate(TERM_BYTES)))
    lists = pc.ascii_split_whitespace(spaced)
    return lists.flatten(), np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))


def run_rows(block: pa.Table, shards: int) -> pa.RecordBatch:
    """The postings of a full block as rows of a run: each holds entries of one shard in order, its first term and its last."""
    texts = block.column("text").combine_chunks()
    lang, source = (block.column(name).combine_chunks().dictionary_encode() for name in ("lang", "source"))
    # Documents of the same group get numbers next to each other.
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    by_group = np.argsort(group, kind="stable")
    number = np.empty(len(texts), np.int64)
    number[by_group] = np.arange(len(texts))
    found, owner = term_lists(texts)
    coded = found.dictionary_encode()
    # Occurrences by term and document, then by term and group.
    places, n = np.unique(coded.indices.to_numpy() * np.int64(len(texts)) + number[owner], return_counts=True)
    term, document = np.divmod(places, len(texts))
    group = group[by_group][document]
    first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(group, prepend=-1))
    docs, n = np.diff(first, append=len(term)), np.add.reduceat(n, first) if len(first) else n
    term, group = term[first], group[first]

    names = coded.dictionary
    order, shard = np.empty(len(names), np.int64), np.fromiter((zlib.crc32(t) % shards for t in names.cast(pa.binary()).to_pylist()), np.int64, len(names))
    order[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
    shard[pc.equal(names, "").to_numpy(zero_copy_only=False)] = -1
    entries = np.lexsort((order[term], shard[term]))
    entries = entries[np.count_nonzero(shard[term] < 0):]
    term, group, n, docs = term[entries], group[entries], n[entries], docs[entries]
    new_shard = np.diff(shard[term], prepend=-1) != 0
    within = np.arange(len(term)) - np.flatnonzero(new_shard)[np.cumsum(new_shard) - 1]
    cuts = np.flatnonzero(within % SEGMENT_ENTRIES == 0)
    columns = [names.take(pa.array(term)), lang.dictionary.take(pa.array(group // len(source.dictionary))),
               source.dictionary.take(pa.array(group % len(source.dictionary))), pa.array(n), pa.array(docs)]
    ends = np.r_[cuts[1:], len(term)][:len(cuts)]
    lists = pa.ListArray.from_arrays(pa.array(np.r_[cuts, len(term)], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(ENTRY)))
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[term[cuts]], pa.int32()), columns[0].take(pa.array(cuts)), columns[0].take(pa.array(ends - 1)), lists[:len(cuts)]],
        names=["shard", "first", "last", "entries"])


def merged(segments: Iterator[tuple[str, str, pa.StructArray]]) -> Iterator[pa.StructArray]:
    """The entries of all runs, a range of terms at a time.

    ``segments`` (first term, last term, entries) come by first term.  The heap holds those opened, by last term: those that end
    before the next segment begins are complete, and of the others the part before it.
    """
    heap, held, opened, upcoming = [], 0, 0, next(segments, None)
    while heap or upcoming:
        most = 2 * held + MERGED_ENTRIES
        while upcoming and held < most:
            # The number keeps segments with equal last terms from being compared any further.
            heapq.heappush(heap, (upcoming[1], opened, upcoming[2]))
            held, opened, upcoming = held + len(upcoming[2]), opened + 1, next(segments, None)
        ready = []
        while heap and (not upcoming or heap[0][0] < upcoming[0]):
            ready.append(heapq.heappop(heap)[2])
        for i, (last, number, entries) in enumerate(heap):
            before = pc.sum(pc.less(entries.field("term"), upcoming[0])).as_py()
            ready.append(entries[:before])
            heap[i] = last, number, entries[before:]
        held = sum(len(entries) for *_, entries in heap)
        yield pa.concat_arrays(ready)


def frequent(entries: pa.StructArray, least_documents: int) -> pa.RecordBatch:
    """Of complete terms, those in enough documents of a language, with their occurrences by source and in the language."""
    term, lang, source = (entries.field(name).dictionary_encode() for name in ("term", "lang", "source"))
    n, docs = (entries.field(name).to_numpy() for name in ("n", "docs"))
    _, owner = np.unique(term.indices.to_numpy() * np.int64(len(lang.dictionary)) + lang.indices.to_numpy(), return_inverse=True)
    kept = np.flatnonzero((np.bincount(owner, docs) >= least_documents)[owner])
    in_lang = np.bincount(owner, n)
    held, first, place = np.unique(owner[kept] * np.int64(len(source.dictionary)) + source.indices.to_numpy()[kept],
                                   return_index=True, return_inverse=True)
    one, owner = pa.array(kept[first]), owner[kept[first]]
    return pa.RecordBatch.from_arrays(
        [lang.take(one).cast(pa.string()), source.take(one).cast(pa.string()), term.take(one).cast(pa.string()),
         pa.array(np.bincount(place, n[kept], len(held)).astype(np.int64)), pa.array(in_lang[owner].astype(np.int64)),
         pa.array(np.diff(owner, prepend=-1) != 0)], names=["lang", "source", "term", "n", "lang_n", "is_first"])


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Kept terms of ``docs`` (``lang, source, text``, no nulls): ``lang, source, term, n, lang_n``, and ``is_first`` once for each language's term."""
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for part, texts in small_batches(batch, BLOCK_BYTES):
                more = pc.sum(pc.binary_length(texts)).as_py()
                if block and size + more > BLOCK_BYTES:
                    yield run_rows(pa.Table.from_batches(block), shards)
                    block, size = [], 0
                block.append(part)
                size += more
        if block:
            yield run_rows(pa.Table.from_batches(block), shards)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = ((first, last, entries.values) for batch in batches for first, last, entries in zip(
            batch.column("first").to_pylist(), batch.column("last").to_pylist(), batch.column("entries")))
        for entries in merged(segments):
            yield frequent(entries, least_documents)

    return (docs.select("lang", "source", "text").mapInArrow(runs, RUN)
            .repartitionById(shards, "shard").sortWithinPartitions("first").select("first", "last", "entries")
            .mapInArrow(frequencies, "lang string, source string, term string, n long, lang_n long, is_first boolean"))


def share(n: Column, total: Column, kept: Column) -> Column:
    """A group's ``p`` for a term with ``n`` occurrences; null where its language keeps no term."""
    wide = lambda c: c.cast("decimal(20,0)")
    parts = F.nullif(total + SMOOTHING * kept, F.lit(0))
    return F.call_function("div", wide(n + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), wide(parts)) + 1


def pair_corrections(occurring: DataFrame) -> DataFrame:
    """Of terms that two sources share: ``lang, source, item, value``, each pair both ways.

    ``occurring`` has ``lang, term, source, p, z``.  The value corrects what each of the two adds by itself.
    """
    by_term = occurring.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "z")).alias("held"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Counter()

        def batch_of(sums: Counter) -> pa.RecordBatch:
            columns = [*zip(*sums), sums.values()] if sums else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64()))],
                                              names=["lang", "source", "item", "value"])

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in set(langs):
                # Terms with the same sources are taken together: they fill a matrix.
                alike = defaultdict(list)
                for at in (i for i, name in enumerate(langs) if name == lang):
                    source, p, z = batch.column("held")[at].values.flatten()
                    sources = source.to_pylist()
                    order = sorted(range(len(sources)), key=sources.__getitem__)
                    alike[tuple(sources[i] for i in order)].append((p.to_numpy()[order], z.to_numpy()[order]))
                for sources, rows in alike.items():
                    p, z = np.stack([row[0] for row in rows]), rows[0][1]
                    for i, source in enumerate(sources):
                        mine = p[:, i:i + 1]
                        both = (abs(mine - p) - abs(mine - z) - abs(p - z[i]) + abs(z[i] - z)).sum(axis=0)
                        sums.update({(lang, source, item): int(v) for item, v in zip(sources, both) if item != source})
                    if len(sums) > HELD_PAIRS:
                        yield batch_of(sums)
                        sums = Counter()
        yield batch_of(sums)

    return by_term.mapInArrow(summed, "lang string, source string, item string, value long")


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: for each source the others by difference (``pair``), and its most typical terms (``term``)."""
    known = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = saved(term_counts(known, least_documents))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = saved(counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("is_first").alias("kept")))
    groups = saved(known.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                   .fillna(0, ["total", "lang_total", "kept"])
                   .withColumn("z", F.coalesce(share(F.lit(0), F.col("total"), F.col("kept")), F.lit(0))))
    occurring = saved(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "z", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q")))

    # A language may hold most rows, so they meet its sources in several tasks.
    others = groups.select("lang", F.col("source").alias("item"), F.col("z").alias("item_z"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))

    def with_others(rows: DataFrame, *dealt_by: str) -> DataFrame:
        salt = F.pmod(F.hash("source", *dealt_by), F.lit(SALTS))
        return rows.withColumn("_salt", salt).join(others, ["lang", "_salt"]).where("source != item")

    apart = lambda value: F.abs(F.col(value) - F.col("item_z"))
    pair = ["lang", "source", "item"]
    base = with_others(groups).select(*pair, (F.col("kept") * apart("z")).alias("value"))
    alone = (with_others(occurring.groupBy("lang", "source", "z", "p").agg(F.count("*").alias("n_terms")), "p")
             .groupBy(*pair).agg(F.sum(F.col("n_terms") * (apart("p") - apart("z"))).alias("value")))
    turned = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = (base.unionByName(alone).unionByName(turned).unionByName(pair_corrections(occurring))
             .groupBy(*pair).agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    typical = occurring.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                              (F.col("p") - F.col("q")).alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def document_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents' sources."""
    return audit(table(spark, data_dir, "documents"))
