"""The source audit against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.llm import source_divergence
from marketlens.llm.corpus import table
from tests.conftest import data_dir
from tests.llm.conftest import ROWS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, least):
    """``rows`` are lang, source and text."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))
    out = []
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            parts = {"pair": [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s],
                     "term": sorted((whole[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t])[:50]}
            out += [(lang, s, part, item.decode(), -v, i + 1) for part, found in parts.items() for i, (v, item) in enumerate(sorted(found))]
    return sorted(out)


@pytest.mark.parametrize("least", [1, 2, 99])
def test_odd_rows_are_audited_like_plain_counts(spark, documents_dir, monkeypatch, least):
    # Small blocks and segments: every task spills several runs, and merges them in several steps.
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 400)
    monkeypatch.setattr(source_divergence, "SEGMENT_ENTRIES", 3)
    monkeypatch.setattr(source_divergence, "MERGED_ENTRIES", 10)
    got = source_divergence.audit(table(spark, documents_dir, "documents"), least).collect()
    assert sorted(map(tuple, got)) == plain_audit([(r[2], r[3], r[1]) for r in ROWS], least)


def test_the_sample_is_audited_like_plain_counts(spark):
    rows = pq.read_table(f"{data_dir('odd')}/documents.parquet", columns=["lang", "source", "text"]).to_pylist()
    got = source_divergence.document_source_audit(spark, data_dir("odd")).collect()
    assert sorted(map(tuple, got)) == plain_audit([tuple(r.values()) for r in rows], 30)


def test_an_empty_table_has_no_sources(spark, empty_dir):
    assert source_divergence.document_source_audit(spark, empty_dir).collect() == []


def test_runs_are_merged_by_ranges_of_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "MERGED_ENTRIES", 5)
    rng = np.random.default_rng(1)
    runs = [sorted({f"{w:02}" for w in rng.integers(0, 60, 30)}) for _ in range(8)]
    cut = sorted((run[i:i + 4] for run in runs for i in range(0, len(run), 4)), key=lambda terms: terms[0])
    segments = [(t[0], t[-1], pa.array([{"term": term, "lang": "x", "source": "s", "n": 1, "docs": 1} for term in t], source_divergence.ENTRY))
                for t in cut]
    parts = [part.field("term").to_pylist() for part in source_divergence.merged(iter(segments))]
    assert len(parts) > 3 and Counter(t for part in parts for t in part) == Counter(t for run in runs for t in run)
    ranges = [(min(part), max(part)) for part in parts if part]
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))
