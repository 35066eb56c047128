from collections import Counter

import numpy as np
import pytest
import xxhash

from marketlens.llm import near_copies
from tests.llm.conftest import PROSE, ROWS, write_documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))


def variants(n):
    """Invented near copies: the same prose with one word changed here and there."""
    words = PROSE.split() * 6
    return [(100 + i, " ".join(words[:i * 7 % 300] + [f"word{i % 9}"] + words[i * 7 % 300:]), "en", "a") for i in range(n)]


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rows = ROWS + variants(60)
    got = near_copies.document_near_copies(spark, write_documents(rows)).collect()
    assert Counter(map(tuple, got)) == plain_components(rows)
    assert max(Counter(r.component_id for r in got).values()) > 20


def test_no_documents(spark, empty_dir):
    assert near_copies.document_near_copies(spark, empty_dir).count() == 0


def test_one_document_of_each_group_stays(spark, documents_dir):
    docs = spark.read.parquet(f"{documents_dir}/documents.parquet")
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {k[2] for k in plain_components(ROWS)}
    assert kept.count() == len(groups)


def test_links_connect_what_all_pairs_would():
    rng = np.random.default_rng(3)
    center = int(rng.integers(1 << 62))
    prints = np.unique([center ^ int(sum(1 << int(b) for b in rng.integers(0, 62, k))) for k in rng.integers(0, 7, 300)]).astype(np.int64)
    links = near_copies.connecting_links(prints, 4)

    def groups(pairs):
        label = {int(p): int(p) for p in prints}
        for a, b in pairs:
            old, new = label[a], label[b]
            label = {k: new if v == old else v for k, v in label.items()}
        return Counter(Counter(label.values()).values())

    every = [(int(a), int(b)) for a in prints for b in prints if (int(a) ^ int(b)).bit_count() <= 4]
    assert groups(links) == groups(every)
    assert len(links) < len(prints)


def test_more_bits_than_the_index_finds_are_refused(spark):
    with pytest.raises(ValueError):
        near_copies.fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 5)


def test_a_crowded_list_is_compared_in_parts_and_loses_no_link():
    rng = np.random.default_rng(3)
    # Unrelated fingerprints that share three bytes, each with a partner four bits away.
    prints = np.unique(rng.integers(0, 1 << 40, 3000))
    flips = np.array([sum(1 << int(b) for b in 8 * rng.permutation(5)[:4] + rng.integers(0, 8, 4)) for _ in prints])
    links = near_copies.list_links(np.unique(np.r_[prints, prints ^ flips]), 4)
    assert {(min(a, b), max(a, b)) for a, b in links} >= {(min(a, b), max(a, b)) for a, b in zip(prints.tolist(), (prints ^ flips).tolist())}
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
