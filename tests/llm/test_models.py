"""The learned operators by held-out accuracy, the search by recall, chat formatting by its round trip."""

import os
import tempfile
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import chat_format, domain_scores, nearest_vectors, quality_classifier
from marketlens.llm.token_counts import vocabulary_text
from tests.llm.conftest import CLASHING, PROSE, ROWS, write_documents

# Invented good and spoilt texts: the spoilt ones have one passage of symbols somewhere inside.
WORDS = np.array(PROSE.split())


def labelled(n):
    rng = np.random.default_rng(8)
    rows, labels = [], []
    for i in range(n):
        words = rng.choice(WORDS, 200).tolist()
        if i % 3 == 0:
            at = int(rng.integers(0, 150))
            words[at:at + 40] = [w.upper() + "$$$" for w in words[at:at + 40]]
        rows.append((i, " ".join(words), "en", "abc"[i % 3 - 1]))
        labels.append((i, int(i % 3 > 0), 0))
    return rows, labels


def with_labels(rows, labels):
    folder = write_documents(rows)
    columns = list(zip(*labels)) or [(), (), ()]
    pq.write_table(pa.table({n: pa.array(c, t) for n, c, t in zip(("doc_id", "quality", "toxic"), columns, (pa.int64(), pa.int32(), pa.int32()))}),
                   os.path.join(folder, "labels.parquet"))
    return folder


def test_the_classifier_finds_one_spoilt_passage_in_texts_it_has_not_seen(spark):
    rows, labels = labelled(400)
    got = quality_classifier.document_quality(spark, with_labels(rows + ROWS[3:], labels + [(3, None, None), (99_999, 1, 0)])).collect()
    assert len(got) == len(rows) + len(ROWS) - 3
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id > 10]
    right = [r.predicted == int(r.doc_id % 3 > 0) for r in unseen]
    assert len(right) > 50 and np.mean(right) > 0.9


def test_the_classifier_tells_language_from_the_same_letters_and_words_in_disorder(spark):
    rng = np.random.default_rng(2)
    rotated = str.maketrans("abcdefghijklmnopqrstuvwxyz", "nopqrstuvwxyzabcdefghijklm")
    spoil = (lambda words: " ".join(words).translate(rotated).split(),
             lambda words: ["".join(rng.permutation(list(w))) for w in words],
             lambda words: rng.permutation(words).tolist())
    rows, labels = [], []
    # Made-up texts of phrases; in every second one a third of the words is spoilt in one of three ways.
    for i in range(1200):
        words = [w for at in rng.integers(0, len(WORDS) - 12, 16) for w in WORDS[at:at + 12]]
        if i % 2:
            at = int(rng.integers(0, 120))
            words[at:at + 64] = spoil[i // 2 % 3](words[at:at + 64])
        rows.append((i, " ".join(words), "en", "a"))
        labels.append((i, 1 - i % 2, 0))
    got = [r for r in quality_classifier.document_quality(spark, with_labels(rows, labels)).collect() if r.held_out]
    for way in range(3):
        bad = [r.score for r in got if r.doc_id % 2 and r.doc_id // 2 % 3 == way]
        good = [r.score for r in got if r.doc_id % 2 == 0]
        assert np.mean([b < g for b in bad for g in good]) > 0.9, way


def test_the_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(6)
    counts, labels, share = np.array([1, 4, 2]), np.array([1.0, 0.0, 1.0]), np.array([0.2, 0.5, 0.3])
    x = rng.normal(size=(7, 5))
    model = {"mean": x.mean(axis=0), "spread": x.std(axis=0), "encode": rng.normal(size=(5, 4)), "shift": rng.normal(size=4),
             "content": rng.normal(size=(4, 3)), "gate": rng.normal(size=(4, 3)), "weigh": rng.normal(size=3), "judge": rng.normal(size=4), "bias": np.ones(1)}

    def loss(changed):
        score = quality_classifier.forward(changed, x, np.cumsum(counts) - counts, np.repeat(np.arange(3), counts))["score"]
        return -(share * np.log(np.where(labels == 1, score, 1 - score))).sum()

    for name, slope in quality_classifier.slopes(model, x, counts, labels, share).items():
        for at in np.ndindex(slope.shape):
            step = np.zeros(slope.shape)
            step[at] = 1e-5
            assert abs((loss(model | {name: model[name] + step}) - loss(model | {name: model[name] - step})) / 2e-5 - slope[at]) < 1e-7


def test_learning_takes_whole_texts_up_to_a_size_and_copies_once(spark):
    docs = spark.createDataFrame([(i % 40, "x" * 10) for i in range(400)] + [(40, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    taken = quality_classifier.training_texts(docs, labels, size=95).collect()
    assert Counter(r.quality for r in taken if r.text) == {0: 10, 1: 10}


def test_scores_without_labels_are_even(spark, documents_dir):
    docs = spark.read.parquet(f"{documents_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.trained(docs, labels) == b""
    assert {r[0] for r in docs.select(quality_classifier.scorer(b"")(F.col("text"))).collect()} == {0.5}


def plain_domain_scores(rows, order):
    """The same models with dictionaries, built anew for each text from all the others."""
    grams = lambda t: [((b"\n" * (order - 1) + t)[i:i + order]) for i in range(len(t))]
    rows = [(i, (t or "").encode(), good) for i, t, good in rows]
    single = [Counter(x for _, t, good in rows for x in t if good or everything) for everything in (True, False)]
    size = sum(single[1].values())
    seen = [Counter(g for _, t, good in rows for g in grams(t) if good or everything) for everything in (True, False)]
    result = Counter()
    for i, text, good in rows:
        own, score = Counter(grams(text)), 0.0
        for sign, bytes_, model, counted in ((-1, single[0], seen[0], True), (1, single[1], seen[1], good)):
            others = model - own if counted else model
            contexts, scale = Counter(), size / sum(bytes_.values())
            for g, n in others.items():
                contexts[g[:-1]] += n * scale
            for g, n in own.items():
                share = (bytes_[g[-1]] * scale + 1) / (size + 256)
                score += sign * n * np.log((others[g] * scale + domain_scores.PRIOR * share) / (contexts[g[:-1]] + domain_scores.PRIOR))
        result[i, len(text), round(score / max(1, len(text)), 6) + 0.0] += 1
    return result


def test_target_texts_score_no_higher_than_equally_good_ones(spark):
    rng = np.random.default_rng(4)
    # Made-up texts: two thirds draw their words evenly, the others from half of them; the target is half of the former.
    rows = [(i, " ".join(rng.choice(WORDS if i % 3 else WORDS[:30], 150)), i % 3 > 0 and i % 2 == 0) for i in range(600)]
    got = domain_scores.domain_scores(spark.createDataFrame(rows, "doc_id long, text string, good boolean"), F.col("good")).collect()
    median = lambda chosen: np.median([r.score for r in got if chosen(r.doc_id)])
    used, unseen, others = median(lambda i: i % 3 and i % 2 == 0), median(lambda i: i % 3 and i % 2), median(lambda i: i % 3 == 0)
    assert abs(used - unseen) < 0.1 * (unseen - others)


def test_domain_scores_equal_the_plain_models(spark):
    rows = [(i, t and t[:3000], i is not None and i % 2 == 0) for i, t, *_ in ROWS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    got = domain_scores.domain_scores(docs, F.col("good")).collect()
    assert Counter((r.doc_id, r.n_bytes, round(r.score, 6) + 0.0) for r in got) == plain_domain_scores(rows, domain_scores.ORDER)


def test_domain_scores_without_a_target_or_without_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert [r.score for r in domain_scores.domain_scores(docs, F.lit(False)).collect()] == [0.0, 0.0]
    assert domain_scores.domain_scores(docs.where("doc_id > 5"), F.lit(True)).count() == 0


def test_search_finds_the_nearest_vectors(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(6000, 16)).astype(np.float32).tolist()
    points[7] = points[100] = points[300]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, p, 0) for i, p in enumerate(points)] + [(10_000 + 100 * i, p, 0) for i, p in enumerate(odd)]
    got = nearest_vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int"), F.col("vec_id") % 100 == 0).collect()
    x = np.array(points, np.float32).astype(float)
    found = {(r.query_id, r.vec_id) for r in got}
    hits = 0
    for q in range(0, 6000, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        others = [i for i in np.lexsort((np.arange(6000), distance)) if i != q][:10]
        hits += sum((q, i) in found for i in others)
        mine = sorted((r.rank, r.score, r.vec_id) for r in got if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 11)) and all(abs(s - distance[i]) < 1e-12 for _, s, i in mine)
    assert hits >= 0.9 * 600 and len(got) == 600
    assert [r.vec_id for r in sorted(got) if r.query_id == 300][:2] == [7, 100]


def test_search_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_vectors.search(few, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got)] == [(1, 2), (2, 1)]
    assert nearest_vectors.search(few.where("vec_id > 5"), F.lit(True)).count() == 0


# Invented chats, with control strings and escapes inside the texts.
CHATS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "a <|end|> b <\\|turn|> c"), (2, 0, "user", "hello"), (2, 1, "assistant", "other"),
    (2, 2, "user", None), (3, 0, "user", "hello"), (4, 0, None, "<|endoftext|> \\<| \n"), (4, 0, None, "<|endoftext|> \\<| \n"),
    (None, 5, "assistant", ""), (5, 1, "assistant", "second"), (5, 0, "<|text|>\n", "first 中文 "),
] + [(100 + i, k, ("user", "assistant")[k], ("hello", "same answer")[k]) for i in range(50) for k in (0, 1)]


def test_chats_read_back_as_they_were(spark):
    rows = spark.createDataFrame([(*r, "x") for r in CHATS], "conv_id long, turn long, role string, text string, path string")
    sequences = chat_format.formatted(rows, vocabulary_text())
    got = {r.conv_id: r for r in chat_format.read_back(sequences, vocabulary_text()).collect()}
    chats = {}
    for conv_id, turn, role, text in CHATS:
        chats.setdefault(conv_id, []).append((turn, role or "", text or ""))
    assert set(got) == set(chats)
    digest = lambda t: sha256(t.encode()).hexdigest()
    for conv_id, turns in chats.items():
        learned = "".join(t for _, r, t in sorted(turns) if r == "assistant")
        said = "".join(f"{r}\n{t}\n" for _, r, t in sorted(turns))
        assert tuple(got[conv_id])[1:5] == (len(turns), digest(said), len(learned), digest(learned))


def test_shared_turns_are_written_once_and_keep_their_positions():
    tree = chat_format.Tree()
    for conv_id, turns in ((3, [("user", "hello")]), (1, [("user", "hello"), ("assistant", "yes")]), (2, [("user", "hello"), ("assistant", "no"), ("user", "why")])):
        tree.add(conv_id, turns)
    row = tree.written(vocabulary_text()).to_pylist()[0]
    assert len(row["turns"]) == 4
    first, yes, no, why = row["turns"]
    assert yes["attends"] == no["attends"] == [{"start": first["start"], "end": first["end"]}]
    assert why["attends"] == [{"start": 0, "end": first["end"]}, {"start": no["start"], "end": no["end"]}]
    assert row["position_ids"][yes["start"]] == row["position_ids"][no["start"]] == first["end"]


def test_the_pipeline_keeps_clean_documents_and_one_of_each_copy(spark):
    rows, labels = labelled(300)
    rows = rows + [(1000 + i, rows[1][1], "en", "a") for i in range(5)] + ROWS
    folder = with_labels(rows, labels)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    assert set(CLASHING) <= set(columns)
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name == "near copies":
            ids = {r.doc_id for r in docs.select("doc_id").collect()}
            assert {i for i in range(300) if i % 3} <= ids | {1} and not ids & {*range(1001, 1005), 9}
    assert counts[0] < len(rows) and counts[4] > 0


def test_the_pipeline_over_no_documents(spark):
    assert corpus_pipeline.run(spark, with_labels([], [])).count() == 0
