"""A quality classifier by attention-based multiple-instance learning.

A text is a bag of passages, and only the text has a label.  Each passage is
encoded from its letter sequences, word pairs, kinds of characters and repeated words, gated attention learns which
passages tell the label, and the text's score comes from the weighted sum of
its passage encodings (Ilse, Tomczak and Welling, "Attention-based Deep
Multiple Instance Learning", 2018).  So one spoilt passage in a long text can decide,
wherever it stands.  All passages of every text are scored.

The model is fitted in one task on at most ``TRAINING_TEXTS`` labelled texts
of each class, taken until they have ``TRAINING_BYTES``, each with all its passages.  Null and
empty texts are one passage without words and get a score too; repeated rows
get equal scores, and one of them is learned from; labels that are null, or of texts that are missing, are passed over; with
labels of fewer than two classes all scores are that class, or 0.5 without any.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import saved, table
from marketlens.llm.token_counts import small_batches

PASSAGE_WORDS = 32
TRAINING_TEXTS = 2000
TRAINING_BYTES = 16 << 20
ENCODING, ATTENTION, STEPS, STEP_TEXTS, RATE, SHRINK = 16, 8, 300, 256, 0.02, 1e-4
ACCEPTED = 0.3
FOLDS = 5
# Texts scored at once; passages take about 75 times their size in memory.
BATCH_BYTES = 1 << 20

# The kinds of characters whose neighbourhoods describe a passage; all other bytes are letters beyond ASCII.
KINDS = (" \t\r\x0b\x0c", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", ".,;:?'\"()-", "#*$%&|<>@+=/\\~^_`[]{}")
KIND = np.full(256, len(KINDS), np.int32)
for _kind, _chars in enumerate(KINDS):
    KIND[np.frombuffer(_chars.encode(), np.uint8)] = _kind
PAIRS = (len(KINDS) + 1) ** 2
LAGS = (1, 2, 3)
# Sequences of three letters (or other bytes) and pairs of words are counted by hash.
HASHED = 128
FEATURES = PAIRS + len(LAGS) + 2 + 2 * HASHED
LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A"):ord("Z") + 1] += 32


def hashed(values: np.ndarray) -> np.ndarray:
    """Numbers below ``HASHED`` by multiplicative hashing."""
    return (values.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(25)).astype(np.int32)


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and the number of passages of each text (at least one)."""
    encoded = [t.encode() + b" " for t in texts]
    raw = np.frombuffer(b"".join(encoded), np.uint8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    text_starts = np.cumsum(sizes) - sizes
    kind = KIND[raw]
    blank = kind <= 1
    word_starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    text_of_word = np.searchsorted(text_starts, word_starts, side="right") - 1
    words = np.bincount(text_of_word, minlength=len(texts))
    counts = np.maximum(1, -(-words // PASSAGE_WORDS))
    first_word, first_passage = np.cumsum(words) - words, np.cumsum(counts) - counts
    number = np.arange(len(word_starts)) - first_word[text_of_word]
    passage_of_word = first_passage[text_of_word] + number // PASSAGE_WORDS
    # A passage runs from its first word, or the start of its text, to the next passage.
    opens = number % PASSAGE_WORDS == 0
    starts = np.zeros(counts.sum(), np.int64)
    starts[passage_of_word[opens]] = word_starts[opens]
    starts[first_passage] = text_starts
    lengths = np.diff(starts, append=len(raw))
    passage = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    cell = passage * PAIRS + kind * (len(KINDS) + 1)
    cell[:-1] += kind[1:]
    pairs = np.bincount(cell, minlength=len(starts) * PAIRS).reshape(-1, PAIRS)
    features = np.zeros((len(starts), FEATURES), np.float32)
    features[:, :PAIRS] = np.sqrt(pairs / lengths[:, None])
    letters = LOWER[raw]
    threes = passage[2:] * HASHED + hashed(letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])
    # A sequence belongs to the passage, and so to the text, that holds all of it.
    threes = threes[passage[2:] == passage[:-2]]
    features[:, -2 * HASHED:-HASHED] = np.sqrt(np.bincount(threes, minlength=len(starts) * HASHED).reshape(-1, HASHED) / lengths[:, None])
    if len(word_starts):
        within = np.arange(len(raw)) - np.repeat(np.r_[0, word_starts], np.diff(np.r_[0, word_starts, len(raw)]))
        marks = np.random.default_rng(0).integers(1, 1 << 62, 256)
        signature = np.add.reduceat(np.where(blank, 0, marks[raw] * (2 * within + 1)), word_starts)
        per_passage = np.bincount(passage_of_word, minlength=len(starts))
        for k, lag in enumerate(LAGS):
            again = np.r_[np.zeros(min(lag, len(number)), bool), signature[lag:] == signature[:-lag]] & (number >= lag)
            features[:, PAIRS + k] = np.bincount(passage_of_word, again, len(starts)) / np.maximum(per_passage, 1)
        twos = passage_of_word[1:] * HASHED + hashed((signature[:-1] * 3 + signature[1:]) >> 20)
        twos = np.bincount(twos[~opens[1:]], minlength=len(starts) * HASHED).reshape(-1, HASHED)
        features[:, -HASHED:] = np.sqrt(twos / np.maximum(per_passage, 1)[:, None])
        features[:, PAIRS + len(LAGS)] = np.log1p(lengths / np.maximum(per_passage, 1))
        features[:, PAIRS + len(LAGS) + 1] = np.log1p(per_passage)
    return features, counts


def forward(model: dict, x: np.ndarray, first: np.ndarray, bag: np.ndarray) -> dict:
    """All steps from passage features to the scores of the bags that start at ``first``."""
    h = np.tanh((x - model["mean"]) / model["spread"] @ model["encode"] + model["shift"])
    t, g = np.tanh(h @ model["content"]), 1 / (1 + np.exp(-(h @ model["gate"])))
    weight = (t * g) @ model["weigh"]
    weight = np.exp(weight - np.maximum.reduceat(weight, first)[bag])
    weight /= np.add.reduceat(weight, first)[bag]
    z = np.add.reduceat(weight[:, None] * h, first)
    score = 1 / (1 + np.exp(-(z @ model["judge"] + model["bias"])))
    return {"h": h, "t": t, "g": g, "weight": weight, "z": z, "score": score}


def slopes(model: dict, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, share: np.ndarray) -> dict:
    """How the texts' loss (cross-entropy, each text weighed by its ``share``) changes with each learned weight."""
    first, bag = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    s = forward(model, x, first, bag)
    h, t, g, weight = s["h"], s["t"], s["g"], s["weight"]
    d_score = (s["score"] - labels) * share
    d_bag = d_score[bag][:, None] * model["judge"]
    pull = weight * (h * d_bag).sum(axis=1)
    d_weight = pull - weight * np.add.reduceat(pull, first)[bag]
    d_content = d_weight[:, None] * model["weigh"] * g * (1 - t * t)
    d_gate = d_weight[:, None] * model["weigh"] * t * g * (1 - g)
    d_h = (weight[:, None] * d_bag + d_content @ model["content"].T + d_gate @ model["gate"].T) * (1 - h * h)
    return {"encode": ((x - model["mean"]) / model["spread"]).T @ d_h, "shift": d_h.sum(axis=0), "content": h.T @ d_content,
            "gate": h.T @ d_gate, "weigh": (t * g).T @ d_weight, "judge": s["z"].T @ d_score, "bias": d_score.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray) -> dict:
    """Model weights from the passage features of each text and the texts' labels, by Adam on some texts at a time."""
    rng = np.random.default_rng(7)
    rows = sum(map(len, bags))
    mean = sum(b.sum(axis=0, dtype=float) for b in bags) / rows
    square = sum((b.astype(np.float32) ** 2).sum(axis=0, dtype=float) for b in bags) / rows
    fixed = {"mean": mean.astype(np.float32), "spread": (np.sqrt(np.maximum(square - mean ** 2, 0)) + 0.05).astype(np.float32)}
    shapes = {"encode": (len(mean), ENCODING), "shift": (ENCODING,), "content": (ENCODING, ATTENTION),
              "gate": (ENCODING, ATTENTION), "weigh": (ATTENTION,), "judge": (ENCODING,), "bias": (1,)}
    learned = {k: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32) for k, shape in shapes.items()}
    learned["shift"] *= 0
    # Both classes weigh the same, however many texts each has.
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    trend, size = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    waiting = np.zeros(0, int)
    for step in range(1, STEPS + 1):
        if not len(waiting):
            waiting = rng.permutation(len(bags))
        some, waiting = waiting[:STEP_TEXTS], waiting[STEP_TEXTS:]
        x = np.concatenate([bags[i] for i in some]).astype(np.float32)
        found = slopes(fixed | learned, x, np.array([len(bags[i]) for i in some]), labels[some], share[some] / len(some))
        for k, slope in found.items():
            slope = slope + SHRINK * learned[k]
            trend[k] = 0.9 * trend[k] + 0.1 * slope
            size[k] = 0.999 * size[k] + 0.001 * slope ** 2
            # Steps get shorter towards the end.
            rate = RATE * (1 - (step - 1) / STEPS)
            learned[k] = learned[k] - rate * (trend[k] / (1 - 0.9 ** step)) / (np.sqrt(size[k] / (1 - 0.999 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in (fixed | learned).items()}


def training_texts(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, size: int = TRAINING_BYTES) -> DataFrame:
    """``quality, text``: up to ``texts`` whole texts of each class, taken until they have ``size`` bytes."""
    place = [F.xxhash64("doc_id"), F.col("doc_id")]
    classes = [labels.where(F.col("quality") == q).select("doc_id", "quality").distinct().orderBy(*place).limit(texts) for q in (0, 1)]
    # Not more than ``texts`` ids of each class, so the ids fit every task.
    chosen = F.broadcast(classes[0].unionByName(classes[1]))
    found = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
                  .groupBy("doc_id", "quality").agg(F.min("text").alias("text")))
    before = F.sum("bytes").over(Window.partitionBy("quality").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1))
    sizes = found.select("doc_id", "quality", F.octet_length("text").cast("long").alias("bytes")).withColumn("before", before)
    taken = sizes.where(F.coalesce("before", F.lit(0)) < size).select("doc_id", "quality")
    return found.join(F.broadcast(taken), ["doc_id", "quality"]).select("quality", "text")


def trained(docs: DataFrame, labels: DataFrame) -> bytes:
    """A model fitted on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality`` 0 or 1), as bytes."""
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for quality, text in zip(batch["quality"], batch["text"]):
                yield pd.DataFrame({"quality": [quality], "x": [passages([text])[0].astype(np.float16).tobytes()]})

    def fitted(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["quality", "x"])  # arrival order differs between runs
        out = io.BytesIO()
        np.savez(out, **fit([np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in sample["x"]], sample["quality"].to_numpy(float)))
        return pd.DataFrame({"model": [out.getvalue()]})

    rows = (training_texts(docs, labels).mapInPandas(features, "quality int, x binary")
            .groupBy().applyInPandas(fitted, "model binary").collect())
    return bytes(rows[0]["model"]) if rows else b""


def scorer(model: bytes) -> Callable[[Column], Column]:
    """A function from a column of texts to one of scores, from 0 to 1."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = dict(np.load(io.BytesIO(model))) if model else None
        for series in texts:
            batch = pa.RecordBatch.from_arrays([pa.array(series, pa.string())], names=["text"])
            parts = [np.zeros(0)]
            for _, some in small_batches(batch, BATCH_BYTES):
                if weights:
                    x, counts = passages(some.to_pylist())
                    parts.append(forward(weights, x, np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts))["score"])
                else:
                    parts.append(np.full(len(some), 0.5))
            yield pd.Series(np.concatenate(parts).astype(float))

    return score


def held_out(doc_id: Column) -> Column:
    """True for the ids whose labels no model may learn from; a null id is one of them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has seen no held-out label."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return docs.withColumn("score", scorer(trained(docs, labels))(F.col("text"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
