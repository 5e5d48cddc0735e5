"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

A text's features are the n-grams of bytes that it holds, ASCII letters in lower case and runs of white space as
one space.  Each feature is scaled by how much more often toxic training texts hold it than clean ones
(in logarithms), and a logistic regression on the scaled features gives the score.  Features are divided
by the root of their number, so that long texts aren't judged by their length.

Training collects a bounded sample of labelled rows (``TRAINING_ROWS``) to the driver; scoring reads every text in
full, wherever it lies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column, stored
from sparkmeans.llm.word_ids import forget

TRAINING_ROWS = 6_000
TRAINING_BYTES = 64 << 20
TEXT_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 1_000
SIZES = (3, 4, 5)
BITS = 18
STEPS = 80
STEP = 0.1
RIDGE = 1e-4
LEAST_RATIO = np.log(2)  # one class must hold an n-gram twice as often as the other
REJECT_AT = 0.3


def ngram_slots(text: bytes) -> np.ndarray:
    """The distinct hashed n-grams that the text holds, each size in its own part of the table."""
    text = b" " + b" ".join(text.lower().split()) + b" "
    held = np.zeros(len(SIZES) << BITS, bool)
    for begin in range(0, len(text), TEXT_AT_ONCE):
        codes = np.frombuffer(text[begin : begin + TEXT_AT_ONCE + max(SIZES) - 1], np.uint8).astype(np.uint64)
        for part, size in enumerate(SIZES):
            if len(codes) >= size:
                gram = codes[: len(codes) - size + 1]
                for i in range(1, size):
                    gram = (gram << np.uint64(8)) | codes[i : len(codes) - size + 1 + i]
                slots = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
                held[slots.astype(np.int64) + (part << BITS)] = True
    return np.flatnonzero(held).astype(np.int32)


@dataclass
class ToxicityModel:
    """One weight for each slot, log-count ratio included, and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, slots: np.ndarray) -> float:
        total = self.constant + self.weights[slots].sum(dtype=float) / np.sqrt(max(1, len(slots)))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(texts: Sequence[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Fit to the training texts; without toxic ones every score is zero, without clean ones their share.

    N-grams are taken twice, to count them and then to keep the useful ones, since all of them together need many
    times the texts' memory.
    """
    slots = len(SIZES) << BITS
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not toxic.any():
        return ToxicityModel(np.zeros(slots, np.float32), -np.inf)
    if toxic.all():
        return ToxicityModel(np.zeros(slots, np.float32), float(np.log(share / (1 - share))))
    clean_counts, toxic_counts = counts = np.zeros((2, slots), np.int32)
    for text, is_toxic in zip(texts, toxic):
        counts[int(is_toxic), ngram_slots(text)] += 1
    ratio = np.log((toxic_counts + 1) / (toxic.sum() + 2)) - np.log((clean_counts + 1) / ((~toxic).sum() + 2))
    ratio[(clean_counts + toxic_counts < 3) | (np.abs(ratio) < LEAST_RATIO)] = 0
    useful, scale = [], np.zeros(len(texts))
    for i, text in enumerate(texts):
        held = ngram_slots(text)
        useful.append(held[ratio[held] != 0])
        scale[i] = 1 / np.sqrt(max(1, len(held)))
    blocks = [slice(i, i + TEXTS_AT_ONCE) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    weights, constant = np.zeros(slots), float(np.log(share / (1 - share)))
    mean, square = np.zeros(slots + 1), np.zeros(slots + 1)
    for step in range(1, STEPS + 1):  # Adam on all rows
        scaled, slope = weights * ratio, np.zeros(slots + 1)
        for block in blocks:
            flat, sizes = np.concatenate(useful[block]), [len(x) for x in useful[block]]
            of = np.repeat(np.arange(len(sizes)), sizes)
            total = constant + scale[block] * np.bincount(of, scaled[flat], minlength=len(sizes))
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - toxic[block]) / len(texts)
            slope[:-1] += np.bincount(flat, (error * scale[block])[of], minlength=slots)
            slope[-1] += error.sum()
        slope[:-1] = slope[:-1] * ratio + RIDGE * weights / len(texts)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, constant = weights - change[:-1], constant - change[-1]
    return ToxicityModel((weights * ratio).astype(np.float32), float(constant))


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on labelled documents: all of them, or a sample by hash of about ``TRAINING_ROWS``.

    Drawn texts are taken in the order of their keys' hashes, wherever they lie, as long as they fit into
    ``TRAINING_BYTES``; one that doesn't is passed over.  Rows without a key, text or label are skipped.
    """
    known = labels.select(column(key).alias("id"), (column(label) > 0).alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    drawn = known.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 30))).where(F.col("draw") < int(share * (1 << 30)))
    rows = stored(docs.select(column(key).alias("id"), column(text).alias("text")).where("text IS NOT NULL").join(drawn, "id").select("draw", "text", "toxic"))
    fitting, room = [], TRAINING_BYTES
    for draw, size in rows.groupBy("draw").agg(F.sum(F.octet_length("text"))).orderBy("draw").collect():
        if size <= room:
            fitting.append((draw,))
            room -= size
    taken = rows.join(F.broadcast(docs.sparkSession.createDataFrame(fitting, "draw long")), "draw")
    texts, toxic = [], []
    for row in taken.select("text", "toxic").toLocalIterator():
        texts.append(row["text"].encode())
        toxic.append(row["toxic"])
    return fit(texts, np.array(toxic, bool))


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score, from 0 to 1; a missing text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.constant))  # a fixed number of weights

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        forget()
        each: Iterator[bytes] = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts)
        local = ToxicityModel(*shared.value)
        return pa.array([local.score(ngram_slots(t)) for t in each], pa.float64())

    return docs.withColumn(score, scores(column(text)))


def held_out(key: str) -> Column:
    """Whether a document is kept from training: a quarter, by its key's checksum."""
    return F.coalesce(F.crc32(column(key).cast("string")) % 4 == 2, F.lit(False))


def train_on_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The classifier trained on the folder's documents and labels, without the held-out ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, and predict toxicity from a score of ``REJECT_AT``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    scored = with_toxicity(docs, train_on_tables(spark, tables_dir))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
