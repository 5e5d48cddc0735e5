"""Importance resampling: draw the documents of a corpus that look most like a target collection.

A text's features are its runs of one to three words, hashed into ``BUCKETS`` buckets.  Each bucket
gains or loses weight by how much more often the target's features fall into it than the corpus's,
and a document weighs the sum of its features' gains.  Gumbel noise, fixed by the document's key,
turns the highest scores into a sample without replacement in proportion to the weights.

Sums are bit-sliced.  A document's bucket counts are cut into planes of one bit a bucket, and so are
the gains.  The bits that a count plane and a gain plane share are counted by AND and popcount, and
each pair of planes adds its count times a power of two.  The sums are exact integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column, stored
from sparkmeans.plans.labelled_files import with_positions

BUCKETS = 10_000
PLANE_BYTES = -(-BUCKETS // 64) * 8
MIN_WORDS = 20
DRAWN_PERCENT = 5
BYTES_AT_ONCE = 1 << 20

# Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a bounded number at a time."""
    spaced = text.translate(WORD_BYTES)
    start = 0
    while start < len(spaced):
        end = spaced.find(b" ", start + BYTES_AT_ONCE)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def bucket_counts(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a text, and how many of its features fall into each bucket."""
    counts, n_words = np.zeros(BUCKETS, np.int64), 0
    last: list[bytes] = []  # the two words before those at hand
    for new in word_lists(text):
        words = last + new
        following = [b" " + word for word in words[1:]]
        ones = list(map(crc32, words))
        twos = list(map(crc32, following, ones))  # a checksum goes on from that of the run before
        threes = map(crc32, following[1:], twos)
        hashes = ones[len(last):] + twos[max(0, len(last) - 1):] + list(threes)
        counts += np.bincount(np.array(hashes, np.int64) % BUCKETS, minlength=BUCKETS)
        n_words += len(new)
        last = words[-2:]
    return n_words, counts


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row i holds bit i of every bucket's value, packed into 64-bit words."""
    planes = np.zeros((max(1, int(values.max()).bit_length()), PLANE_BYTES), np.uint8)
    for i, plane in enumerate(planes):
        packed = np.packbits((values >> i & 1).astype(bool))
        plane[: len(packed)] = packed
    return planes.view(np.uint64)


class GainPlanes:
    """Signed gains as bit planes: those of the gains above zero, then those of the losses."""

    def __init__(self, gains: np.ndarray):
        up, down = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
        self.planes = np.concatenate((up, down))
        self.worth = [1 << i for i in range(len(up))] + [-(1 << i) for i in range(len(down))]

    def total(self, counts: np.ndarray) -> int:
        """The exact sum of count times gain over all buckets."""
        shared = [np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64).tolist() for plane in bit_planes(counts)]
        return sum((n * worth) << i for i, row in enumerate(shared) for n, worth in zip(row, self.worth))


def texts_as_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts)


def bucket_totals(docs: DataFrame, text: str) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in texts_as_bytes(batch.column(0)):
                totals += bucket_counts(value)[1]
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = docs.select(column(text).alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows at most
        totals[bucket] = n
    return totals


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())
    ])


def gumbel_noise(key: object) -> int:
    """The key's own noise, the same in every run."""
    h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, *, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` for every document.

    Of the documents with at least ``MIN_WORDS`` words, the ``DRAWN_PERCENT`` percent with the highest
    scores are drawn and ranked from 1; others have no rank.  Ties go to the smaller key, a missing key
    first.  Missing and empty texts have no features and weigh 0; an empty target or corpus
    counts as one feature in every bucket.  Rows that repeat a key are judged one by one.
    """
    planes = GainPlanes(gains_of(bucket_totals(docs, text), bucket_totals(target, target_text)))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts_as_bytes(texts):
            n_words, counts = bucket_counts(value)
            rows.append((n_words, int(counts.sum()), planes.total(counts)))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3,
                                          ["n_words", "n_features", "weight"])

    @F.arrow_udf("long")
    def noise(keys: pa.Array) -> pa.Array:
        return pa.array([gumbel_noise(k) for k in keys.to_pylist()], pa.int64())

    weighed = docs.select(column(key).alias("id"), weigh(column(text)).alias("w"), noise(column(key)).alias("noise"))
    scored = stored(weighed.select("id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score")))
    eligible = scored.where(F.col("n_words") >= MIN_WORDS)
    drawn = eligible.count() * DRAWN_PERCENT // 100
    ranked = with_positions(eligible.orderBy(F.desc("score"), "id"))
    rank = F.when(F.col("position") <= drawn, F.col("position"))
    others = scored.where(F.col("n_words") < MIN_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).drop("position").unionByName(others).withColumnRenamed("id", key)


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh all documents by how much they look like the benchmark's texts, and draw a twentieth of them."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
