"""Near duplicates by SimHash: fingerprints of word shingles that differ in a few bits.

The fingerprints form a binary trie.  A self-join walks pairs of its nodes from the root down,
adds up the bits in which two nodes' paths differ, and drops a pair as soon as that exceeds the
allowed distance.  The first levels of the walk are done by Spark: they give the pairs of subtrees
that may hold links, and each pair is a group of its own.  Further levels are walked inside a
task for many node pairs at once.

Equal fingerprints count as one node, and a task returns a spanning forest of its links, so a large
group of copies never becomes a table of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.components import connected_components, merge_labels
from sparkmeans.llm.frames import column, stored

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SUBTREE_SIZE = 1 << 18
NODE_PAIRS_AT_ONCE = 1 << 19
LEAF_PAIRS = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if it is set in more than half of the shingles' hashes; 0 without words.

    ASCII letters are lower-cased and words end at ASCII white space.  A text with too few words for a
    shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    total, ones = 0, np.zeros(64, np.int64)
    while hashes := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int, name: str) -> DataFrame:
    """Add the fingerprint as a long; a missing text has no words."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        prints = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return docs.withColumn(name, fingerprints(column(text)))


def _ones_before(values: np.ndarray, level: int) -> np.ndarray:
    """For each position, how many values before it have the bit of this level set."""
    bits = (values >> np.uint64(63 - level)) & np.uint64(1)
    return np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))


def close_pairs(a: np.ndarray, b: np.ndarray, level: int, differ: int, budget: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of ``a`` and ``b`` that differ in at most ``budget`` bits.

    Both are sorted and distinct, and share a path of ``level`` bits each, which differ in ``differ``
    bits.  With ``same`` they are one array, and each pair comes once.
    """
    counts: dict[tuple[int, int], np.ndarray] = {}

    def split(side: int, values: np.ndarray, low: np.ndarray, high: np.ndarray, at: int) -> np.ndarray:
        if (side, at) not in counts:
            counts[side, at] = _ones_before(values, at)
        ones = counts[side, at]
        return high - (ones[high] - ones[low])

    one = np.array([0])
    stack = [(level, one, np.array([len(a)]), one, np.array([len(b)]), np.array([differ]))]
    while stack:
        at, al, ah, bl, bh, d = stack.pop()
        keep = (d <= budget) & (ah > al) & (bh > bl)
        al, ah, bl, bh, d = (x[keep] for x in (al, ah, bl, bh, d))
        if len(al) > NODE_PAIRS_AT_ONCE:
            half = len(al) // 2
            stack += [(at, *(x[part] for x in (al, ah, bl, bh, d))) for part in (slice(half), slice(half, None))]
            continue
        small = (ah - al) * (bh - bl) <= LEAF_PAIRS
        if small.any():
            x, y, width, n = al[small], bl[small], (bh - bl)[small], ((ah - al) * (bh - bl))[small]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            width = np.repeat(width, n)
            i, j = np.repeat(x, n) + nth // width, np.repeat(y, n) + nth % width
            near = np.bitwise_count(a[i] ^ b[j]) <= budget
            if same:
                near &= i < j
            yield i[near], j[near]
        al, ah, bl, bh, d = (x[~small] for x in (al, ah, bl, bh, d))
        if len(al):
            am, bm = split(0, a, al, ah, at), split(1, b, bl, bh, at)
            cross = ~((al == bl) & (ah == bh)) if same else slice(None)  # a node with itself: one order is enough
            stack.append((at + 1, *(np.concatenate(x) for x in (
                (al, am, al, am[cross]), (am, ah, am, ah[cross]), (bl, bm, bm, bl[cross]), (bm, bh, bh, bm[cross]), (d, d, d + 1, d[cross] + 1)
            ))))


def link_fingerprints(prints: DataFrame, name: str, budget: int) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints that connect all which are near each other."""
    count = prints.count()
    levels = max(4, int(np.ceil(np.log2(max(1, count / SUBTREE_SIZE)))))
    masks = [sum(1 << i for i in bits) for n in range(min(budget, levels) + 1) for bits in combinations(range(levels), n)]
    subtree = F.shiftrightunsigned(name, 64 - levels)
    other = F.explode(F.array(*[subtree.bitwiseXOR(F.lit(m).cast("long")) for m in masks]))
    pairs = prints.select(name, subtree.alias("own"), other.alias("other")).select(
        name, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") <= F.col("other")).alias("is_low")
    )

    def join(group: pd.DataFrame) -> pd.DataFrame:
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        values, first = group[name].to_numpy().view(np.uint64), group["is_low"].to_numpy()
        a = np.sort(values[first])
        b = a if low == high else np.sort(values[~first])
        nodes = a if low == high else np.concatenate((a, b))
        labels, shift = np.arange(len(nodes)), 0 if low == high else len(a)
        for i, j in close_pairs(a, b, levels, (low ^ high).bit_count(), budget, low == high):
            labels = merge_labels(labels, i, j + shift)
        linked = np.flatnonzero(labels != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[linked].view(np.int64), "b": nodes[labels[linked]].view(np.int64)})

    return pairs.groupBy("low", "high").applyInPandas(join, "a long, b long")


def group_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row; fingerprints are 16 hex digits.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits.  ``component_id`` is the
    smallest key that links lead to, the row's own included; rows without a key take part, and it
    is null where no row of the group has one.  Texts without words share the fingerprint zero.
    """
    texts = docs.select(column(key).alias("id"), column(text).alias("text"))
    printed = stored(with_fingerprint(texts, "text", shingle_words, "print").select("id", "print"))
    prints = stored(printed.groupBy("print").agg(F.min("id").alias("first")))
    groups = connected_components(link_fingerprints(prints.select("print"), "print", max_bits), "a", "b")
    linked = prints.join(groups.withColumnRenamed("node", "print"), "print")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    by_print = linked.join(smallest, "component").select("print", "smallest")
    owners = prints.join(by_print, "print", "left").select("print", F.coalesce("smallest", "first").alias("component_id"))
    return printed.join(owners, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near duplicates it belongs to."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
