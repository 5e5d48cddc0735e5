"""Removal of passages that an earlier document holds, word for word.

A passage is a window of ``WINDOW`` consecutive words.  Equal windows have the same minimiser, the pair of
neighbouring words with the smallest hash, and consecutive windows mostly share theirs.  Such a stretch
travels as one packed string to its minimiser's bucket instead of window by window.  There all windows are
sorted by hash, neighbours are compared word for word, and each window is judged by the smallest
document that holds it.

Pairs of short words, which are common, become minimisers only where there is no other pair.  Texts from one template can
still share a minimiser in most of their windows, so the buckets' sizes are summed beforehand.  The windows of one over
``BUCKET_BYTES`` travel one by one and are spread by a hash of all their words, which keeps equal ones together.  Of equal stretches in the documents that a task reads together only the first document's travel;
the others are already known to repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column, payload, stored, unpacked
from sparkmeans.llm.word_hashes import hash_words, mixed

WINDOW = 13
TEXT_AT_ONCE = 3 << 20
TEXT_PER_BUCKET = 6 << 20
BUCKET_BYTES = 48 << 20
COMMON_PAIR_BYTES = 10
ZSTD_LEVEL = 6
PLACE = np.dtype([("id", "<i8"), ("mark", "<i4"), ("word", "<i4"), ("windows", "<i4")])
SPANS = "id long, mark int, first array<int>, until array<int>"


def find_stretches(hashes: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that share a minimiser: its hash, the first word, and the number of windows.

    The words of many texts lie one after another; ``text`` numbers the text of each.
    """
    count = len(hashes) - WINDOW + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(1)
    least |= (lengths[:-1] + lengths[1:] < COMMON_PAIR_BYTES).astype(np.uint64) << np.uint64(63)
    width = 1
    while width < WINDOW - 1:
        step = min(width, WINDOW - 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    windows = np.flatnonzero(text[:count] == text[WINDOW - 1 :])
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(windows) != 1) | (least[windows[1:]] != least[windows[:-1]]) | (text[windows[1:]] != text[windows[:-1]])
    first = np.flatnonzero(new)
    return least[windows[first]], windows[first], np.diff(first, append=len(windows))


def window_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of all words of each window, given its first word."""
    key = np.zeros(len(first), np.uint64)
    for i in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[first + i]
    return key


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Texts of about ``TEXT_AT_ONCE`` bytes together, smallest ids first, with their ids and marks."""
    for batch in batches:
        order = np.argsort(batch["id"].to_numpy(), kind="stable")
        ids, marks = batch["id"].to_numpy()[order], batch["mark"].to_numpy()[order]
        ends = np.cumsum(batch["size"].to_numpy()[order])
        begin = 0
        while begin < len(ids):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + TEXT_AT_ONCE)))
            yield [batch["text"][i].as_buffer().to_pybytes() for i in order[begin:end].tolist()], ids[begin:end], marks[begin:end]
            begin = end


def measure_buckets(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each portion of texts and bucket, the bytes of its stretches, and of their windows one by one."""
    for texts, _, _ in portions(batches):
        words = [text.split() for text in texts]
        hashes, starts, ends = hash_words(b"\n".join(b" ".join(each) for each in words if each))
        least, first, windows = find_stretches(hashes, ends - starts, np.repeat(np.arange(len(texts)), [len(each) for each in words]))
        if len(first):
            before = np.append(0, np.cumsum(ends[WINDOW - 1 :] - starts[: 1 - WINDOW] + PLACE.itemsize))
            bucket, at = np.unique(mixed(least) % np.uint64(buckets), return_inverse=True)
            size = np.bincount(at, ends[first + windows + WINDOW - 2] - starts[first] + PLACE.itemsize)
            apart = np.bincount(at, before[first + windows] - before[first])
            yield pa.record_batch({"bucket": bucket.astype(np.int64), "size": size.astype(np.int64), "apart": apart.astype(np.int64)})


def pack_stretches(batches: Iterator[pa.RecordBatch], buckets: int, large: np.ndarray, more: int) -> Iterator[pa.RecordBatch]:
    """For each portion of texts and bucket, one row with the stretches that belong there.

    ``packed`` holds those to be judged: their places, then their words.  ``repeats`` holds the places of
    those that repeat a stretch of a smaller document in the same portion.  Windows of the ``large`` buckets go to ``more``
    others instead.
    """
    for texts, ids, marks in portions(batches):
        yield _pack(texts, ids, marks, buckets, large, more)


def _pack(texts: list[bytes], ids: np.ndarray, marks: np.ndarray, buckets: int, large: np.ndarray, more: int) -> pa.RecordBatch:
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    data = b"\n".join(b" ".join(each) for each in words if each)
    hashes, starts, ends = hash_words(data)
    text = np.repeat(np.arange(len(texts)), counts)
    least, first, windows = find_stretches(hashes, ends - starts, text)
    bucket = (mixed(least) % np.uint64(buckets)).astype(np.int64)
    apart = np.isin(bucket, large)
    if apart.any():
        each = windows[apart]
        single = np.repeat(first[apart] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        spread = buckets + (mixed(window_keys(hashes, single)) % np.uint64(more)).astype(np.int64)
        first, windows = np.append(first[~apart], single), np.append(windows[~apart], np.ones_like(single))
        bucket = np.append(bucket[~apart], spread)
        in_text = np.argsort(first, kind="stable")
        first, windows, bucket = first[in_text], windows[in_text], bucket[in_text]
    places = np.empty(len(first), PLACE)
    places["id"], places["mark"], places["windows"] = ids[text[first]], marks[text[first]], windows
    places["word"] = first - (np.cumsum(counts) - counts)[text[first]]
    strings = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first + windows + WINDOW - 2].tolist())]
    seen: dict[bytes, int] = {}
    repeat = np.fromiter((seen.setdefault(s, i) < i for s, i in zip(strings, places["id"].tolist())), bool, len(strings))
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets + more))
    codec = pa.Codec("zstd", compression_level=ZSTD_LEVEL)
    packed, repeats = [], []
    for a, b in zip(edges, edges[1:]):
        own = order[a:b]
        sent = own[~repeat[own]]
        content = b"".join(places[field][sent].tobytes() for field in PLACE.names) + b"\n".join([strings[i] for i in sent.tolist()])
        packed.append(len(sent).to_bytes(4, "little") + len(content).to_bytes(4, "little") + codec.compress(content, asbytes=True))
        repeats.append(places[own[repeat[own]]].tobytes())
    return pa.record_batch({"bucket": bucket[order[edges[:-1]]], "packed": pa.array(packed, pa.binary()), "repeats": pa.array(repeats, pa.binary())})


def unpack_stretches(row: bytes) -> tuple[np.ndarray, bytes]:
    """The places of stretches, and their words."""
    count = int.from_bytes(row[:4], "little")
    content = pa.decompress(row[8:], int.from_bytes(row[4:8], "little"), codec="zstd", asbytes=True)
    place, offset = np.empty(count, PLACE), 0
    for field in PLACE.names:
        place[field] = np.frombuffer(content, PLACE[field], count, offset)
        offset += count * PLACE[field].itemsize
    return place, content[offset:]


def judge_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """For each text the spans of words, ``first`` to before ``until``, that smaller documents hold too.

    Words are hashed one packed string at a time; of the whole bucket only the windows are held.
    """
    places, strings, found, sent, size = [], [], [], 0, 0
    for place, string in map(unpack_stretches, rows["packed"]):
        if not len(place):
            continue
        hashes, starts, ends = hash_words(string)
        # Every window's place: its stretch, and its first word among all words here.
        stretch = np.repeat(np.arange(len(place)), place["windows"])
        nth = np.arange(len(stretch)) - np.repeat(np.cumsum(place["windows"]) - place["windows"], place["windows"])
        words = place["windows"].astype(np.int64) + WINDOW - 1
        word = (np.cumsum(words) - words)[stretch] + nth
        found.append((window_keys(hashes, word), starts[word] + size, ends[word + WINDOW - 1] + size, (stretch + sent).astype(np.int32), nth.astype(np.int32)))
        places.append(place)
        strings.append(string)
        sent, size = sent + len(place), size + len(string)
    known = np.frombuffer(b"".join(rows["repeats"]), PLACE)
    spans = [(known["id"], known["mark"], known["word"], known["word"] + known["windows"] + WINDOW - 1)]
    if found:
        data = b"".join(strings)
        strings.clear()
        windows = [np.concatenate(column) for column in zip(*found)]
        found.clear()
        spans.append(repeated_spans(np.concatenate(places), data, *windows))
    return by_text(*map(np.concatenate, zip(*spans)))


def repeated_spans(place: np.ndarray, data: bytes, key: np.ndarray, start: np.ndarray, end: np.ndarray, stretch: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, ...]:
    """Id, mark, first word and end of each run of windows that smaller documents hold too."""
    ids = place["id"][stretch]
    order = np.lexsort((ids, key))
    group = np.flatnonzero(np.diff(key[order], prepend=key[order][:1] + np.uint64(1)))
    leader = np.repeat(order[group], np.diff(group, append=len(order)))
    later = ids[order] > ids[leader]
    repeated, leader = order[later], leader[later]
    text = [(start[x].tolist(), end[x].tolist()) for x in (repeated, leader)]
    same = np.fromiter((data[a:b] == data[c:d] for a, b, c, d in zip(*text[0], *text[1])), bool, len(repeated))
    if not same.all():  # different windows with equal hashes: let the words themselves decide
        smallest: dict[bytes, int] = {}
        windows = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
        for window, i in zip(windows, ids.tolist()):
            smallest[window] = min(i, smallest.get(window, i))
        repeated = np.flatnonzero([smallest[window] < i for window, i in zip(windows, ids.tolist())])
    repeated = np.sort(repeated)
    new = np.flatnonzero((np.diff(repeated, prepend=-2) != 1) | (np.diff(stretch[repeated], prepend=-1) != 0))
    at, last = repeated[new], repeated[np.append(new[1:], len(repeated)) - 1] if len(new) else repeated[:0]
    first = place["word"][stretch[at]] + nth[at]
    return ids[at], place["mark"][stretch[at]], first, first + last - at + WINDOW


def by_text(ids: np.ndarray, marks: np.ndarray, first: np.ndarray, until: np.ndarray) -> pd.DataFrame:
    """One row for each text, with all its spans in order; those that touch or overlap become one."""
    order = np.lexsort((first, marks, ids))
    ids, marks, first, until = (x[order] for x in (ids, marks, first, until))
    text = np.flatnonzero((np.diff(ids, prepend=ids[:1] - 1) != 0) | (np.diff(marks, prepend=marks[:1]) != 0))
    starts, ends = [], []
    for a, b in zip(text.tolist(), [*text[1:].tolist(), len(ids)]):
        reach = np.maximum.accumulate(until[a:b])
        new = np.flatnonzero(np.append(True, first[a + 1 : b] > reach[:-1]))
        starts.append(first[a:b][new])
        ends.append(reach[np.append(new[1:], b - a) - 1])
    return pd.DataFrame({"id": ids[text], "mark": marks[text], "first": pd.Series(starts, dtype=object), "until": pd.Series(ends, dtype=object)})


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``: the words not removed, joined by one space.

    A word goes if it lies in a window whose words also start a window of a document with a smaller key.  Windows are
    judged on the texts as they came.  Texts of fewer than ``WINDOW`` words stay whole, as do rows
    without a key, which repeat nobody.  A missing text has no words.  Rows with equal keys don't judge each other.
    """
    outputs = ("n_words", "n_removed", "kept_text")
    texts = docs.select(column(key).cast("long").alias("id"), F.hash(column(text)).alias("mark"), column(text).alias("text"),
                        F.octet_length(column(text)).alias("size")).where("id IS NOT NULL AND text IS NOT NULL")
    size = texts.agg(F.sum("size")).first()[0] or 0
    buckets = int(size // TEXT_PER_BUCKET + 1)
    sizes = texts.mapInArrow(lambda batches: measure_buckets(batches, buckets), "bucket long, size long, apart long")
    over = sizes.groupBy("bucket").agg(F.sum("size").alias("size"), F.sum("apart").alias("apart")).where(F.col("size") > BUCKET_BYTES).collect()
    large, more = np.array([r["bucket"] for r in over], np.int64), sum(r["apart"] for r in over) // TEXT_PER_BUCKET + 1
    sent = texts.mapInArrow(lambda batches: pack_stretches(batches, buckets, large, more), "bucket long, packed binary, repeats binary")
    spans = sent.groupBy("bucket").applyInPandas(judge_bucket, SPANS)
    of_text = spans.groupBy("id", "mark").agg(F.sort_array(F.flatten(F.collect_list(F.arrays_zip("first", "until")))).alias("spans"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for value, its in zip(texts, spans):
            words = value.as_buffer().to_pybytes().split() if value.is_valid else []
            total.append(len(words))
            left, done = [], 0
            for first, until in zip(*(its.values.field(i).to_pylist() for i in (0, 1))) if its.is_valid else ():
                left += words[done:first] if first > done else []
                done = max(done, until)
            left += words[done:]
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], list(outputs))

    rows = docs.select(*payload(docs, outputs), column(key).cast("long").alias("id"), F.hash(column(text)).alias("mark"), column(text).alias("text"))
    return rows.join(stored(of_text), ["id", "mark"], "left").withColumn("cut", cut("text", "spans")).select(*unpacked(docs, outputs), "cut.*")


def remove_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages of 13 words or more from all documents; returns counts and a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
