"""Importance resampling against plain Python.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from sparkmeans.llm import resampling

SCHEMA = "doc_id long, text string, weight string, id int"


def made_up_texts():
    random.seed(5)
    words = ["Über", "und", "THE", "the", "éa", "x1", "a", "bleu", "9", "日本"]
    joints = [" ", "  ", "\n", "-", "_", ", "]
    rows = [(i, "".join(random.choice(words) + random.choice(joints) for _ in range(random.randint(1, 60)))) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(40)]  # copies
    return rows + [(500, None), (501, ""), (502, "?! \t"), (503, "the " * 3000), (504, "one"), (504, "one"), (505, "x" * 5000)]


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(run.encode()) % 10000 for run in runs)


def expected(docs, target):
    s, t = Counter(), Counter()
    for counter, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            counter.update(features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    rows = []
    for key, text in docs:
        n_words, buckets = features(text)
        weight = sum(gain(b) * n for b, n in buckets.items())
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, n_words, sum(buckets.values()), weight, score, None])
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(long_enough[: len(long_enough) * 5 // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("bytes_at_once", [1 << 20, 7])
def test_scores_and_ranks_equal_plain_python(spark, monkeypatch, bytes_at_once):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", bytes_at_once)
    docs, target = made_up_texts(), ["The bleu bleu 9", None, "und über-und", "the the the"]
    frame = spark.createDataFrame([(i, text, "own", 1) for i, text in docs], SCHEMA).repartition(5)
    drawn = resampling.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"))
    assert drawn.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, drawn.collect()), key=repr) == expected(docs, target)


def test_empty_tables_and_missing_keys(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    unnamed = spark.createDataFrame([(None, "a b " * 20, None, None)] * 40, SCHEMA)
    rows = resampling.resample(unnamed, none).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2] and len({r["score"] for r in rows}) == 1


def test_job_reads_both_tables_whole(spark, scratch_dir):
    docs = made_up_texts()[:40]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, "the bleu")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = resampling.draw_like_benchmark(spark, scratch_dir).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(((r[0], *r[2:]) for r in expected(docs, ["the bleu"])), key=repr)
