"""Corpus jobs against plain Python on small tables.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sparkmeans.llm import (
    exact_dedup, language_model, licenses, packing, passage_dedup, sentencepieces, sharding, simhash, toxicity, vector_dedup,
)
from sparkmeans.llm.word_hashes import hash_words

SCHEMA = "doc_id long, text string, source string, rank int, `shard` int"


def texts():
    random.seed(3)
    words = [a + b for a in "kolumbari" for b in ("ra", "nel", "to", "é", "X", ".")]
    rows = [(i, " ".join(random.choices(words, k=random.randint(1, 120)))) for i in range(60)]
    passage = " ".join(random.choices(words, k=30))
    rows += [(100 + i, f"{rows[i][1]} {passage}\n {rows[i + 1][1]}") for i in range(12)]
    rows += [(200 + i, rows[3][1].replace(" ", "\n ")) for i in range(5)]
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "a"), (304, "a"), (304, "a"), (None, "a"), (None, "no key"), (305, "long " * 6000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if n % 7 == 0 else "big" if n % 3 else f"s{n % 5}", n, 1) for n, (i, text) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_the_mixture(docs, empty):
    rows = sharding.interleave_into_shards(docs, 5).collect()
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row["shard"]].append(row["slot"])
    assert sorted(r["rank"] for r in rows) == list(range(docs.count()))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    big = Counter(r["shard"] for r in rows if r["source"] == "big")
    assert max(big.values()) - min(big.values()) <= 2
    assert sharding.interleave_into_shards(empty, 5).count() == 0


@pytest.mark.parametrize("rows_per_run", [2, 256])  # with and without texts that are spread over several runs
def test_exact_duplicates(docs, empty, monkeypatch, rows_per_run):
    monkeypatch.setattr(exact_dedup, "ROWS_PER_RUN", rows_per_run)
    groups = defaultdict(list)
    normal = lambda text: re.sub(r"[ \t-\r]+", " ", text or "")
    for i, text in texts():
        groups[normal(text)].append(i)
    kept = Counter()
    for row in exact_dedup.mark_exact_duplicates(docs).collect():
        text = normal(row["text"])
        ids = [i for i in groups[text] if i is not None]
        assert (row["keep_id"], row["group_size"]) == (min(ids, default=None), len(groups[text]))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        kept[text] += row["kept"]
    assert set(kept.values()) == {1}
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("bucket_bytes", [passage_dedup.BUCKET_BYTES, 1000])
def test_passages(docs, empty, monkeypatch, bucket_bytes):
    monkeypatch.setattr(passage_dedup, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(passage_dedup, "TEXT_PER_BUCKET", 20_000)
    smallest, expected = {}, []
    rows = [(i, (text or "").encode().split()) for i, text in texts()]
    for i, words in rows:
        for k in range(len(words) - 12):
            if i is not None:
                window = tuple(words[k : k + 13])
                smallest[window] = min(i, smallest.get(window, i))
    for i, words in rows:
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if i is not None and smallest[tuple(words[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        expected.append((str(i), len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    found = passage_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)
    assert sum(r[2] for r in expected) > 300
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_a_common_minimiser_is_spread():
    random.seed(9)
    value = lambda: f"{random.randrange(10**4):04d}"  # too short to give a minimiser beside the fixed pair
    lines = [" ".join([*(value() for _ in range(6)), "alpha", "omega", *(value() for _ in range(6))]) for _ in range(4000)]
    texts = [line.encode() for line in lines]
    batch = pa.record_batch({"id": np.arange(4000), "mark": np.zeros(4000, np.int32), "text": pa.array(lines), "size": [len(t) for t in texts]})
    sizes = pa.Table.from_batches(passage_dedup.measure_buckets(iter([batch]), 8)).to_pandas().groupby("bucket").sum()
    over = sizes[sizes["size"] > 100_000]
    assert len(over) == 1
    rows = pa.Table.from_batches(passage_dedup.pack_stretches(iter([batch]), 8, over.index.to_numpy(), 10)).to_pandas()
    held = {b: int.from_bytes(p[4:8], "little") for b, p in zip(rows["bucket"], rows["packed"])}
    assert len(held) >= 10 and max(held.values()) < 150_000 < over["size"].max()


def test_a_bucket_tells_of_each_text_once():
    random.seed(10)
    passages = [" ".join(f"word{random.randrange(10**6)}" for _ in range(40)) for _ in range(30)]
    texts = [" / ".join(passages), " - ".join(passages), " + ".join(passages)]
    batch = lambda i: pa.record_batch({"id": [i], "mark": pa.array([7], pa.int32()), "text": [texts[i]], "size": [len(texts[i])]})
    none = np.array([], np.int64)
    rows = pa.Table.from_batches(passage_dedup.pack_stretches(iter([batch(2), batch(0), batch(1)]), 1, none, 1)).to_pandas()
    found = passage_dedup.judge_bucket(rows)
    assert found["id"].tolist() == [1, 2]
    for first, until in zip(found["first"], found["until"]):
        assert (first.tolist(), until.tolist()) == ([41 * i for i in range(30)], [41 * i + 40 for i in range(30)])


def test_simhash_links_close_fingerprints(spark, docs, empty):
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(150)]
    values = sorted({c ^ sum(1 << b for b in random.sample(range(64), n)) for c in centres for n in (0, 2, 3, 5)})
    close = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    array = np.array(values, np.uint64)
    pairs = [(i, j) for i, j in simhash.close_pairs(array, array, 0, 0, 3, True)]
    assert {(values[i], values[j]) for x, y in pairs for i, j in zip(x, y)} == close
    assert sum(len(x) for x, _ in pairs) == len(close) > 300
    rows = simhash.group_near_duplicates(docs).collect()
    by_print = defaultdict(set)
    for row in rows:
        by_print[row["fingerprint"]].add(row["component_id"])
    assert len(rows) == docs.count() and all(len(x) == 1 for x in by_print.values())
    assert by_print["0" * 16] == {300}
    assert simhash.group_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("cell", [8192, 7])
def test_near_vectors(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    good = [(i, (base[i % 12] + rng.normal(size=8) * 0.15).tolist(), i % 2) for i in range(90)]
    good += [(90, good[0][1], 0), (91, good[0][1], 1)]
    odd = [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, [1.0, None], 0), (104, good[0][1], None), (105, [], 1), (106, [1.0], 0)]
    unit = np.array([v for _, v, _ in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in good])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = np.arange(len(good))
    for _ in good:
        group = np.array([min([group[i], *group[near[i]]]) for i in range(len(good))])
    expected = [(i, int(near[i].sum()), int(group[i])) for i in range(len(good))] + [(i, 0, i) for i, _, _ in odd]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, label int")
    found = vector_dedup.group_near_vectors(table).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == sorted(expected)
    assert near.sum() > 50
    assert vector_dedup.group_near_vectors(table.limit(0)).count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.split_into_pieces(docs, file, capacity=128).cache()
    whole = defaultdict(dict)
    for row in pieces.collect():
        whole[row["rank"]][row["start"]] = np.frombuffer(row["ids"], "<u4").tolist()
    for n, (_, text) in enumerate(texts()):
        ids = [i for _, part in sorted(whole[n].items()) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    packed = packing.pack_pieces(pieces.drop("ids"), capacity=128).collect()
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 128
    assert len(packed) == pieces.count()
    assert len(sequences) <= -(-sum(r["length"] for r in packed) // 128) + 2
    assert packing.pack_pieces(packing.split_into_pieces(empty, file)).count() == 0


@pytest.mark.parametrize("histogram, most", [
    ({3072: 4000, 1024: 4000}, 4000),  # short pieces are needed beside the long ones
    ({2100: 9000, 1500: 8000, 700: 9000, 500: 12000, 1300: 4000}, 12600),  # best fit needs 12950
])
def test_packing_plans_for_all_pieces(histogram, most):
    plan, placed = packing.plan_sequences(histogram, 4096), Counter()
    for config, times in plan:
        assert sum(x * n for x, n in config.items()) <= 4096
        placed.update({x: n * times for x, n in config.items()})
    assert placed == histogram
    assert sum(times for _, times in plan) <= most


def test_packing_many_lengths_with_few_pieces_each():
    random.seed(6)
    histogram = Counter(min(4095, int(random.lognormvariate(6.2, 1.2)) + 1) for _ in range(10_000))
    whole = packing.whole_sequences(histogram, 4096)
    assert sum(times * sum(config.values()) for config, times in whole) > 5_000
    plan, placed = packing.plan_sequences(histogram, 4096), Counter()
    for config, times in plan:
        placed.update({x: n * times for x, n in config.items()})
    assert placed == histogram and plan[: len(whole)] == whole
    assert sum(times for _, times in plan) == -(-sum(x * n for x, n in histogram.items()) // 4096)


def test_sentence_pieces(docs):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = sentencepieces.decode_ids(sentencepieces.encode_texts(docs, file), file).collect()
    for row in rows:
        ids = model.encode(row["text"] or "", add_eos=True)
        assert (row["ids"], row["decoded"]) == (ids, model.decode(ids))
    table = sentencepieces.MergeTable(file)
    random.seed(4)
    parts = ["a", "the", " ", "  ", "\n", "é", "梦", "\0", "🎉", "▁", "aaaaa", "....", "2000", "<s>", "ation", " " * 40]
    for text in ("".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(500)):
        ids = b"".join(sentencepieces.merge_words(sentencepieces.spaced_words([text]).values.to_pylist(), table))
        assert np.frombuffer(ids, "<i4").tolist() == model.encode(text)


@pytest.mark.parametrize("text_per_file", [2_000, 12 << 20])  # with and without contexts that are spread over several files
def test_language_model(spark, docs, empty, monkeypatch, text_per_file):
    monkeypatch.setattr(language_model, "TEXT_PER_FILE", text_per_file)
    split = lambda text: (text or "").encode().lower().split() + [None]
    rows = [split(text) for _, text in texts()]
    triples = Counter(t for words in rows for t in zip(["start", "start", *words], ["start", *words], words))
    pairs = Counter(t[1:] for t in triples)
    before = Counter(pair[1:] for pair in pairs)
    count = Counter(word for words in rows for word in words)
    orders = []
    for counts in (before, pairs, triples):
        follows = defaultdict(lambda: [0, 0, 0, 0])
        total = Counter()
        for words, n in counts.items():
            follows[words[:-1]][min(n, 3)] += 1
            total[words[:-1]] += n
        orders.append((counts, total, follows, language_model.discounts([sum(n == i for n in counts.values()) for i in (1, 2, 3, 4)])))

    def chance(*words):
        shorter = chance(*words[1:]) if len(words) > 1 else 1 / (len(count) + 1)
        counts, total, follows, discount = orders[len(words) - 1]
        context = words[:-1]
        if not total[context]:
            return shorter
        n = counts[words]
        return (max(n - discount[min(n, 3)], 0) + np.dot(discount, follows[context]) * shorter) / total[context]

    common = max(triples, key=triples.get)[:2]
    assert sum(chance(*common, w) for w in count) + chance(*common, b"unknown") == pytest.approx(1)
    model = language_model.train(docs)
    others = [(1, "never seen words", "", 0, 0), (2, f"{texts()[0][1]} unheard {texts()[1][1]}", "", 0, 0)]
    for row in language_model.with_scores(docs.union(spark.createDataFrame(others, SCHEMA)), model).collect():
        words = split(row["text"])
        assert row["lm"]["n_tokens"] == len(words)
        assert row["lm"]["n_known"] == sum(w in count for w in words)
        assert row["lm"]["base_score"] == pytest.approx(sum(np.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in words))
        assert row["lm"]["score"] == pytest.approx(sum(np.log10(chance(*t)) for t in zip(["start", "start", *words], ["start", *words], words)), rel=1e-5)
    language_model.delete_model(model)
    assert language_model.with_scores(docs.limit(3), language_model.train(empty)).count() == 3


def test_licenses(spark, empty):
    filler = "some other words that come before and after it all the time "
    rows = [(1, filler * 20 + "Released under the MIT License." + filler), (2, filler), (3, None), (4, "MIT License"),
            (5, filler + licenses.NOTICES["GPL-3.0"][1].replace("option", "choice") + filler)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "MIT"), (5, "GPL-3.0")]
    assert licenses.find_licenses(empty).count() == 0


def test_licenses_by_version_and_short_notices(spark):
    gpl = licenses.NOTICES["GPL-2.0"]
    full = {name: licenses.templates()[name][-1] for name in ("LGPL-2.1", "BSD-2-Clause")}
    rows = [(1, "Licensed under CC BY 4.0."), (2, "by me. All rights reserved."), (3, f"so: {gpl[0]} and more"), (4, gpl[1]), (5, full["LGPL-2.1"]),
            (6, full["BSD-2-Clause"].replace("All rights reserved", ""))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = {(r["doc_id"], r["license"]) for r in found}
    assert names == {(1, "CC-BY-4.0"), (2, "LicenseRef-All-Rights-Reserved"), (3, "GPL-2.0"), (4, "GPL-2.0"), (5, "LGPL-2.1"), (6, "BSD-2-Clause")}


def test_toxicity_on_held_out_texts(spark, empty):
    random.seed(6)
    plain = ["mira", "tolen", "vasku", "peridon", "halem", "ostri", "quenna", "ibal"]
    rude = ["grokvile", "snarfdolt"]  # invented insults
    rows = []
    for i in range(400):
        words = random.choices(plain, k=random.randint(5, 60))
        if i % 4 == 0:
            words.insert(random.randrange(len(words)), random.choice(rude))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text").where("doc_id < 300"), table.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(table.where("doc_id >= 300"), model).collect()
    assert sum((r["score"] >= 0.3) == (r["toxic"] == 1) for r in scored) >= 98
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.with_toxicity(odd, toxicity.train(empty, table.limit(0).select("doc_id", "toxic"))).collect())


def test_toxicity_sample_passes_over_what_does_not_fit(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "TRAINING_BYTES", 1000)
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: seen.extend(texts))
    rows = [(0, "long " * 1000, 0), *((i, f"text {i}", i % 2) for i in range(1, 60))]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert sorted(seen) == sorted(text.encode() for _, text, _ in rows[1:])


def test_frequent_words_have_small_numbers(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_PER_RANGE", 150_000)
    words = [f"rare{i}" for i in range(40_000)]
    model = language_model.train(spark.createDataFrame([(" ".join(words),), ("the " * 500,)], "text string"))
    hashes = np.unique(hash_words(" ".join([*words, "the"]).encode())[0])
    number, count, (before, *_) = language_model.numbered(model.words, model.followers, hashes)
    ranges = len(model.words.files)
    assert ranges > 1 and len(np.unique(number)) == len(hashes) > language_model.FREQUENT * ranges
    assert 0 <= number[count == 500][0] < ranges and number.min() >= 0
    assert (language_model.number_range(model.words, number) == language_model.hash_range(hashes, ranges)).all()
    assert (before[count == 1] == 1).all() and before[count == 500][0] == 2
    language_model.delete_model(model)
