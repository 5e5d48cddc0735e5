"""Texts with very long unbroken words get the library's ids, in about the time of other texts."""

import os
import random
import time

import pyarrow as pa
import pytest
import sentencepiece

from sparkmeans.llm import sentencepieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs the vocabulary in TOKENIZER_DIR")

random.seed(8)
TEXTS = [" " * 1_000_000, "the" * 60_000, "=" * 50_000, "a " + " " * 3_001 + "b" * 2_500, "".join(random.choices("thean ", [3, 3, 3, 2, 2, 0], k=30_000)),
         "".join(random.choices("abé日", k=5_000)), None, "", "short words too"]


def test_ids_and_texts_of_long_words(spark):
    start = time.monotonic()
    lists = sentencepieces.ids_of(pa.array(TEXTS), MODEL, 2)
    assert time.monotonic() - start < 60
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = [library.encode(text or "") + [2] for text in TEXTS]
    assert lists.to_pylist() == expected
    table = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id int, text string")
    rows = sentencepieces.encode_and_decode(table, MODEL).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == expected and [r["decoded"] for r in rows] == [library.decode(ids) for ids in expected]
    assert sentencepieces.encode_and_decode(table.limit(0), MODEL).count() == 0
