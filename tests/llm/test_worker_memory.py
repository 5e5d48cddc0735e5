"""Reused Python workers give back what earlier work left in them."""

import numpy as np
import pyarrow as pa

from sparkmeans.llm import toxicity
from sparkmeans.llm.word_ids import forget, remembered


def test_tables_are_kept_until_they_are_forgotten():
    made = []
    for _ in range(2):
        remembered("made-up table", lambda: made.append(1))
    forget()
    remembered("made-up table", lambda: made.append(1))
    forget()
    assert len(made) == 2


def test_scoring_frees_the_tables_of_earlier_tasks(spark, monkeypatch):
    scorers, arrow_udf = [], toxicity.F.arrow_udf
    monkeypatch.setattr(toxicity.F, "arrow_udf", lambda kind: lambda f: scorers.append(f) or arrow_udf(kind)(f))
    model = toxicity.fit([b"made-up text"], np.array([False]))
    toxicity.with_toxicity(spark.createDataFrame([("made-up text",)], "text string"), model)
    made = []
    remembered("made-up table", lambda: made.append(1))
    assert scorers[0](pa.array(["made-up text"]))[0].as_py() < toxicity.REJECT_AT  # as a worker calls it
    remembered("made-up table", lambda: made.append(1))
    forget()
    assert len(made) == 2
