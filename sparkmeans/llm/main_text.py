"""The main text of web pages: the article without menus, notices, adverts, forms and comments."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.block_labeller import BlockLabeller
from sparkmeans.llm.frames import column
from sparkmeans.llm.page_blocks import blocks_of

PAGES_AT_ONCE = 128
trained = lru_cache(maxsize=1)(BlockLabeller)


def extract_main_text(pages: DataFrame, *, html: str = "html", text: str = "text") -> DataFrame:
    """Add the page's main text, all of its blocks joined by single spaces.

    A missing or empty page, and one without main text, gives an empty text.  A column named like
    the output is replaced; equal pages give equal texts.
    """
    labeller = trained()

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(sources), PAGES_AT_ONCE):
            blocks = [blocks_of(source or "") for source in sources[start : start + PAGES_AT_ONCE].to_pylist()]
            texts += [" ".join(b.text for b, main in zip(page, labels) if main) for page, labels in zip(blocks, labeller.label(blocks))]
        return pa.array(texts, pa.string())

    return pages.withColumn(text, extract(column(html)))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
