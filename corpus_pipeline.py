"""Clean a corpus and pack it into training sequences.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the one before it has kept, and
returns a table with the columns of documents; the last one returns each piece's place.  The stages'
tables are written to the shared folder, so that a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.llm.exact_dedup import mark_exact_duplicates
from sparkmeans.llm.frames import delete_own_table, shared_path
from sparkmeans.llm.packing import pack_texts
from sparkmeans.llm.passage_dedup import remove_repeated_passages
from sparkmeans.llm.simhash import group_near_duplicates
from sparkmeans.llm.toxicity import REJECT_AT, train_on_tables, with_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the folder's labels finds toxic."""
    scored = with_toxicity(docs, train_on_tables(spark, tables_dir), score="_toxicity")
    return scored.where(F.col("_toxicity") < REJECT_AT).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    return mark_exact_duplicates(docs).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents whose SimHash fingerprints are near each other, keep the one with the smallest id.

    Ids may repeat, so a row is known by its id and text together, which are unique once exact copies are gone.
    Rows without an id stay only where their whole group has none.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    groups = group_near_duplicates(docs.select(row.alias("row"), "text"), key="row", shingle_words=3, max_bits=3)
    kept = groups.where(F.col("row") == F.col("component_id")).select(F.col("row").alias("_kept"))
    return docs.join(kept, row == F.col("_kept"), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; texts without one stay exactly as they are."""
    cut = remove_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    return cut.withColumns({
        "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars")),
    }).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; tables between stages are deleted once they are read."""
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = shared_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete_own_table(spark, before)
        before = path
    return docs
