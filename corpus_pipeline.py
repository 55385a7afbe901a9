"""Prepare a training corpus from raw documents.

Toxic documents go first. Of near copies one document stays, and passages that remaining
documents share are cut out. What is left is mixed by source along a curriculum and packed into
batches. Each stage takes (spark, docs, folder of the input tables) and works on all that the
stage before it kept; ``run`` writes every result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import jaccard, mixing, packing, repeats, token_index, toxicity
from shopflow.llm.queries import SCHEDULES, tokenizer_file
from shopflow.llm.tables import sorted_place, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, by a model of the labelled ones."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, F.col("text"))["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies; of rows equal in doc_id and text, one."""
    key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")]
    kept = jaccard.similar_documents(docs).where("kept").select(*key, "place").distinct()
    rows = docs.select(F.struct("*").alias("document"), *key, F.xxhash64("text").alias("place"))
    return (rows.join(kept, ["id", "no_id", "place"], "left_semi").dropDuplicates(["id", "no_id", "place"]).select("document.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out passages of 35 words or more that occur again; other texts stay as they are."""
    done = repeats.remove_repeats(docs)
    text = F.when(F.col("kept.n_removed") > 0, F.col("kept.text")).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return done.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order."""
    return mixing.mix(docs, SCHEDULES)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign every piece of every document to a batch of its length bucket, in training order."""
    return packing.pack(docs, token_index.token_count(F.col("text"), tokenizer_file()), order=sorted_place(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
