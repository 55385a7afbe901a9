"""Every operator of this package over the tables under a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import fitting, jaccard, lattice, mixing, packing, repeats, search, token_index, topk, toxicity
from shopflow.llm.url_templates import Rule, judge_urls
from shopflow.session import new_run_dir

#: Weights 1, 2 and 3 over a run: the first source type fades, the second stays, the third grows.
SCHEDULES = [[(0, 1.5), (1, 0.5)], [(0, 2), (1, 2)], [(0, 2), (1, 4)]]

URL_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
             Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def curriculum_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a curriculum mix takes of every document, in the order in which it is first read."""
    plan = mixing.plan_mix(table(spark, root, "documents"), SCHEDULES)
    return (plan.select("document.doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their bucket and batch, counting tokens and an end token."""
    docs = table(spark, root, "documents")
    return packing.pack(docs, token_index.token_count(F.col("text"), tokenizer_file()))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token shards and report each document as read back from them."""
    path = f"{new_run_dir(spark, 'token-index')}/shards"
    token_index.write_token_index(table(spark, root, "documents"), path, tokenizer_file(), end_id=2)
    return token_index.read_token_index(spark, path)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies, by the similarity of its word 5-grams."""
    return jaccard.similar_documents(table(spark, root, "documents")).drop("place", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur again."""
    kept = repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("document.doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; the rest is held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text"))["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten others of highest inner product, in 1/1024 steps."""
    vectors = table(spark, root, "embeddings").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    codes = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("codes"))
    return topk.top_k(codes.where("vec_id % 100 = 0"), codes)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's near duplicates of its label, and which one of them to keep."""
    return lattice.near_duplicates(table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL with the rule or path template that allows or blocks it."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    return search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of 1,024 tokens, as few as possible."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return fitting.pack_sequences(table(spark, root, "documents"), file, end_id=2)
