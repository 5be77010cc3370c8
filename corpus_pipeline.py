"""Prepare a corpus for training: reject junk, remove copies and repeated passages, protect benchmarks, tokenize.

Each stage takes ``(spark, documents, data_dir)`` and returns a DataFrame. All but the
last return documents with their columns. Every stage's result is written as Parquet
and read again, so a lost executor never costs more than the stage at work.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm.contamination import find_benchmark, is_contaminated
from accountpulse.llm.near_duplicates import near_duplicate_groups
from accountpulse.llm.quality import judge_quality
from accountpulse.llm.repeats import cut_passages, repeated_passages
from accountpulse.llm.sentencepieces import MODEL_FILE, decode_pieces, encode_pieces
from accountpulse.sources.storage import new_location


def keep_good_text(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose perplexity is beyond the limit of their language, and empty ones."""
    verdicts = judge_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return documents.join(verdicts.where("not rejected"), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; repeated ids count as one document."""
    first = near_duplicate_groups(documents).where("doc_id = component_id")
    return documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; ``n_chars`` follows the text."""
    cut = cut_passages(documents, repeated_passages(documents).checkpoint())
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def drop_benchmark_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    rows = documents.select("text", F.struct("*").alias("document"))
    found = find_benchmark(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select("document.*")


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_pieces(documents, model).drop("text", "n_chars")
    return decode_pieces(encoded, model, text="text")


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = new_location(spark, f"corpus-stage-{number}")
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
