"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, works on all of them and returns what it
keeps, with the columns it was given, whatever their names. The last stage returns where every
document is packed. Null and empty texts are judged like texts without words, and an empty table
passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.llm import minhash, mixing, packing, quality, toxicity
from retainly.sources.io import written


def _apart(docs: DataFrame, *needed: str) -> DataFrame:
    """docs as one column beside those a stage needs, so that no column of its own can replace one of docs."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"), *needed)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(_apart(docs, "text"), model).where("quality_score >= 0.5").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(_apart(docs, "text"), model).where("toxicity < 0.5").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    kept = minhash.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn for the target shares of sources, languages and topics."""
    return mixing.mix(_apart(docs, "doc_id", "text", "source", "lang")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
