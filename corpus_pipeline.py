"""From raw documents to token ids: clean, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder of source tables) and works on all that
the stage before it kept; ``run`` stores every stage's result as Parquet in the
shared checkpoint folder and reads it again for the next one. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from strata.llm.pieces import tokenizer_file
from strata.session import Workspace
from strata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold.

    The model learns from the labelled documents among ``docs``. Scores are
    joined back by id: rows without an id stay, and where rows repeat an id, one
    toxic text rejects them all.
    """
    model = toxicity.fit_toxicity(toxicity.training_rows(docs, read_table(spark, sf_dir, "labels")))
    rejected = (toxicity.score_toxicity(docs, model)
                .where(F.col("score") >= toxicity.THRESHOLD).select("doc_id").distinct())
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical texts: the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontamination.drop_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document and their number."""
    tokens = bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return tokens.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the token ids."""
    space = Workspace.create(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(space.path(str(number)))
        docs = spark.read.parquet(space.path(str(number)))
    return docs
