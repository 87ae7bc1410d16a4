"""Turns raw documents into clean token sequences for training, stage by stage.

Each stage takes (spark, docs, folder), with the columns of ``documents``, works on all that the
one before has kept, and returns a DataFrame.  It is written as Parquet and read again before the next
stage begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm import decontamination, personal_data, pieces, simhash, toxicity
from carbonledger.llm.common import table
from carbonledger.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity(spark, "text", model) < toxicity.THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.with_leaks(docs, table(spark, folder, "benchmark")).filter("leak.n_hit = 0").drop("leak")


def without_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by placeholders; ``n_chars`` follows the new text."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts as piece ids."""
    return pieces.encoded(docs, pieces.default_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_copies),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
