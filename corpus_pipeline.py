"""From raw documents to packed training sequences, a stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame. `run` writes it as Parquet and gives
it to the next stage, so a lost executor never costs more than the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, quality_rules, queries, shingle_join
from ledgerline.llm.common import free_name, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose nearest labelled neighbours are mostly of good quality."""
    score = free_name(docs, "_quality")
    scored = queries.scored_documents(docs, queries.table(spark, folder, "labels"), score)
    return scored.where(F.col(score) >= 0.5).select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the text quality rules."""
    verdict = free_name(docs, "_rules")
    return quality_rules.judge_text(docs, into=verdict).where(F.col(verdict)["kept"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from each source what its weight asks for, whole epochs and the start of another."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences: a row per piece."""
    return queries.sequence_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the `documents` table of a folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
