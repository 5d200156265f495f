"""Turn raw documents into encoded training data, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns that they
were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.llm.common import saved, tokenizer_file
from treelift.llm.exact_dedup import drop_exact_copies
from treelift.llm.quality_votes import fit_on_folder, quality_score
from treelift.llm.sentencepiece_codec import encode_documents
from treelift.llm.shingle_join import drop_near_copies
from treelift.llm.source_mix import mix_documents
from treelift.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled documents nearest to them speak for."""
    return docs.where(quality_score(F.col("text"), fit_on_folder(spark, folder, docs)) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target shares of their sources, repeated where a source is short."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: doc_id, ids, n_ids, parity, round_trip."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_copies", drop_similar),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
