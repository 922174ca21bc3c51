"""From raw documents to token ids, a stage at a time.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm import bpe, dart_minhash, disclosure, rule_ledger, source_schedule
from rentlens.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS, tokenizer_file
from rentlens.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the newest quality policy rejects."""
    return rule_ledger.keep_passing(docs, "2026-2")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return dart_minhash.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return disclosure.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share."""
    return source_schedule.mix_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is kept in the lake folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        out = fresh_dir(spark, f"corpus-{number}")
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
