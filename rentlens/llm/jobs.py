"""Ready-made corpus jobs over a folder of tables: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import (block_search, bpe, context_tree, dart_minhash, disclosure, page_text,
                          quality_model, rule_ledger, source_schedule, token_planes)
from rentlens.session import fresh_dir

#: Text that one task should handle, in bytes.
TASK_BYTES = 32 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tasks_for(texts: DataFrame, column: str = "text") -> int:
    """So many tasks that each gets about ``TASK_BYTES`` of text."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return size // TASK_BYTES + 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE, and decoded again."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.tiktoken"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measurements, with the verdict of the newest policy."""
    ledger = rule_ledger.build_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", rule_ledger.fails("base").alias("base_failed"),
                         (~rule_ledger.fails("2026-2")).alias("kept"), "failures")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written as byte planes, then read back."""
    docs = _table(spark, data_dir, "documents")
    out = fresh_dir(spark, "token-planes")
    token_planes.write_token_planes(docs, tokenizer_file("byte_bpe_50k.json"), out,
                                    tasks_for(docs))
    return token_planes.read_token_planes(spark, out)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth of them."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", block_search.integer_weights("embedding", 1024).alias("weights"))
    return block_search.top_k(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    tree = page_text.learn_tree(spark)
    return page_text.extract_main_text(_table(spark, data_dir, "pages"), tree)


#: Weights of the sources in code point order, repeating, and the words of the mix per word.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    docs = _table(spark, data_dir, "documents")
    return source_schedule.mixed_words(docs, SOURCE_WEIGHTS, MIX_SHARE)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data, and words that disclose it, stand in the documents."""
    return disclosure.locate_personal_data(_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts of each document."""
    return dart_minhash.near_duplicates(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a model of all the others."""
    return context_tree.score_documents(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return quality_model.score_documents(_table(spark, data_dir, "documents"),
                                         _table(spark, data_dir, "labels"))
