"""Quality rules as a ledger: measure once, decide as often as needed.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one bit for each failed rule, so that a new policy, or the
question what a rule costs, needs the small ledger and no text.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.llm.batches import map_texts

#: Rule name -> SQL condition on the measurements under which a text fails.
#: The order gives the bits, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

#: Policy version -> the rules that a document has to pass.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "2026-1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines"),
    "2026-2": tuple(RULES),
}

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

_MEASURED = pa.schema([(name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")])


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of the ledger's columns."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _measure_all(texts: list[str]) -> list[tuple[int, ...]]:
    return list(zip(*map(measure, texts), strict=True))


def _with_failures(measured: DataFrame) -> DataFrame:
    failures = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(rule), 1 << bit).otherwise(0).cast("long"))
    return measured.withColumn("failures", failures)


def build_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, a bit for each of ``RULES``.

    One row for each row of ``docs``, repeated rows and null ids included. A
    null or empty text has no words and fails ``few_words`` only.
    """
    return _with_failures(map_texts(docs, _MEASURED, _measure_all))


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a ledger row breaks any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects, and what it alone rejects.

    ``rule, rejected, rejected_alone``: dropping the rule from the policy
    would bring back ``rejected_alone`` documents. Works on counts of the few
    distinct bit patterns.
    """
    mask = policy_mask(policy)
    patterns = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures"))
                .agg(F.count("*").alias("documents")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"),
                               F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    has = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return (patterns.select("failures", "documents", F.inline(rules)).groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(has, F.col("documents"))), F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(F.col("failures") == F.col("bit"), F.col("documents"))),
                            F.lit(0)).alias("rejected_alone")))


def keep_passing(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with all their columns.

    Each row is judged where it is, so nothing is joined, and repeated or null
    ids do no harm.
    """
    @F.pandas_udf(from_arrow_schema(_MEASURED))
    def measured(texts: pd.Series) -> pd.DataFrame:
        columns = _measure_all(texts.fillna("").tolist()) if len(texts) else [()] * len(_MEASURED)
        return pd.DataFrame(dict(zip(_MEASURED.names, columns, strict=True)))

    rows = docs.select(F.struct("*").alias("doc"), measured("text").alias("measured"))
    judged = _with_failures(rows.select("doc", "measured.*"))
    return judged.where(~fails(policy)).select("doc.*")
