"""A ledger of quality rules: evaluate once, decide and compare policies later.

`rule_ledger` measures every document once and stores which rules it fails as
the bits of one number. A policy is a named, versioned choice of rules, so a
new policy, or a policy without one of its rules, is a bit operation on the
stored ledger and never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.native_text import split_lines, split_words, without
from edulake.llm.storage import read_corpus

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Each rule's name and when a document fails it; the position is its bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "20 * n_symbols > word_chars",
    "exclamations": "3 * n_exclamations > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 40 * n_words",
}
#: The rules that each version of the policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "exclamations", "repeated_lines", "long_words"),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measurements and `failed_rules`, a bit per rule.

    - `n_words`, `word_chars`: words between white space and their code points
    - `n_symbols`: characters of ``#*$%&|<>``
    - `n_lines`, `n_dup_lines`: lines with a word; those equal to an earlier one
    - `n_repeat_words`: words in runs of eight words that occur twice or more
    - `n_exclamations`: exclamation marks

    A null text counts as empty and has no words. Repeated rows and null ids
    are kept as they are; other columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(
        F.col(doc_id).alias("doc_id"),
        split_words(body).alias("words"),
        split_lines(body).alias("lines"),
        (F.length(body) - F.length(without(body, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length(body) - F.length(without(body, "!"))).cast("long").alias("n_exclamations"),
    )
    df = df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_exclamations",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    measured = df.withColumn("n_repeat_words", F.lit(0)).columns
    df = repeated_words(df).select(*[F.coalesce(c, F.lit(0)).alias(c) if c == "n_repeat_words" else c for c in measured if c != "hashes"])
    failed = " + ".join(f"CASE WHEN {rule} THEN {1 << bit}L ELSE 0L END" for bit, rule in enumerate(RULES.values()))
    return df.withColumn("failed_rules", F.expr(failed))


def _joined_runs(step: int) -> Column:
    """Hashes of runs twice as long, from those of runs of `step` words."""
    rest = F.size("runs") - step
    return F.zip_with(F.slice("runs", F.lit(1), rest), F.slice("runs", F.lit(step + 1), rest), lambda a, b: a.bitwiseXOR(F.shiftleft(b, step)))


def repeated_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words` from the array `hashes` of word hashes.

    A run's hash joins the shifted hashes of its words, by way of runs of two
    and four. Hashes of all runs are sorted with their positions; equal
    neighbours are repeats. Each step is a projection of its own, so an array
    is computed once and not again for each of its elements. Texts without a
    repeated run skip the sort.
    """
    df = df.withColumn("runs", F.when(F.size("hashes") > WINDOW, F.col("hashes")))
    for step in (1, 2, 4):
        df = df.withColumn("runs", _joined_runs(step))
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    df = df.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: x.h.eqNullSafe(F.get("sorted", i - 1).h) | x.h.eqNullSafe(F.get("sorted", i + 1).h)
    df = df.withColumn("at", F.sort_array(F.transform(F.filter("sorted", same), lambda x: x.i)))
    reach = F.transform("at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - p, F.lit(WINDOW))))
    return df.withColumn("n_repeat_words", F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x))


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For every rule of a policy: documents failing it, and failing only it.

    `n_regained` documents would be kept if the policy dropped the rule. The
    ledger is first counted by its bits, so at most 2 ** rules rows remain.
    """
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).agg(F.count("*").alias("n"))
    bits = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit")) for name in POLICIES[policy]])
    each = counts.select("failed", "n", F.explode(bits).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_regained"),
    )
    return each


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the current policy."""
    ledger = rule_ledger(read_corpus(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "n_lines", "n_exclamations", "failed_rules",
    )
