"""Quality rules kept in a ledger of failure bits.

Every text is measured once.  Each rule sets one bit of ``fail_bits`` when the text breaks it; a policy is a named
and versioned mask of the rules that reject.  Changing a policy, or asking what a single rule costs, then needs only
the ledger and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ASCII_SPACE, words_of
from tessera.sources.tables import read_table

WINDOW = 5
SYMBOLS = "#*$%&|<>"


def _rules() -> dict[str, Column]:
    """Rule name to the condition under which a measured text breaks it; the position is the rule's bit."""
    words = F.col("n_words")
    return {
        "few_words": words < 10,
        "repeated_passages": 100 * F.col("n_repeat_words") > 20 * words,
        "many_symbols": 100 * F.col("n_symbols") > 30 * words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "odd_word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
    }


RULES = ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length")


def mask(*rules: str) -> int:
    """The bit mask of the named rules."""
    return sum(1 << RULES.index(rule) for rule in rules)


BASE = mask("few_words", "repeated_passages")
POLICIES = {
    "base-1": BASE,
    "standard-1": BASE | mask("many_symbols", "repeated_lines"),
    "strict-1": BASE | mask("many_symbols", "repeated_lines", "odd_word_length"),
}


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words covered by windows of five words found more than once in the same text."""
    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(WINDOW)])

    starts = F.when(F.size("_words") > WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW))
    hashed = df.withColumn("_hashes", F.transform(starts, window_hash))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = hashed.withColumn("_ordered", F.when(repeats, F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def twice(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(F.col("_ordered"), k - 1)["h"])
        after = F.get(F.col("_ordered"), k + 1)["h"]
        return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

    positions = F.sort_array(F.transform(F.filter("_ordered", twice), lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(positions, start, lambda a, p: F.struct(
        (a["covered"] + F.least(F.lit(WINDOW), p - a["last"])).alias("covered"), p.alias("last")),
        lambda a: a["covered"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, six measurements and ``fail_bits``.

    A null text counts as an empty one: zero in every measurement, and ``few_words`` fails.  Repeated rows give
    repeated results; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn("_words", words_of(F.col("_text")))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    measured = _with_repeat_words(base.withColumn("_lines", lines)).select(
        "_id",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(F.regexp_replace("_text", f"[{SYMBOLS}]+", ""))).cast("long")
        .alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")
    bits = F.lit(0)
    for name, broken in _rules().items():
        bits = bits.bitwiseOR(F.when(broken, F.lit(mask(name))).otherwise(F.lit(0)))
    return measured.withColumn("fail_bits", bits).withColumnRenamed("_id", id_col)


def apply_policy(ledger: DataFrame, policy: str = "standard-1") -> DataFrame:
    """Adds ``kept``: whether no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("fail_bits").bitwiseAND(F.lit(POLICIES[policy])) == 0)


def ablations(ledger: DataFrame) -> DataFrame:
    """For every policy and each of its rules, the texts kept now and the texts that dropping the rule would add.

    The ledger is first reduced to one count per distinct ``fail_bits`` value.
    """
    patterns = ledger.groupBy("fail_bits").agg(F.count("*").alias("n"))
    cases = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(m).alias("m"),
                               F.lit(mask(r)).alias("bit"))
                      for p, m in POLICIES.items() for r in RULES if m & mask(r)])
    failed = F.col("fail_bits").bitwiseAND(F.col("c.m"))
    return (patterns.select("fail_bits", "n", F.explode(cases).alias("c"))
            .groupBy(F.col("c.policy").alias("policy"), F.col("c.rule").alias("rule"))
            .agg(F.sum(F.when(failed == 0, F.col("n")).otherwise(0)).alias("kept"),
                 F.sum(F.when(failed == F.col("c.bit"), F.col("n")).otherwise(0)).alias("added_without_rule")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of all documents with the base verdict and that of the standard policy."""
    ledger = quality_ledger(read_table(spark, folder, "documents"))
    return apply_policy(ledger).withColumn("base_failed", F.col("fail_bits").bitwiseAND(F.lit(BASE)) != 0)
