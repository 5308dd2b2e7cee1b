"""Document quality rules whose cutoffs limit how many good documents they reject.

Fixed base rules drop very short and very repetitive texts.  Further rules compare a
score of the text with a cutoff chosen on labelled documents: per stratum, the lowest
cutoff whose exact binomial upper bound on the share of good documents rejected stays
within the allowed risk.  Everything runs on built-in expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.paths import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Scores of a text, higher is worse.  All are shares from 0 to 1.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "punctuation": "n_punctuation / greatest(word_chars, 1)",
}
# Cutoffs are multiples of one thousandth, so a stratum has at most 1,001 candidates per rule.
GRID = 1000


@dataclass(frozen=True)
class Risk:
    """At most `rejected` of the good documents of any stratum are lost, with probability `confidence`."""

    rejected: float = 0.01
    confidence: float = 0.95


def text_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    spaced = F.translate(text, WHITE_SPACE[1:], " " * (len(WHITE_SPACE) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def measure_texts(docs: DataFrame, id_column: str, text_column: str, stratum_column: str) -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, repeated lines and repeated words.

    `n_repeat_words` counts the words covered by three-word windows that occur at least
    twice in the text; windows are compared by a 64-bit hash within their own text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64(text).alias("text_hash"), text_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
        F.regexp_count(text, F.lit("\\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?.,;:]")).alias("n_punctuation"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    window = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"),
                           i.alias("at"))))
    counted = measured.select(
        "id", "stratum", "text_hash", "n_capitals", "n_punctuation", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(window).alias("windows"))
    same = lambda w, i: F.get("windows", i)["hash"] == w["hash"]
    repeated = F.filter("windows", lambda w, i: F.coalesce(same(w, i - 1), F.lit(False))
                        | F.coalesce(same(w, i + 1), F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    # Windows overlap, so each adds only the words after the end of the one before it.
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["words"] + at + 3 - F.greatest(at, acc["end"])).alias("words"),
                                 (at + 3).alias("end")),
        lambda acc: acc["words"])
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


def allowed_rejections(n: Column, risk: float, error: float) -> Column:
    """The most rejections among `n` good documents that still prove a rejection rate of at most `risk`.

    The largest k with P(X <= k) <= error for X ~ Binomial(n, risk), summed in logarithms;
    -1 where even no rejection at all proves nothing.
    """
    none = n * math.log1p(-risk)
    odds = math.log(risk) - math.log1p(-risk)

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        total = F.greatest(acc["total"], term) + F.log1p(F.exp(-F.abs(acc["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"),
                        F.when(total <= math.log(error), i).otherwise(acc["k"]).alias("k"))

    start = F.struct(none.alias("term"), none.alias("total"),
                     F.when(none <= math.log(error), F.lit(0)).otherwise(F.lit(-1)).cast("long").alias("k"))
    # Beyond the expected number of rejections the probability is far above any useful error.
    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(F.lit(1), F.ceil(n * risk)).cast("long")),
                       start, step, lambda acc: acc["k"])


def choose_cutoffs(scored: DataFrame, risk: Risk) -> DataFrame:
    """Per stratum and rule the lowest cutoff that is proven safe on labelled good documents.

    `scored` holds `stratum` and one column per rule for each labelled good document.  The
    risk is shared out among the rules and the error among all rules and strata, so the
    promise holds for all of them at once.  Rejecting more than k of n documents only gets
    likelier as the cutoff falls, so one test level covers all cutoffs of a rule.
    Returns `stratum` and `cutoffs`, a map from rule to cutoff without the unproven rules.
    """
    long = scored.select("stratum", F.explode(F.create_map(
        *[part for rule in RULES for part in (F.lit(rule), F.ceil(F.col(rule) * GRID))])).alias("rule", "bin"))
    bins = long.groupBy("stratum", "rule", "bin").agg(F.count("*").alias("n"))
    per_rule = Window.partitionBy("stratum", "rule")
    above = per_rule.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    strata = scored.select("stratum").distinct().count()
    error = (1 - risk.confidence) / (len(RULES) * max(strata, 1))
    totals = bins.groupBy("stratum", "rule").agg(F.sum("n").alias("total")).withColumn(
        "allowed", allowed_rejections(F.col("total"), risk.rejected / len(RULES), error))
    # The cutoff is the highest score that may not be rejected together with all those above it.
    return (bins.withColumn("rejected", F.sum("n").over(above))
            .join(totals, ["stratum", "rule"])
            .where((F.col("allowed") >= 0) & (F.col("rejected") > F.col("allowed")))
            .groupBy("stratum", "rule").agg((F.max("bin") / GRID).alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def judge_quality(docs: DataFrame, labels: DataFrame, risk: Risk = Risk(), id_column: str = "doc_id",
                  text_column: str = "text", stratum_column: str = "lang", good_column: str = "quality") -> DataFrame:
    """Measure every whole text and decide which documents to keep.

    `labels` names good documents by `good_column` = 1.  Returns one row per document: the id
    column, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `base_failed`, `kept`, `failed_rules`, the names of the learned rules it fails, and `text_hash`,
    telling which version of a text was judged.

    A null text has no words and fails the base rules; a null stratum is a stratum of its own;
    strata with too few labels to prove a cutoff keep what passes the base rules; repeated
    rows are judged each, and of repeated labels the worst counts; an empty table gives an
    empty result; other columns are ignored.
    """
    measured = measure_texts(docs, id_column, text_column, stratum_column)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    scored = materialize(measured.select(
        "*", base_failed.alias("base_failed"), *[F.expr(score).alias(rule) for rule, score in RULES.items()]))
    good = (labels.groupBy(F.col(id_column).alias("id")).agg(F.min(good_column).alias("good"))
            .where("good = 1").select("id"))
    cutoffs = choose_cutoffs(scored.where("not base_failed").join(good, "id", "left_semi"), risk)
    failed = F.array_compact(F.array(*[
        F.when(F.col(rule) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule in RULES]))
    return (scored.join(cutoffs, "stratum", "left")
            .withColumn("failed_rules", failed)
            .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
                    "text_hash"))
