"""Quality rules as a short-circuit cascade, in DataFrame functions only.

Every document gets its word, symbol and repetition counts.  A base rule looks
at them first.  The remaining rules are timed on a sample, and the one that
rejects most per second of work runs first; a document that one rule rejects
is not shown to the next.  The order changes the cost, never the verdict.

Defined results: a null text has no words, so it fails the base rule; repeated
rows get equal verdicts; very long texts are counted whole; count columns of
the input are replaced.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.tables import written

SPACE = r" \t\n\x0B\f\r"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A document is rejected where ``rejects``, a SQL condition on ``text`` and the counts, holds."""

    name: str
    rejects: str


RULES = (
    Rule("symbols instead of prose", "10 * n_symbols > 3 * n_words"),
    Rule("repeated lines", "2 * n_dup_lines > length(text) - length(replace(text, '\n', '')) + 1"),
    Rule("words too short or too long", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
    Rule("shouting", "regexp_count(text, '!') * 10 > 3 * n_words"),
)

#: Base rules: the strict one, and one for documents that may be short or quote themselves.
SHORT_OR_REPEATED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
MOSTLY_REPEATED = "n_words = 0 or 100 * n_repeat_words > 60 * n_words"


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``COUNTS``.

    ``n_repeat_words`` counts the words that lie in a five-word window found
    at least twice in the text.  Windows are compared as 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Separate steps, so that no step computes an array again for each of its elements.
    df = docs.drop(*COUNTS).withColumn("__words", F.array_remove(F.split(text, f"[{SPACE}]+"), ""))
    df = df.withColumn(
        "__windows",
        F.slice(
            F.transform("__words", lambda w, i: F.xxhash64(w, *(F.get("__words", i + k) for k in range(1, WINDOW)))),
            F.lit(1), F.greatest(F.size("__words") - (WINDOW - 1), F.lit(0)),
        ),
    )
    df = df.withColumn(
        "__sorted",
        F.when(
            F.size(F.array_distinct("__windows")) < F.size("__windows"),
            F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("__sorted", i)["h"] == x["h"], F.lit(False))

    df = df.withColumn(
        "__at",
        F.sort_array(F.transform(F.filter("__sorted", lambda x, i: same(x, i + 1) | (same(x, F.greatest(i - 1, F.lit(0))) & (i > 0))), lambda x: x["i"])),
    )
    covered = F.aggregate(
        F.transform("__at", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("__at", k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    df = df.withColumn("__lines", lines)
    return df.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.concat_ws("", "__words")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        }
    ).drop("__words", "__windows", "__sorted", "__at", "__lines")


def by_rejection_per_cost(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """``rules`` in the order in which they reject most documents per second, measured on a sample."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = written(with_counts(docs.select("text").sample(share, seed=7)), "quality-sample")

    def seconds_and_hits(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, hits

    seconds_and_hits("true")
    idle = seconds_and_hits("true")[0]
    worth = {}
    for rule in rules:
        seconds, hits = min(seconds_and_hits(rule.rejects) for _ in range(2))
        worth[rule.name] = hits / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000, base: str = SHORT_OR_REPEATED) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` (where the SQL condition ``base`` holds) and ``kept``."""
    order = by_rejection_per_cost(docs, rules, sample_rows)
    verdict = F.lit(True)
    for rule in reversed(order):
        verdict = F.when(F.coalesce(F.expr(rule.rejects), F.lit(False)), False).otherwise(verdict)
    return with_counts(docs).withColumn("base_failed", F.expr(base)).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(verdict)
    )


def accepted(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000, base: str = SHORT_OR_REPEATED) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all columns as they were."""
    judged = judge(docs.select("text", F.struct("*").alias("__row")), rules, sample_rows, base)
    # Spark takes the condition for random, so it does not push it down, where it would compute all counts again.
    return judged.withColumn("kept", F.col("kept") & (F.monotonically_increasing_id() >= 0)).where("kept").select("__row.*")
