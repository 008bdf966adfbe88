"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes good, votes bad, or abstains. No rule decides alone:
expectation-maximisation works out from the votes themselves how often each rule is right about good and
about bad texts, and the posterior probability of being good replaces the test that every rule must pass.

The votes of a whole corpus come down to one row per distinct combination, at most three to the power of
the number of rules, and the estimation reads only those. Everything runs as DataFrame expressions.

Words are runs of anything but ASCII white space. A null or empty text has no words, and fails.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import read_documents
from leadflow.session import materialize

SPACE = r"[\x20\x09-\x0D]"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words


def _text_counts(text: Column) -> list[tuple[str, Column]]:
    """Counts in the order of their dependence; each step is a column of its own, so that nothing is
    worked out once per word. Most texts repeat no window of three words, and skip the search for where
    the repeated ones lie."""
    text = F.coalesce(text, F.lit(""))
    hashes = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.transform("_ordered", lambda w, i: F.when(
        (w["h"] == F.get("_ordered", i - 1)["h"]) | (w["h"] == F.get("_ordered", i + 1)["h"]), w["i"]))
    covered = F.flatten(F.transform(F.array_compact("_twice"), lambda i: F.array(i, i + 1, i + 2)))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return [
        ("_words", F.array_remove(F.split(text, SPACE + "+"), "")),
        ("_joined", F.array_join("_words", "")),
        ("_lines", lines),
        ("n_words", F.size("_words").cast("long")),
        ("word_chars", F.length("_joined").cast("long")),
        ("n_symbols", _count("[#*$%&|<>]")),
        ("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")),
        ("_windows", F.slice(hashes, 1, F.greatest(F.size("_words") - 2, F.lit(0)))),
        ("_ordered", F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), ordered)),
        ("_twice", twice),
        ("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")),
        ("n_capitals", _count(r"\p{Lu}")),
        ("n_other", _count(r"[^\p{L}\p{M}\p{N}]+")),
        ("n_marked", F.regexp_count(text, F.lit(r"[#*$%&|<>](?=[\x20\x09-\x0D]|$)")).cast("long")),
    ]


def _count(kind: str) -> Column:
    return (F.length("_joined") - F.length(F.regexp_replace("_joined", kind, ""))).cast("long")


#: The first five are of general use, the rest are for the rules.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_other", "n_marked"]


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of COUNTS."""
    docs = docs.drop(*[c for c in docs.columns if c.lower() in COUNTS])
    for name, value in _text_counts(F.col(text_col)):
        docs = docs.withColumn(name, value)
    return docs.drop("_words", "_joined", "_lines", "_windows", "_ordered", "_twice")


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) from ``bad`` on, of ``count`` per ``per``, and good (1) up to ``good``; abstains (0)
    between, and always where it has nothing to say for a text."""

    count: str
    per: str
    bad: float
    good: float = -1.0

    def vote(self) -> Column:
        share = F.try_divide(F.col(self.count), F.col(self.per))
        return F.when(share <= self.good, 1).when(share >= self.bad, -1).otherwise(0)


RULES = {
    "symbols": Rule("n_symbols", "n_words", 0.2, 0.05),
    "marked_words": Rule("n_marked", "n_words", 0.15, 0.05),
    "other_characters": Rule("n_other", "word_chars", 0.1, 0.07),
    "repeats": Rule("n_repeat_words", "n_words", 0.35),
    "capitals": Rule("n_capitals", "word_chars", 0.4),
    "duplicate_lines": Rule("n_dup_lines", "n_words", 0.05),
    "long_words": Rule("word_chars", "n_words", 12.0),
}
VOTES = (1, 0, -1)


@dataclass
class RuleModel:
    """The share of good texts, and by rule and vote how often good and bad texts get that vote."""

    good: float
    rates: dict[str, dict[int, tuple[float, float]]]

    def posterior(self) -> Column:
        """The probability that a text with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for name, rates in self.rates.items():
            by_vote = {v: math.log(on_good / on_bad) for v, (on_good, on_bad) in rates.items()}
            odds += F.when(F.col(name) > 0, by_vote[1]).when(F.col(name) < 0, by_vote[-1]).otherwise(by_vote[0])
        return 1 / (1 + F.exp(-odds))


#: Before any text is seen: good texts rarely get bad votes.
PRIOR = {1: (0.6, 0.2), 0: (0.38, 0.4), -1: (0.02, 0.4)}
PRIOR_TEXTS = 20


def fit_rule_model(votes: DataFrame, rules: list[str], most_rounds: int = 25, settled: float = 1e-3) -> RuleModel:
    """Expectation-maximisation over the distinct combinations of votes, from PRIOR on, which also counts
    as PRIOR_TEXTS good and as many bad texts throughout."""
    seen = materialize(votes.groupBy(*rules).agg(F.count("*").alias("n")), "votes")
    model = RuleModel(0.8, {r: PRIOR for r in rules})
    for _ in range(most_rounds):
        good = model.posterior() * F.col("n")
        weights = {"good": good, "bad": F.col("n") - good}
        row = seen.agg(*[F.sum(w).alias(k) for k, w in weights.items()], *[
            F.sum(F.when(F.col(r) == v, w)).alias(f"{r}{v}{k}") for r in rules for v in VOTES for k, w in weights.items()
        ]).first().asDict()
        n = {k: (row[k] or 0) + PRIOR_TEXTS for k in weights}
        new = RuleModel(n["good"] / (n["good"] + n["bad"]), {r: {v: tuple(
            ((row[f"{r}{v}{k}"] or 0) + PRIOR_TEXTS * p) / n[k] for k, p in zip(weights, PRIOR[v])) for v in VOTES} for r in rules})
        moved = max(abs(x - y) for r in rules for v in VOTES for x, y in zip(new.rates[r][v], model.rates[r][v]))
        model = new
        if moved < settled:
            break
    return model


def with_votes(counted: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    return counted.select("*", *[r.vote().alias(name) for name, r in rules.items()])


def base_failed() -> Column:
    """Too short, or mostly repetition; such texts never pass."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge(counted: DataFrame, model: RuleModel, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Rows with COUNTS get ``base_failed``, ``quality`` (the posterior) and ``kept``."""
    return with_votes(counted, rules).withColumns({"base_failed": base_failed(), "quality": model.posterior()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*rules)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns. Texts are read twice: once to learn what
    the rules are worth and once to judge, which saves a shuffle of all texts."""
    names = [f"_c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    text = names[docs.columns.index("text")]
    model = fit_rule_model(with_votes(with_text_counts(plain.select(text), text)), list(RULES))
    # The row number keeps the optimiser from moving the filter below the counts, where it would work them
    # all out again inside one another.
    counted = with_text_counts(plain, text).withColumn("_row", F.monotonically_increasing_id())
    return judge(counted, model).where("kept and _row >= 0").select(*names).toDF(*docs.columns)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts, whether it fails outright, and whether it is kept."""
    counted = materialize(with_text_counts(read_documents(spark, data_dir, "doc_id", "text")).drop("text"), "text_counts")
    judged = judge(counted, fit_rule_model(with_votes(counted), list(RULES)))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality", *COUNTS[5:])
