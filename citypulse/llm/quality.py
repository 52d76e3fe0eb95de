"""Text quality as a sparse ensemble of rules.

Statistics of each text (length, shares of symbols, capitals and digits, repetition) are
column expressions.  Shallow random trees over labelled texts propose rules: every path
from a root is a conjunction of comparisons.  A logistic regression with an L1 penalty
weighs the rules and sets most weights to zero; the rest become one column expression,
which scores any number of rows without a model file or Python.

Trees and weights are fitted on at most MAX_TRAINING_ROWS labelled rows, chosen by hash.
A null text is empty.  Rows whose label is null are ignored.  Without labels of both
kinds every score is the share of label 1, or 1 without any label.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.storage import saved, table

MAX_TRAINING_ROWS = 200_000
TREES, DEPTH, PENALTY, SEED = 12, 3, 0.002, 17
FIT_PARTITIONS = 4

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """What the rules compare, by name."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    lines = F.split(text, "\n")
    return {
        "chars": F.length(text).cast("double"),
        "word_length": chars / F.size(words),
        "symbols": F.length(F.regexp_replace(text, r"[^#$%&*|!<>{}~^=_\\@]+", "")) / chars,
        "bars": F.length(F.regexp_replace(text, r"[^|]+", "")) / chars,
        "capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / chars,
        "digits": F.length(F.regexp_replace(text, r"[^0-9]+", "")) / chars,
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path from the root in a tree's description, as comparisons (name, operator, value)."""
    path: list[tuple[str, str, float]] = []
    rules = set()
    for line in description.splitlines():
        if m := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1]) - 2
            path[depth:] = [(names[int(m[2])], m[3], float(m[4]))]
            rules.add(tuple(path))
    return rules


def condition(rule: Rule) -> Column:
    tests = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule]
    return reduce(Column.__and__, tests).cast("double")


def fit_rules(rows: DataFrame, names: list[str], max_rows: int = MAX_TRAINING_ROWS) -> tuple[dict[Rule, float], float]:
    """Weights of the rules kept, and the intercept, from rows (doc_id, label 0 or 1, statistics)."""
    rows = rows.filter("label is not null")
    zeros, ones = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not zeros or not ones:
        return {}, -20.0 if zeros else 20.0
    if zeros + ones > max_rows:
        rows = rows.filter(F.crc32(F.concat(F.lit("fit"), F.col("doc_id").cast("string")))
                           <= int(max_rows / (zeros + ones) * 0xFFFFFFFF))
    rows = saved(rows.select("label", *names).repartition(FIT_PARTITIONS), "quality-rows")
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="3", seed=SEED).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return {}, math.log(ones / zeros)
    columns = [f"rule{i}" for i in range(len(rules))]
    tested = rows.select("label", *(condition(rule).alias(c) for rule, c in zip(rules, columns, strict=True)))
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(tested))
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients, strict=True) if w}
    return weights, float(model.intercept)


def rule_score(weights: dict[Rule, float], intercept: float) -> Column:
    """The probability of label 1, from the statistics' columns."""
    total = reduce(Column.__add__, (condition(rule) * w for rule, w in weights.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def statistics_of(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", *(c.alias(name) for name, c in text_statistics(F.col("text")).items()))


def fit_quality(rows: DataFrame, labels: DataFrame) -> tuple[dict[Rule, float], float]:
    """Weights and intercept from statistics (doc_id, ...) and labels (doc_id, quality)."""
    marked = rows.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return fit_rules(marked, rows.drop("doc_id").columns)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those whose score is below 0.5; a row with a null doc_id stays."""
    rows = saved(statistics_of(docs), "quality-statistics")
    score = rule_score(*fit_quality(rows, labels))
    rejected = saved(rows.filter(score < 0.5).select("doc_id"), "quality-rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of them, chosen by doc_id, is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rows = saved(statistics_of(table(spark, data_dir, "documents")), "quality-statistics")
    weights = fit_quality(rows, table(spark, data_dir, "labels").filter(~held_out))
    scores = rows.select("doc_id", rule_score(*weights).alias("score"))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
