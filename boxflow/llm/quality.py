"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxflow.llm.frames import durable, keyed_text

# Classes of bytes: lower case, upper case, digit, white space, sentence marks, other ASCII, beyond ASCII.
LOWER, UPPER, DIGIT, WHITE, MARK, SYMBOL, FOREIGN = range(7)
CLASS_OF = np.array(
    [
        FOREIGN if b > 127 else UPPER if chr(b).isupper() else LOWER if chr(b).islower() else DIGIT if chr(b).isdigit()
        else WHITE if chr(b).isspace() else MARK if chr(b) in ".,;:'\"()-?" else SYMBOL
        for b in range(256)
    ],
    np.uint8,
)
STATISTICS = ("words", "word_bytes", "distinct_share", "echo_share", "top_share", "upper_share", "digit_share", "mark_share", "symbol_share", "line_words", "repeated_lines")


def statistics(text: str | None) -> tuple[float, ...]:
    """The values named in STATISTICS; null and empty texts have zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    classes = np.bincount(CLASS_OF[np.frombuffer(data, np.uint8)], minlength=7)
    solid = len(data) - classes[WHITE]
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    return (
        float(len(words)),
        solid / len(words),
        len(counts) / len(words),
        echoes / len(words),
        max(counts.values()) / len(words),
        *(classes[c] / solid for c in (UPPER, DIGIT, MARK, SYMBOL)),
        len(words) / len(lines),
        1 - len(set(lines)) / len(lines),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the columns of STATISTICS for every whole text."""
    rows = keyed_text(docs, id_col, text_col)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(t.as_py()) for t in batch.column("text")]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.T.copy())], ["id", *STATISTICS])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {id_type}, " + ", ".join(f"{c} double" for c in STATISTICS))


# A rule: bounds that all hold, as (statistic, "<=" or ">", threshold).
Rule = tuple[tuple[str, str, float], ...]


def condition(rule: Rule) -> Column:
    """A rule as a Spark condition."""
    out = F.lit(True)
    for name, sign, bound in rule:
        out &= F.col(name) <= bound if sign == "<=" else F.col(name) > bound
    return out


def tree_rules(description: str) -> set[Rule]:
    """Every path from the root of a printed Spark tree, each with only its tightest bounds."""
    path: list[tuple[int, str, str, float]] = []
    rules = set()
    for line in description.splitlines():
        if not (found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)):
            continue
        depth = len(found[1])
        path = [p for p in path if p[0] < depth] + [(depth, STATISTICS[int(found[2])], found[3], float(found[4]))]
        bounds: dict[tuple[str, str], float] = {}
        for _, name, sign, bound in path:
            tighter = min if sign == "<=" else max
            bounds[name, sign] = tighter(bounds.get((name, sign), bound), bound)
        rules.add(tuple(sorted((name, sign, bound) for (name, sign), bound in bounds.items())))
    return rules


@dataclass
class RuleEnsemble:
    """Weighted rules whose sum gives the log odds of good quality."""

    weights: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        """The probability of good quality, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(condition(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality(
    statistics_frame: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 11,
) -> RuleEnsemble:
    """Learn rules from labelled rows of ``text_statistics``.

    ``labels``: ``id_col`` and ``label_col`` (0 or 1; rows with null in either are left out). Every path of a
    small random forest becomes a rule, and logistic regression with a lasso penalty keeps the
    few that matter. Without rows of both classes there are no rules and every text gets the
    same score: the share of good labels, or 1 without any label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    vector = array_to_vector(F.array(*STATISTICS)).alias("features")
    rows = durable(statistics_frame.join(known, "id").select("label", vector, *STATISTICS))
    totals = dict(rows.groupBy("label").count().collect())
    bad, good = totals.get(0.0, 0), totals.get(1.0, 0)
    if not bad or not good:
        return RuleEnsemble({}, float(np.log((good + 0.5) / (bad + 0.5))) if bad or good else 30.0)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    held = array_to_vector(F.array(*(condition(r).cast("double") for r in rules))).alias("features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(durable(rows.select("label", held)))
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients) if w}
    return RuleEnsemble(weights, float(model.intercept))
