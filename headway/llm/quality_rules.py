"""Text quality by a sparse ensemble of rules.

Shallow trees are grown over statistics of labelled texts. Every path from a root is a rule,
a conjunction of ranges such as "few capitals and many repeated words". A lasso logistic
regression weighs the rules and drops most of them. The rest become one Spark expression over
the statistics, so scoring needs no model library and each score can be explained.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import map_text, read_columns, schema_of, texts
from headway.llm.language_id import held_out
from headway.session import checkpoint_dir, fresh_folder

# What is measured in each text, in this order.
STATISTICS = (
    "words",
    "word_bytes",  # mean length of a word
    "line_words",  # mean words of a line
    "capitals",  # A-Z among ASCII letters
    "digits",  # among all bytes
    "marks",  # . , ; : ? ' " ( ) - for each word
    "signs",  # all other ASCII signs for each word
    "distinct",  # distinct words within each hundred words
    "echoes",  # words equal to the one before
    "line_copies",  # lines equal to an earlier line
)
TREES, DEPTH, LASSO = 24, 3, 0.0005

_codes = np.arange(128)
_kinds = {
    "capitals": (_codes >= 65) & (_codes <= 90),
    "letters": (_codes >= 65) & (_codes <= 90) | (_codes >= 97) & (_codes <= 122),
    "digits": (_codes >= 48) & (_codes <= 57),
    "marks": np.isin(_codes, list(b".,;:?'\"()-")),
}
_kinds["signs"] = (_codes > 32) & (_codes < 127) & ~_kinds["letters"] & ~_kinds["digits"] & ~_kinds["marks"]


def statistics(text: str) -> tuple[float, ...]:
    """The ``STATISTICS`` of a text; all are 0 without words."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    found = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)[:128]
    count = {kind: int(found[mask].sum()) for kind, mask in _kinds.items()}
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        float(n),
        sum(map(len, words)) / n,
        n / len(lines),
        count["capitals"] / max(1, count["letters"]),
        count["digits"] / len(raw),
        count["marks"] / n,
        count["signs"] / n,
        sum(len(set(words[k : k + 100])) for k in range(0, n, 100)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
    )


def measure(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns in ``keep``, with a struct ``stats`` of the whole text's statistics.

    Null and empty texts have zeros. A column already named ``stats`` is replaced.
    """
    docs = docs.drop("stats")
    names = keep or docs.columns
    kind = pa.struct([(s, pa.float64()) for s in STATISTICS])

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = np.array([statistics(t) for t in texts(batch, "text")]).reshape(-1, len(STATISTICS))
            stats = pa.StructArray.from_arrays([pa.array(c) for c in found.T], fields=list(kind))
            return pa.record_batch([*map(batch.column, names), stats], [*names, "stats"])

        return step

    fields = ",".join(f"{s}:double" for s in STATISTICS)
    return map_text(docs, "text", make, schema_of(docs.select(*names), f"stats struct<{fields}>"))


Rule = tuple[tuple[str, float, float], ...]  # statistics, each above the first and up to the second bound


def tree_rules(description: str) -> list[Rule]:
    """All paths of the trees in a Spark ML model's ``toDebugString``, each once."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, int, bool, float]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        indent = len(found[1])
        path = [p for p in path if p[0] < indent] + [(indent, int(found[2]), found[3] == ">", float(found[4]))]
        ranges: dict[int, tuple[float, float]] = {}
        for _, feature, above, bound in path:
            low, high = ranges.get(feature, (-np.inf, np.inf))
            ranges[feature] = (max(low, bound), high) if above else (low, min(high, bound))
        rules[tuple((STATISTICS[k], *ranges[k]) for k in sorted(ranges))] = None
    return list(rules)


def holds(rule: Rule) -> Column:
    """Whether the row's ``stats`` meet a rule."""
    met = F.lit(True)
    for name, low, high in rule:
        if low > -np.inf:
            met &= F.col(f"stats.{name}") > low
        if high < np.inf:
            met &= F.col(f"stats.{name}") <= high
    return met


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of all rules that hold."""

    base: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score of a row with ``stats``, from 0 to 1."""
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO) -> RuleEnsemble:
    """Learn from ``stats`` and ``label`` (0 or 1) of all rows; other labels and nulls don't count.

    Where labels of one kind are missing there are no rules, and every score is the share of
    label 1, with one more label of each kind.
    """
    checkpoint_dir(labelled.sparkSession)
    vector = array_to_vector(F.array(*(f"stats.{s}" for s in STATISTICS))).alias("features")
    rows = labelled.where("label in (0, 1)").select("stats", F.col("label").cast("double"), vector).checkpoint()
    found = {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}
    if len(found) < 2:
        return RuleEnsemble(float(np.log((1 + found.get(1, 0)) / (1 + found.get(0, 0)))), {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(rows)
    rules = tree_rules(forest.toDebugString)
    met = array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features")
    model = LogisticRegression(regParam=lasso, elasticNetParam=1.0, maxIter=60).fit(rows.select("label", met).checkpoint())
    weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if w}
    return RuleEnsemble(float(model.intercept), weights)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, learnt from the labels outside the held-out fold."""
    folder = fresh_folder(spark, "text-statistics")
    docs = read_columns(spark, base, "documents", "doc_id", "text")
    measure(docs, keep=["doc_id"]).write.parquet(f"{folder}/stats")
    stats = spark.read.parquet(f"{folder}/stats")
    labels = read_columns(spark, base, "labels", "doc_id", "quality").withColumnRenamed("quality", "label")
    rules = fit_rules(stats.where(~held_out()).join(labels, "doc_id"))
    scored = stats.select("doc_id", held_out().alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
