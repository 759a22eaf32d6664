"""Quality rules: paths of trees, the compiled expression, and accuracy on held-out texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from headway.llm import quality_rules
from headway.llm.quality_rules import RuleEnsemble, fit_rules, measure, statistics, tree_rules

TREE = """RandomForestClassificationModel: uid=r, numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 3.5)
     If (feature 3 <= 0.25)
      Predict: 1.0
     Else (feature 3 > 0.25)
      Predict: 0.0
    Else (feature 0 > 3.5)
     If (feature 0 <= 9.0)
      Predict: 1.0
     Else (feature 0 > 9.0)
      Predict: 0.0
"""


def made_up_texts(n: int, seed: int):
    """Plain sentences (1), and shouted, repeated or sign-ridden ones (0)."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = [rng.choice(["the", "old", "river", "was", "deep", "and", "cold", "today"]) for _ in range(rng.randrange(5, 60))]
        junk = [" ".join(words).upper() + "!!", " ".join(f"{w}$$ |" for w in words), " ".join(f"{w} {w} {w}" for w in words)]
        rows.append((k, " ".join(words).capitalize() + "." if k % 3 else rng.choice(junk), int(k % 3 > 0)))
    return rows


def test_statistics_of_small_texts():
    found = dict(zip(quality_rules.STATISTICS, statistics("No no no 12!\nNo no no 12!\n\nEnd.")))
    want = {"words": 9, "word_bytes": 22 / 9, "line_words": 3, "capitals": 3 / 15, "digits": 4 / 31, "marks": 1 / 9}
    want |= {"signs": 2 / 9, "distinct": 4 / 9, "echoes": 2 / 9, "line_copies": 1 / 3}
    assert {k: round(v, 9) for k, v in found.items()} == {k: round(v, 9) for k, v in want.items()}
    assert set(statistics("")) == set(statistics(" \n")) == {0.0}


def test_paths_become_rules():
    inf = np.inf
    assert tree_rules(TREE) == [
        (("words", -inf, 3.5),),
        (("words", -inf, 3.5), ("capitals", -inf, 0.25)),
        (("words", -inf, 3.5), ("capitals", 0.25, inf)),
        (("words", 3.5, inf),),
        (("words", 3.5, 9.0),),
        (("words", 9.0, inf),),
    ]


def test_score_adds_the_weights_of_rules_that_hold(spark):
    rules = RuleEnsemble(0.5, {(("words", 1.0, 3.0),): 2.0, (("words", 2.0, np.inf), ("digits", -np.inf, 0.0)): -1.0})
    docs = spark.createDataFrame([("one",), ("one two",), ("one two three",), ("1 2 3 4",)], "text string")
    got = [r[0] for r in measure(docs).select(rules.score()).collect()]
    assert np.allclose(got, 1 / (1 + np.exp(-np.array([0.5, 2.5, 1.5, 0.5]))))


def test_held_out_texts_are_told_apart(spark):
    train = measure(spark.createDataFrame(made_up_texts(600, 1), "doc_id long, text string, label int"))
    rules = fit_rules(train)
    assert 0 < len(rules.weights) < 200
    test = measure(spark.createDataFrame(made_up_texts(300, 2), "doc_id long, text string, label int"))
    right = test.select(F.avg(((rules.score() >= 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert right > 0.95


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "old"), (1, None, "old"), (2, "", "old"), (None, "x" * 50_000, None), (3, "word " * 50_000, "old")]
    docs = measure(spark.createDataFrame(rows, "doc_id long, text string, stats string"))
    assert docs.columns == ["doc_id", "text", "stats"] and docs.count() == 5
    assert measure(docs.limit(0)).count() == 0
    for labels, want in (("null", 0.5), ("1", 6 / 7), ("7", 0.5), ("0", 1 / 7)):
        rules = fit_rules(docs.withColumn("label", F.expr(f"cast({labels} as int)")))
        assert {round(r[0], 9) for r in docs.select(rules.score()).collect()} == {round(want, 9)}


def test_whole_table_with_held_out_labels(spark, data_root):
    base = str(data_root / "sf0.01")
    found = quality_rules.document_quality(spark, base).checkpoint()
    assert found.count() == spark.read.parquet(f"{base}/documents.parquet").count()
    labels = spark.read.parquet(f"{base}/labels.parquet")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("double"))
    assert found.where("held_out").join(labels, "doc_id").select(right).first()[0] > 0.97
