"""Holdout metrics against MLlib's evaluator, on small scored rows built here."""

from __future__ import annotations

import itertools
from datetime import datetime

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from imagelake.operators import evaluation as ev

SCHEMA = "run_id BIGINT, path STRING, label DOUBLE, prediction DOUBLE, probability ARRAY<DOUBLE>, scored_at TIMESTAMP"
T0 = datetime(2026, 5, 1, 12, 0, 0)


def _scores(spark):
    # Made-up scored rows. Run 1: class 2 is never predicted, class 3 is
    # predicted but never true, one whole-row repeat and one null label.
    # Run 2: every row right, a single class.
    rows = [
        (1, "a/0.jpg", 0.0, 0.0, [0.9, 0.1], T0),
        (1, "a/1.jpg", 0.0, 1.0, [0.2, 0.8], T0),
        (1, "a/1.jpg", 0.0, 1.0, [0.2, 0.8], T0),
        (1, "b/0.jpg", 1.0, 1.0, [0.1, 0.9], T0),
        (1, "b/1.jpg", 1.0, 3.0, [0.3, 0.7], T0),
        (1, "c/0.jpg", 2.0, 0.0, [0.6, 0.4], T0),
        (1, "c/1.jpg", 2.0, 1.0, [0.4, 0.6], T0),
        (1, "d/0.jpg", None, 0.0, [0.5, 0.5], T0),
        (2, "a/0.jpg", 0.0, 0.0, [1.0, 0.0], T0),
        (2, "a/1.jpg", 0.0, 0.0, [1.0, 0.0], T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("run", [1, 2])
def test_metrics_equal_mllib_evaluator(spark, run):
    scores = _scores(spark)
    got = ev.classification_metrics(scores).where(f"run_id = {run}").first()
    rows = ev.scored_rows(scores).where(f"run_id = {run}")
    names = {"accuracy": "accuracy", "f1_score": "f1", "precision": "weightedPrecision", "recall": "weightedRecall"}
    for ours, theirs in names.items():
        want = MulticlassClassificationEvaluator(metricName=theirs).evaluate(rows)
        assert got[ours] == pytest.approx(want, abs=1e-12), (run, ours)


def test_repeats_count_once_and_null_labels_drop(spark):
    got = ev.classification_metrics(_scores(spark)).where("run_id = 1").first()
    assert got["n_rows"] == 6
    assert got["accuracy"] == pytest.approx(2 / 6)


def test_class_counts_agree_with_brute_force(spark):
    scored = ev.scored_rows(_scores(spark))
    counts = ev.confusion_counts(scored)
    got = {(r.run_id, r.label): (r.s, r.p, r.tp) for r in ev.class_counts(counts).collect()}
    rows = [(r.run_id, r.label, r.prediction) for r in scored.collect()]
    want = {}
    for run, c in {(run, c) for run, l, p in rows for c in (l, p)}:
        s = sum(1 for r, l, _ in rows if r == run and l == c)
        p = sum(1 for r, _, q in rows if r == run and q == c)
        tp = sum(1 for r, l, q in rows if r == run and l == c and q == c)
        want[(run, c)] = (s, p, tp)
    assert got == want


def test_metrics_do_not_depend_on_partitioning(spark):
    scores = _scores(spark)
    base = sorted(tuple(r) for r in ev.classification_metrics(scores).collect())
    for n in (1, 3, 7):
        again = sorted(tuple(r) for r in ev.classification_metrics(scores.repartition(n)).collect())
        for a, b in itertools.zip_longest(base, again):
            assert a[:2] == b[:2] and all(x == pytest.approx(y, abs=1e-12) for x, y in zip(a[2:], b[2:]))
