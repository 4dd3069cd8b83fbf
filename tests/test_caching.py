"""Caches are released whatever happens, and fits that run together give the results of single ones."""

from __future__ import annotations

import pytest

from imagelake.operators import features as ft
from imagelake.operators import models as md
from imagelake.plans import training


def cached_tables(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_names_and_probabilities_follow_the_class_index(spark):
    rows = spark.createDataFrame([(0.0, "A"), (3.0, "D"), (1.0, "B")], "label double, label_str string")
    assert training.stored_vocabulary(rows) == ["A", "B", None, "D"]
    data = [(f"x/{i}.jpg", float(i % 2), [float(i % 2), 0.5]) for i in range(60)]
    held_out = next(f"y/{i}.jpg" for i in range(99) if ft.split(spark.createDataFrame([(f"y/{i}.jpg",)], "path string"))[1].count())
    data.append((held_out, 7.0, [0.0, 0.0]))
    scored = training._fit_and_score(md.logistic_regression(), spark.createDataFrame(data, "path string, label double, features array<double>")).collect()
    assert scored and all(len(r.probability) == 8 and sum(r.probability) == pytest.approx(1) and r.prediction < 2 for r in scored)
