"""Image, model and table jobs checked per file against NumPy, by brute force or by laws."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from compare import folder_label

from imagelake.functions import codec
from imagelake.operators import features as ft
from imagelake.plans import evaluation, features, files, training


def _decode(content):
    try:
        return codec.decode_image(content) if content is not None else None
    except Exception:
        return None


def test_wide_confusion_matrix_is_the_dense_one_pivoted(spark, tables_01, scratch_dir):
    dense = evaluation.confusion_matrix(spark, tables_01).collect()
    wide = evaluation.confusion_matrix_wide(spark, tables_01)
    names = [c for c in wide.columns if c not in ("run_id", "true_label", "true_name")]
    want = collections.defaultdict(int)
    for r in dense:
        want[(r.run_id, r.true_label, r.pred_name)] += r["count"]
    rows = wide.collect()
    assert len(rows) == len({(r.run_id, r.true_label) for r in dense})
    for r in rows:
        for n in names:
            name = n.split("_", 2)[2]
            assert (r[n] or 0) == want.get((r.run_id, r.true_label, name), 0), (r.run_id, r.true_label, n)
    path = f"{scratch_dir}/wide"
    wide.write.parquet(path)
    assert spark.read.parquet(path).columns == wide.columns


def test_single_model_jobs_score_the_whole_holdout(spark, tables_01):
    rows = training.training_rows(spark, tables_01)
    _, test = ft.split(rows)
    holdout = {r.path: r.label for r in test.select("path", "label").collect()}
    labels = {r.label for r in rows.select("label").distinct().collect()}
    for job in (training.train_logistic, training.train_forest):
        got = job(spark, tables_01).collect()
        assert {r.path: r.label for r in got} == holdout
        for r in got:
            assert r.prediction in labels
            assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
            assert int(np.argmax(r.probability)) == int(r.prediction)


def test_logistic_coefficients_reproduce_the_model(spark, tables_01):
    rows = training.training_rows(spark, tables_01)
    train, test = ft.split(rows)
    coefs = sorted(training.logistic_coefficients(spark, tables_01).collect(), key=lambda r: r.label)
    w = np.array([r.weights for r in coefs])
    b = np.array([r.intercept for r in coefs])
    assert w.shape[1] == 4096 and [r.label for r in coefs] == sorted(r.label for r in train.select("label").distinct().collect())
    scored = {r.path: r for r in training.train_logistic(spark, tables_01).collect()}
    for r in test.select("path", "features").collect():
        margins = w @ np.array(r.features, dtype=np.float64) + b
        shares = np.exp(margins - margins.max())
        got = scored[r.path]
        assert coefs[int(np.argmax(margins))].label == got.prediction, r.path
        assert np.allclose([got.probability[int(c.label)] for c in coefs], shares / shares.sum(), atol=1e-6)


def test_model_training_evaluation_laws(spark, tables_01):
    _, test = ft.split(training.training_rows(spark, tables_01))
    got = {r.model_name: r for r in training.model_training_evaluation(spark, tables_01).collect()}
    assert set(got) == {"Logistic Regression", "Random Forest"}
    for r in got.values():
        assert r.n_test == test.count()
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.f1_score, r.precision, r.recall))
        assert r.recall == pytest.approx(r.accuracy, abs=1e-12)


def test_feature_table_pca_is_the_projection_of_the_exported_rows(spark, tables_001):
    exported = {r.path: r for r in features.feature_table_export(spark, tables_001).collect()}
    reduced = {r.path: r for r in features.feature_table_pca(spark, tables_001).collect()}
    assert set(reduced) == set(exported)
    x = np.array([exported[p].features for p in sorted(exported)], dtype=np.float64)
    y = np.array([reduced[p].features for p in sorted(exported)], dtype=np.float64)
    assert y.shape == (len(exported), 50)
    # The projection is linear and uncentred: it lies in the row space of the
    # pixels and keeps each row's label.
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(x @ coef, y, atol=1e-6)
    assert all(reduced[p].label == exported[p].label for p in exported)


def test_incremental_upsert_keeps_fresh_rows_and_recomputes_the_rest(spark, tables_01):
    current = {r.path: r for r in files.file_scan(spark, tables_01).collect()}
    vocab = {r.label_str: r.label for r in features.latest_run_vocabulary(spark, tables_01).collect()}
    stored = {r.path: r for r in spark.read.parquet(f"{tables_01}/feature_store.parquet").collect()}
    got = {r.path: r for r in features.incremental_feature_upsert(spark, tables_01).collect()}
    assert set(got) == {p for p in current if folder_label(p) in vocab}
    for path, r in got.items():
        assert r.modificationTime == current[path].modificationTime and r.label == vocab[folder_label(path)]
        if r.origin == "kept":
            assert stored[path].modificationTime == r.modificationTime
            assert list(r.features) == pytest.approx(list(stored[path].features))
        else:
            pixels = codec.preprocess(current[path].content) if current[path].content is not None else None
            want = np.zeros(4096) if pixels is None else pixels.astype(np.float64)
            assert np.array_equal(np.array(r.features), want), path
