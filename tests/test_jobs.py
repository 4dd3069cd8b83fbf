"""Queries without an exact SQL statement, checked by brute force, round trips and laws."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from compare import folder_label

from imagelake.functions import codec
from imagelake.operators import features as ft
from imagelake.plans import evaluation, export, features, files, streams, training


def _rows(df, key):
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: tuple(r[k] for k in key))


def test_split_is_disjoint_complete_and_partition_free(spark, tables_01):
    rows = spark.read.parquet(f"{tables_01}/feature_store.parquet").select("path", "label")
    train, test = ft.split(rows)
    a = {r.path for r in train.collect()}
    b = {r.path for r in test.collect()}
    assert not a & b and len(a | b) == rows.count()
    train2, _ = ft.split(rows.repartition(7))
    assert {r.path for r in train2.collect()} == a


def test_sample_nests_and_stays_within_fraction(spark, tables_01):
    rows = spark.read.parquet(f"{tables_01}/image_files.parquet").select("path").distinct()
    n = rows.count()
    half = {r.path for r in ft.sample(rows, 0.5).collect()}
    tenth = {r.path for r in ft.sample(rows, 0.1).collect()}
    assert tenth <= half and 0.3 * n < len(half) < 0.7 * n
    with pytest.raises(ValueError):
        ft.sample(rows, 1.5)


def test_pca_matches_numpy_eigh(spark, tables_01):
    got = _rows(features.pca_fit(spark, tables_01, k=10), ["component"])
    table = pq.read_table(f"{tables_01}/feature_store.parquet", columns=["features"]).column(0).to_pylist()
    x = np.array([r for r in table if r is not None and len(r) == 4096], dtype=np.float64)
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(values)[::-1][:10]
    share = values[order] / values.sum()
    for i, r in enumerate(got):
        assert r["component"] == i
        assert abs(r["explained_variance"] - share[i]) < 1e-9
        loading = np.array(r["loading"])
        assert abs(np.linalg.norm(loading) - 1) < 1e-9
        gap = min(abs(values[order[i]] - values[j]) for j in np.argsort(values)[::-1][:11] if j != order[i])
        if gap > 1e-6 * values[order[0]]:
            assert abs(abs(loading @ vectors[:, order[i]]) - 1) < 1e-6


def test_pca_projection_is_uncentred_dot_product(spark, tables_01):
    stored = ft.with_width(spark.read.parquet(f"{tables_01}/feature_store.parquet"))
    fit = ft.fit_pca(stored, k=5)
    out = _rows(ft.project(stored, fit).select("path", "features", "projected"), ["path"])
    for r in out:
        want = np.array(r["features"], dtype=np.float64) @ fit.components
        assert np.allclose(r["projected"], want, atol=1e-9)


def test_file_size_quantiles_bracket_the_exact_ones(spark, tables_01):
    got = {r.label_str: r for r in files.approx_file_size_quantiles(spark, tables_01).collect()}
    labelled = files.path_labels(spark, tables_01).join(files.file_scan(spark, tables_01).select("path", "length"), "path")
    exact = {r.label_str: r for r in labelled.groupBy("label_str").agg(
        F.count("*").alias("n"), F.min("length").alias("lo"), F.max("length").alias("hi")).collect()}
    assert set(got) == set(exact)
    for label, r in got.items():
        e = exact[label]
        assert r.n_files == e.n and r.max_length == e.hi
        assert e.lo <= r.p50 <= r.p99 <= e.hi


def test_approx_paths_per_class_close_to_exact(spark, tables_01):
    got = {r.label_str: r.approx_paths for r in files.approx_files_per_class(spark, tables_01).collect()}
    assert got and all(v > 0 for v in got.values())
    total = sum(got.values())
    exact = spark.read.parquet(f"{tables_01}/image_files.parquet").select("path").distinct().count()
    assert abs(total - exact) <= max(3, 0.05 * exact)


def test_streaming_class_counts_equal_batch(spark, tables_01):
    batch = _rows(files.class_distribution(spark, tables_01), ["label_str"])
    streamed = _rows(streams.streaming_class_distribution(spark, tables_01, max_files=1), ["label_str"])
    assert [(r["label_str"], r["count"]) for r in batch] == [(r["label_str"], r["files"]) for r in streamed]


def test_streaming_run_metrics_equal_batch(spark, tables_01):
    batch = _rows(evaluation.classification_metrics(spark, tables_01), ["run_id"])
    streamed = _rows(streams.streaming_run_metrics(spark, tables_01), ["run_id"])
    assert [r["run_id"] for r in batch] == [r["run_id"] for r in streamed]
    for a, b in zip(batch, streamed):
        for c in ("accuracy", "f1_score", "precision", "recall"):
            assert abs(a[c] - b[c]) < 1e-9


def test_restartable_export_equals_one_run(spark, tables_01):
    whole = _rows(features.feature_table_export(spark, tables_01), ["path"])
    restarted = _rows(export.feature_export_restart(spark, tables_01), ["path"])
    assert [r["path"] for r in whole] == [r["path"] for r in restarted]
    for a, b in zip(whole, restarted):
        assert a == b


def test_feature_table_roundtrip_unchanged(spark, tables_01):
    whole = _rows(features.feature_table_export(spark, tables_01), ["path"])
    back = _rows(features.feature_roundtrip(spark, tables_01), ["path"])
    assert whole == back


def test_model_roundtrip_scores_alike(spark, tables_01):
    out = training.model_roundtrip(spark, tables_01).collect()
    assert out and {r.model_name for r in out} == {"Logistic Regression", "Random Forest"}
    assert all(r.prediction_before == r.prediction_after for r in out)


def test_learning_curve_laws(spark, tables_01):
    rows = _rows(training.learning_curve(spark, tables_01), ["fraction"])
    assert [r["fraction"] for r in rows] == [0.1, 0.5, 1.0]
    n_input = ft.with_width(spark.read.parquet(f"{tables_01}/feature_store.parquet")).count()
    assert rows[-1]["n_train"] + rows[-1]["n_test"] == n_input
    assert all(0.0 <= r["accuracy"] <= 1.0 and r["fit_seconds"] >= 0 for r in rows)


def test_batch_score_equals_scoring_the_file_set(spark, tables_01):
    from imagelake.operators import files as fsops
    from imagelake.operators import models as md
    from imagelake.sources.tables import read_image_files

    pipeline = training.batch_model(spark, tables_01)
    listing = read_image_files(spark, tables_01)
    direct = pipeline.transform(fsops.current_file_set(listing).select("path", "content"))
    want = {r.path: (r.prediction, r.predicted_label, tuple(r.p))
            for r in direct.select("path", "prediction", "predicted_label",
                                   md.vector_to_array("probability").alias("p")).collect()}
    got = {r.path: (r.prediction, r.predicted_label, tuple(r.probability))
           for r in training.score_listing(pipeline, listing).collect()}
    assert got == want and len(got) == files.file_scan(spark, tables_01).count()


def test_unlabelled_files_are_the_unknown_classes_of_the_file_set(spark, tables_01):

    vocab = {r.label_str for r in features.latest_run_vocabulary(spark, tables_01).collect()}
    want = set()
    for r in files.file_scan(spark, tables_01).select("path").collect():
        label = folder_label(r.path)
        if not label or label not in vocab:
            want.add(r.path)
    got = training.score_unlabelled_files(spark, tables_01).collect()
    assert {r.path for r in got} == want and len(got) == len(want)
    assert all(r.prediction is not None and 0.0 <= r.max_probability <= 1.0 for r in got)


def _decoded_or_none(content):
    try:
        return codec.decode_image(content) if content is not None else None
    except Exception:
        return None


def test_quarantine_emits_every_repeat_in_small_chunks(spark):
    from imagelake.operators import quarantine as qr

    # Made-up check results: one row landed 25 times, one twice, one once and failing.
    checks = spark.createDataFrame(
        [("a/x.jpg", 1, 25, None), ("a/y.jpg", 2, 2, None), ("a/z.jpg", 3, 1, "truncated")],
        "path STRING, modificationTime INT, copies BIGINT, reason STRING",
    )
    got = qr.quarantined_rows(checks, chunk=4).groupBy("path", "reason").count().collect()
    assert {(r.path, r.reason): r["count"] for r in got} == {
        ("a/x.jpg", "repeat"): 24, ("a/y.jpg", "repeat"): 1, ("a/z.jpg", "truncated"): 1,
    }


def test_quarantine_gives_every_row_its_first_failing_reason(spark, tables_01, scratch_dir):
    import collections

    from imagelake.sources.tables import read_image_files

    rows = [tuple(r) for r in read_image_files(spark, tables_01).collect()]
    latest, seen = {}, set()
    for path, time, _, _ in rows:
        latest[path] = max(time, latest.get(path, time))
    want, clean = collections.Counter(), []
    for row in rows:
        path, time, length, content = row
        parts = path.split("/")
        checks = [
            ("repeat", row in seen),
            ("empty", length == 0),
            ("unreadable", content is None),
            ("truncated", content is not None and len(content) != length),
            ("undecodable", content is not None and codec.preprocess(bytes(content)) is None),
            ("superseded", time < latest[path]),
            ("unlabelled", not (parts[-1].endswith((".jpg", ".jpeg")) and parts[-2])),
        ]
        seen.add(row)
        reason = next((name for name, fails in checks if fails), None)
        if reason:
            want[path, time, reason] += 1
        else:
            clean.append(row)
    rejected, passed = files.quarantine_files(read_image_files(spark, tables_01), f"{scratch_dir}/out")
    assert collections.Counter(tuple(r) for r in rejected.collect()) == want
    assert sorted(tuple(r) for r in passed.collect()) == sorted(clean)


def test_stored_rank_type_matches_the_rank(spark, tables_001):
    from imagelake.operators import files as fsops
    from imagelake.sources.tables import read_image_files

    ranked = read_image_files(spark, tables_001).select(fsops.version_rank().alias("r"))
    assert ranked.schema["r"].dataType.simpleString() == fsops.VERSION_RANK_TYPE.simpleString()


def _listed_versions(tables_dir):
    """Distinct listed (path, modificationTime, length) rows, computed without Spark."""

    t = pq.read_table(f"{tables_dir}/image_files.parquet", columns=["path", "modificationTime", "length"])
    out = {}
    for r in t.to_pylist():
        name = r["path"].rsplit("/", 1)[-1]
        if r["length"] == 0 or name.startswith("_") or name.startswith("."):
            continue
        label = folder_label(r["path"])
        out.setdefault((r["path"], r["modificationTime"]), (r["length"], label))
    return out


def test_streaming_daily_counts_equal_brute_force(spark, tables_01):
    import collections
    from datetime import timezone

    want = collections.defaultdict(lambda: [0, 0])
    for (path, t), (length, label) in _listed_versions(tables_01).items():
        day = t.replace(tzinfo=timezone.utc).date() if t.tzinfo is None else t.astimezone(timezone.utc).date()
        want[(day, label)][0] += 1
        want[(day, label)][1] += length
    got = {(r.day, r.label_str): [r.versions, r.total_bytes]
           for r in streams.streaming_daily_file_counts(spark, tables_01).collect()}
    assert got == dict(want)


def test_streaming_scores_one_row_per_new_file_version(spark, tables_01):
    got = streams.streaming_batch_score(spark, tables_01).collect()
    keys = [(r.path, r.modificationTime.replace(tzinfo=None)) for r in got]
    want = {(p, t.replace(tzinfo=None)) for p, t in _listed_versions(tables_01)}
    assert len(keys) == len(set(keys)) and set(keys) == want
    assert all(r.prediction is not None and r.predicted_label is not None for r in got)
