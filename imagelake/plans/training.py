"""Jobs that train, score, save and compare classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.functions.columns import SAMPLE_SEED
from imagelake.operators import evaluation as ev
from imagelake.operators import features as ft
from imagelake.operators import files as fs
from imagelake.operators import labels as lb
from imagelake.operators import models as md
from imagelake.operators.caching import cached
from imagelake.operators.projection import Projection
from imagelake.plans import evaluation as ep
from imagelake.plans.features import latest_run_vocabulary
from imagelake.sources import locations
from imagelake.sources.tables import read_feature_store, read_image_files

SAMPLE_FRACTIONS = (0.1, 0.5, 1.0)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved feature rows holding exactly 4,096 values."""
    return ft.with_width(read_feature_store(spark, tables_dir))


def stored_vocabulary(rows: DataFrame) -> list[str]:
    """Class names by index from the (label, label_str) pairs of a feature table.

    Indexes that never occur get an empty slot name of None.
    """
    pairs = rows.where("label IS NOT NULL").select("label", "label_str").distinct().orderBy("label").collect()
    if not pairs:
        return []
    top = int(max(r["label"] for r in pairs))
    names = [None] * (top + 1)
    for r in pairs:
        names[int(r["label"])] = r["label_str"]
    return names


def _fit_and_score(estimator, rows: DataFrame) -> DataFrame:
    """Holdout rows scored by a model fitted on the others, with a probability for each class index of either."""
    top = rows.agg(F.max("label").alias("top")).first()["top"]
    train, test = ft.split(rows)
    model, _ = md.fit_classifier(estimator, md.as_vectors(train), n_classes=0 if top is None else int(top) + 1)
    return md.scored(model, md.as_vectors(test.select("path", "label", "features")), ["path", "label"])


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows scored by logistic regression fitted on the training part."""
    return _fit_and_score(md.logistic_regression(), training_rows(spark, tables_dir))


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows scored by a random forest fitted on the training part."""
    return _fit_and_score(md.random_forest(), training_rows(spark, tables_dir))


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class intercepts and pixel weights of the fitted logistic regression."""
    train, _ = ft.split(training_rows(spark, tables_dir))
    model, _ = md.fit_classifier(md.logistic_regression(), md.as_vectors(train))
    return md.logistic_coefficients(model, spark)


def train_and_evaluate(train: DataFrame, test: DataFrame, labels: list[str], out_dir: str,
                       estimators: dict | None = None, preprocessor=None) -> tuple[DataFrame, dict]:
    """Fit each estimator on ``train``, score ``test``, save models and metrics.

    Returns the per-model metrics (one row per model, with n_test) and the
    fitted classifiers by name, each with its fit time in seconds. Models are
    saved under ``out_dir`` in a folder per model name, with the image
    preprocessing and the class names, so that a reloaded one scores image
    files; metrics go to ``out_dir/metrics`` as JSON.
    """
    spark = train.sparkSession
    estimators = estimators or md.default_estimators()
    md.require_rows(train)
    fitted, parts = {}, []
    for name, est in estimators.items():
        model, secs = md.fit_classifier(est, md.as_vectors(train))
        md.save_model(md.scoring_pipeline(model, labels, preprocessor), md.model_folder(out_dir, name))
        fitted[name] = (model, secs)
        preds = model.transform(md.as_vectors(test.select("path", "label", "features")))
        parts.append(preds.select(F.lit(name).alias("model_name"), "label", "prediction"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    ev.confusion_counts(scored, ["model_name"]).write.mode("overwrite").parquet(f"{out_dir}/confusion_counts")
    counts = spark.read.parquet(f"{out_dir}/confusion_counts")
    metrics = ev.metrics_from_counts(counts, ["model_name"]).withColumnRenamed("n_rows", "n_test")
    metrics.write.mode("overwrite").json(f"{out_dir}/metrics")
    schema = "model_name STRING, n_test BIGINT, accuracy DOUBLE, f1_score DOUBLE, precision DOUBLE, recall DOUBLE"
    return spark.read.schema(schema).json(f"{out_dir}/metrics"), fitted


def model_training_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression and random forest on one shared split, saved with their metrics."""
    rows = training_rows(spark, tables_dir)
    out = locations.fresh_dir(spark, "model_training")
    with cached(md.spread_for_fitting(rows.select("path", "label", "features"))) as data:
        metrics, _ = train_and_evaluate(*ft.split(data), stored_vocabulary(rows), out)
    return metrics.select("model_name", "n_test", "accuracy", "f1_score", "precision", "recall")


def accuracy_of(preds: DataFrame) -> float | None:
    """Share of rows predicted as their label; null without rows."""
    return preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first()["a"]


def compare_pca(train: DataFrame, test: DataFrame, k: int = 50, raw_fit=None) -> DataFrame:
    """Logistic regression on raw features and on ``k`` components fitted on ``train``.

    ``train`` should be cached and filled: both fit times then cover fitting
    alone. ``raw_fit`` may pass ``(model, fit seconds)`` of a logistic
    regression already fitted with the default settings on the same rows.
    """
    spark = train.sparkSession
    md.require_rows(train)
    n_test = test.count()
    model, secs = raw_fit or md.fit_classifier(md.logistic_regression(), md.as_vectors(train))
    rows = [("pixels_64x64", ft.N_FEATURES, n_test, accuracy_of(model.transform(md.as_vectors(test))), secs)]
    fit = ft.varying(ft.fit_pca(train, k))
    reduce = lambda part: ft.project(part, fit, out_col="_p").select("label", F.col("_p").alias("features"))
    with cached(reduce(train), fill=True) as reduced:
        model, secs = md.fit_classifier(md.logistic_regression(), md.as_vectors(reduced))
    rows.append((f"pca_{k}", k, n_test, accuracy_of(model.transform(md.as_vectors(reduce(test)))), secs))
    schema = "feature_variant STRING, n_features INT, n_test BIGINT, accuracy DOUBLE, fit_seconds DOUBLE"
    return spark.createDataFrame(rows, schema)


def pca_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and fit time of logistic regression with and without 50 components."""
    with cached(training_rows(spark, tables_dir).select("path", "label", "features"), fill=True) as rows:
        return compare_pca(*ft.split(rows))


def run_learning_curve(rows: DataFrame, fractions=SAMPLE_FRACTIONS) -> DataFrame:
    """Per fraction: keyed sample, independent 80/20 split, LR (10 iterations, no penalty).

    ``rows`` should be cached: every sample is a filter on them.
    """
    spark = rows.sparkSession
    out = []
    for f in fractions:
        train, test = ft.split(ft.sample(rows, f, seed=SAMPLE_SEED))
        n_train, n_test = train.count(), test.count()
        if n_train == 0:
            raise ValueError(f"empty training set at fraction {f}")
        model, secs = md.fit_classifier(md.logistic_regression(max_iter=10, reg_param=0.0), md.as_vectors(train))
        acc = accuracy_of(model.transform(md.as_vectors(test)))
        out.append((float(f), n_train, n_test, acc, secs))
    schema = "fraction DOUBLE, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, fit_seconds DOUBLE"
    return spark.createDataFrame(out, schema)


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy and fit time at 10%, 50% and 100% samples of the saved features."""
    with cached(training_rows(spark, tables_dir).select("path", "label", "features"), fill=True) as rows:
        return run_learning_curve(rows)


def batch_model(spark: SparkSession, tables_dir: str):
    rows = training_rows(spark, tables_dir)
    model, _ = md.fit_classifier(md.logistic_regression(), md.as_vectors(rows))
    return md.scoring_pipeline(model, stored_vocabulary(latest_run_vocabulary(spark, tables_dir)))


def score_listing(pipeline, files: DataFrame) -> DataFrame:
    """The current version of every file-set path of a listing, scored by a raw-bytes pipeline.

    Every listed row is scored where it is read and the version choice keeps
    the chosen row's scores, so the shuffle on ``path`` carries predictions
    and probabilities instead of file bytes. Scoring is a per-row function,
    so the result equals scoring the file set; only superseded copies (a few
    rows) are scored in vain. Adds ``prediction``, ``predicted_label`` and the
    ``probability`` array to ``path``.
    """
    listed = fs.listed_files(files.select(*fs.FILE_COLUMNS)).select(
        "path", "content", fs.version_rank().alias("_rank")
    )
    scored = pipeline.transform(listed).select(
        "path", "_rank",
        F.struct("prediction", "predicted_label", md.vector_to_array("probability").alias("probability")).alias("_s"),
    )
    return scored.groupBy("path").agg(F.max_by("_s", "_rank").alias("_s")).select("path", "_s.*")


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current image file scored and named by a model trained on the saved features."""
    pipeline = batch_model(spark, tables_dir)
    return score_listing(pipeline, read_image_files(spark, tables_dir))


def release_reduced_model(rows: DataFrame, names: list[str], files: DataFrame, model_folder: str, k: int = 50) -> DataFrame:
    """Fit logistic regression on ``k`` components of ``rows``, save it as one model for raw files, and score ``files``.

    The saved model holds preprocessing, components, classifier and class
    names. Every current file of the listing is scored by the model as loaded
    back; ``prediction_before`` is what it said before it was saved.
    """
    with cached(md.spread_for_fitting(rows.select("path", "label", "features"))) as data:
        fit = ft.varying(ft.fit_pca(data, k))
        with cached(ft.project(data, fit).select("label", F.col("projected").alias("features"))) as reduced:
            model, _ = md.fit_classifier(md.logistic_regression(), md.as_vectors(reduced))
    pipeline = md.scoring_pipeline(model, names, projection=Projection.of(fit))
    md.save_model(pipeline, model_folder)
    before = score_listing(pipeline, files).select("path", F.col("prediction").alias("prediction_before"))
    after = score_listing(md.load_model(model_folder), files)
    share = F.array_max("probability").alias("max_probability")
    return after.join(before, "path").select("path", "prediction", "predicted_label", share, "prediction_before")


def reduced_model_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current file scored by a reloaded model that works on 50 principal components."""
    names = stored_vocabulary(latest_run_vocabulary(spark, tables_dir))
    folder = f"{locations.fresh_dir(spark, 'reduced_model')}/model"
    return release_reduced_model(training_rows(spark, tables_dir), names, read_image_files(spark, tables_dir), folder)


def score_unlabelled_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with no usable class folder, classified without any row dropped.

    These are the files without a class and those whose class the vocabulary
    lacks. The class depends only on the path, so they are picked before scoring.
    """
    pipeline = batch_model(spark, tables_dir)
    vocab = latest_run_vocabulary(spark, tables_dir).where("label_str <> ''").select("label_str")
    files = lb.with_path_labels(read_image_files(spark, tables_dir))
    unknown = files.join(vocab, "label_str", "left_anti")
    out = lb.with_path_labels(score_listing(pipeline, unknown))
    return out.select("path", "label_str", "prediction", "predicted_label",
                      F.array_max("probability").alias("max_probability"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of each model before saving and after loading it back with its preprocessing and class names."""
    rows = training_rows(spark, tables_dir)
    train, test = ft.split(rows.select("path", "label", "features"))
    labels = stored_vocabulary(rows)
    out_dir = locations.fresh_dir(spark, "model_roundtrip")
    test = md.as_vectors(test.select("path", "features"))
    parts = []
    for name, est in md.default_estimators().items():
        model, _ = md.fit_classifier(est, md.as_vectors(train))
        folder = md.model_folder(out_dir, name)
        md.save_model(md.scoring_pipeline(model, labels), folder)
        loaded = next(s for s in md.load_model(folder).stages if isinstance(s, md.PipelineModel))
        before = model.transform(test).select("path", F.col("prediction").alias("prediction_before"))
        after = loaded.transform(test).select("path", F.col("prediction").alias("prediction_after"))
        parts.append(before.join(after, "path").select(F.lit(name).alias("model_name"), "path",
                                                       "prediction_before", "prediction_after"))
    return parts[0].unionByName(parts[1])
