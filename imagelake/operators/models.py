"""Classifiers, scoring pipelines and model persistence on MLlib.

Training takes rows with an ``array`` feature column and a ``label`` double;
the array becomes a dense vector JVM-side. A saved scoring pipeline holds the
preprocessing, the classifier and the class names together, so a reloaded
model turns raw image bytes into named predictions with no other state.
"""

from __future__ import annotations

import time

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.operators.images import ArrayToVector, ImagePreprocessor
from imagelake.operators.projection import Projection

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

# Forest seed: fixed so that retraining on the same rows gives the same trees.
FOREST_SEED = 42


def logistic_regression(max_iter: int = 20, reg_param: float = 0.1) -> LogisticRegression:
    """Multinomial (above two classes) logistic regression with intercept and standardisation."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)


def random_forest(num_trees: int = 20, max_depth: int = 5, seed: int = FOREST_SEED) -> RandomForestClassifier:
    """Random forest: Gini, 32 bins, full-size bootstrap, sqrt(features) per split."""
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed)


def default_estimators() -> dict[str, object]:
    return {LOGISTIC: logistic_regression(), FOREST: random_forest()}


def as_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace an array feature column with a dense ML vector of doubles."""
    return df.withColumn(col, array_to_vector(F.col(col)))


def spread_for_fitting(df: DataFrame) -> DataFrame:
    """Rows dealt by path over the session's shuffle partitions.

    A saved table may be read as few splits, which would run every pass of an
    iterative fit on a few cores.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


def fit_timed(estimator, train: DataFrame):
    """Fit and return (model, wall seconds of the fit)."""
    start = time.perf_counter()
    model = estimator.fit(train)
    return model, time.perf_counter() - start


def occurring_classes(train: DataFrame) -> tuple[list[float], DataFrame]:
    """Class indexes that occur, and the labelled rows with each index replaced by its position among them.

    MLlib would otherwise give classes that never occur in training a share
    of every probability.
    """
    labelled = train.where("label IS NOT NULL")
    classes = sorted(r["label"] for r in labelled.select("label").distinct().collect())
    dense = F.array_position(F.array(*map(F.lit, classes)), F.col("label")) - 1
    return classes, labelled.withColumn("label", dense.cast("double"))


class ClassIndexes(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: class positions of a model to the class indexes they stand for.

    Indexes that training did not see get probability 0, up to ``n_classes`` of them.
    """

    classes = Param(Params._dummy(), "classes", "class index of each position", typeConverter=TypeConverters.toListFloat)
    n_classes = Param(Params._dummy(), "n_classes", "least number of probabilities", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, classes: list[float] | None = None, n_classes: int = 0):
        super().__init__()
        self._setDefault(classes=[], n_classes=0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = self.getOrDefault(self.classes)
        at = {index: position for position, index in enumerate(classes)}
        places = F.array(*[F.lit(at.get(i, -1)) for i in range(max(int(max(classes)) + 1, self.getOrDefault(self.n_classes)))])
        shares = vector_to_array("probability")
        spread = F.transform(places, lambda p: F.when(p >= 0, F.get(shares, p)).otherwise(0.0))
        index = F.get(F.array(*map(F.lit, classes)), F.col("prediction").cast("int"))
        return dataset.withColumns({"prediction": index, "probability": array_to_vector(spread)})


def fit_classifier(estimator, train: DataFrame, n_classes: int = 0) -> tuple[PipelineModel, float]:
    """Fit on vector features; returns the model and the wall seconds of the fit.

    Predictions and probabilities of the model are by class index; there are
    at least ``n_classes`` probabilities.
    """
    classes, rows = occurring_classes(train)
    model, seconds = fit_timed(estimator, rows)
    return PipelineModel(stages=[model, ClassIndexes(classes=classes, n_classes=n_classes)]), seconds


def require_rows(df: DataFrame, what: str = "training set") -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"empty {what}: nothing to fit")


def scored(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows and return ``keep`` columns plus prediction and probability array."""
    out = model.transform(rows)
    return out.select(*keep, "prediction", vector_to_array("probability").alias("probability"))


class ClassNames(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: class index to class name; null for an index with no name."""

    labels = Param(Params._dummy(), "labels", "class names in index order, null for none", typeConverter=TypeConverters.toList)

    @keyword_only
    def __init__(self, inputCol: str = "prediction", outputCol: str = "predicted_label", labels: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="prediction", outputCol="predicted_label", labels=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = F.array(*[F.lit(x) for x in self.getOrDefault(self.labels)]).cast("array<string>")
        idx = F.col(self.getInputCol())
        name = F.when((idx >= 0) & (idx == F.floor(idx)), F.try_element_at(names, idx.cast("int") + F.lit(1)))
        return dataset.withColumn(self.getOutputCol(), name)


def scoring_pipeline(classifier_model, labels: list[str], preprocessor: Transformer | None = None,
                     projection: Projection | None = None) -> PipelineModel:
    """Images to ``prediction``, ``probability`` and ``predicted_label``.

    ``preprocessor`` turns them into ``image_array``; without one, they are the
    encoded bytes in ``content``. ``projection`` then reduces that array.
    """
    return PipelineModel(
        stages=[
            preprocessor or ImagePreprocessor(inputCol="content", outputCol="image_array"),
            *([projection] if projection else []),
            ArrayToVector(inputCol=projection.getOutputCol() if projection else "image_array", outputCol="features"),
            classifier_model,
            ClassNames(inputCol="prediction", outputCol="predicted_label", labels=labels),
        ]
    )


def score_arrays(pipeline: PipelineModel, rows: DataFrame, col: str = "features") -> DataFrame:
    """Score rows whose pixel arrays are there already, by all stages of a scoring pipeline but the first.

    Adds ``predicted_label``, ``prediction`` and the ``probability`` array.
    """
    arrays = rows.select(F.struct("*").alias("row"), F.col(col).alias("image_array"))
    out = PipelineModel(stages=pipeline.stages[1:]).transform(arrays)
    return out.select("row.*", "predicted_label", "prediction", vector_to_array("probability").alias("probability"))


def model_folder(root: str, name: str) -> str:
    """Folder of a saved model: its display name with blanks as underscores."""
    return f"{root.rstrip('/')}/{name.replace(' ', '_')}"


def save_model(model: PipelineModel, folder: str) -> None:
    """Save a pipeline model, replacing any earlier save in the folder."""
    model.write().overwrite().save(folder)


def load_model(folder: str) -> PipelineModel:
    return PipelineModel.load(folder)


def logistic_coefficients(model: PipelineModel, spark) -> DataFrame:
    """Per class index seen in training: intercept and weights on the original feature scale."""
    fitted, indexes = model.stages
    weights, intercepts = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    rows = [(label, float(intercepts[i]), weights[i].tolist())
            for i, label in enumerate(indexes.getOrDefault(indexes.classes))]
    return spark.createDataFrame(rows, "label DOUBLE, intercept DOUBLE, weights ARRAY<DOUBLE>")
