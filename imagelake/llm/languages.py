"""Language identification in two steps: first the family, then the language within it.

Close languages differ in few letter sequences, so one classifier for all of
them spends most of its weight on telling families apart. Here a linear
support vector machine separates each two families, and within a family one
separates each two languages. At both steps the class that wins most duels is
taken, ties going to the larger sum of margins.

The features are hashed byte trigrams of the lower-cased text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imagelake.llm.tables import falls_in, keep, read_documents

FEATURES = 4096
#: Labelled texts of each language that the classifiers are fitted on, at most.
FITTED = 1000
UNDETERMINED = "und"

#: ISO 639-1 codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "indic": ("hi", "bn", "ur", "pa", "gu", "mr", "ne", "or", "as"),
    "turkic": ("tr", "az", "kk", "ky", "uz", "tk", "tt"),
    "uralic": ("fi", "et", "hu"),
    "semitic": ("ar", "he", "am", "mt"),
}


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language in codes), language)


def trigram_profile(text: str) -> np.ndarray:
    """Hashed byte trigrams of the whole text as a vector of length one; runs of white space count as one space."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, max(len(data) - 2, 0), 1 << 20):
        part = data[at : at + (1 << 20) + 2].astype(np.uint32)
        grams = (part[:-2] * np.uint32(961) + part[1:-1] * np.uint32(31) + part[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(np.sqrt(counts @ counts), 1e-9)).astype(np.float32)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [trigram_profile(text).tolist() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(features, pa.list_(pa.float32()))], names=["lang", "features"])


def _duels(rows: DataFrame, label: str, names: list[str]) -> list[tuple[str, str, np.ndarray, float]]:
    """A fitted separator of each two names: (name if positive, other name, weights, intercept)."""
    fitted = []
    for one, other in itertools.combinations(names, 2):
        pair = rows.where(F.col(label).isin(one, other)).withColumn("first", (F.col(label) == one).cast("double"))
        # Both sides weigh the same, however many texts each has.
        counts = {r["first"]: r["count"] for r in pair.groupBy("first").count().collect()}
        pair = pair.withColumn("weight", F.when(F.col("first") == 1, 1.0 / counts[1.0]).otherwise(1.0 / counts[0.0]) * sum(counts.values()))
        model = LinearSVC(
            labelCol="first", featuresCol="vector", weightCol="weight", maxIter=30, regParam=0.001, standardization=False
        ).fit(pair)
        fitted.append((one, other, np.array(model.coefficients.toArray(), np.float32), float(model.intercept)))
    return fitted


class LanguageModel:
    """Separators of families and, for each family, of its languages."""

    def __init__(self, families: dict[str, list[str]], between: list, within: dict[str, list]) -> None:
        self.families, self.between, self.within = families, between, within

    @staticmethod
    def _winner(profile: np.ndarray, names: list[str], duels: list) -> tuple[str, float]:
        won = {name: [0, 0.0] for name in names}
        margins = []
        for one, other, weights, intercept in duels:
            margin = float(profile @ weights) + intercept
            for name, own in ((one, margin), (other, -margin)):
                won[name][0] += own > 0
                won[name][1] += own
            margins.append((one, other, margin))
        best = max(sorted(names), key=lambda name: won[name])
        nearest = min((m if one == best else -m for one, other, m in margins if best in (one, other)), default=np.inf)
        return best, float(1 / (1 + np.exp(-2 * np.clip(nearest, -50, 50))))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure the closest duel on the way to it was, from 0 to 1."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        profile = trigram_profile(text)
        family, sure = self._winner(profile, list(self.families), self.between)
        language, also = self._winner(profile, self.families[family], self.within[family])
        return language, min(sure, also)


def fit_languages(labelled: DataFrame, per_language: int = FITTED) -> LanguageModel:
    """Fit on rows (doc_id, text, lang); null texts and languages are left out.

    At most ``per_language`` texts of each language are used, chosen by a hash
    of their id. With one language there is nothing to separate and it is
    always predicted; with none, every text is undetermined.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = keep(chosen.select("doc_id").distinct(), "chosen")
    texts = known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")  # per_language ids a language at most
    rows = keep(texts.mapInArrow(_profiles, "lang string, features array<float>"), "profiles")
    rows = rows.select("lang", array_to_vector("features").alias("vector"))
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    family = F.create_map(*[F.lit(x) for language in languages for x in (language, family_of(language))]) if languages else F.lit(None)
    between = _duels(rows.withColumn("family", family[F.col("lang")]), "family", sorted(families)) if len(families) > 1 else []
    return LanguageModel(families, between, {name: _duels(rows, "lang", members) for name, members in families.items()})


def identified(text: str, model: LanguageModel) -> Column:
    """The predicted language and score of a text column, as a struct (lang_pred, score)."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs`` (doc_id, text), from the whole text alone.

    A null text or one without a letter is ``und`` with score 0. Repeated rows
    are judged each; other columns are ignored; an empty table gives an empty result.
    """
    return docs.select("doc_id", identified("text", model).alias("found")).select("doc_id", "found.*")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with the predicted language in ``lang``; other columns stay.

    ``lang`` is null where the model knows no language.
    """
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.nullif(identified("text", model)["lang_pred"], F.lit(UNDETERMINED)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is held out of the fit."""
    docs = read_documents(spark, tables_dir)
    held_out = falls_in("doc_id", 3, 1)
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
