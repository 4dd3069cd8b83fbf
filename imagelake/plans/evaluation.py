"""Jobs over scored holdout rows of past runs: confusion, metrics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imagelake.operators import evaluation as ev
from imagelake.sources import locations
from imagelake.sources.tables import read_model_runs, read_model_scores, read_run_vocab

SCORED_SQL = """
SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL AND prediction IS NOT NULL
"""

CONFUSION_COUNTS_SQL = f"""
SELECT run_id, label, prediction, count(*)::BIGINT AS count FROM ({SCORED_SQL}) GROUP BY 1, 2, 3
"""

CLASS_COUNTS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
t AS (SELECT run_id, label, sum(count) AS s, sum(CASE WHEN label = prediction THEN count ELSE 0 END) AS tp
      FROM c GROUP BY 1, 2),
p AS (SELECT run_id, prediction AS label, sum(count) AS p FROM c GROUP BY 1, 2)
SELECT coalesce(t.run_id, p.run_id) AS run_id, coalesce(t.label, p.label) AS label,
       coalesce(s, 0) AS s, coalesce(p, 0) AS p, coalesce(tp, 0) AS tp
FROM t FULL OUTER JOIN p ON t.run_id = p.run_id AND t.label = p.label
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH k AS ({CLASS_COUNTS_SQL}),
n AS (SELECT run_id, sum(count) AS n_rows FROM ({CONFUSION_COUNTS_SQL}) GROUP BY 1)
SELECT run_id, n_rows::BIGINT AS n_rows,
       sum(tp) / n_rows AS accuracy,
       sum((s / n_rows) * (2.0 * tp / (s + p))) AS f1_score,
       sum((s / n_rows) * coalesce(CASE WHEN p > 0 THEN tp / p END, 0.0)) AS precision,
       sum((s / n_rows) * (tp / s)) AS recall
FROM k JOIN n USING (run_id) WHERE s > 0 GROUP BY run_id, n_rows
"""

VOCAB_SQL = "SELECT DISTINCT run_id, label, label_str FROM run_vocab"

CONFUSION_MATRIX_SQL = f"""
WITH v AS ({VOCAB_SQL} WHERE run_id IN (SELECT run_id FROM model_scores)),
c AS ({CONFUSION_COUNTS_SQL})
SELECT t.run_id, t.label AS true_label, p.label AS pred_label, t.label_str AS true_name,
       p.label_str AS pred_name, coalesce(c.count, 0)::BIGINT AS count
FROM v t JOIN v p ON t.run_id = p.run_id
LEFT JOIN c ON c.run_id = t.run_id AND c.label = t.label AND c.prediction = p.label
"""

PER_CLASS_METRICS_SQL = f"""
WITH v AS ({VOCAB_SQL} WHERE run_id IN (SELECT run_id FROM model_scores)),
k AS ({CLASS_COUNTS_SQL})
SELECT v.run_id, v.label, v.label_str,
       coalesce(k.s, 0)::BIGINT AS support, coalesce(k.p, 0)::BIGINT AS predicted, coalesce(k.tp, 0)::BIGINT AS correct,
       CASE WHEN coalesce(k.p, 0) = 0 THEN 0.0 ELSE k.tp / k.p END AS precision,
       CASE WHEN coalesce(k.s, 0) = 0 THEN NULL ELSE k.tp / k.s END AS recall,
       CASE WHEN coalesce(k.s, 0) + coalesce(k.p, 0) = 0 THEN NULL ELSE 2.0 * k.tp / (k.s + k.p) END AS f1
FROM v LEFT JOIN k ON v.run_id = k.run_id AND v.label = k.label
"""

MODEL_COMPARISON_SQL = f"""
SELECT r.run_id, r.model_name, r.algorithm, r.feature_variant, r.sample_fraction,
       m.n_rows, m.accuracy, m.f1_score, m.precision, m.recall,
       row_number() OVER (ORDER BY m.accuracy DESC, m.f1_score DESC, r.run_id)::INTEGER AS rank
FROM model_runs r JOIN ({CLASSIFICATION_METRICS_SQL}) m USING (run_id)
"""

RUN_DRIFT_REPORT_SQL = f"""
WITH pc AS ({PER_CLASS_METRICS_SQL}),
sh AS (
  SELECT run_id, label_str, recall,
         CASE WHEN sum(predicted) OVER (PARTITION BY run_id) = 0 THEN NULL
              ELSE predicted / sum(predicted) OVER (PARTITION BY run_id) END AS predicted_share
  FROM pc
),
pairs AS (
  SELECT model_name, run_id,
         lag(run_id) OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS previous_run_id
  FROM model_runs
),
p AS (
  SELECT * FROM pairs
  WHERE previous_run_id IS NOT NULL
    AND run_id IN (SELECT run_id FROM pc) AND previous_run_id IN (SELECT run_id FROM pc)
),
cur AS (SELECT p.*, sh.label_str, sh.recall, sh.predicted_share FROM p JOIN sh ON sh.run_id = p.run_id),
prev AS (
  SELECT p.*, sh.label_str, sh.recall AS previous_recall, sh.predicted_share AS previous_predicted_share
  FROM p JOIN sh ON sh.run_id = p.previous_run_id
)
SELECT coalesce(cur.model_name, prev.model_name) AS model_name, coalesce(cur.run_id, prev.run_id) AS run_id,
       coalesce(cur.previous_run_id, prev.previous_run_id) AS previous_run_id,
       coalesce(cur.label_str, prev.label_str) AS label_str,
       cur.recall, prev.previous_recall, cur.recall - prev.previous_recall AS recall_change,
       cur.predicted_share, prev.previous_predicted_share,
       cur.predicted_share - prev.previous_predicted_share AS share_change
FROM cur FULL OUTER JOIN prev ON cur.run_id = prev.run_id AND cur.label_str = prev.label_str
"""

LEARNING_CURVE_TABLE_SQL = f"""
WITH lc AS (
  SELECT r.run_id, r.sample_fraction, r.started_at, m.n_rows, m.accuracy
  FROM model_runs r JOIN ({CLASSIFICATION_METRICS_SQL}) m USING (run_id)
  WHERE r.algorithm = 'logistic_regression' AND r.split_seed = 42
), base AS (
  SELECT accuracy AS base_acc FROM lc ORDER BY sample_fraction, started_at, run_id LIMIT 1
)
SELECT sample_fraction, run_id, n_rows, accuracy, accuracy - base_acc AS gain FROM lc, base
"""

PCA_IMPACT_TABLE_SQL = f"""
WITH c AS (
  SELECT r.run_id, r.feature_variant, r.started_at, m.n_rows, m.accuracy,
         row_number() OVER (PARTITION BY r.feature_variant ORDER BY r.started_at DESC, r.run_id DESC) AS rn
  FROM model_runs r JOIN ({CLASSIFICATION_METRICS_SQL}) m USING (run_id)
  WHERE r.algorithm = 'logistic_regression' AND r.split_seed = 123
), best AS (SELECT * FROM c WHERE rn = 1)
SELECT feature_variant, run_id, n_rows, accuracy,
       accuracy - (SELECT accuracy FROM best WHERE feature_variant = 'pixels_64x64') AS delta
FROM best
"""

METRICS_ROUNDTRIP_SQL = f"""
SELECT run_id, accuracy, f1_score, precision, recall FROM ({CLASSIFICATION_METRICS_SQL})
"""

MOST_CONFUSED_PAIRS_SQL = f"""
WITH v AS ({VOCAB_SQL}),
r AS (
  SELECT run_id, label, prediction, count,
         row_number() OVER (PARTITION BY run_id ORDER BY count DESC, label, prediction)::INTEGER AS rank
  FROM ({CONFUSION_COUNTS_SQL}) WHERE label <> prediction
)
SELECT r.run_id, r.rank, r.label, r.prediction, t.label_str AS true_name, p.label_str AS pred_name, r.count
FROM r LEFT JOIN v t ON t.run_id = r.run_id AND t.label = r.label
LEFT JOIN v p ON p.run_id = r.run_id AND p.label = r.prediction
WHERE r.rank <= 5
"""

MISCLASSIFIED_IMAGES_SQL = f"""
WITH v AS ({VOCAB_SQL})
SELECT s.run_id, s.path, t.label_str AS true_name, p.label_str AS pred_name,
       CASE WHEN s.probability IS NULL OR len(s.probability) <= s.prediction::INTEGER OR s.prediction < 0 THEN NULL
            ELSE s.probability[s.prediction::INTEGER + 1] END AS confidence
FROM ({SCORED_SQL}) s
LEFT JOIN v t ON t.run_id = s.run_id AND t.label = s.label
LEFT JOIN v p ON p.run_id = s.run_id AND p.label = s.prediction
WHERE s.label <> s.prediction
"""

PREDICTED_CLASS_NAMES_SQL = f"""
WITH v AS ({VOCAB_SQL})
SELECT s.run_id, s.path, s.label, s.prediction, t.label_str AS true_name, p.label_str AS pred_name
FROM (SELECT DISTINCT * FROM model_scores) s
LEFT JOIN v t ON t.run_id = s.run_id AND t.label = s.label
LEFT JOIN v p ON p.run_id = s.run_id AND p.label = s.prediction
"""

SCORE_QUALITY_REPORT_SQL = f"""
WITH v AS ({VOCAB_SQL}),
vs AS (SELECT run_id, count(DISTINCT label) AS k FROM v GROUP BY 1),
g AS (SELECT run_id, path, label, prediction, probability, scored_at, count(*) AS copies
      FROM model_scores GROUP BY ALL),
f AS (
  SELECT g.*, coalesce(vs.k, 0) AS k,
    (g.label IS NOT NULL AND NOT EXISTS (SELECT 1 FROM v WHERE v.run_id = g.run_id AND v.label = g.label))
    OR (g.prediction IS NOT NULL AND NOT EXISTS (SELECT 1 FROM v WHERE v.run_id = g.run_id AND v.label = g.prediction))
      AS oov,
    g.probability IS NOT NULL AND (
      len(g.probability) <> coalesce(vs.k, 0)
      OR abs(list_sum(g.probability) - 1.0) > 1e-4
      OR coalesce((list_position(g.probability, list_max(g.probability)) - 1)::DOUBLE = g.prediction, false) = false
    ) AS bad
  FROM g LEFT JOIN vs USING (run_id)
)
SELECT run_id, sum(copies)::BIGINT AS rows, sum(copies - 1)::BIGINT AS repeats,
       sum(CASE WHEN prediction IS NULL THEN copies ELSE 0 END)::BIGINT AS null_prediction,
       sum(CASE WHEN label IS NULL THEN copies ELSE 0 END)::BIGINT AS null_label,
       sum(CASE WHEN oov THEN copies ELSE 0 END)::BIGINT AS out_of_vocab,
       sum(CASE WHEN bad THEN copies ELSE 0 END)::BIGINT AS bad_probability
FROM f GROUP BY run_id
"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH c AS (
  SELECT run_id, label = prediction AS hit, CASE WHEN prediction >= 0 AND prediction = floor(prediction)
         THEN probability[prediction::INTEGER + 1] END AS confidence
  FROM ({SCORED_SQL})
)
SELECT run_id, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda b: confidence >= b))::INTEGER AS band,
       count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE hit)::BIGINT AS correct,
       count(*) FILTER (WHERE hit) / count(*) AS accuracy, avg(confidence) AS mean_confidence
FROM c WHERE confidence BETWEEN 0 AND 1 GROUP BY 1, 2
"""

PAIRED_RUN_COMPARISON_SQL = f"""
WITH l AS (
  SELECT run_id, path, label = prediction AS hit FROM ({SCORED_SQL})
  QUALIFY row_number() OVER (PARTITION BY run_id, path ORDER BY scored_at DESC NULLS LAST, prediction, label) = 1
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*)::BIGINT AS shared,
       count(*) FILTER (WHERE a.hit AND b.hit)::BIGINT AS both_right,
       count(*) FILTER (WHERE a.hit AND NOT b.hit)::BIGINT AS only_a_right,
       count(*) FILTER (WHERE NOT a.hit AND b.hit)::BIGINT AS only_b_right,
       count(*) FILTER (WHERE NOT a.hit AND NOT b.hit)::BIGINT AS both_wrong
FROM l a JOIN l b ON a.path = b.path AND a.run_id < b.run_id GROUP BY 1, 2
"""


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_model_scores(spark, tables_dir)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_counts(ev.scored_rows(_scores(spark, tables_dir)))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows per run, true class and predicted class."""
    return _counts(spark, tables_dir)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense named K x K confusion matrix per run, zero-filled."""
    runs = _scores(spark, tables_dir).select("run_id").distinct()
    return ev.dense_confusion_matrix(_counts(spark, tables_dir), read_run_vocab(spark, tables_dir), runs)


def confusion_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix per run with one column per predicted class name."""
    dense = confusion_matrix(spark, tables_dir)
    return ev.wide_confusion_matrix(dense)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1, precision and recall per run."""
    return ev.classification_metrics(_scores(spark, tables_dir))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 for every vocabulary class of every scored run."""
    runs = _scores(spark, tables_dir).select("run_id").distinct()
    return ev.per_class_metrics(_counts(spark, tables_dir), read_run_vocab(spark, tables_dir), runs)


def run_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, how recall and the share of predictions moved since the model's previous run."""
    return ev.run_drift(read_model_runs(spark, tables_dir), per_class_metrics(spark, tables_dir))


def _run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_model_runs(spark, tables_dir).join(classification_metrics(spark, tables_dir), on="run_id")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs side by side: configuration, holdout metrics and a distinct accuracy rank."""
    j = _run_metrics(spark, tables_dir)
    order = Window.orderBy(F.desc("accuracy"), F.desc("f1_score"), F.asc("run_id"))
    return j.select(
        "run_id", "model_name", "algorithm", "feature_variant", "sample_fraction",
        "n_rows", "accuracy", "f1_score", "precision", "recall",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def learning_curve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy by sample fraction of the recorded learning-curve runs."""
    lc = _run_metrics(spark, tables_dir).where(
        (F.col("algorithm") == "logistic_regression") & (F.col("split_seed") == 42)
    )
    first = Window.orderBy("sample_fraction", "started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lc.select(
        "sample_fraction", "run_id", "n_rows", "accuracy",
        (F.col("accuracy") - F.first("accuracy").over(first)).alias("gain"),
    )


def pca_impact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest logistic-regression run per feature variant and its accuracy change vs. raw pixels."""
    c = _run_metrics(spark, tables_dir).where(
        (F.col("algorithm") == "logistic_regression") & (F.col("split_seed") == 123)
    )
    latest = Window.partitionBy("feature_variant").orderBy(F.desc("started_at"), F.desc("run_id"))
    best = c.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = F.max(F.when(F.col("feature_variant") == "pixels_64x64", F.col("accuracy"))).over(every)
    return best.select("feature_variant", "run_id", "n_rows", "accuracy", (F.col("accuracy") - base).alias("delta"))


def write_metrics_json(metrics: DataFrame, folder: str) -> None:
    """One JSON record per run (run_id and the four metrics), replacing earlier files."""
    cols = ["run_id", "accuracy", "f1_score", "precision", "recall"]
    metrics.select(*cols).write.mode("overwrite").json(folder)


def read_metrics_json(spark: SparkSession, folder: str) -> DataFrame:
    schema = "run_id BIGINT, accuracy DOUBLE, f1_score DOUBLE, precision DOUBLE, recall DOUBLE"
    return spark.read.schema(schema).json(folder)


def metrics_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each run's metrics as JSON, read them back and return what was read."""
    folder = locations.fresh_dir(spark, "metrics_roundtrip")
    write_metrics_json(classification_metrics(spark, tables_dir), folder)
    return read_metrics_json(spark, folder)


def most_confused_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the five most frequent mistakes with class names."""
    return ev.most_confused_pairs(_counts(spark, tables_dir), read_run_vocab(spark, tables_dir))


def misclassified_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wrongly predicted holdout row with names and confidence."""
    return ev.misclassified(ev.scored_rows(_scores(spark, tables_dir)), read_run_vocab(spark, tables_dir))


def predicted_class_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows with the class names of their label and prediction."""
    return ev.predicted_class_names(_scores(spark, tables_dir), read_run_vocab(spark, tables_dir))


def check_scores(scores: DataFrame, run_vocab: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing scored rows (with run_id and reasons) to ``quarantine_path``; return the report."""
    checked = ev.score_checks(scores, run_vocab)
    ev.failing_scores(checked).write.mode("overwrite").parquet(quarantine_path)
    return ev.score_quality_report(checked)


def score_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run counts of repeats, failed scores, missing labels and inconsistent probabilities."""
    folder = locations.fresh_dir(spark, "score_quarantine")
    return check_scores(_scores(spark, tables_dir), read_run_vocab(spark, tables_dir), folder)


def confidence_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each run is right at each level of confidence."""
    return ev.confidence_calibration(ev.scored_rows(_scores(spark, tables_dir)))


def paired_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two runs compared on the holdout images that both have scored."""
    return ev.paired_runs(ev.scored_rows(_scores(spark, tables_dir)))
