"""Holdout evaluation: confusion counts, metrics and per-class statistics.

Everything derives from one aggregate, the confusion counts per run, true
class and predicted class. After it every table is class-sized, so metrics
for any number of scored rows cost one pass and one small shuffle.

For class c of a run: ``tp`` rows with label = prediction = c, ``s`` rows with
label c, ``p`` rows predicted c, ``N`` all rows. Weighted metrics sum over the
classes with s > 0:

* accuracy  = sum tp / N
* precision = sum (s/N) (tp/p), with tp/p = 0 when p = 0
* recall    = sum (s/N) (tp/s), which always equals accuracy
* f1_score  = sum (s/N) 2tp/(s+p)

These match MLlib's ``MulticlassClassificationEvaluator`` weighted metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imagelake.functions.columns import array_sum, first_argmax

RUN = "run_id"


def scored_rows(scores: DataFrame) -> DataFrame:
    """Whole-row repeats once; rows with a null label or prediction left out."""
    return scores.dropDuplicates().where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def confusion_counts(scored: DataFrame, keys: list[str] = [RUN]) -> DataFrame:
    """Rows per key, true class and predicted class, over pairs that occur."""
    return scored.groupBy(*keys, "label", "prediction").agg(F.count("*").cast("bigint").alias("count"))


def class_counts(counts: DataFrame, keys: list[str] = [RUN]) -> DataFrame:
    """Per key and class: support ``s``, predicted ``p`` and correct ``tp``.

    Each confusion cell contributes once as a true class and once as a
    predicted class, so one aggregate over the cells gives all three sums,
    and the counts are consumed once (no self-join, no second scan).
    """
    as_true = F.struct(
        F.col("label").alias("label"),
        F.col("count").alias("s"),
        F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("p"),
    )
    as_pred = F.struct(
        F.col("prediction").alias("label"),
        F.lit(0).cast("bigint").alias("s"),
        F.lit(0).cast("bigint").alias("tp"),
        F.col("count").alias("p"),
    )
    cells = counts.select(*keys, F.explode(F.array(as_true, as_pred)).alias("_c")).select(*keys, "_c.*")
    return cells.groupBy(*keys, "label").agg(
        F.sum("s").cast("bigint").alias("s"),
        F.sum("p").cast("bigint").alias("p"),
        F.sum("tp").cast("bigint").alias("tp"),
    )


def metrics_from_counts(counts: DataFrame, keys: list[str] = [RUN]) -> DataFrame:
    """Accuracy, weighted F1, precision and recall per key from confusion counts.

    The row total of a key is the sum of its class supports, taken with a
    window over the class-sized per-class table, so the counts are read once.
    """
    per_class = class_counts(counts, keys).withColumn("n_rows", F.sum("s").over(Window.partitionBy(*keys)))
    c = per_class.where(F.col("s") > 0)
    w = F.col("s") / F.col("n_rows")
    agg = c.groupBy(*keys).agg(
        F.first("n_rows").alias("n_rows"),
        F.sum("tp").alias("_tp"),
        F.sum(w * F.coalesce(F.try_divide(F.col("tp"), F.col("p")), F.lit(0.0))).alias("precision"),
        F.sum(w * (F.col("tp") / F.col("s"))).alias("recall"),
        F.sum(w * (F.lit(2.0) * F.col("tp") / (F.col("s") + F.col("p")))).alias("f1_score"),
    )
    return agg.select(
        *keys, F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("_tp") / F.col("n_rows")).alias("accuracy"),
        "f1_score", "precision", "recall",
    )


def classification_metrics(scores: DataFrame) -> DataFrame:
    """One metrics row per run with at least one scored row."""
    return metrics_from_counts(confusion_counts(scored_rows(scores)))


def vocab_per_run(run_vocab: DataFrame) -> DataFrame:
    """Per run: the set of label indexes and the vocabulary size."""
    return run_vocab.groupBy(RUN).agg(
        F.collect_set("label").alias("vocab_labels"), F.count_distinct("label").cast("bigint").alias("vocab_size")
    )


def dense_confusion_matrix(counts: DataFrame, run_vocab: DataFrame, runs: DataFrame, key: str = RUN) -> DataFrame:
    """K x K named counts per run over its vocabulary, zero where a pair never occurs.

    The pairs are built per run from its own vocabulary (class-sized), never
    across runs; observed counts outside the vocabulary drop out. ``key``
    names the column that tells runs (or models) apart.
    """
    v = run_vocab.join(runs, on=key, how="left_semi")
    t = v.select(key, F.col("label").alias("true_label"), F.col("label_str").alias("true_name"))
    p = v.select(key, F.col("label").alias("pred_label"), F.col("label_str").alias("pred_name"))
    cells = t.join(p, on=key)
    c = counts.select(key, F.col("label").alias("true_label"), F.col("prediction").alias("pred_label"), "count")
    out = cells.join(c, on=[key, "true_label", "pred_label"], how="left")
    return out.select(key, "true_label", "pred_label", "true_name", "pred_name",
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def wide_confusion_matrix(dense: DataFrame) -> DataFrame:
    """One row per run and true class, one column per predicted class name.

    The columns are called ``pred_<position>_<name>`` in the order of the
    names, so they stay apart when names differ only in case or are empty.
    """
    names = [r["pred_name"] for r in dense.select("pred_name").distinct().orderBy("pred_name").collect()]
    wide = dense.groupBy(RUN, "true_label", "true_name").pivot("pred_name", names).agg(F.sum("count"))
    return wide.toDF(RUN, "true_label", "true_name", *[f"pred_{i}_{name}" for i, name in enumerate(names)])


def per_class_metrics(counts: DataFrame, run_vocab: DataFrame, runs: DataFrame) -> DataFrame:
    """Support, predicted, correct, precision, recall and F1 for every vocabulary class."""
    v = run_vocab.join(runs, on=RUN, how="left_semi")
    stats = class_counts(counts)
    j = v.join(stats, on=[RUN, "label"], how="left")
    s, p, tp = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("s", "p", "tp"))
    return j.select(
        RUN, "label", "label_str",
        s.alias("support"), p.alias("predicted"), tp.alias("correct"),
        F.coalesce(F.try_divide(tp, p), F.lit(0.0)).alias("precision"),
        F.try_divide(tp, s).cast("double").alias("recall"),
        F.try_divide(F.lit(2) * tp, s + p).cast("double").alias("f1"),
    )


def name_lookup(run_vocab: DataFrame, index_alias: str, name_alias: str) -> DataFrame:
    return run_vocab.select(RUN, F.col("label").alias(index_alias), F.col("label_str").alias(name_alias))


def attach_names(rows: DataFrame, run_vocab: DataFrame, label_col: str = "label",
                 prediction_col: str = "prediction") -> DataFrame:
    """Add ``true_name`` and ``pred_name`` from each row's run vocabulary (null if absent)."""
    vocab = run_vocab.select(RUN, "label", "label_str")
    t = vocab.select(F.col(RUN).alias("_tr"), F.col("label").alias("_tl"), F.col("label_str").alias("true_name"))
    p = vocab.select(F.col(RUN).alias("_pr"), F.col("label").alias("_pl"), F.col("label_str").alias("pred_name"))
    out = rows.join(t, (F.col(RUN) == F.col("_tr")) & (F.col(label_col) == F.col("_tl")), "left")
    out = out.join(p, (F.col(RUN) == F.col("_pr")) & (F.col(prediction_col) == F.col("_pl")), "left")
    return out.drop("_tr", "_tl", "_pr", "_pl")


def most_confused_pairs(counts: DataFrame, run_vocab: DataFrame, top: int = 5) -> DataFrame:
    """Per run, the ``top`` most frequent mistakes with class names."""
    off = counts.where(F.col("label") != F.col("prediction"))
    order = Window.partitionBy(RUN).orderBy(F.desc("count"), F.asc("label"), F.asc("prediction"))
    ranked = off.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    named = attach_names(ranked, run_vocab)
    return named.select(RUN, F.col("rank").cast("int"), "label", "prediction", "true_name", "pred_name", "count")


def misclassified(scored: DataFrame, run_vocab: DataFrame) -> DataFrame:
    """Every wrong scored row with class names and the predicted class's probability."""
    wrong = scored.where(F.col("label") != F.col("prediction"))
    conf = F.when(F.col("prediction") >= 0, F.get("probability", F.col("prediction").cast("int")))
    named = attach_names(wrong.withColumn("confidence", conf.cast("double")), run_vocab)
    return named.select(RUN, "path", "true_name", "pred_name", "confidence")


def predicted_class_names(scores: DataFrame, run_vocab: DataFrame) -> DataFrame:
    """Scored rows (repeats once, nulls kept) with true and predicted class names."""
    rows = scores.dropDuplicates()
    named = attach_names(rows, run_vocab)
    return named.select(RUN, "path", "label", "prediction", "true_name", "pred_name")


def score_checks(scores: DataFrame, run_vocab: DataFrame) -> DataFrame:
    """Distinct scored rows with ``copies`` (how often each landed) and check flags.

    Identical rows are grouped first -- a partial aggregate, so even a row
    repeated millions of times is combined map-side -- and every flag is
    evaluated once per distinct row.
    """
    cols = scores.columns
    grouped = scores.groupBy(*cols).agg(F.count("*").cast("bigint").alias("copies"))
    vocab = vocab_per_run(run_vocab)
    rows = grouped.join(vocab, on=RUN, how="left")
    labels = F.coalesce(F.col("vocab_labels"), F.array().cast("array<double>"))
    size = F.coalesce(F.col("vocab_size"), F.lit(0))

    def outside(c):
        return F.col(c).isNotNull() & ~F.array_contains(labels, F.col(c))

    prob = F.col("probability")
    bad_prob = prob.isNotNull() & (
        (F.size(prob) != size)
        | (F.abs(array_sum(prob) - F.lit(1.0)) > F.lit(1e-4))
        | ~F.coalesce(first_argmax(prob).cast("double") == F.col("prediction"), F.lit(False))
    )
    return rows.select(
        *cols,
        "copies",
        F.col("prediction").isNull().alias("null_prediction"),
        F.col("label").isNull().alias("null_label"),
        (outside("label") | outside("prediction")).alias("out_of_vocab"),
        F.coalesce(bad_prob, F.lit(False)).alias("bad_probability"),
    )


CHECK_FLAGS = ["null_prediction", "null_label", "out_of_vocab", "bad_probability"]


def score_quality_report(checked: DataFrame) -> DataFrame:
    """Per run: rows, repeats, null predictions and labels, out-of-vocabulary and bad probabilities.

    Every count includes repeated copies of a row.
    """
    def n(flag):
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0)).cast("bigint")

    return checked.groupBy(RUN).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeats"),
        *[n(f).alias(f) for f in CHECK_FLAGS],
    )


def failing_scores(checked: DataFrame) -> DataFrame:
    """Distinct rows that are repeated or fail a check, with ``copies`` and the failed checks."""
    flags = [F.when(F.col("copies") > 1, F.lit("repeat"))] + [F.when(F.col(f), F.lit(f)) for f in CHECK_FLAGS]
    return checked.withColumn("reasons", F.array_compact(F.array(*flags))).where(F.size("reasons") > 0)


def run_drift(runs: DataFrame, per_class: DataFrame) -> DataFrame:
    """Per-class change between each run and the previous run of the same model.

    ``runs`` is the run registry (``model_name``, ``run_id``, ``started_at``);
    ``per_class`` holds per run and class name the ``recall`` and the number
    of rows ``predicted`` as that class. A run's previous run is the one of
    the same model name started just before it (ties by run id); pairs count
    only when both runs have scored rows. One row per pair and per class name
    of either run's vocabulary, so classes that appear or vanish show as
    nulls on one side. Every input is run- or class-sized.
    """
    order = Window.partitionBy("model_name").orderBy("started_at", RUN)
    scored_runs = per_class.select(RUN).distinct()
    pairs = (
        runs.select("model_name", RUN, F.lag(RUN).over(order).alias("previous_run_id"))
        .where(F.col("previous_run_id").isNotNull())
        .join(scored_runs, on=RUN, how="left_semi")
        .join(scored_runs.withColumnRenamed(RUN, "previous_run_id"), on="previous_run_id", how="left_semi")
    )
    total = F.sum("predicted").over(Window.partitionBy(RUN))
    shares = per_class.select(RUN, "label_str", "recall",
                              F.try_divide(F.col("predicted").cast("double"), total).alias("predicted_share"))
    cur = pairs.join(shares, on=RUN)
    prev = pairs.join(
        shares.select(F.col(RUN).alias("previous_run_id"), "label_str",
                      F.col("recall").alias("previous_recall"),
                      F.col("predicted_share").alias("previous_predicted_share")),
        on="previous_run_id",
    )
    keys = ["model_name", RUN, "previous_run_id", "label_str"]
    out = cur.join(prev, on=keys, how="full_outer")
    return out.select(
        *keys, "recall", "previous_recall", (F.col("recall") - F.col("previous_recall")).alias("recall_change"),
        "predicted_share", "previous_predicted_share",
        (F.col("predicted_share") - F.col("previous_predicted_share")).alias("share_change"),
    )


def confidence_calibration(scored: DataFrame) -> DataFrame:
    """Per run and tenth of confidence: rows, correct rows, accuracy and mean confidence.

    A row's confidence is its probability at the predicted index; rows without
    a number from 0 to 1 there are left out. Band 9 includes 1.
    """
    at = F.col("prediction")
    confidence = F.when((at >= 0) & (at == F.floor(at)), F.get("probability", at.cast("int")))
    rows = scored.withColumn("confidence", confidence).where("confidence BETWEEN 0 AND 1")
    band = sum((F.col("confidence") >= F.lit(b / 10)).cast("int") for b in range(1, 10))
    mean = F.greatest(F.min("confidence"), F.least(F.max("confidence"), F.avg("confidence")))
    out = rows.groupBy(RUN, band.alias("band")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        mean.alias("mean_confidence"),
    )
    return out.select(RUN, "band", "n_rows", "correct", (F.col("correct") / F.col("n_rows")).alias("accuracy"),
                      "mean_confidence")


def paired_runs(scored: DataFrame) -> DataFrame:
    """Every two runs compared on the paths that both scored, each by its latest row.

    Paths with the same outcome in the same runs are counted together before
    any pair of runs is formed, so pairs grow with the number of outcomes, not of paths.
    """
    newest = F.struct("scored_at", -F.col("prediction"), -F.col("label"))
    latest = scored.where("path IS NOT NULL").groupBy(RUN, "path").agg(
        F.max_by(F.col("label") == F.col("prediction"), newest).alias("right")
    )
    outcomes = latest.groupBy("path").agg(F.array_sort(F.collect_list(F.struct(RUN, "right"))).alias("runs"))
    alike = outcomes.where(F.size("runs") > 1).groupBy("runs").agg(F.count("*").alias("paths"))
    firsts = alike.select("paths", "runs", F.posexplode("runs").alias("at", "a"))
    later = F.slice("runs", F.col("at") + 2, F.size("runs"))
    pairs = firsts.select("paths", "a", F.explode(later).alias("b"))

    def n(which):
        return F.sum(F.when(which, F.col("paths")).otherwise(0))

    a, b = F.col("a.right"), F.col("b.right")
    return pairs.groupBy(F.col(f"a.{RUN}").alias("run_a"), F.col(f"b.{RUN}").alias("run_b")).agg(
        F.sum("paths").alias("shared"), n(a & b).alias("both_right"), n(a & ~b).alias("only_a_right"),
        n(~a & b).alias("only_b_right"), n(~a & ~b).alias("both_wrong"),
    )
