"""Each query that SQL can state exactly equals its SQL, run by DuckDB on the same tables.

The SQL constants sit beside each query in the library; here both are run
on the small tables and on the table copy with nulls, repeats and repeated
keys, and compared row for row, ignoring order.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from imagelake.plans import evaluation, features, files, history

CASES = [
    (files.file_scan, files.FILE_SCAN_SQL),
    (files.path_labels, files.PATH_LABELS_SQL),
    (files.image_count, files.IMAGE_COUNT_SQL),
    (files.class_distribution, files.CLASS_DISTRIBUTION_SQL),
    (files.label_index, files.LABEL_INDEX_SQL),
    (files.label_vocabulary, files.LABEL_VOCABULARY_SQL),
    (files.label_skip_unseen, files.LABEL_SKIP_UNSEEN_SQL),
    (files.feature_store_staleness, files.FEATURE_STORE_STALENESS_SQL),
    (files.cross_class_duplicates, files.CROSS_CLASS_DUPLICATES_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.per_class_metrics, evaluation.PER_CLASS_METRICS_SQL),
    (evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL),
    (evaluation.run_drift_report, evaluation.RUN_DRIFT_REPORT_SQL),
    (evaluation.learning_curve_table, evaluation.LEARNING_CURVE_TABLE_SQL),
    (evaluation.pca_impact_table, evaluation.PCA_IMPACT_TABLE_SQL),
    (evaluation.metrics_roundtrip, evaluation.METRICS_ROUNDTRIP_SQL),
    (evaluation.most_confused_pairs, evaluation.MOST_CONFUSED_PAIRS_SQL),
    (evaluation.misclassified_images, evaluation.MISCLASSIFIED_IMAGES_SQL),
    (evaluation.predicted_class_names, evaluation.PREDICTED_CLASS_NAMES_SQL),
    (evaluation.score_quality_report, evaluation.SCORE_QUALITY_REPORT_SQL),
    (evaluation.confidence_calibration, evaluation.CONFIDENCE_CALIBRATION_SQL),
    (evaluation.paired_run_comparison, evaluation.PAIRED_RUN_COMPARISON_SQL),
    (history.feature_store_history, history.FEATURE_STORE_HISTORY_SQL),
    (history.run_training_data, history.RUN_TRAINING_DATA_SQL),
    (features.feature_store_check, features.FEATURE_STORE_CHECK_SQL),
    (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    (features.fraction_sample, features.FRACTION_SAMPLE_SQL),
    (features.class_support_by_split, features.CLASS_SUPPORT_BY_SPLIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_equals_sql(spark, data_dir, which, query, sql):
    tables = str(data_dir / which)
    assert_same(query(spark, tables), tables, sql, tol=1e-9)
