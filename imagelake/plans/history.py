"""Jobs over the log of saved feature-table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imagelake.operators import history as hs
from imagelake.sources.tables import read_feature_commits, read_feature_versions, read_model_runs

DIFFERENT_SQL = """(a.modificationTime IS DISTINCT FROM b.modificationTime OR a.length IS DISTINCT FROM b.length
  OR a.label_str IS DISTINCT FROM b.label_str OR a.label IS DISTINCT FROM b.label
  OR a.features_md5 IS DISTINCT FROM b.features_md5)"""

FEATURE_STORE_HISTORY_SQL = f"""
WITH c AS (
  SELECT *, lag(version_id) OVER (ORDER BY written_at, version_id) AS before FROM feature_commits
)
SELECT c.version_id, c.written_at, c.job,
  (SELECT count(*) FROM feature_versions a WHERE a.version_id = c.version_id)::BIGINT AS n_rows,
  (SELECT count(*) FROM feature_versions a WHERE a.version_id = c.version_id AND NOT EXISTS
    (SELECT 1 FROM feature_versions b WHERE b.version_id = c.before AND b.path = a.path))::BIGINT AS added,
  (SELECT count(*) FROM feature_versions a JOIN feature_versions b ON a.path = b.path
    WHERE a.version_id = c.version_id AND b.version_id = c.before AND {DIFFERENT_SQL})::BIGINT AS replaced,
  (SELECT count(*) FROM feature_versions b WHERE b.version_id = c.before AND NOT EXISTS
    (SELECT 1 FROM feature_versions a WHERE a.version_id = c.version_id AND b.path = a.path))::BIGINT AS removed
FROM c
"""

RUN_TRAINING_DATA_SQL = f"""
WITH newest AS (
  SELECT * FROM feature_versions
  WHERE version_id = (SELECT version_id FROM feature_commits ORDER BY written_at DESC, version_id DESC LIMIT 1)
), used AS (
  SELECT r.run_id, r.model_name,
         (SELECT max(struct_pack(w := c.written_at, v := c.version_id)) FROM feature_commits c
          WHERE c.written_at <= r.started_at).v AS version_id
  FROM model_runs r
), counts AS (
  SELECT a.version_id, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE b.path IS NOT NULL AND NOT {DIFFERENT_SQL})::BIGINT AS unchanged,
         count(*) FILTER (WHERE b.path IS NOT NULL AND {DIFFERENT_SQL})::BIGINT AS replaced,
         count(*) FILTER (WHERE b.path IS NULL)::BIGINT AS removed
  FROM feature_versions a LEFT JOIN newest b ON a.path = b.path GROUP BY a.version_id
)
SELECT run_id, model_name, version_id,
       CASE WHEN version_id IS NOT NULL THEN coalesce(n_rows, 0) END AS n_rows,
       CASE WHEN version_id IS NOT NULL THEN coalesce(unchanged, 0) END AS unchanged,
       CASE WHEN version_id IS NOT NULL THEN coalesce(replaced, 0) END AS replaced,
       CASE WHEN version_id IS NOT NULL THEN coalesce(removed, 0) END AS removed
FROM used LEFT JOIN counts USING (version_id)
"""


def feature_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each published version of the feature table, the rows it holds, added, replaced and removed."""
    return hs.version_changes(read_feature_versions(spark, tables_dir), read_feature_commits(spark, tables_dir))


def run_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature-table version each run was trained on and how much of it has changed since."""
    return hs.training_data_age(read_model_runs(spark, tables_dir), read_feature_versions(spark, tables_dir),
                                read_feature_commits(spark, tables_dir))
