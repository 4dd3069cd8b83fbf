"""Upsert jobs log each version they publish, in a form that the history job reads."""

from __future__ import annotations

from imagelake.plans import features, history, streams
from imagelake.sources.tables import IMAGE_FILES_SCHEMA, read_feature_store, read_image_files
from imagelake.streaming.sources import stream_table


def test_batch_upserts_are_logged(spark, tables_001, scratch_dir):
    files, vocab = read_image_files(spark, tables_001), features.latest_run_vocabulary(spark, tables_001)
    root = f"{scratch_dir}/table"
    first = features.upsert_features(files, read_feature_store(spark, tables_001), vocab, root)
    features.upsert_features(files, first, vocab, root)
    got = history.feature_store_history(spark, f"{root}-log").orderBy("version_id").collect()
    n = first.count()
    assert [(r.n_rows, r.added, r.replaced, r.removed) for r in got] == [(n, n, 0, 0), (n, 0, 0, 0)]
    assert {r.job for r in got} == {"incremental_feature_upsert"}


def test_streamed_upserts_are_logged(spark, tables_001, scratch_dir):
    files = stream_table(spark, tables_001, "image_files", IMAGE_FILES_SCHEMA, None)
    table = streams.maintain_feature_upsert(files, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint")
    got = history.feature_store_history(spark, f"{scratch_dir}/table-log").collect()
    assert [(r.n_rows, r.added, r.job) for r in got] == [(table.count(), table.count(), "streaming_feature_upsert")]
