"""Table readers, file scans, and the shared output locations."""

from imagelake.sources.tables import (
    FEATURE_STORE_SCHEMA,
    IMAGE_FILES_SCHEMA,
    MODEL_RUNS_SCHEMA,
    MODEL_SCORES_SCHEMA,
    RUN_VOCAB_SCHEMA,
    read_feature_store,
    read_image_files,
    read_model_runs,
    read_model_scores,
    read_run_vocab,
    read_table,
    table_path,
)

__all__ = [
    "FEATURE_STORE_SCHEMA",
    "IMAGE_FILES_SCHEMA",
    "MODEL_RUNS_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "RUN_VOCAB_SCHEMA",
    "read_feature_store",
    "read_image_files",
    "read_model_runs",
    "read_model_scores",
    "read_run_vocab",
    "read_table",
    "table_path",
]
