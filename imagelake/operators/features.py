"""Feature rows: validation, reproducible splits and samples, and PCA.

Splits and samples are filters on a hash of each row's key (its path), so the
same rows land in the same part however the data is partitioned, and no
shuffle is needed. PCA fits on a covariance matrix built from per-partition
partial sums, so the work grows with the data but what reaches the driver is
a ``d x d`` matrix fixed by the feature width.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imagelake.functions.columns import SAMPLE_SEED, SPLIT_SEED, in_sample, in_training_part
from imagelake.functions.udfs import in_pieces

N_FEATURES = 4096

# Rows of the partial covariance emitted per task are grouped in blocks of this many; products are taken for more of them at once.
GRAM_BLOCK_ROWS, GRAM_PRODUCT_ROWS = 16, 256


def with_width(df: DataFrame, n: int = N_FEATURES, col: str = "features") -> DataFrame:
    """Rows whose feature array holds exactly ``n`` values."""
    return df.where(F.size(col) == n)


def with_part(df: DataFrame, key: str = "path", train_fraction: float = 0.8, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``part``: 'train' for about ``train_fraction`` of the rows, else 'test'."""
    return df.withColumn("part", F.when(in_training_part(key, train_fraction, seed), "train").otherwise("test"))


def split(df: DataFrame, key: str = "path", train_fraction: float = 0.8, seed: int = SPLIT_SEED):
    """(train, test) parts of a keyed random split."""
    cond = in_training_part(key, train_fraction, seed)
    return df.where(cond), df.where(~cond)


def count_splits(table: DataFrame, folder: str) -> int:
    """Write ``n_images``, ``n_train`` and ``n_test`` of a saved feature table to ``folder``; returns n_train.

    Only the paths are read.
    """
    counts = table.agg(F.count("*").alias("n_images"), F.count_if(in_training_part("path")).alias("n_train"))
    counts.withColumn("n_test", F.expr("n_images - n_train")).write.mode("overwrite").json(folder)
    return table.sparkSession.read.schema("n_train BIGINT").json(folder).first()["n_train"]


def sample(df: DataFrame, fraction: float, key: str = "path", seed: int = SAMPLE_SEED) -> DataFrame:
    """Keyed Bernoulli sample without replacement of the given fraction."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(in_sample(key, fraction, seed))


def feature_status(df: DataFrame, n: int = N_FEATURES, col: str = "features") -> DataFrame:
    """path, n_values and the first failing check of each saved feature row."""
    feats = F.col(col)
    bad_value = F.exists(feats, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > 1))
    all_zero = F.forall(feats, lambda x: x == 0)
    label = F.col("label")
    bad_label = label.isNull() | F.isnan(label) | (label < 0) | (label != F.floor(label))
    status = (
        F.when(feats.isNull() | (F.size(feats) != n), "wrong_length")
        .when(bad_value, "out_of_range")
        .when(all_zero, "all_zero")
        .when(bad_label, "bad_label")
        .otherwise("ok")
    )
    return df.select("path", F.coalesce(F.size(feats), F.lit(0)).cast("int").alias("n_values"),
                     status.alias("status"), *[c for c in df.columns if c != "path"])


@dataclass
class PcaFit:
    """Top principal components of a set of feature vectors."""

    components: np.ndarray  # d x k, unit columns
    explained_variance: np.ndarray  # k shares of the total variance
    n_rows: int

    @property
    def k(self) -> int:
        return self.components.shape[1]


def varying(fit: PcaFit, least_share: float = 1e-9) -> PcaFit:
    """The fit with components set to zero along which its rows do not vary.

    With fewer rows than components, some only hold rounding errors. A model
    would scale those up and judge other rows by them.
    """
    return replace(fit, components=fit.components * (fit.explained_variance > least_share))


_GRAM_SCHEMA = T.StructType(
    [
        T.StructField("block", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sums", T.BinaryType()),
        T.StructField("gram", T.BinaryType()),
    ]
)


def _partial_gram(width: int, col: str):
    """Per-task partial sums: row count, column sums and row blocks of X^T X from the diagonal on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = {b: np.zeros((min(GRAM_PRODUCT_ROWS, width - b), width - b)) for b in range(0, width, GRAM_PRODUCT_ROWS)}
        sums = np.zeros(width, dtype=np.float64)
        n = 0
        for batch in batches:
            arr = batch.column(col)
            if len(arr) == 0:
                continue
            x = np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(arr), width)
            for b, gram in grams.items():
                gram += x[:, b : b + len(gram)].T @ x[:, b:]
            sums += x.sum(axis=0)
            n += len(arr)
        if n == 0:
            return
        for b, gram in grams.items():
            for row in range(0, len(gram), GRAM_BLOCK_ROWS):
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([(b + row) // GRAM_BLOCK_ROWS], pa.int32()),
                        "n": pa.array([n], pa.int64()),
                        "sums": pa.array([sums.tobytes() if b + row == 0 else b""], pa.binary()),
                        "gram": pa.array([gram[row : row + GRAM_BLOCK_ROWS, row:].tobytes()], pa.binary()),
                    }
                )

    return run


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partials of each block as they stream in, holding one sum per block."""
    found: dict[int, list] = {}
    for batch in batches:
        for block, n, sums, gram in zip(*[batch.column(name) for name in _GRAM_SCHEMA.names], strict=True):
            total = found.setdefault(block.as_py(), [0, 0.0, 0.0])
            total[0] += n.as_py()
            total[1] = total[1] + np.frombuffer(sums.as_buffer(), np.float64) if sums.as_py() else total[1]
            total[2] = total[2] + np.frombuffer(gram.as_buffer(), np.float64)
    for block, (n, sums, gram) in found.items():
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array([block], pa.int32()), "n": pa.array([n], pa.int64()),
             "sums": pa.array([sums.tobytes() if block == 0 else b""], pa.binary()), "gram": pa.array([gram.tobytes()], pa.binary())}
        )


def covariance(df: DataFrame, col: str = "features", width: int = N_FEATURES) -> tuple[np.ndarray, int]:
    """Sample covariance (divided by n - 1) of an array column of fixed width, and n.

    Each task folds its rows into one partial ``X^T X`` with NumPy and sends one
    triangle of it; the partials are summed by row block across tasks, and only
    the summed triangle is collected.
    """
    rows = df.select(F.col(col).cast(T.ArrayType(T.DoubleType())).alias(col))
    # Every task emits one d x d partial whatever its row count, so cap the
    # task count at the session's core count, as a tree aggregate would.
    cores = df.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() > cores:
        rows = rows.coalesce(cores)
    partial = rows.mapInArrow(_partial_gram(width, col), _GRAM_SCHEMA)
    summed = partial.repartition("block").mapInArrow(_sum_blocks, _GRAM_SCHEMA).toArrow().to_pylist()
    if not summed:
        raise ValueError("no feature rows to fit principal components on")
    gram = np.zeros((width, width), dtype=np.float64)
    sums = np.zeros(width, dtype=np.float64)
    n = 0
    for r in summed:
        b = r["block"] * GRAM_BLOCK_ROWS
        block = np.frombuffer(r["gram"], dtype=np.float64).reshape(-1, width - b)
        gram[b : b + block.shape[0], b:] = block
        if len(r["sums"]):
            sums = np.frombuffer(r["sums"], dtype=np.float64)
            n = int(r["n"])
    if n < 2:
        raise ValueError("principal components need at least two rows")
    gram = np.triu(gram) + np.triu(gram, 1).T
    mean = sums / n
    cov = (gram - n * np.outer(mean, mean)) / (n - 1)
    return (cov + cov.T) / 2.0, n


def fit_pca(df: DataFrame, k: int = 50, col: str = "features", width: int = N_FEATURES) -> PcaFit:
    """Unit eigenvectors of the sample covariance with the ``k`` largest eigenvalues."""
    cov, n = covariance(df, col, width)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    top = np.clip(values[order], 0.0, None)
    total = float(np.trace(cov))
    share = top / total if total > 0 else np.zeros_like(top)
    comps = vectors[:, order]
    # Fix each component's sign so the largest-magnitude loading is positive.
    signs = np.sign(comps[np.argmax(np.abs(comps), axis=0), np.arange(comps.shape[1])])
    signs[signs == 0] = 1.0
    return PcaFit(components=comps * signs, explained_variance=share, n_rows=n)


def components_frame(spark: SparkSession, fit: PcaFit) -> DataFrame:
    """One row per component: index, share of variance and the unit loading."""
    rows = [(i, float(fit.explained_variance[i]), fit.components[:, i].tolist()) for i in range(fit.k)]
    schema = "component INT, explained_variance DOUBLE, loading ARRAY<DOUBLE>"
    return spark.createDataFrame(rows, schema)


def project(df: DataFrame, fit: PcaFit, col: str = "features", out_col: str = "projected") -> DataFrame:
    """Add the products of each feature array with every component, without centring.

    The ``d x k`` components travel to executors once as a broadcast variable.
    """
    spark = df.sparkSession
    comps = spark.sparkContext.broadcast(np.ascontiguousarray(fit.components))
    k = fit.k
    width = fit.components.shape[0]

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    @in_pieces
    def project_udf(features: pa.Array) -> pa.Array:
        n = len(features)
        valid = np.asarray(features.is_valid())
        x = np.zeros((n, width), dtype=np.float64)
        if valid.any():
            present = features.filter(pa.array(valid))
            x[valid] = np.asarray(present.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, width)
        y = x @ comps.value
        offsets = pa.array(np.arange(n + 1, dtype=np.int32) * k)
        mask = pa.array(~valid) if not valid.all() else None
        return pa.ListArray.from_arrays(offsets, pa.array(y.reshape(-1)), mask=mask)

    return df.withColumn(out_col, project_udf(F.col(col).cast(T.ArrayType(T.DoubleType()))))
