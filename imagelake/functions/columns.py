"""Column expressions shared by the operators; all run JVM-side in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash values of keys run from 0 to below this.
HASH_RANGE = 1 << 60

# Salts of the train/holdout split and of the fraction samples. They must
# differ, or a sample would coincide with the training part of a split.
SPLIT_SEED = 123
SAMPLE_SEED = 42


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_label(path: str | Column = "path") -> Column:
    """Class label of a file: the folder that holds it, or ``""`` unless the path ends in ".jpg" or ".jpeg"."""
    path = col_of(path)
    has_class = (path.endswith(".jpg") | path.endswith(".jpeg")) & path.contains("/")
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(has_class, folder).when(path.isNotNull(), "")


def file_name(path: str | Column = "path") -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(col_of(path), "/", -1)


def is_listed_file(path: str | Column = "path", length: str | Column = "length") -> Column:
    """True for rows that belong to a file set: non-empty, not hidden or temporary."""
    name = file_name(path)
    return (col_of(length) != 0) & ~name.startswith("_") & ~name.startswith(".")


def is_complete(content: str | Column = "content", length: str | Column = "length") -> Column:
    """Content present and exactly as long as the listed file size."""
    return F.coalesce(F.octet_length(col_of(content)).cast("bigint") == col_of(length), F.lit(False))


def key_hash(key: str | Column, seed: int) -> Column:
    """Deterministic 60-bit hash of a key under a seed.

    It depends only on the key's value, never on partitioning or row order,
    so a split or sample is the same wherever and however often it runs. It is
    the first 15 hexadecimal digits of ``md5("<seed>:<key>")``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def in_training_part(key: str | Column, train_fraction: float = 0.8, seed: int = SPLIT_SEED) -> Column:
    """True for rows of the training part of a keyed random split."""
    return key_hash(key, seed) < F.lit(int(train_fraction * HASH_RANGE))


def in_sample(key: str | Column, fraction: float, seed: int = SAMPLE_SEED) -> Column:
    """True for rows of a keyed Bernoulli sample of the given fraction, however small."""
    return key_hash(key, seed) < F.lit(int(fraction * HASH_RANGE))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def array_sum(arr: str | Column) -> Column:
    """Sum of the elements of a numeric array (null for a null array)."""
    return F.aggregate(col_of(arr), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def first_argmax(arr: str | Column) -> Column:
    """0-based index of the first largest element of an array."""
    a = col_of(arr)
    return F.array_position(a, F.array_max(a)) - F.lit(1)
