"""Make the package importable by the Python workers of a running session.

UDFs refer to this package's modules by name, so every Python worker must be
able to import it. With ``spark-submit --py-files imagelake.zip`` nothing more
is needed; ``ship_package`` does the same for a session that already runs.
The zip goes to the session's shared folder (``spark.checkpoint.dir``) when
one is set, so every executor fetches it from there; a session without one
(a local run) gets it from a scratch file of its own.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def package_zip() -> bytes:
    """This package's Python sources as zip bytes, rooted at ``imagelake/``."""
    pkg = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg.rglob("*.py")):
            zf.write(path, arcname=str(Path("imagelake") / path.relative_to(pkg)))
    return buf.getvalue()


def _write_shared(spark: SparkSession, uri: str, data: bytes) -> None:
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path, once per application."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    data = package_zip()
    shared = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared:
        target = f"{shared.rstrip('/')}/imagelake/pyfiles/{key}/imagelake.zip"
        _write_shared(spark, target, data)
    elif not (sc.master == "local" or sc.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or submit with --py-files")
    else:
        target = os.path.join(tempfile.mkdtemp(prefix="imagelake-pyfiles-"), "imagelake.zip")
        with open(target, "wb") as fh:
            fh.write(data)
    sc.addPyFile(target)
    _SHIPPED.add(key)
