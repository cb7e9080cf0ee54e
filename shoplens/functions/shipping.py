"""Make the library importable by Python workers.

Operators that run Python on the executors (``applyInPandas``,
``mapInPandas``) need the ``shoplens`` package there. A cluster deployment
ships it with ``--py-files``; when the workers cannot import it yet, the
package is zipped in memory, written once to the shared folder and added to
the SparkContext with ``addPyFile``, which is the same mechanism.
"""

from __future__ import annotations

import importlib.util
import io
import os
import zipfile

from pyspark.sql import SparkSession

from shoplens.sources.storage import fresh_folder

_SHIPPED: set[str] = set()


def _workers_can_import(spark: SparkSession) -> bool:
    probe = spark.sparkContext.parallelize([0], 1).map(
        lambda _: importlib.util.find_spec("shoplens") is not None
    )
    return bool(probe.first())


def _package_zip() -> bytes:
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    return buffer.getvalue()


def _write_shared(spark: SparkSession, path: str, data: bytes) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ensure_library_on_workers(spark: SparkSession) -> None:
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    if not _workers_can_import(spark):
        archive = f"{fresh_folder(spark, 'pyfiles')}/shoplens.zip"
        _write_shared(spark, archive, _package_zip())
        spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
