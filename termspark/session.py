"""Making the package importable by the Python workers of a session.

Operators that run Python on executors (``mapInPandas``, ``applyInPandas``)
pickle references to this package's functions, so every worker must be
able to import it. When the package is installed on the cluster nothing is
needed; otherwise :func:`ship_package` zips the package source in memory,
stores the zip under the shared checkpoint folder and adds it with
``addPyFile``, once per Spark application.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

from termspark.sources import storage

_SHIPPED: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buffer.getvalue()
    return data, hashlib.md5(data).hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    """Add this package's source to the Python path of the session's executors."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    data, digest = _package_zip()
    target = f"{storage.checkpoint_root(spark)}/code/termspark-{digest}.zip"
    fs, hpath = storage._jvm_path(spark, target)
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
