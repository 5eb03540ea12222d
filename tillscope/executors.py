"""Making this package importable in the executors' Python workers.

Jobs that run Python on executors (workbook decoding) ship the package with
``SparkContext.addPyFile`` (as an artifact on Spark Connect) once per Spark
context, so they work whether or not the package is installed on the nodes.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the Spark context's Python path (once)."""
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions have no local SparkContext
        sc = None
    key = id(sc) if sc is not None else id(spark)
    if key in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    bundle = os.path.join(tempfile.mkdtemp(prefix="tillscope-code-"), "tillscope.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    if sc is not None:
        sc.addPyFile(bundle)
    else:
        spark.addArtifacts(bundle, pyfile=True)
    _shipped.add(key)
