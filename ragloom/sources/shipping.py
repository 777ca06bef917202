"""Make this package importable in Python workers.

Operators that run Python code (model backends, matrix kernels, the chat fold)
call :func:`ship_package` first. It zips the package in memory once per
application, writes the archive to the shared checkpoint folder and adds it with
``addPyFile``, so every executor fetches the same file from shared storage.
Nothing is written to a machine-local folder.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

from ragloom.sources.storage import write_bytes
from ragloom.sources.tables import checkpoint_root

_SHIPPED: set[str] = set()


def _archive() -> bytes:
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            if "__pycache__" in dirpath:
                continue
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, base))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    uri = f"{checkpoint_root(spark).rstrip('/')}/ragloom/package/{uuid.uuid4().hex}/ragloom.zip"
    write_bytes(spark, uri, _archive())
    sc.addPyFile(uri)
    _SHIPPED.add(key)
