"""Distribute this package to the executors so Python tasks can import it."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from adtally.scratch import make_unique_path
from adtally.sources.filesystem import Folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package via the shared folder, once per SparkContext, unless it was imported from an archive."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    parent_dir, _, name = f"{make_unique_path(spark, package_dir.name)}.zip".rpartition(
        "/"
    )
    folder = Folder(spark, parent_dir)
    folder.publish(name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.uri(name))
    _shipped_contexts.add(spark.sparkContext)
