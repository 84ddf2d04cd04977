"""Distribute this library to the executors, whose Python workers run parts of the corpus operators."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import freshet
from freshet.storage.folders import Folder
from freshet.storage.workspace import get_shared_folder

ARCHIVE = "freshet.zip"


def ship_library(spark: SparkSession) -> None:
    """Make freshet importable on the executors even if it is not installed there. Subsequent calls are no-ops."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{ARCHIVE}") for path in sc.listFiles):
        return
    package_dir = Path(freshet.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(
        spark, Folder(spark, f"{get_shared_folder(spark)}/freshet").make_scratch().path
    )
    folder.write_bytes(ARCHIVE, zip_buffer.getvalue())
    sc.addPyFile(folder.path_of(ARCHIVE))
