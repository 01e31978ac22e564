"""Hand files and this package to the executors, through the shared folder."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from kiosklake.session import checkpoint_dir

_shipped: set[str] = set()


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write ``data`` to a new file in the shared folder (a local one where none is set) and return its path."""
    folder = checkpoint_dir(spark) or tempfile.mkdtemp(prefix="shared-")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{folder.rstrip('/')}/{uuid.uuid4().hex}", name)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(data))
    stream.close()
    return path.toString()


def ship_package(spark: SparkSession) -> None:
    """Let Python tasks import this package, once per application; executors need no installation of it."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    root, packed = Path(__file__).parents[1], io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for file in sorted(root.rglob("*.py")):
            archive.write(file, file.relative_to(root.parent))
    spark.sparkContext.addPyFile(share_file(spark, f"{root.name}.zip", packed.getvalue()))
    _shipped.add(application)
