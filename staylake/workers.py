"""Make this package importable by Python workers without installing it on the executors."""

import io
import zipfile
from importlib.resources import files
from threading import Lock

from pyspark.sql import SparkSession

from staylake.sources.files import FileSystemClient
from staylake.sources.scratch import new_scratch_dir

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_app_ids:
            zip_path = f"{new_scratch_dir(spark, 'code')}/staylake-modules.zip"
            FileSystemClient(spark).create_bytes(zip_path, _zip_modules())
            sc.addPyFile(zip_path)
            _shipped_app_ids.add(sc.applicationId)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending_dirs = [(__package__, files(__package__))]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for entry in directory.iterdir():
                if entry.is_dir():
                    pending_dirs.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
