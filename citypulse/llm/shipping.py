"""Sending this package to the executors' Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import citypulse

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Python workers import citypulse, installed there or not; once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        folder = Path(citypulse.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='citypulse-code-')}/{folder.name}",
                                      "zip", folder.parent, folder.name)
        context.addPyFile(archive)
        _sent.add(context.applicationId)
