"""Python steps on the executors, over Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import recaudo

_SENT: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give this library to the executors, once for each application.

    They then need not have it installed; its modules are a few kilobytes.
    """
    context = spark.sparkContext
    if context.applicationId not in _SENT:
        root = Path(recaudo.__file__).parent
        target = Path(tempfile.mkdtemp(prefix="recaudo-package-"), "recaudo")
        archive = shutil.make_archive(str(target), "zip", root.parent, root.name)
        context.addPyFile(archive)
        _SENT.add(context.applicationId)


def map_batches(rows: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with a function of one batch that has rows."""
    send_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (step(batch) for batch in batches if batch.num_rows)

    return rows.mapInArrow(run, schema)
