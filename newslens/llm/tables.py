"""Input columns and written intermediates shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newslens.session import remove_own_folder, run_folder, ship_package


# Texts travel to Python workers in batches of this size, so that a worker's memory does not
# depend on how long they are; and the shuffle files of a query go when it ends, as the steps
# of an operator hand each other written tables.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m",
                 "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def prepare_text_work(spark: SparkSession) -> None:
    """Ready a session for whole texts: ship this package to Python workers, and make the
    ``TEXT_SETTINGS`` that the session does not make itself."""
    ship_package(spark)
    for setting, value in TEXT_SETTINGS.items():
        if setting not in spark.conf.getAll:
            spark.conf.set(setting, value)


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A ``mapInArrow`` function that hands Arrow's spare memory back after each batch.

    Python workers wait for further tasks beside the executor, and what they hold adds up."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return task


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, replaces: DataFrame | None = None) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    The result has no lineage to recompute when an executor is lost, and its
    planned size is its true size. ``replaces``, an earlier table that this function
    returned, is deleted then; nothing may read it any more."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    if replaces is not None:
        remove_own_folder(df.sparkSession, replaces.stored_in)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_in = path
    return table
