"""Reading the corpus tables, cutting long plans at saved intermediate tables, and whole groups in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.session import remove_own, run_folder, table_path

#: Spark removes the shuffle files of a finished query at once, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind.  Only for those that run once."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    The rows are computed once, and a lost executor costs a read instead of a
    recomputation of everything before.
    """
    folder = run_folder(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """As ``saved``, for tables that nothing reads after the block: their files are removed at its end."""
    folders: list[str] = []

    def save(df: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, name)
        with shuffles_removed(spark):
            df.write.parquet(folder)
        folders.append(folder)
        return spark.read.schema(df.schema).parquet(folder)

    try:
        yield save
    finally:
        for folder in folders:
            remove_own(spark, folder)


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that models are tested on and never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by ``keys``, cut anew so that no group spans two frames."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        opens = int((batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy().argmax())
        if opens or waiting and (waiting[-1][keys].iloc[-1] != batch[keys].iloc[-1]).any():
            yield pd.concat([*waiting, batch.iloc[:opens]], ignore_index=True)
            waiting = []
        waiting.append(batch.iloc[opens:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Whether each row of a sorted frame begins a new group."""
    values = rows[keys].to_numpy()
    return np.r_[True, (values[1:] != values[:-1]).any(axis=1)][: len(rows)]
