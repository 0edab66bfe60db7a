"""Table versions: which of the folders under a table's root make it up.

Every write goes to a folder of its own under ``data``.  A version is a list of
such folders, or of single partitions of them, and of the batches that they hold.
It is published with a small pointer written last, so readers see the old table
or the new one and never a part.  Folders that no version lists, such as those of
a stopped run, are never read.  Older folders stay until the owner removes them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

DATA = "data"
VERSIONS = "_versions"
POINTERS = "_pointers"


@dataclass(frozen=True)
class Version:
    """Each live folder with the batch it holds, if any, and all batches that the table has taken in."""

    folders: dict[str, str | None]
    batches: frozenset[str]


def new_name() -> str:
    """A name that sorts after all earlier ones."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def folder_of(file: str) -> str:
    """The folder of a data file as a version lists it, from its write's name on."""
    return "write=" + file.rpartition("/write=")[2].rpartition("/")[0]


def publish(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` the table's current one."""
    name = new_name()
    others = version.batches - set(version.folders.values())
    rows = [*version.folders.items(), *((None, batch) for batch in others)]
    spark.createDataFrame(rows, "folder string, batch string").coalesce(1).write.parquet(f"{root}/{VERSIONS}/{name}")
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(f"{root}/{POINTERS}/{name}")


def current_version(spark: SparkSession, root: str) -> Version:
    """The newest published version, one without folders before the first."""
    try:
        newest = spark.read.text(f"{root}/{POINTERS}/*").agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Version({}, frozenset())
    rows = spark.read.schema("folder string, batch string").parquet(f"{root}/{VERSIONS}/{newest}").collect()
    return Version({r.folder: r.batch for r in rows if r.folder}, frozenset(r.batch for r in rows if r.batch))
