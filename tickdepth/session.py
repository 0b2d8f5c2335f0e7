"""Where jobs keep the tables they write between steps.

Intermediate tables (the ingested book, its axes, stream sinks and their
checkpoints) go under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a table written there survives the
loss of any executor.  Only a local-mode session without that setting gets a
private temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid
from collections.abc import Callable
from importlib import resources

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session.

    Raises on a cluster without ``spark.checkpoint.dir``: a folder local to
    the driver machine would not be visible to the executors.
    """
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "tickdepth writes intermediate tables there"
        )
    # The setting itself cannot change at run time; registering the folder
    # with the context makes later calls find it.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickdepth-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and the file system it lies in."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    folder, files = _file_system(spark, path)
    return files.getFileStatus(folder).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in a folder; none if it doesn't exist."""
    folder, files = _file_system(spark, path)
    return [one.getPath().getName() for one in files.listStatus(folder) if one.isDirectory()] if files.exists(folder) else []


def input_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """File count, bytes and latest change of an input, to notice new or rewritten files."""
    folder, files = _file_system(spark, path)
    content = files.getContentSummary(folder)
    return content.getFileCount(), content.getLength(), files.getFileStatus(folder).getModificationTime()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the workspace, unique to this call."""
    return f"{workspace_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@functools.cache
def _code_digest() -> str:
    """A digest of this package's code, so that changed code never reads what older code stored."""
    digest = hashlib.sha256()

    def read(folder) -> None:
        for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
            if entry.is_dir():
                read(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.read_bytes())

    read(resources.files("tickdepth"))
    return digest.hexdigest()


def lasting_dir(spark: SparkSession, label: str, key: tuple) -> str:
    """The folder under the workspace that every session running this code gets for ``key``."""
    digest = hashlib.sha256(repr((_code_digest(), *key)).encode()).hexdigest()[:24]
    return f"{workspace_dir(spark)}/{label}-{digest}"


def written_once(spark: SparkSession, label: str, key: tuple, write: Callable[[str], object]) -> str:
    """The folder that ``write(folder)`` has filled for ``key``, in this or an earlier session.

    A small file names the folder.  It is moved to its place once the folder is
    complete, so what a stopped session left half-written is never found, and
    sessions that compute the same result at once each see a complete one.
    """
    note = lasting_dir(spark, label, key)
    place, files = _file_system(spark, note)
    if files.exists(place):
        return spark.read.text(note).first()[0]
    folder = new_run_dir(spark, label)
    write(folder)
    draft = _file_system(spark, f"{folder}-name")[0]
    out = files.create(draft)
    out.write(bytearray(folder.encode()))
    out.close()
    if not files.rename(draft, place):  # another session was faster; its folder is as good
        files.delete(draft, False)
    return folder
