"""File system helpers that work on any Hadoop-compatible file system Spark is configured for."""

import atexit
from collections.abc import Iterator
from contextlib import closing, contextmanager
from shutil import rmtree
from tempfile import mkdtemp
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subfolders of ``path``, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    # Spark's batch and streaming readers ignore file names that start with an underscore.
    temp_path = hadoop_path.getParent().suffix(f"/_{uuid4().hex}.pending")
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file atomically using ``create_file``."""
    create_file(spark, path, text.encode())


def _get_temp_folder() -> str:
    folder = mkdtemp(prefix="deedworks-")
    atexit.register(rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder that goes when Python ends.
    """
    sc = spark.sparkContext
    if folder := sc.getCheckpointDir():
        return folder
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return a job's output path: ``target`` if given, otherwise a new shared scratch path for a trial run."""
    return target or new_scratch_path(spark, "trial")


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary shared folder that is deleted when the context exits."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
