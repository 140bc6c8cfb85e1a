"""Hadoop filesystem helpers and temporary paths for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from erario.errors import ErarioError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a directory's entry names, skipping markers and temp files from incomplete writes."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text`, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ErarioError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="erario-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory, `spark.checkpoint.dir`.

    The directory may only be left unset in local mode, which falls back to a temporary directory.
    """
    return f"{_get_checkpoint_dir(spark)}/erario/{prefix}-{uuid.uuid4().hex}"
