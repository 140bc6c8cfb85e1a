"""Distribute this package and its vocabulary files to a cluster's Python workers."""

import hashlib
import os
import threading
import weakref
import zipfile
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from erario.errors import ErarioError

MAX_VOCABULARY_BYTES = 64 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 * 2**20

_prepared_contexts = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the session's workers and cap the Arrow batch size.

    Words and token IDs take several times the memory of the source text, so Spark's default batch
    limit is lowered unless the session sets one explicitly.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            spark.sparkContext.addPyFile(_zip_library())
            _prepared_contexts.add(spark.sparkContext)


def _zip_library() -> str:
    """Zip the library's source into the SparkFiles directory, which lasts for the whole job."""
    package_dir = Path(__file__).parents[1]
    zip_path = Path(SparkFiles.getRootDirectory(), "library", "erario-workers.zip")
    zip_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return str(zip_path)


def make_arrow_udf(
    spark: SparkSession, function: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap an Arrow array-to-array function as a UDF.

    Workers are reused across tasks, so unused memory is released after each batch.
    """

    def process_batch(values: pa.Array) -> pa.Array:
        result = function(values)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return result

    prepare_workers(spark)
    return F.arrow_udf(process_batch, return_type)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast vocabulary file. Identical files compare equal, so a worker loads each once."""

    suffix: str
    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Broadcast a vocabulary file, which only needs to exist on the driver."""
        file = Path(path)
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ErarioError(f"{path} is too large to be a vocabulary")
        content = file.read_bytes()
        digest = hashlib.sha256(content).hexdigest()
        return cls(file.suffix, digest, spark.sparkContext.broadcast(content))
