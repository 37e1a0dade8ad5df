"""Folder operations on Hadoop-compatible file systems, and scratch space shared by executors.

Only :class:`UniqueFolder` supports deletion, and each instance refers to a new folder. This
prevents a job from deleting data that existed before it started.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager, suppress
from contextvars import ContextVar
from datetime import UTC, datetime

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Registers a callback and its arguments, run when this thread's scratch space is no longer needed.
_cleanup_registrar = ContextVar("afterwards", default=atexit.register)


def generate_unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Folder:
    """A folder that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def path_of(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, excluding the hidden names that Spark also ignores."""
        if not self.exists(subfolder):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(subfolder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def file_sizes(self, name: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of a file or subfolder."""
        summary = self._fs.getContentSummary(self._locate(name))
        return summary.getFileCount(), summary.getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, if any."""
        matches = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a small file atomically via a rename. Return False if it already exists."""
        temp_name = f".{generate_unique_name()}"
        with closing(self._fs.create(self._locate(temp_name), False)) as stream:
            stream.write(content)
        return self.take(self.path_of(temp_name), name)

    def take(self, source_path: str, name: str) -> bool:
        """Move a fully written file or folder here. Return False if the destination exists."""
        if self.exists(name):
            return False
        self._fs.mkdirs(self._locate(name).getParent())
        if self._fs.rename(self._path_class(source_path), self._locate(name)):
            return True
        if self.exists(name):
            return False
        raise OSError(f"could not move {source_path} to {self.path_of(name)}")

    def _locate(self, name: str):
        return self._path_class(self.path_of(name))


class UniqueFolder(Folder):
    """A new, uniquely named folder that only contains data written by the current run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = prefix + generate_unique_name()
        super().__init__(spark, f"{parent}/{self.name}")

    def reveal(self) -> None:
        """Publish the folder by removing the leading underscore that hid it during the write."""
        parent = Folder(self.spark, self.path.removesuffix(self.name))
        self.name = self.name.removeprefix("_")
        parent.take(self.path, self.name)
        self.path = parent.path_of(self.name)

    def remove(self, path: str | None = None) -> None:
        """Recursively delete the folder, or a fully qualified path inside it."""
        target = path or self.path
        if not f"{target}/".startswith(f"{self.path}/") or ".." in target.split("/"):
            raise PermissionError(f"{target} was not made by this run")
        self._fs.delete(self._path_class(target), True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a new scratch folder under the cluster's shared checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at program exit.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hourmill-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    folder = UniqueFolder(spark, checkpoint_dir, f"{prefix}-")
    _cleanup_registrar.get()(_remove_if_reachable, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Results must be saved before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _cleanup_registrar.reset, _cleanup_registrar.set(cleanup_stack.callback)
        )
        yield


def _remove_if_reachable(folder: UniqueFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage so it is computed once and survives executor loss."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder.path))
