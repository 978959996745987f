"""Directory utilities for the cluster's shared file system, built on the Hadoop FileSystem API."""

import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from peerscope.session import CHECKPOINT_DIR_KEY, is_local_mode

_log = logging.getLogger(__name__)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of a glob's matches, excluding hidden entries because a writer may be renaming them."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    paths = (
        entry.getPath() for match in matches for entry in fs.listStatus(match.getPath())
    )
    return sum(
        fs.getContentSummary(path).getLength()
        for path in paths
        if not path.getName().startswith(("_", "."))
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="peerscope-"))
    return sc.getCheckpointDir()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, path)
    target_path = _get_filesystem_and_path(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(
            f"cannot rename {path} to {target}; is another job writing there?"
        )


def _split_path(path: str) -> tuple[str, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return parent or ".", name


def move_to_hidden_path(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, to a hidden sibling path. Deleting this backup is left to its owner."""
    if exists(spark, path):
        parent, name = _split_path(path)
        backup_path = f"{parent}/_replaced-{name}-{uuid.uuid4().hex}"
        rename(spark, path, backup_path)
        _log.warning("the earlier content of %s is kept in %s", path, backup_path)


class ManagedDirectory:
    """A uniquely named directory owned by the current run. A run never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def rename(self, target: str) -> None:
        """Move the directory to its final path, which must not exist."""
        rename(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def reserve_scratch_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Reserve a unique scratch path under the shared directory."""
    return ManagedDirectory(
        spark, f"{get_shared_dir(spark).rstrip('/')}/peerscope", prefix
    )


@contextmanager
def committing(
    spark: SparkSession, target: str, replace: bool = False
) -> Iterator[ManagedDirectory]:
    """Yield a hidden staging directory and rename it to ``target`` when the block succeeds.

    Readers skip names that start with an underscore, so they never see partial output.
    With ``replace``, an existing target stays in place until the commit, then moves to a hidden backup path.
    """
    staging_dir = ManagedDirectory(spark, _split_path(target)[0], "_pending")
    try:
        yield staging_dir
        if replace:
            move_to_hidden_path(spark, target)
        staging_dir.rename(target)
    except Exception:
        staging_dir.remove()
        raise
