"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from tallymill.sources.storage import OwnFolder, Storage

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def create_scratch_location(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage and return an unused path inside it.

    The directory is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when
    the application exits.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    scratch_dir = Storage(spark, checkpoint_dir).new_folder(checkpoint_dir, "scratch")
    if (scoped_dirs := _scope.get()) is None:
        scratch_dir.delete_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return f"{scratch_dir.path}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    Use it around work that writes its own output, such as a micro-batch of a long-running stream.
    """
    scoped_dirs: list[OwnFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.delete()
