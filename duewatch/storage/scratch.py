"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from duewatch.storage.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new, empty folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` or, without one, the application ends.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), prefix)
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(folder.remove)
    return folder.path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and read it back.

    This truncates the lineage without tying the result to any executor. Parquet also enables
    column pruning for each reader and gives the optimizer accurate size statistics.
    """
    return _store(df, create_scratch_folder(df.sparkSession, prefix))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of `build` and clean up its intermediate scratch data."""
    folder = create_scratch_folder(spark, prefix)
    with scratch_scope():
        return _store(build(), folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Intended for jobs that write out their result; DataFrames backed by those folders are
    unreadable afterwards.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "duewatch").path)
    return sc.getCheckpointDir()
