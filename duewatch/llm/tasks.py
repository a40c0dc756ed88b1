"""Utilities for running NumPy code inside Spark tasks."""

import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from duewatch.llm.arrays import run_offsets

Built = TypeVar("Built")

_LIBRARY_DIR = Path(__file__).parents[1]

# A task's working arrays take roughly 20 times the memory of the text being processed.
SLICE_SIZE = 2 << 20


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors, unless it was already zipped and sent via `--py-files`."""
    archive = Path(SparkFiles.getRootDirectory(), "library", f"{_LIBRARY_DIR.name}.zip")
    if archive.exists() or not _LIBRARY_DIR.is_dir():
        return
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _LIBRARY_DIR.rglob("*.py"):
            zip_file.write(module, module.relative_to(_LIBRARY_DIR.parent))
    spark.sparkContext.addPyFile(str(archive))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that caches `factory()` per worker until the worker moves to other work."""
    broadcast = spark.sparkContext.broadcast({"build": factory})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cache["build"]()
        return cache["built"]

    return get_or_create


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Slice strings or lists into chunks of about `SLICE_SIZE` bytes or items; values stay whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // SLICE_SIZE).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def sliced_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `function` to its input in slices of bounded size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield function(batch[batch_slice])

    ship_library(spark)
    return arrow_udf(process_batches, result_type)
