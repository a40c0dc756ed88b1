"""Shared output location, checkpointing and query lifecycle handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duewatch.config import RunConfig
from duewatch.session import settings_changed
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import SCHEMAS
from duewatch.storage.scratch import create_scratch_folder, scratch_scope


class StreamJob(ABC):
    """Base class for jobs that stream source tables and write output tables under `target`.

    Checkpoints are stored there too, so a job with the same target resumes where it stopped.
    """

    streamed: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, target: str, config: RunConfig | None = None
    ) -> None:
        self._spark = spark
        self._target = target
        self._config = config or RunConfig()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""

    @abstractmethod
    def _writers(self, sources: Sources) -> dict[str, DataStreamWriter]:
        """Return the writers by query name; the `streamed` tables in `sources` are streams."""

    def start(
        self,
        landing_dir: str,
        sources: Sources,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start streaming the Parquet files that arrive in `<landing_dir>/<table>/`.

        Args:
            sources: The static tables. Their files are listed once, at startup.
            interval: The trigger interval, such as "5 minutes". If omitted, the job processes the
                available files and stops.
            state_partitions: The number of state store partitions, fixed at the first start.
                Defaults to the session's shuffle partitions. Each adds overhead to every batch.
        """
        options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        streams = {
            table: self._spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(f"{landing_dir}/{table}")
            for table in self.streamed
        }
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writers = self._writers(sources.replace(**streams))
        folder = f"{self._target}/checkpoints"
        # Each query copies the session configuration when it starts.
        overrides = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with settings_changed(self._spark, overrides):
            return [
                writer.trigger(**trigger).start(checkpointLocation=f"{folder}/{name}")
                for name, writer in writers.items()
            ]

    def run(
        self,
        landing_dir: str,
        sources: Sources,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Start the job and await termination, stopping all queries if any of them fails."""
        queries = self.start(
            landing_dir, sources, interval, files_per_batch, state_partitions
        )
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _merging(
        self, stream_df: DataFrame, merge: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        """Pass each micro-batch to `merge` with a label that is stable across retries.

        The batch is first written to scratch space and read back in the job's own session. This
        lets `merge` read it multiple times, provides size statistics, and enables adaptive query
        execution, which Spark disables in stateful streaming queries.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                path = f"{create_scratch_folder(self._spark, 'batch')}/rows"
                batch_df.write.parquet(path)
                merge(
                    self._spark.read.schema(batch_df.schema).parquet(path),
                    batch_label(batch_id),
                )

        return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. In a streaming
    query, `current_timestamp` is the batch timestamp, which is stable across retries.
    """
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def batch_label(batch_id: int) -> str:
    """Return the table version label for a micro-batch."""
    return f"batch-{batch_id}"
