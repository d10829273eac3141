"""Streaming reads of warehouse tables with exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stagewright.operators.blocks import files_to_blocks
from stagewright.plans.run import Run
from stagewright.session import defaults
from stagewright.sources.folders import stream_blocks
from stagewright.sources.scratch import Workspace
from stagewright.sources.storage import Storage, join_path
from stagewright.sources.tables import RunId

# There is no watermark, so state is never evicted and must be able to outgrow the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark ignores new files more than a week older than the latest one it has seen.
_UNLIMITED_AGE = "100000d"

BatchHandler = Callable[[DataFrame, RunId], None]


class StreamContext:
    """Manages a streaming job's sources and checkpoint, stored alongside its output tables.

    On restart, Spark replays the uncommitted batch. Handlers pass the batch ID to each table they
    write, so tables that have already committed the batch skip it.
    """

    def __init__(self, run: Run, job: str):
        self.run = run
        self.job = job
        self._reads_tree = False

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream, spreading its existing files over several batches.

        A directory is monitored for new files. Spark cannot split a single file across batches,
        so a single-file table is first rewritten, once, as a directory of files.
        """
        spark = self.run.spark
        df = self.run.read(name)
        path = self.run.inputs.path(name)
        storage = Storage(spark, path)
        if not storage.is_folder(path):
            path = self._copy_as_folder(name, df, storage.modified(path))
        options = {
            "maxBytesPerTrigger": self._batch_bytes(path),
            "maxFileAge": _UNLIMITED_AGE,
        }
        reader = spark.readStream.options(**options)
        return reader.schema(df.schema).parquet(path).select(df.columns)

    def landing_blocks(
        self, path_pattern: str = "", block_bytes: int | None = None
    ) -> DataFrame:
        """Stream the blocks of landing files whose paths contain a match for the given regex."""
        landing_dir = self.run.settings.landing_dir
        if not landing_dir:
            return files_to_blocks(
                self.stream("landing_files").filter(col("path").rlike(path_pattern))
            )
        self._reads_tree = True
        journal_path = join_path(self.run.output_dir, "streams", self.job, "journal")
        return stream_blocks(
            self.run.spark,
            landing_dir,
            Storage(self.run.spark, journal_path).absolute(journal_path),
            pathFilter=path_pattern,
            blockBytes=block_bytes or self.run.settings.block_bytes,
            maxBytesPerTrigger=self._batch_bytes(landing_dir),
            follow="false",
        )

    def consume(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Call `handler` on each batch of new rows until all available data is processed."""
        self._drain(stream_df, "append", handler)

    def consume_updates(self, aggregated_df: DataFrame, handler: BatchHandler) -> None:
        """Call `handler` on the rows of a streaming aggregation that each batch updates."""

        def materialise_and_handle(batch_df: DataFrame, batch_id: RunId) -> None:
            # Spark commits state as it computes the batch. That must happen exactly once, however
            # often the handler reads the batch, and even if its tables have already committed it.
            with Workspace(batch_df.sparkSession) as workspace:
                handler(workspace.store(batch_df), batch_id)

        self._drain(aggregated_df, "update", materialise_and_handle)

    def _batch_bytes(self, directory: str) -> int:
        settings = self.run.settings
        bytes_per_batch = (
            Storage(self.run.spark, directory).size(directory)
            // settings.backlog_batches
            + 1
        )
        return min(bytes_per_batch, settings.max_batch_bytes)

    def _copy_as_folder(self, name: str, df: DataFrame, modified_ms: int) -> str:
        staging_table = self.run.table(f"streams/{self.job}/{name}").create_if_missing(
            df.schema
        )
        source_state = {"modified": str(modified_ms)}
        if not staging_table.state():
            parallelism = self.run.spark.sparkContext.defaultParallelism
            num_files = max(self.run.settings.backlog_batches, parallelism)
            staging_table.overwrite(df.repartition(num_files), state=source_state)
        elif staging_table.state() != source_state:
            raise ValueError(
                f"{name} was replaced; a stream needs new rows as files in a folder"
            )
        return staging_table.folders()[0]

    def _drain(
        self, stream_df: DataFrame, output_mode: str, handler: BatchHandler
    ) -> None:
        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers reset with a new checkpoint, so qualify them with its query ID.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, RunId(self.job, query_id, batch_number))

        checkpoint_path = join_path(
            self.run.output_dir, "streams", self.job, "checkpoint"
        )
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        # With `availableNow`, Spark would process only one batch from a Python data source.
        writer = writer if self._reads_tree else writer.trigger(availableNow=True)
        with defaults(self.run.spark, _ROCKSDB_STATE_SETTINGS):
            query = writer.start(checkpointLocation=checkpoint_path)
        await_completion = (
            query.processAllAvailable if self._reads_tree else query.awaitTermination
        )
        try:
            await_completion()
        finally:
            query.stop()
