"""Streaming sources and the base class for jobs that commit each micro-batch to stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hantally.functions.encoding import decode_utf8
from hantally.session import default_settings
from hantally.sources.store import TableSpec, TableStore
from hantally.sources.tables import SCHEMAS, empty_table, ensure_parallelism

# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SOURCE_NAME = "stream"


def stream_table(
    spark: SparkSession, input_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, using the declared schema of the named table."""
    return (
        _create_stream_reader(spark, max_batch_bytes)
        .schema(SCHEMAS[name])
        .parquet(input_dir)
    )


def stream_text_files(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of UTF-8 files from a directory into a `text` column."""
    return (
        _create_stream_reader(spark, max_batch_bytes)
        .text(input_dir)
        .select(decode_utf8(F.col("value")).alias("text"))
    )


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


class StreamJob(ABC):
    """Base class for jobs that turn each micro-batch into changes to their `TABLES`.

    The streaming checkpoint and the tables share one root directory. Changes are committed together
    with the batch ID, so a micro-batch that Spark replays after a restart is not applied twice.
    """

    TABLES: ClassVar[Mapping[str, TableSpec]]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, f"{root}/tables", self.TABLES)
        self.progress_folder = f"{root}/progress"

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the changes to commit for a micro-batch, keyed by table name."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = stream_df.writeStream.foreachBatch(self.apply_batch).option(
            "checkpointLocation", self.progress_folder
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    @contextmanager
    def running(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> Iterator[StreamingQuery]:
        """Run the query for the duration of a `with` block.

        Within the block, file listing uses one task per core instead of Spark's default of one per file.
        """
        with default_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            query = self.start(stream_df, **trigger)
            try:
                yield query
            finally:
                query.stop()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        with self.running(stream_df, availableNow=True) as query:
            query.awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has_applied(_SOURCE_NAME, batch_id):
            return
        # The streaming session disables adaptive query execution. The union rebinds the batch to the job's session.
        batch_df = empty_table(self.spark, batch_df.schema.toDDL()).unionByName(
            batch_df
        )
        self.store.commit(
            self.changes(ensure_parallelism(batch_df)), _SOURCE_NAME, batch_id
        )

    def read(self, name: str | None = None) -> DataFrame:
        """Read a table as of the last committed micro-batch. Defaults to the first table in `TABLES`."""
        return self.store.read(name or next(iter(self.TABLES)))
