"""Stream Parquet files from landing folders and replay stored tables through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmill.sources.folders import Folder
from starmill.sources.scratch import create_scratch_folder
from starmill.streaming.sinks import until_caught_up


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using an explicit schema."""
    # By default Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_as_stream(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    *,
    num_batches: int = 3,
    restart: bool = False,
) -> None:
    """Replay stored tables through a streaming job in several micro-batches, for backfills or tests.

    ``start_query`` receives one stream per table. With ``restart``, the query stops before the last batch
    lands and is then restarted to process it.
    """
    sources = [_StagedBatches(table, num_batches) for table in tables]
    for batches_landed in (num_batches - 1, num_batches) if restart else (num_batches,):
        with until_caught_up():
            start_query(
                *[source.land(batches_landed) for source in sources]
            ).awaitTermination()


class _StagedBatches:
    """A table partitioned in a single pass into one folder per batch, staged next to the landing folder."""

    def __init__(self, table: DataFrame, num_batches: int):
        self._table = table
        self._folder = Folder(
            table.sparkSession, create_scratch_folder(table.sparkSession, "landing")
        )
        batched_df = table.withColumn(
            "landing_batch", monotonically_increasing_id() % num_batches
        )
        batched_df.write.mode("append").partitionBy("landing_batch").parquet(
            self._folder.path
        )
        self._waiting = {
            int(name.partition("=")[2]): name
            for name in self._folder.names()
            if "=" in name
        }
        files = [
            Folder(table.sparkSession, self._folder.path_of(name)).names()
            for name in self._waiting.values()
        ]
        self._files_per_batch = max(map(len, files), default=1)
        self._landing = self._folder.make_child("landed")
        if not self._waiting:
            # Emit one batch even for an empty table, so that the job creates its output tables.
            table.limit(0).write.parquet(self._folder.path_of(f"{self._landing}/empty"))

    def land(self, num_batches: int) -> DataFrame:
        """Move the first ``num_batches`` batches into the landing folder and return a stream over it."""
        for batch_id in self._waiting.keys() & range(num_batches):
            self._folder.move(
                self._waiting.pop(batch_id), f"{self._landing}/{batch_id}"
            )
        path = self._folder.path_of(f"{self._landing}/*")
        return read_landing_stream(
            self._table.sparkSession, path, self._table.schema, self._files_per_batch
        )
