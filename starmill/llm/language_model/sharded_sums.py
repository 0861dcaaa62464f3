"""Aggregate counts by key in each shard, then the successively shorter keys derived from them, in one Spark job."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmill.llm.language_model.counts import Counts, merge_blocks
from starmill.llm.support.tasks import map_partitions, rebatch_by_text_size

# Takes a shard id and its sums. Returns summary statistics and derived counts for keys that are one part shorter.
ShardWriter = Callable[[int, Counts], tuple[np.ndarray, Iterable[Counts]]]

# A task's sums compress poorly when split into more blocks than this.
MOST_BLOCKS = 256

# Each row holds either a block of counts destined for a shard or the statistics of a shard already written.
_ROW_SCHEMA = "shard int, block binary, key_parts int, figures array<long>"
_ARROW_SCHEMA = pa.schema(
    {
        "shard": "int32",
        "block": "binary",
        "key_parts": "int32",
        "figures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardedSums:
    """Aggregation over a ``rows`` by ``columns`` grid of shards. Texts are counted ``chunk_bytes`` at a time.

    With multiple grid rows, counts are shuffled in two stages: first to the target column within the sender's row,
    then to the target row. Otherwise the number of blocks would grow quadratically with corpus size.
    """

    rows: int
    columns: int
    chunk_bytes: int

    @classmethod
    def planned(cls, min_shards: int, chunk_bytes: int) -> "ShardedSums":
        """Create a single-row grid for up to ``MOST_BLOCKS`` shards, otherwise a roughly square one."""
        columns = (
            min_shards
            if min_shards <= MOST_BLOCKS
            else math.ceil(math.sqrt(min_shards))
        )
        return cls(math.ceil(min_shards / columns), columns, chunk_bytes)

    @property
    def shards(self) -> int:
        """The number of shards."""
        return self.rows * self.columns

    def run(
        self,
        df: DataFrame,
        count: Callable[[pa.Array], Counts],
        writer: ShardWriter,
        key_parts: int,
        n_figures: int,
    ) -> np.ndarray:
        """Run the job and return statistics indexed by ``[key length - 1, shard]``. Empty shards get zeros."""

        def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, self.chunk_bytes):
                yield pa.RecordBatch.from_pylist(
                    self._to_columns(count(batch["text"])), _ARROW_SCHEMA
                )

        def store_shard(shard_id: int, sums: Counts) -> list[dict[str, Any]]:
            stats, derived_counts = writer(shard_id, sums)
            stats_row = {
                "shard": shard_id,
                "key_parts": len(sums.keys),
                "figures": stats,
            }
            return [
                stats_row,
                *(row for counts in derived_counts for row in self._to_columns(counts)),
            ]

        def route_to_shards(_: int, sums: Counts) -> list[dict[str, Any]]:
            return [
                {"shard": shard_id, "block": block}
                for shard_id, block in sums.blocks(self.shards)
            ]

        shuffle_df = map_partitions(df, count_texts, _ROW_SCHEMA)
        for key_length in range(key_parts, 0, -1):
            for step in (
                (route_to_shards, store_shard) if self.rows > 1 else (store_shard,)
            ):
                shuffle_df = self._gather(shuffle_df, key_length, step)
        stats = np.zeros((key_parts, self.shards, n_figures), np.int64)
        for stats_row in shuffle_df.collect():
            stats[stats_row.key_parts - 1, stats_row.shard] = stats_row.figures
        return stats

    def _to_columns(self, counts: Counts) -> list[dict[str, Any]]:
        shard_offset = TaskContext.get().partitionId() % self.rows * self.columns
        return [
            {"shard": shard_offset + column, "block": block}
            for column, block in counts.blocks(self.columns)
        ]

    def _gather(
        self,
        df: DataFrame,
        key_parts: int,
        step: Callable[[int, Counts], list[dict[str, Any]]],
    ) -> DataFrame:
        """Repartition by shard, merge each shard's blocks and apply ``step``. Statistics rows pass through."""

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            output_rows = []

            def iter_blocks() -> Iterator[bytes]:
                for row in (row for batch in batches for row in batch.to_pylist()):
                    if row["block"] is None:
                        output_rows.append(row)
                    else:
                        yield row["block"]

            if sums := merge_blocks(iter_blocks(), key_parts):
                output_rows += step(TaskContext.get().partitionId(), sums)
            yield pa.RecordBatch.from_pylist(output_rows, _ARROW_SCHEMA)

        return map_partitions(
            df.repartitionById(self.shards, "shard"), reduce_partition, _ROW_SCHEMA
        )
