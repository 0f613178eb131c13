"""Shuffle count tables to their target shards with bounded fan-out per task.

With one block per shard, a task's blocks would shrink as the corpus grows, until each held a single
row. Above ``fan_out`` shards, a task therefore writes one block per *group* of shards and sends it to
one of the group's tasks, which aggregates its input and forwards it to smaller groups. Each additional
power of ``fan_out`` adds one shuffle stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from touchmark.llm.ngrams.tallies import CountTable
from touchmark.llm.numeric import Columns

# A message holds either a CountTable block or a "note", an opaque payload that intermediate tasks forward unchanged.
MESSAGE_SCHEMA = "shard int, block binary, note binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.binary(), "note": pa.binary()}
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ShuffleRoute:
    """Shuffles count tables with the given column counts into ``shards`` partitions, assigned by ``shard_of``."""

    shards: int
    key_columns: int
    count_columns: int
    shard_of: Callable[[Columns], np.ndarray]
    fan_out: int

    @property
    def group_sizes(self) -> list[int]:
        """Number of shards that a block covers at each shuffle stage. Always 1 for the final stage."""
        num_stages = next(n for n in count(1) if self.fan_out**n >= self.shards)
        base = next(n for n in count(1) if n**num_stages >= self.shards)
        return [base**power for power in reversed(range(num_stages))]

    def send(self, count_table: CountTable, stage: int = 0) -> pa.RecordBatch:
        """Serialize a count table into messages. Senders are assigned round-robin to the tasks of each group."""
        group_size = self.group_sizes[stage]
        context = TaskContext.get()
        partition_id = context.partitionId() if context else 0
        return make_message_batch(
            {
                "shard": group * group_size
                + partition_id % min(group_size, self.shards - group * group_size),
                "block": block,
            }
            for group, block in count_table.blocks(
                self.shard_of(count_table.keys) // group_size
            )
        )

    def deliver(
        self,
        messages_df: DataFrame,
        reducer: Callable[[ShuffleReader], Batches],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Shuffle messages to their shards and apply ``reducer`` to every shard, including empty ones."""
        for stage in range(1, len(self.group_sizes)):
            messages_df = messages_df.repartitionById(self.shards, "shard").mapInArrow(
                partial(self._pass_on, stage), MESSAGE_SCHEMA
            )
        shard_ids_df = messages_df.sparkSession.range(
            self.shards, numPartitions=1
        ).selectExpr("CAST(id AS INT) AS shard")
        partitioned_df = messages_df.unionByName(
            shard_ids_df, allowMissingColumns=True
        ).repartitionById(self.shards, "shard")
        return partitioned_df.mapInArrow(
            lambda batches: reducer(ShuffleReader(self, batches)), schema
        )

    def _pass_on(self, stage: int, batches: Batches) -> Batches:
        reader = ShuffleReader(self, batches)
        for count_table in reader.portions():
            yield self.send(count_table, stage)
        yield make_message_batch(reader.notes)


class ShuffleReader:
    """Reads one task's messages. ``shard`` and ``notes`` are available once the blocks have been consumed."""

    def __init__(self, route: ShuffleRoute, batches: Batches) -> None:
        self._columns = (route.key_columns, route.count_columns)
        self._batches = batches
        self.shard: int | None = None
        self.notes: list[dict] = []

    def total(self) -> CountTable:
        """Merge all blocks into one table, summing counts by key."""
        return CountTable.merge(self._blocks(), *self._columns)

    def portions(self) -> Iterator[CountTable]:
        """Iterate over the rows of all blocks in chunks of bounded size."""
        return CountTable.unpack(self._blocks(), *self._columns)

    def _blocks(self) -> Iterator[bytes]:
        for batch in self._batches:
            for message in batch.filter(batch["block"].is_null()).to_pylist():
                if message["note"] is None:
                    self.shard = message["shard"]
                else:
                    self.notes.append(message)
            yield from batch["block"].drop_null().to_pylist()


def make_message_batch(rows: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), _MESSAGE_ARROW_SCHEMA)
