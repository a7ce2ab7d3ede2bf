"""Stage records awaiting a flush, grouped into offset ranges.

Spark's file source ingests whole files, but a consumer flushes a limited number of records per
partition at a time. Records from new files are therefore split once into *flush rounds*, each
holding the next offset range of every partition, and a small pointer file (a *ticket*) is written
per round. Streaming the tickets yields one micro-batch per round, which reads only that round's
files.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, shiftright

from touchline.operators.ordered import with_running_totals
from touchline.sources.folders import Folder
from touchline.sources.inputs import file_stream
from touchline.sources.tables import Batch
from touchline.sources.topics import PARTITION_KEY, RECORD_SCHEMA, RECORD_COLUMNS

# Number records in blocks of 2^16 offsets to avoid sorting a whole topic partition in one task.
_BLOCK_BITS = 16

_METADATA_FILE = "_lot.json"

Offsets = dict[tuple[str, int], int]


class _BatchMetadata(NamedTuple):
    """A staged batch's range of flush rounds, and the maximum offset per partition so far."""

    batch: str = ""
    first_round: int = 0
    next_round: int = 0
    ends: tuple = ()


def assign_flush_rounds(records_df: DataFrame, flush_size: int) -> DataFrame:
    """Add a zero-based ``round`` column, with up to ``flush_size`` records per partition in each."""
    block = shiftright("record_offset", _BLOCK_BITS)
    numbered_df = with_running_totals(
        records_df, PARTITION_KEY, block, ["record_offset"], {"place": lit(1)}
    )
    round_number = call_function("div", col("place") - 1, lit(flush_size))
    return numbered_df.select(*records_df.columns, round_number.alias("round"))


class Backlog:
    """A consumer's flush rounds, numbered from 0. Every step is safe to retry after a crash."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._lots, self._tickets, self._passed = (
            Folder(spark, f"{path}/{subdir}")
            for subdir in ("lots", "tickets", "passed")
        )

    def put(self, records_df: DataFrame, batch: Batch, flush_size: int) -> None:
        """Stage a batch of records as new flush rounds, unless it is already staged."""
        if not self.holds(batch):
            self._write_lot(
                assign_flush_rounds(records_df.select(*RECORD_COLUMNS), flush_size),
                batch,
            )
        metadata = self._last_lot()
        for round_number in range(metadata.first_round, metadata.next_round):
            if not self._tickets.has(_format_sequence_name(round_number)):
                round_dir = f"{_format_sequence_name(metadata.first_round)}/round={round_number - metadata.first_round}"
                self._tickets.publish_text(
                    _format_sequence_name(round_number), round_dir
                )

    def holds(self, batch: Batch) -> bool:
        """Return whether this is the latest staged batch. Earlier batches are never replayed."""
        return self._last_lot().batch == _format_batch_name(batch)

    def let_pass(self, batch: Batch) -> None:
        """Mark a batch as bypassing the backlog, so that a replay is also flushed directly."""
        if not self.has_let_pass(batch):
            self._passed.publish_text(_format_batch_name(batch), "")
        self._passed.discard(
            _format_batch_name(batch._replace(number=batch.number - 1))
        )

    def has_let_pass(self, batch: Batch) -> bool:
        """Return whether :meth:`let_pass` marked the batch as bypassing the backlog."""
        return self._passed.has(_format_batch_name(batch))

    def round_count(self) -> int:
        """Return the total number of rounds, both flushed and pending."""
        return self._last_lot().next_round

    def ends(self) -> Offsets:
        """Return the maximum offset of each partition across all rounds."""
        return {
            (topic, partition): offset
            for topic, partition, offset in self._last_lot().ends
        }

    def tickets(self) -> DataFrame:
        """Return a stream of ticket files in which micro-batch n corresponds to round n."""
        self._tickets.create()
        return file_stream(self._spark, batch_size=1).text(self._tickets.path)

    def records(self, spark: SparkSession, round_number: int) -> DataFrame:
        """Read the records of a round."""
        return spark.read.schema(RECORD_SCHEMA).parquet(
            self._lots.child(self._folder_of(round_number))
        )

    def release(self, round_number: int) -> None:
        """Delete a flushed round's files if this run wrote them."""
        self._lots.discard(self._folder_of(round_number))

    def _folder_of(self, round_number: int) -> str:
        return self._tickets.read_text(_format_sequence_name(round_number))

    def _last_lot(self) -> _BatchMetadata:
        name = self._lots.last_name(".")
        if name is None or name.startswith("_"):
            return _BatchMetadata()
        return _BatchMetadata(
            *json.loads(self._lots.read_text(f"{name}/{_METADATA_FILE}"))
        )

    def _write_lot(self, records_df: DataFrame, batch: Batch) -> None:
        first_round = self.round_count()
        max_offsets = self.ends()
        temp_name = self._lots.new_name("_draft-")
        path = self._lots.child(temp_name)
        records_df.hint("rebalance", "round").write.partitionBy("round").parquet(path)
        num_rounds = sum(
            name.startswith("round=") for name in self._lots.names(temp_name)
        )
        if not num_rounds:
            self._lots.discard(temp_name)
            return
        by_partition = (
            self._spark.read.schema(RECORD_SCHEMA).parquet(path).groupBy(*PARTITION_KEY)
        )
        for topic, partition, offset in by_partition.max("record_offset").collect():
            max_offsets[topic, partition] = max(
                offset, max_offsets.get((topic, partition), -math.inf)
            )
        metadata = _BatchMetadata(
            _format_batch_name(batch),
            first_round,
            first_round + num_rounds,
            [(*key, offset) for key, offset in max_offsets.items()],
        )
        self._lots.write_text(f"{temp_name}/{_METADATA_FILE}", json.dumps(metadata))
        self._lots.publish(temp_name, _format_sequence_name(first_round))


def _format_sequence_name(round_number: int) -> str:
    """Return a zero-padded name that sorts in numeric order, after all temporary names."""
    return f"from-{round_number:012}"


def _format_batch_name(batch: Batch) -> str:
    return f"{batch.stream}-{batch.number}"
