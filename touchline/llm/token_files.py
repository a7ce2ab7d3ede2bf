"""Store a tokenized corpus as binary shards with random access to individual tokens.

A folder contains ``shards/*.dac`` and a Parquet ``manifest`` that lists them in document order. A
shard consists of the magic bytes ``TLDAC001``, an 8-byte header length, a JSON header, and
little-endian arrays aligned to 8 bytes: document ids, document offsets, then each level's chunks,
continuation bitmap and rank directory (see :mod:`~touchline.llm.dac`). Each task attempt writes
unique file names and only the successful attempt's files enter the manifest, so retries are safe.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright

from touchline.llm import dac, ragged
from touchline.llm.bits import RankBitVector
from touchline.llm.frames import Workspace, deduplicate_by_key, select_texts
from touchline.llm.tasks import Batches, map_partitions, slice_batches
from touchline.llm.tokens import encoder_for
from touchline.sources.folders import Folder

MAGIC = b"TLDAC001"

# A task buffers one shard at a time, using about 20 bytes per token.
SHARD_TOKENS = 4 * 2**20

# Positions are matched to shards with an equi-join on buckets of 2^20 tokens.
_STRETCH_BITS = 20
_SHARDS_PER_TASK = 4


class Shard(NamedTuple):
    """Complete documents sorted by id; the tokens of document ``d`` start at ``offsets[d]``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    levels: list[dac.DacLevel]

    def write(self, uri: str) -> None:
        """Write the shard to a single file."""
        arrays = [self.doc_ids, self.offsets]
        for level in self.levels:
            arrays += [level.chunks, *(level.continues or ())]
        header = json.dumps(
            {
                "levels": [(level.width, level.count) for level in self.levels],
                "arrays": [(array.dtype.str, len(array)) for array in arrays],
            }
        ).encode()
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_output_stream(path) as file:
            for section in (MAGIC, len(header).to_bytes(8, "little"), header, *arrays):
                file.write(section)
                file.write(bytes(-file.tell() % 8))

    @classmethod
    def open(cls, uri: str) -> Shard:
        """Open a shard without decoding its tokens. Local files are memory-mapped."""
        filesystem, path = _resolve_filesystem(uri)
        opener = (
            pa.memory_map
            if filesystem.type_name == "local"
            else filesystem.open_input_file
        )
        with opener(path) as file:
            buffer = file.read_buffer()
        if buffer[:8].to_pybytes() != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        offset = 16 + int.from_bytes(buffer[8:16].to_pybytes(), "little")
        header = json.loads(buffer[16:offset].to_pybytes())
        arrays = []
        for dtype, count in header["arrays"]:
            offset += -offset % 8
            arrays.append(np.frombuffer(buffer, dtype, count, offset))
            offset += arrays[-1].nbytes
        levels = []
        for index, (width, count) in enumerate(header["levels"]):
            chunks, *bitmap = arrays[2 + 3 * index : 5 + 3 * index]
            levels.append(
                dac.DacLevel(
                    width, count, chunks, RankBitVector(*bitmap) if bitmap else None
                )
            )
        return cls(arrays[0], arrays[1], levels)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new folder in id order.

    ``folder`` must be an absolute path or URI accessible to every executor, with no existing
    manifest. Null or empty text is encoded as just ``end_id``, and documents longer than
    ``shard_tokens`` are not split. Null ids are dropped, and rows are deduplicated by id, keeping
    the greatest text. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).has("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    Folder(spark, f"{folder}/shards").create()

    def write_shards(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for index, shard in enumerate(
            _encode_shards(batches, tokenizer_path, end_id, shard_tokens)
        ):
            name = f"{partition_id:06}-{index:04}-{uuid.uuid4().hex}.dac"
            token_count = int(shard.offsets[-1])
            shard.write(f"{folder}/shards/{name}")
            yield pa.record_batch(
                {
                    "file": [name],
                    "part": [partition_id],
                    "before": [token_offset],
                    "n_tokens": [token_count],
                }
            )
            token_offset += token_count

    sorted_docs = (
        deduplicate_by_key(select_texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "file string, part long, before long, n_tokens long"
    with Workspace(spark) as workspace:
        files = workspace.save(map_partitions(sorted_docs, write_shards, schema))
        # This unpartitioned window only processes one row per write task.
        partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
        partition_totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        files_with_offsets = files.join(
            partition_totals.select("part", partition_offset.alias("earlier")), "part"
        )
        start = (col("earlier") + col("before")).alias("start")
        files_with_offsets.select("file", start, "n_tokens").write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every stored document as ``doc_id``, ``start`` (its global token offset) and ``ids``."""

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.open(f"{folder}/shards/{entry['file']}")
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": entry["start"] + shard.offsets[:-1],
                    "ids": ragged.to_binary(dac.decode(shard.levels), shard.offsets),
                }
            )

    manifest = spark.read.parquet(f"{folder}/manifest")
    repartitioned = manifest.repartition(manifest.count() // _SHARDS_PER_TASK + 1)
    return map_partitions(
        repartitioned, read_shards, "doc_id long, start long, ids binary"
    )


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` and ``doc_id`` at each row's corpus ``position``.

    Only the requested tokens are decoded. Null and out-of-range positions are dropped.
    """

    def look_up_tokens(batches: Batches) -> Batches:
        for batch in batches:
            shard_starts = batch["start"].to_numpy()
            batch_positions = batch["position"].to_numpy()
            run_starts = ragged.find_run_starts(shard_starts)
            for run_start, run_positions in zip(
                run_starts, np.split(batch_positions, run_starts[1:])
            ):
                shard = Shard.open(
                    f"{folder}/shards/{batch['file'][run_start].as_py()}"
                )
                local_positions = run_positions - shard_starts[run_start]
                yield pa.record_batch(
                    {
                        "position": run_positions,
                        "doc_id": shard.doc_ids[
                            np.searchsorted(shard.offsets, local_positions, "right") - 1
                        ],
                        "token": dac.access(shard.levels, local_positions).astype(
                            np.int64
                        ),
                    }
                )

    position = col("position").cast("long")
    last_position = col("start") + col("n_tokens") - 1
    shard_buckets = sequence(
        shiftright("start", _STRETCH_BITS), shiftright(last_position, _STRETCH_BITS)
    )
    manifest = positions.sparkSession.read.parquet(f"{folder}/manifest")
    positions_with_shards = (
        positions.select(position, shiftright(position, _STRETCH_BITS).alias("stretch"))
        .join(manifest.withColumn("stretch", explode(shard_buckets)), "stretch")
        .filter(position.between(col("start"), last_position))
        .sortWithinPartitions("position")
    )
    return map_partitions(
        positions_with_shards, look_up_tokens, "position long, doc_id long, token long"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (unescaped, with ``s3a`` for S3) to an Arrow filesystem and path."""
    if not uri.startswith("/"):
        uri = quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@")
    return fs.FileSystem.from_uri(uri)


def _encode_shards(
    batches: Batches, tokenizer_path: str, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Encode a partition, yielding a shard whenever the buffer reaches ``shard_tokens`` tokens."""
    buffered_batches, token_count = [], 0
    for batch in slice_batches(batches):
        ids, offsets = encoder_for(tokenizer_path).encode(batch["text"], end_id)
        buffered_batches.append(
            (batch["doc_id"].to_numpy().copy(), np.diff(offsets), ids)
        )
        token_count += len(ids)
        if token_count >= shard_tokens:
            yield _build_shard(buffered_batches)
            buffered_batches, token_count = [], 0
    if buffered_batches:
        yield _build_shard(buffered_batches)


def _build_shard(
    buffered_batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Shard:
    doc_ids, lengths, ids = map(np.concatenate, zip(*buffered_batches))
    return Shard(doc_ids, ragged.lengths_to_offsets(lengths), dac.encode(ids))
