"""Storage for job tables, topics, streaming checkpoints and models."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.backlog import Backlog
from touchline.sources.folders import Folder, get_shared_folder
from touchline.sources.layouts import Layout
from touchline.sources.tables import Table
from touchline.sources.topics import FolderTopic

logger = logging.getLogger(__name__)

_LOGGED_ROWS = 20


class DuplicateFeedError(RuntimeError):
    """Raised when another stream already ingests the same source into the target table."""


class Store:
    """A root directory for job state. A job restarted with the same root resumes where it stopped.

    The root defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root
            or f"{get_shared_folder(spark).rstrip('/')}/touchline-{uuid.uuid4().hex}"
        )
        self._tables: dict[str, Table] = {}
        self._backlogs: dict[str, Backlog] = {}

    def table(self, layout: Layout) -> Table:
        """Return the table for a layout. The table is empty until its first write."""
        if layout.name not in self._tables:
            table = Table(self.spark, f"{self.root}/{layout.name}", layout)
            self._tables.setdefault(layout.name, table)
        return self._tables[layout.name]

    def lies_in(self, path: str) -> bool:
        """Return whether ``path`` resolves to the same URI as this store's root."""
        return Folder(self.spark, path).uri == Folder(self.spark, self.root).uri

    def feeder(self, source: str, layout: Layout) -> str | None:
        """Return the stream registered to ingest ``source`` into a table, or None."""
        root_folder = Folder(self.spark, self.root)
        claim_path = _feed_claim_path(source, layout)
        return (
            root_folder.read_text(claim_path) if root_folder.has(claim_path) else None
        )

    def claim(self, source: str, layouts: Sequence[Layout], stream: str) -> None:
        """Register ``stream`` as the only writer of ``source`` to these tables; fail on conflict."""

        def check_unclaimed(layout: Layout) -> bool:
            owner = self.feeder(source, layout)
            if owner not in (None, stream):
                raise DuplicateFeedError(
                    f"{owner} already takes {source} into {self.root}/{layout.name}, "
                    f"so {stream} would count its rows again; give it a store of its own"
                )
            return owner is None

        for layout in list(filter(check_unclaimed, layouts)):
            while check_unclaimed(layout):
                Folder(self.spark, self.root).publish_text(
                    _feed_claim_path(source, layout), stream
                )

    def save(self, name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Overwrite an unpartitioned result table with ``df`` and read it back.

        This also truncates lineage, and the saved data survives executor loss.
        """
        schema_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema
        )
        table = self.table(Layout(name, schema_ddl, file_format=file_format))
        table.replace(df)
        return table.read()

    def save_apart(self, name: str, df: DataFrame, partition_col: str) -> DataFrame:
        """Write to a new directory, partitioned by a low-cardinality column, and read it back."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(partition_col).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Save a small set of run metrics as JSON and log them."""
        saved_df = self.save(name, metrics_df, "json")
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "%s: %s", name, [row.asDict() for row in saved_df.take(_LOGGED_ROWS)]
            )

    def topic(self, name: str) -> FolderTopic:
        """Return the file-backed topic with the given name."""
        return FolderTopic(self.spark, f"{self.root}/topics/{name}", name)

    def backlog(self, consumer: str) -> Backlog:
        """Return a consumer's backlog of records staged for flushing."""
        backlog = Backlog(self.spark, f"{self.root}/backlog/{consumer}")
        return self._backlogs.setdefault(consumer, backlog)

    def progress_path(self, stream: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/progress/{stream}"

    def new_model_path(self, name: str) -> str:
        """Return a unique path for a fitted model, so earlier models are not overwritten."""
        return f"{self.root}/models/{name}/{uuid.uuid4().hex}"


def _feed_claim_path(source: str, layout: Layout) -> str:
    return f"feeders/{layout.name}-from-{source}.txt"
