"""Build SQL table queries that Spark resolves on each execution, so results are never stale.

A DataFrame is bound to the files that existed when it was created. These queries list the files
and look up the latest manifest every time they run, so they see commits from any process.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from touchline.sources import schemas
from touchline.sources.folders import Folder
from touchline.sources.layouts import Layout, Partitioning
from touchline.sources.store import Store
from touchline.sources.tables import EMPTY_WRITE_DIR, MANIFESTS_DIR

# Empty placeholder directory, so the manifest glob matches even before any manifest exists.
_NO_MANIFESTS = "no_manifests"


def exported_table_sql(data_dir: str, name: str) -> str:
    """Build a query that reads an exported table and casts it to its declared schema."""
    schema = StructType.fromDDL(schemas.BY_TABLE[name])
    columns = ", ".join(
        f"{f.name}::{f.dataType.simpleString()} AS {f.name}" for f in schema
    )
    return f"SELECT {columns} FROM parquet.{_quote_path(f'{data_dir}/{name}.parquet')}"


def stored_table_sql(store: Store, layout: Layout) -> str:
    """Build a query for a partitioned table's unmerged rows, including the partition column.

    The manifest prunes directories before they are scanned. It appears first in the query so that
    Spark lists it first, which ensures the data file listing covers every directory it references.
    """
    folder = _ensure_schema_file(store, layout)
    partition_col = layout.partitioning.name
    manifest_glob = _quote_path(folder.child(f"{{{MANIFESTS_DIR},{_NO_MANIFESTS}}}"))
    return f"""
        WITH newest AS (
            SELECT get_json_object(max_by(value, _metadata.file_name), '$.folders') AS folders
            FROM text.{manifest_glob} WITH (ignoreMissingFiles = true)
            WHERE _metadata.file_name >= '{folder.last_name(MANIFESTS_DIR) or ""}'
        )
        SELECT * EXCEPT (write) FROM parquet.{_quote_path(folder.path)}
        WHERE array_contains(
            (SELECT json_object_keys(folders) FROM newest),
            concat('write=', write, '/{partition_col}=', {partition_col})
        )"""


def partition_key_sql(partitioning: Partitioning, ts_expr: str) -> str:
    """Build SQL for a timestamp's partition key, independent of the session time zone."""
    date_expr = f"date_from_unix_date(int(floor(unix_seconds({ts_expr}) / 86400)))"
    return f"int(date_format({date_expr}, '{'yyyyMM' if partitioning.monthly else 'yyyyMMdd'}'))"


def _ensure_schema_file(store: Store, layout: Layout) -> Folder:
    """Return the table directory, ensuring a schema-only file lets SQL query an empty table."""
    folder = Folder(store.spark, f"{store.root}/{layout.name}")
    if not folder.has(EMPTY_WRITE_DIR):
        Folder(store.spark, folder.child(_NO_MANIFESTS)).create()
        temp_name = folder.new_name("_draft-")
        empty_df = store.table(layout).scan([]).drop(layout.partitioning.name)
        empty_df.write.parquet(
            folder.child(f"{temp_name}/{layout.partitioning.name}=0")
        )
        folder.publish(temp_name, EMPTY_WRITE_DIR)
    return folder


def _quote_path(path: str) -> str:
    return f"`{path.replace('`', '``')}`"
