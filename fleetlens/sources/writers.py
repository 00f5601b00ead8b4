"""Publishing tables so that readers never see a partial, mixed or missing version.

A new version is written whole into a fresh folder and registered as a table of its own. The
published name is a view of the current version, replaced in one catalog operation: readers see
either the old version or the new one, with its own partitions. Earlier version folders are left
for the retention policy of the storage; nothing outside the new folder is removed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_parquet_atomically(
    df: DataFrame, base_dir: str, name: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` whole into a new version folder under ``base_dir/name``."""
    path = f"{base_dir.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    base_dir: str,
    partition_by: list[str] | None = None,
) -> str:
    """Replace the published table ``name`` whole by ``df``; returns the new folder.

    Re-running after a failure is safe: an unfinished version folder is never published.
    """
    path = write_parquet_atomically(df, base_dir, name.replace(".", "/"), partition_by)
    publish_folder(spark, path, df.schema, name, partition_by)
    return path


def publish_folder(
    spark: SparkSession, path: str, schema: StructType, name: str, partition_by: list[str] | None = None
) -> None:
    """Publish a fully written version folder under ``name``."""
    version = register_version(spark, path, schema, name, partition_by)
    former = version_behind(spark, name)
    make_room_for_view(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM {_quote(version)}")
    if former:
        # Only the definition of the former version goes; its files stay.
        spark.sql(f"DROP TABLE IF EXISTS {_quote(former)}")


def register_version(
    spark: SparkSession, path: str, schema: StructType, name: str, partition_by: list[str] | None = None
) -> str:
    """Make a version folder of ``name`` a table of its own; returns that table's name."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    version = f"{name}_v_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {_quote(version)} ({columns}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(version)}")
    return version


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}


def version_behind(spark: SparkSession, name: str) -> str | None:
    """The version table that the published view shows, if it is published."""
    if not spark.catalog.tableExists(name):
        return None
    shown = _described(spark, name).get("View Text", "").replace("`", "")
    found = re.search(rf" FROM ({re.escape(name)}_v_[0-9a-f]{{32}})$", shown)
    return found and found[1]


def make_room_for_view(spark: SparkSession, name: str) -> None:
    """Move a plain table out of the way of a view of the same name; its rows stay under a version name."""
    if spark.catalog.tableExists(name) and _described(spark, name).get("Type") != "VIEW":
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(f'{name}_v_{uuid.uuid4().hex}')}")
