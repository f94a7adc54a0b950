"""Reading the input tables and publishing output tables through the session catalog."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of input files for each task of a shuffle, about a quarter of a million tickets.
TASK_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in `spark.checkpoint.dir`; without that setting the warehouse folder,
    which every executor can also reach, holds a `_state` folder instead. A warehouse on a local disk
    is refused on a cluster, as each machine would see a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        on_disk = warehouse_root(spark).startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local")
        if on_disk:
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = posixpath.join(warehouse_root(spark), "_state")
    return root.rstrip("/")


def new_state_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the state root for one run of one job."""
    return posixpath.join(state_root(spark), "farebook", f"{purpose}-{uuid.uuid4().hex}")


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this run wrote deleted when the application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a fresh folder under the state root and read it back, cutting lineage.

    Used where an iterative job would otherwise grow its plan with every round; unlike a local
    checkpoint the data survives the loss of an executor. Once the result is no longer read,
    `drop_materialized` removes the folder; what is left is deleted when the application ends.
    """
    path = new_state_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    delete_on_exit(spark, path)
    return spark.read.parquet(path)


def drop_materialized(spark: SparkSession, df: DataFrame) -> None:
    """Delete the folder that `materialize` wrote for `df` in this run.

    Only folders under this library's part of the state root are touched."""
    own = posixpath.join(state_root(spark), "farebook") + "/"
    folders = {posixpath.dirname(f) for f in df.inputFiles()}
    folders = {f for f in folders if f.replace("file://", "").replace("file:", "").startswith(own.replace("file://", "").replace("file:", ""))}
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        p = jvm.org.apache.hadoop.fs.Path(folder)
        p.getFileSystem(conf).delete(p, True)


def tasks_for(rows: DataFrame, parts: int = 1) -> int:
    """How many tasks should share `rows`, so that none holds more than a small part of the files read for them.

    Read off the files' sizes, so no job runs for it; at least as many as can run at once. `parts` of TASK_BYTES go to
    each task, more than one where every task writes a file of a published table."""
    spark = rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in rows.inputFiles()]
    size = sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)
    return max(spark.sparkContext.defaultParallelism, -(-size // (parts * TASK_BYTES)))


def dealt_by(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Deal rows to tasks by `keys`, to more tasks the more there are.

    Without a number of its own, adaptive execution joins the parts of a shuffle up to a size that holds
    millions of narrow rows, which a task then sorts or groups at once."""
    return rows.repartition(tasks_for(rows), *keys)


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_location(spark: SparkSession, database: str, table: str) -> str:
    return posixpath.join(warehouse_root(spark), f"{database}.db", table)


def ensure_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns,
    fmt: str = "parquet",
    location: str | None = None,
    partitioned_by: tuple[str, ...] = (),
) -> str:
    """Create the database and the typed table if absent; return the qualified name.

    The table gets an explicit location so that a later session (with a fresh catalog) can
    declare it again over the same files instead of failing on an existing folder.
    """
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    ddl = ", ".join(f"`{c}` {t}" for c, t in columns)
    loc = location or table_location(spark, database, table)
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{part} LOCATION '{loc}'")
    return name


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    columns,
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Replace the table's rows with `df`, keeping its declared column types, and read it back.

    Columns are selected by name and cast to the declared types, then written by position with
    `insertInto`, which (unlike an overwriting `saveAsTable`) never replaces the declared schema.
    Running it twice on the same input gives the same table.
    """
    name = ensure_table(spark, database, table, columns, fmt, location)
    out = df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])
    out.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)
