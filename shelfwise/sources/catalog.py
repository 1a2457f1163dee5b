"""Stored layers of the warehouse: versions of tables, published together and read by name.

A table is always written to a folder of its own, which nobody reads yet.
Publishing then adds one small record that names the current folder of every
table. The record appears as a whole or not at all, so the tables it names
always belong together, however many layers they span and wherever a run stops.

Names in Spark's catalog follow the newest record. A catalog that outlives the
application keeps them. For any other, after a run that stopped between the
record and the catalog, or in a session that has read older versions,
open_layers() enters them again.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import settings
from shelfwise.sources.raw import hadoop_path, path_exists

# Bytes of input files for each task that writes a table: rows are sorted by month first, and these bytes hold few enough to do it in memory.
WRITE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

RECORD = "namespace string, name string, location string, columns string, query string"


def write_version(df: DataFrame, namespace: str, table: str, root: str, month: Column | None = None) -> tuple[DataFrame, str]:
    """Write df as a new version of namespace.table, unseen by readers; return a scan of it and its folder.

    With month, an integer such as 202506, the files lie in one folder for each
    month and hold that column too, so a filter or join on it skips the others.
    """
    version = f"{root}/{namespace}.db/{table}/v-{uuid.uuid4().hex}"
    # tasks write the months they hold: dealing out all rows by month first would move the largest tables once more
    df = df if month is None else df.withColumn("month", month.cast("int"))
    with settings(df.sparkSession, WRITE_SETTINGS):
        df.write.partitionBy(*[] if month is None else ["month"]).parquet(version, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(version), version


def ensure_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create the namespace at root/namespace.db if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{root}/{namespace}.db'")


def _records(spark: SparkSession, root: str) -> list[str]:
    """Folders of the records of a root, oldest first."""
    if not path_exists(spark, f"{root}/published"):
        return []
    files, at = hadoop_path(spark, f"{root}/published")
    return sorted(f.getPath().toString() for f in files.listStatus(at) if f.isDirectory())


def published(spark: SparkSession, root: str) -> dict[tuple[str, str], dict]:
    """The newest record: location and columns of each table, or query of each view, by (namespace, name)."""
    for record in reversed(_records(spark, root)):
        if path_exists(spark, f"{record}/_SUCCESS"):
            return {(r.namespace, r.name): r.asDict() for r in spark.read.schema(RECORD).json(record).collect()}
    return {}


def publish_versions(spark: SparkSession, root: str, tables: dict[str, dict[str, str]], views: dict[str, dict[str, str]] | None = None) -> None:
    """Make written versions current, all at once: {namespace: {table: folder}} and {namespace: {view: query}}.

    Whatever else was published under the root stays as it is.
    """
    current = published(spark, root)
    for namespace, versions in tables.items():
        for name, folder in versions.items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
            current[namespace, name] = {"namespace": namespace, "name": name, "location": folder, "columns": columns, "query": None}
    for namespace, queries in (views or {}).items():
        for name, query in queries.items():
            current[namespace, name] = {"namespace": namespace, "name": name, "location": None, "columns": None, "query": query}
    number = int(_records(spark, root)[-1].rpartition("/")[2]) + 1 if _records(spark, root) else 1
    # two jobs that publish at once want the same folder, and the later one fails
    spark.createDataFrame([tuple(r[c.split()[0]] for c in RECORD.split(", ")) for r in current.values()], RECORD).coalesce(1).write.json(
        f"{root}/published/{number:010d}")
    open_layers(spark, root, {*tables, *(views or {})})


def open_layers(spark: SparkSession, root: str, namespaces: set[str] | None = None) -> None:
    """Enter the published tables and views of a root in the catalog, or those of some namespaces."""
    entries = [r for r in published(spark, root).values() if namespaces is None or r["namespace"] in namespaces]
    for namespace in {r["namespace"] for r in entries}:
        ensure_namespace(spark, namespace, root)
    for r in sorted(entries, key=lambda r: r["query"] is not None):  # views last
        name = f"`{r['namespace']}`.`{r['name']}`"
        if r["query"]:
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {r['query']}")
        elif not spark.catalog.tableExists(name):
            spark.sql(f"CREATE TABLE {name} ({r['columns']}) USING parquet LOCATION '{r['location']}'")
        else:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{r['location']}'")
            spark.sql(f"REFRESH TABLE {name}")


class Layers:
    """The tables that a job builds under one root, each in a version of its own until they are published.

    Namespaces are named after layers, with a suffix that keeps roots apart.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark, self.root, self.suffix = spark, root, suffix
        self.written: dict[str, dict[str, str]] = defaultdict(dict)
        self._current: set[tuple[str, str]] = set()

    def write(self, df: DataFrame, layer: str, table: str, month: Column | None = None) -> DataFrame:
        stored, self.written[layer][table] = write_version(df, f"{layer}{self.suffix}", table, self.root, month)
        return stored

    def publish(self, layers: list[str], views: dict[str, dict[str, str]] | None = None) -> None:
        """Make all tables written to these layers current together, and the views with them."""
        publish_versions(self.spark, self.root, {f"{layer}{self.suffix}": self.written[layer] for layer in layers},
                         {f"{layer}{self.suffix}": queries for layer, queries in (views or {}).items()})
        self._current.update((layer, table) for layer in layers for table in self.written[layer])

    def publish_table(self, layer: str, table: str) -> None:
        """Make one written table current, unless this job has published it before."""
        if (layer, table) not in self._current:
            publish_versions(self.spark, self.root, {f"{layer}{self.suffix}": {table: self.written[layer][table]}})
            self._current.add((layer, table))


def publish(spark: SparkSession, df: DataFrame, namespace: str, table: str, root: str) -> DataFrame:
    """Write df as a new version of namespace.table and make it the current one.

    Returns a scan of the published table.
    """
    return refresh_layer(spark, namespace, {table: df}, root)[table]


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.table(f"`{namespace}`.`{table}`")


def refresh_layer(spark: SparkSession, namespace: str, tables: dict[str, DataFrame], root: str,
                  months: dict[str, Column] | None = None) -> dict[str, DataFrame]:
    """Write all tables, then publish them together, and return scans of the published tables.

    A run that stops while it writes leaves every table of the layer as it was.
    months: the month of the rows of each table that is to be stored by month.
    """
    publish_versions(spark, root, {namespace: {name: write_version(df, namespace, name, root, (months or {}).get(name))[1]
                                               for name, df in tables.items()}})
    return {name: read_table(spark, namespace, name).select(*df.columns) for name, df in tables.items()}


def month_of(day: str) -> Column:
    """The month of a date column, as an integer such as 202506."""
    return F.year(day) * 100 + F.month(day)


def month_of_key(key: str) -> Column:
    """The month of a yyyymmdd key."""
    return F.floor(F.col(key) / 100)
