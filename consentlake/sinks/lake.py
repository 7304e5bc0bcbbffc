"""The lake: one catalog database plus one storage folder per table.

Tables are external data-source tables over ``<root>/<database>/<table>``, so
their files outlive the catalog entry.  A new application finds the tables an
earlier one stored: plain Parquet tables by their files, all others (text
formats, partitioned tables, grown schemas) by a record of format, schema and
partitioning that is stored beside them.  Writes either replace a table (files and catalog entry) or append to
it; appends may add columns, never change a column's type.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from consentlake.schemas import ddl
from consentlake.session import checkpoint_dir

ROOT_CONF = "consentlake.lake.root"
#: Names one database for all landing folders, so that their batches merge.
DATABASE_CONF = "consentlake.lake.database"
#: Partition of a table that grows by parts: the refresh that brought its rows. :meth:`Lake.table`
#: leaves it out.
PART = "refresh_id"
RECORDS = "_tables"
#: Partitions that lie outside their table's folder. A row without partition ends earlier ones.
MOVES = "_partition_moves"
MOVE_SCHEMA = "table_name string, partition string, location string, recorded_at timestamp"
RECORD_SCHEMA = "table_name string, format string, schema string, partition_by string, options string, recorded_at timestamp"


class SchemaChangeRefused(ValueError):
    """An append would change the type of a stored column."""


def _database_for(source: str) -> str:
    path = os.path.abspath(source) if "://" not in source else source
    stem = re.sub(r"[^0-9a-zA-Z]+", "_", os.path.basename(path.rstrip("/"))).strip("_").lower()
    digest = hashlib.sha1(path.encode()).hexdigest()[:8]
    return f"lake_{stem}_{digest}" if stem else f"lake_{digest}"


class Lake:
    """Catalog database and storage root shared by the zone jobs."""

    def __init__(self, spark: SparkSession, root: str, database: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.fmt = fmt
        self._followed: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/{database}'")

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, fmt: str = "parquet", suffix: str = "") -> "Lake":
        """The lake that holds the tables derived from one landing folder.

        The root is ``consentlake.lake.root`` when set (tables then persist
        across applications), otherwise a folder of this application inside
        the session's checkpoint folder.  Each landing folder gets its own
        database, so runs over different inputs never read each other's tables.
        """
        root = spark.conf.get(ROOT_CONF, None)
        if not root:
            # No lake configured: keep this application's tables apart, so two
            # applications over the same input never replace each other's files.
            app = re.sub(r"[^0-9a-zA-Z]+", "_", spark.sparkContext.applicationId)
            root = f"{checkpoint_dir(spark)}/consentlake/{app}"
        return cls(spark, root, (spark.conf.get(DATABASE_CONF, None) or _database_for(source)) + suffix, fmt)

    def location(self, name: str) -> str:
        """The storage folder of table ``name``."""
        return f"{self.root}/{self.database}/{name}"

    def qualified(self, name: str) -> str:
        """``name`` qualified with the lake's database, back-quoted for SQL."""
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Whether ``name`` is stored, by this application or an earlier one."""
        if self._registered(name) or self._recorded(name):
            return True
        try:
            return bool(self.spark.read.parquet(self.location(name)).columns)
        except AnalysisException:
            return False

    def _registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _record(self, name: str, schema: StructType, fmt: str, partition_by: tuple[str, ...], options: dict | None) -> None:
        """Note how ``name`` is stored; the latest note counts."""
        row = (name, fmt, schema.json(), json.dumps(partition_by), json.dumps(options or {}), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        self.spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(self.location(RECORDS))

    def _recorded(self, name: str) -> dict | None:
        """The latest note on ``name``: the arguments that declare it."""
        try:
            notes = self.spark.read.schema(RECORD_SCHEMA).parquet(self.location(RECORDS))
            found = notes.where(F.col("table_name") == name).orderBy(F.desc("recorded_at")).first()
        except AnalysisException:
            return None
        return found and {
            "schema": StructType.fromJson(json.loads(found["schema"])), "fmt": found["format"],
            "partition_by": tuple(json.loads(found["partition_by"])), "options": json.loads(found["options"]),
        }

    def declare(self, name: str, schema: StructType, fmt: str | None = None,
                partition_by: tuple[str, ...] = (), options: dict | None = None) -> None:
        """Register a typed table over its folder if it is not registered yet."""
        fmt = fmt or self.fmt
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        opts = ""
        if options:
            opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl(schema)}) USING {fmt}{opts}"
            f"{parts} LOCATION '{self.location(name)}'"
        )
        if partition_by:
            self._recover_partitions(name)

    def _recover_partitions(self, name: str) -> None:
        """Register partition folders an earlier application wrote; a table
        whose folder does not exist yet has none."""
        try:
            self.spark.catalog.recoverPartitions(self.qualified(name))
        except Exception as err:
            if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
                raise

    def attach(self, name: str, schema: StructType | None = None, fmt: str | None = None) -> None:
        """Register a table stored by an earlier application over its folder.

        The table's record says how; without one, it is plain Parquet, which keeps
        its schema in the files, unless ``schema`` and ``fmt`` say otherwise.
        """
        self._attach(name, schema, fmt)
        if name not in self._followed:
            self._point(name, self._moves(name))
            self._followed.add(name)

    def _attach(self, name: str, schema: StructType | None, fmt: str | None) -> None:
        if self._registered(name):
            return
        if schema is None and (recorded := self._recorded(name)):
            self.declare(name, **recorded)
            return
        fmt = fmt or self.fmt
        cols = f" ({ddl(schema)})" if schema is not None else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)}{cols} USING {fmt} LOCATION '{self.location(name)}'"
        )
        if schema is None and PART in self.spark.table(self.qualified(name)).columns:
            self._recover_partitions(name)

    def _moves(self, name: str) -> list[tuple[dict, str]]:
        """Where the table's moved partitions lie now: the latest note on each counts."""
        try:
            notes = self.spark.read.schema(MOVE_SCHEMA).parquet(self.location(MOVES))
        except AnalysisException:
            return []
        found: dict[str, str] = {}
        for row in notes.where(F.col("table_name") == name).orderBy("recorded_at").collect():  # some per partition
            if row["partition"] is None:
                found.clear()
            else:
                found[row["partition"]] = row["location"]
        return [(json.loads(partition), location) for partition, location in found.items()]

    def _note_moves(self, name: str, moves: list[tuple[str | None, str | None]]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(name, *move, now) for move in moves], MOVE_SCHEMA).coalesce(1).write.mode("append").parquet(self.location(MOVES))

    def _point(self, name: str, moves: list[tuple[dict, str]]) -> None:
        for partition, location in moves:
            literal = lambda value: "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
            spec = ", ".join(f"`{key}` = {literal(value)}" for key, value in partition.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} PARTITION ({spec}) SET LOCATION '{location}'")

    def move_partitions(self, name: str, moves: list[tuple[dict, str]]) -> None:
        """Let partitions (column to value) be read from other folders from now on.

        One file notes all of them, so they move together for every later application.
        """
        self._note_moves(name, [(json.dumps(partition, default=str), location) for partition, location in moves])
        self._point(name, moves)
        self.spark.catalog.refreshTable(self.qualified(name))

    def names(self) -> list[str]:
        """All stored tables, whichever application stored them."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.database}")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory()]
        return sorted(name for name in found if not name.startswith(("_", ".")))

    def put_part(self, df: DataFrame, name: str, value: int, key: str = PART) -> None:
        """Store ``df`` as the partition ``key=value`` of a table, in place of an earlier attempt."""
        df.write.mode("overwrite").parquet(f"{self.location(name)}/{key}={value}")
        if not self._registered(name):
            if key != PART and not self._recorded(name):
                self._record(name, StructType(df.schema.fields).add(key, "long"), "parquet", (key,), None)
            self.attach(name)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS PARTITION (`{key}` = {value})")

    def table(self, name: str) -> DataFrame:
        """The stored table, attached if an earlier application stored it, and
        its file listing refreshed (another session or application may have
        written since this session last read it)."""
        return self.parts(name).drop(PART)

    def parts(self, name: str) -> DataFrame:
        """The stored table with the part that each row came with, if it is kept in parts."""
        self.attach(name)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def _storage(self, name: str, fmt: str, partition_by: tuple[str, ...], options: dict | None) -> dict:
        """How ``name`` is stored by its record, else as given."""
        recorded = self._recorded(name) or {"fmt": fmt, "partition_by": partition_by, "options": options}
        return {key: recorded[key] for key in ("fmt", "partition_by", "options")}

    def replace(self, df: DataFrame, name: str, fmt: str | None = None,
                partition_by: tuple[str, ...] = (), options: dict | None = None, parts: bool = False) -> DataFrame:
        """Replace the table's files and catalog entry with ``df``; return it read back.

        With ``parts``, the rows are part 0 of a table that refreshes can add to.
        """
        if parts:
            df, partition_by = df.withColumn(PART, F.lit(0)), (PART,)
        if self._moves(name):
            self._note_moves(name, [(None, None)])
        writer = df.write.mode("overwrite").format(fmt or self.fmt).option("path", self.location(name))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        # Also when an earlier version had a record that no longer holds.
        if (partition_by or (fmt or self.fmt) != "parquet" or self._recorded(name)) and not parts:
            self._record(name, self.spark.table(self.qualified(name)).schema, fmt or self.fmt, partition_by, options)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.table(name)

    def append(self, df: DataFrame, name: str, fmt: str | None = None,
               partition_by: tuple[str, ...] = (), options: dict | None = None) -> DataFrame:
        """Append ``df``, growing the stored schema by any new columns.

        Columns the batch lacks are written as NULL; a column whose type differs
        from the stored one is refused before anything is written.
        """
        fmt = fmt or self.fmt
        data_cols = StructType([f for f in df.schema.fields if f.name not in partition_by])
        part_cols = StructType([df.schema[c] for c in partition_by])
        if self.exists(name):
            self.attach(name)
        else:
            schema = StructType(data_cols.fields + part_cols.fields)
            self._record(name, schema, fmt, partition_by, options)
            self.declare(name, schema, fmt, partition_by, options)
        stored = self.table(name).schema
        stored_types = {f.name.lower(): f.dataType for f in stored.fields}
        for field in df.schema.fields:
            known = stored_types.get(field.name.lower())
            if known is not None and known != field.dataType:
                raise SchemaChangeRefused(
                    f"{name}.{field.name} is {known.simpleString()}, batch has {field.dataType.simpleString()}"
                )
        new = [f for f in data_cols.fields if f.name.lower() not in stored_types]
        if new:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({ddl(StructType(new))})")
            stored = self.table(name).schema
            self._record(name, stored, **self._storage(name, fmt, partition_by, options))
        batch_cols = {f.name.lower(): f.name for f in df.schema.fields}
        aligned = df.select(
            *[
                F.col(f"`{batch_cols[f.name.lower()]}`").alias(f.name)
                if f.name.lower() in batch_cols
                else F.lit(None).cast(f.dataType).alias(f.name)
                for f in stored.fields
            ]
        )
        aligned.write.insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.table(name)
