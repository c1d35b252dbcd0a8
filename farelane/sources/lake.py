"""Stored tables: Parquet folders under one root, also named in the session catalog.

A table that is rebuilt as a whole has versions.  Each lies in its own folder
with its own catalog table, and a small pointer file says which one counts.  It
appears by a rename, so a reader finds the whole old or the whole new table, also
while a replacement runs or after one has failed.  One job at a time may replace a
table.

Tables that grow by partitions (such as staged months) are catalog tables over one
folder, of which only named partitions are replaced.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@contextmanager
def _conf(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


class Lake:
    """A root folder of stored tables and the catalog database naming them.

    The database name is derived from the root, so a new session over the
    same root (a restart) finds the same names.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        digest = hashlib.md5(self.root.encode()).hexdigest()[:12]
        self.database = database or f"farelane_{digest}"
        # Version folders written by this object, the only ones it may remove.
        self._written: dict[str, list[str]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} "
            f"LOCATION '{self.root}/_catalog'"
        )

    def path(self, name: str) -> str:
        """The folder that holds the table's rows now."""
        version = self._version(name)
        return version["folder"] if version else f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self._version(name) is not None or self.spark.catalog.tableExists(self.table_name(name))

    def read(self, name: str) -> DataFrame:
        """The table as it is now; a later replacement doesn't change the frame."""
        return self.spark.table(self._current_table(name))

    def _current_table(self, name: str) -> str:
        """The catalog table of the version that counts, named after its folder."""
        version = self._version(name)
        if version is None:
            return self.table_name(name)
        table = self._version_table(name, version["folder"])
        if not self.spark.catalog.tableExists(table):
            self._register(table, version["folder"], T.StructType.fromJson(version["schema"]), version["partition_by"])
        return table

    def _version_table(self, name: str, folder: str) -> str:
        return self.table_name(f"{name}_{folder.rsplit('-', 1)[1]}")

    # versions -----------------------------------------------------------

    def _hadoop_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _version(self, name: str) -> dict | None:
        """The version that the newest pointer names."""
        fs, pointers = self._hadoop_path(f"{self.root}/_versions/{name}")
        if not fs.exists(pointers):
            return None
        names = [str(f.getPath().getName()) for f in fs.listStatus(pointers)]
        numbers = [n for n in names if n.isdigit()]
        if not numbers:
            return None
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
            fs.open(self._hadoop_path(f"{self.root}/_versions/{name}/{max(numbers)}")[1]), "UTF-8")
        return json.loads(text) | {"number": int(max(numbers))}

    def _point_to(self, name: str, folder: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
        """Make a written version the one that counts, in one step."""
        old = self._version(name)
        number = f"{(old['number'] if old else 0) + 1:012d}"
        fs, draft = self._hadoop_path(f"{self.root}/_versions/{name}/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(
            {"folder": folder, "schema": schema.jsonValue(), "partition_by": list(partition_by)}).encode()))
        out.close()
        if not fs.rename(draft, self._hadoop_path(f"{self.root}/_versions/{name}/{number}")[1]):
            raise RuntimeError(f"{name}: another job has replaced the table meanwhile")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS SELECT * FROM {self._current_table(name)}")

    def remove_replaced(self, name: str, keep: int = 0) -> None:
        """Remove versions that this object wrote and that no longer count, but for
        the ``keep`` latest.  Call it when no reader of them is left."""
        now = self.path(name)
        replaced = [folder for folder in self._written.get(name, []) if folder != now]
        self._remove(name, replaced[:max(0, len(replaced) - keep)])

    def _remove(self, name: str, folders: Sequence[str]) -> None:
        for folder in folders:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._version_table(name, folder)}")
            fs, path = self._hadoop_path(folder)
            fs.delete(path, True)
            self._written[name].remove(folder)

    # registration -----------------------------------------------------

    def register(self, name: str, schema: T.StructType | None = None,
                 partition_by: Sequence[str] = ()) -> None:
        """Register the folder as a table if absent, then refresh its partitions."""
        self._register(self.table_name(name), f"{self.root}/{name}", schema, partition_by)

    def _register(self, table: str, folder: str, schema: T.StructType | None, partition_by: Sequence[str]) -> None:
        if not self.spark.catalog.tableExists(table):
            cols = ""
            if schema is not None:
                cols = "(" + ", ".join(
                    f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                ) + ")"
            parts = ""
            if partition_by:
                parts = " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partition_by) + ")"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} {cols} USING parquet{parts} "
                f"LOCATION '{folder}'"
            )
        fs, path = self._hadoop_path(folder)
        if partition_by and fs.exists(path):
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)

    # writes -------------------------------------------------------------

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Replace a whole table in one step, partitioned and with files sorted as asked.

        Rows are rebalanced on the partition columns (adaptive execution
        splits a heavy partition over several tasks and merges small
        ones), then sorted within each task, so every file is sorted by
        ``sort_by`` within its partition folder.  ``rebalance=False`` leaves rows
        in the tasks that read them, for input that already lies in the table's
        partitions.

        Readers have the old version until the new one is complete.  If the write
        fails, its files go and the old version stays.  The version before the
        new one is kept for readers that have begun with it.
        """
        out = df
        if rebalance:
            # Without partition columns this only lets adaptive execution
            # merge small tasks, so a small table is not split into many files.
            out = out.hint("rebalance", *partition_by)
        order = [*partition_by, *sort_by]
        if order:
            out = out.sortWithinPartitions(*order)
        folder = f"{self.root}/{name}/version-{uuid.uuid4().hex[:12]}"
        self._written.setdefault(name, []).append(folder)
        writer = out.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        fields = [f for f in df.schema.fields if f.name not in partition_by]
        fields += [df.schema[p] for p in partition_by]
        try:
            writer.save(folder)
            self._point_to(name, folder, T.StructType(fields), partition_by)
        except BaseException:
            if self.path(name) != folder:
                self._remove(name, [folder])
            raise
        self.remove_replaced(name, keep=1)
        return self.read(name)

    def overwrite_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str],
        emptied: Sequence[dict[str, object]] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Replace only the partitions present in ``df``; other partitions stay.

        ``emptied`` names partitions whose old rows must go although ``df``
        holds none for them; each is overwritten by an empty insert.  The
        table must exist with ``df``'s layout.  A run that stops on the way can
        be repeated.  ``rebalance=False`` writes rows where they are read.
        """
        table = self._current_table(name)
        cols = [f"`{c}`" for c in self.read(name).columns]
        out = df.select(*[F.col(c) for c in self.read(name).columns])
        order = [*partition_by, *sort_by]
        if rebalance:
            out = out.hint("rebalance", *partition_by)
        if order:
            out = out.sortWithinPartitions(*order)
        view = f"_{self.database}_{name}_incoming"
        out.createOrReplaceTempView(view)
        with _conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({', '.join(partition_by)}) "
                f"SELECT {', '.join(cols)} FROM {view}"
            )
        data_cols = [c for c in cols if c.strip("`") not in partition_by]
        for spec in emptied:
            empty = self.spark.createDataFrame([], out.drop(*partition_by).schema)
            empty.createOrReplaceTempView(view)
            part = ", ".join(f"`{k}` = NULL" if v is None else f"`{k}` = '{v}'" for k, v in spec.items())
            with _conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION ({part}) "
                    f"SELECT {', '.join(data_cols)} FROM {view}"
                )
        self.spark.catalog.dropTempView(view)
        self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)
