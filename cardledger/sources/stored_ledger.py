"""A ledger kept as ordinary Parquet tables under one folder.

``merchants``, ``batches`` and ``transactions`` hold the ledger itself, and any
Parquet reader sees its current rows. More tables describe it:

* ``rejects``: records kept out, with their reason and raw text;
* ``import_log``: one row per file and import, also of failed files;
* ``history``: the imports that each change added or removed.

Changes are numbered from 1. What change n adds lies in the partition
``load=n`` of each table, so a backlog of many files makes few files, and
``transactions`` are dealt over further partitions by their import, so that
removing one import rewrites a bounded part.

**A change takes effect when its history is written**, which is the last write
of an import. Until then, readers of this class see nothing of it, and
:meth:`recover` empties its partitions. A change to rows that are already
stored (:meth:`replace`) first writes the new rows aside, then its history, and
only then overwrites the tables. If it stops in between, reads take the rows
from aside, and :meth:`recover` finishes the job. So a stop at any point leaves
the ledger as it was before the change or as it is after it.

One job at a time may change a ledger; every change begins with ``recover``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import LEDGER_SCHEMAS
from ..session import discard, names_in, path_exists, put_marker
from .tables import Ledger

#: Rows that one partition of ``transactions`` has on average, at most.
PART_ROWS = 5_000_000
#: Numbers of transactions that each task may write to files of its own: below, these would be needlessly small, and above, too many.
SPREAD_ROWS = range(1_000_000, 50 * PART_ROWS)


def _schema(**columns: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


SCHEMAS = LEDGER_SCHEMAS | {
    "rejects": _schema(file_id="string", record_no="long", reason="string", text="string", import_id="string"),
    "import_log": _schema(file_id="string", received_at="timestamp", import_id="string", status="string", error="string",
                          rows_read="long", rows_loaded="long", rows_rejected="long", step="string", logged_at="timestamp"),
    "new_merchants": _schema(mid="string", name="string", first_file_id="string", step="string"),
    "history": _schema(change="string", import_id="string", transactions="long", last_id="long", changed_at="timestamp", aside="string"),
}
PARTITIONS = {"transactions": ["load", "part"], "rejects": ["load"], "import_log": ["load"], "history": ["load"]}


class StoredLedger:
    """Reads and changes the tables under ``root``, on any file system that Spark writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, load: int | None = None) -> str:
        return f"{self.root}/{table}" + (f"/load={load}" if load is not None else "")

    # ---------------------------------------------------------------- reading
    def version(self) -> int:
        """The number of the last change that took effect; 0 before the ledger is created."""
        def took_effect(n: int) -> bool:
            return n == 0 or path_exists(self.spark, f"{self.path('history', n)}/_SUCCESS")

        above = 1
        while took_effect(above):
            above *= 2
        known = above // 2
        while above - known > 1:
            middle = (known + above) // 2
            known, above = (middle, above) if took_effect(middle) else (known, middle)
        return known

    def exists(self) -> bool:
        return self.version() > 0

    def stored(self, name: str) -> DataFrame:
        """A table's rows with the partitions that hold them."""
        version = self.version()
        aside = self._open_replacement(version)
        if aside and path_exists(self.spark, f"{aside}/{name}"):
            return self._rows(name, f"{aside}/{name}")
        rows = self._rows(name, self.path(name))
        if name in PARTITIONS:
            rows = rows.where(F.col("load") <= version)
        if name == "transactions" and aside:
            for folder, load, part in self._replaced_parts(aside):
                rows = rows.where(~((F.col("load") == load) & (F.col("part") == part))).unionByName(self._part_rows(folder, load, part))
        return rows

    def _rows(self, name: str, path: str) -> DataFrame:
        schema = T.StructType([*SCHEMAS[name], *[T.StructField(c, T.IntegerType()) for c in PARTITIONS.get(name, [])]])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def table(self, name: str) -> DataFrame:
        return self.stored(name).select(*SCHEMAS[name].fieldNames())

    def read(self) -> Ledger:
        last = self.table("history").agg(F.max("last_id")).first()[0]
        return Ledger(self.table("merchants"), self.table("batches"), self.table("transactions"), last)

    # ---------------------------------------------------------------- writing
    def write(self, name: str, rows: DataFrame, load: int | None = None, mode: str = "append", size: int = 0, spread: bool = False) -> None:
        """Append ``rows`` to a table, or make them all that change ``load`` adds to it.

        ``size`` is the number of transactions, if there may be very many. With ``spread``, they come
        from a shuffle already and are not shuffled again to have fewer files, unless there are too few or too many.
        """
        self._save(name, rows, self.path(name, load), mode if load is None else "overwrite", size, spread and size in SPREAD_ROWS)

    def _save(self, name: str, rows: DataFrame, path: str, mode: str, size: int = 0, spread: bool = False) -> None:
        rows = rows.select(*SCHEMAS[name].fieldNames())
        if name == "transactions":
            part = F.pmod(F.xxhash64("import_id"), F.lit(size // PART_ROWS + 1)).cast("int")
            rows = rows.withColumn("part", part)
            rows = (rows if spread else rows.hint("rebalance", "part")).sortWithinPartitions("part", "import_id")
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", "zstd")
        (writer.partitionBy("part") if name == "transactions" else writer).parquet(path)

    def commit(self, changes: DataFrame, load: int, last_id: int | None = None, aside: str | None = None) -> None:
        """Make change ``load`` take effect: ``change``, ``import_id`` and ``transactions`` of the imports it adds or removes."""
        if last_id is None:
            last_id = self.table("history").agg(F.max("last_id")).first()[0]
        rows = changes.select("change", "import_id", F.col("transactions").cast("bigint").alias("transactions"), F.lit(None).cast("string").alias("aside"))
        if aside:
            rows = rows.unionByName(self.spark.createDataFrame(
                [(None, None, 0, aside)], "change string, import_id string, transactions bigint, aside string"))
        self.write("history", rows.withColumns({"last_id": F.lit(last_id).cast("bigint"), "changed_at": F.current_timestamp()}).coalesce(1), load)

    def replace(self, tables: dict[str, DataFrame], changes: DataFrame, last_id: int | None = None) -> None:
        """Put ``tables`` in place of the stored ones, all or none."""
        load = self.version() + 1
        aside = self._aside(load)
        for name, rows in tables.items():
            folder, size = f"{aside}/{name}", rows.count() if name == "transactions" else 0
            self._save(name, rows, f"{folder}/load={load}" if name in PARTITIONS else folder, "overwrite", size)
        self._take_over(aside, changes, load, last_id)

    def remove_import(self, import_id: str, changes: DataFrame) -> None:
        """Leave no transaction under exactly this import id; only the partitions that have some are rewritten."""
        load, held = self.version() + 1, self.stored("transactions")
        aside = self._aside(load)
        for of, part in held.where(F.col("import_id") == F.lit(import_id)).select("load", "part").distinct().collect():
            left = held.where((F.col("load") == of) & (F.col("part") == part) & ~F.col("import_id").eqNullSafe(F.lit(import_id)))
            left.drop("load", "part").write.parquet(f"{aside}/part,{of},{part}")
        self._take_over(aside, changes, load)

    def _aside(self, load: int) -> str:
        return f"{self.root}/replacements/{load}-{uuid.uuid4().hex[:12]}"

    def _take_over(self, aside: str, changes: DataFrame, load: int, last_id: int | None = None) -> None:
        """From the commit on, the rows written aside are the ledger's; they are deleted once they are in place."""
        self.commit(changes, load, last_id, aside.rpartition("/")[2])
        self._put_in_place(aside)
        discard(self.spark, aside)

    # --------------------------------------------------------------- recovery
    def recover(self) -> None:
        """Finish a replacement that took effect, and empty what an unfinished import wrote."""
        version = self.version()
        aside = self._open_replacement(version)
        if aside:
            self._put_in_place(aside)
        unfinished = self.path("transactions", version + 1)
        if version and path_exists(self.spark, unfinished):
            # Without rows, a partitioned write leaves no file, so any Parquet reader finds the folder empty.
            nothing = self.spark.createDataFrame([], T.StructType([*SCHEMAS["transactions"], T.StructField("part", T.IntegerType())]))
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(unfinished)

    def _open_replacement(self, version: int) -> str | None:
        """The folder with rows that took effect but are not in place yet."""
        for name in names_in(self.spark, f"{self.root}/replacements"):
            if name.startswith(f"{version}-") and not path_exists(self.spark, f"{self.root}/replaced/{name}"):
                history = self.spark.read.schema(SCHEMAS["history"]).parquet(self.path("history", version))
                if not history.where(F.col("aside") == name).isEmpty():
                    return f"{self.root}/replacements/{name}"
        return None

    def _replaced_parts(self, aside: str) -> list[tuple[str, int, int]]:
        names = [n.split(",") for n in names_in(self.spark, aside) if "," in n]
        return [(f"{aside}/{','.join(n)}", int(n[1]), int(n[2])) for n in names]

    def _part_rows(self, folder: str, load: int, part: int) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["transactions"]).parquet(folder).withColumns({"load": F.lit(load), "part": F.lit(part)})

    def _put_in_place(self, aside: str) -> None:
        for name in names_in(self.spark, aside):
            if "," not in name:
                writer = self._rows(name, f"{aside}/{name}").write.mode("overwrite").option("partitionOverwriteMode", "static")
                (writer.partitionBy(*PARTITIONS[name]) if name in PARTITIONS else writer).parquet(self.path(name))
        for folder, load, part in self._replaced_parts(aside):
            self._part_rows(folder, load, part).drop("load", "part").write.mode("overwrite").parquet(f"{self.path('transactions', load)}/part={part}")
        put_marker(self.spark, f"{self.root}/replaced/{aside.rpartition('/')[2]}")
