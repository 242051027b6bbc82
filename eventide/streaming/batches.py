"""Tables that a stream appends to, with as many files as their data needs.

Each micro-batch writes a folder of its own. Whenever ``MERGE`` folders of one level have come
together, they are merged into one of the next level, so a table has few folders however many
batches it took. A small list says which folders make up the table. It is replaced as the last
step of a batch, so readers see whole batches only, and a batch that is replayed after a
failure is either in the list already or written anew.
"""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGE = 8
_LIST_FIELDS = "number bigint, place int, folder string, level int, last_batch bigint"


class Part(NamedTuple):
    folder: str
    level: int
    last_batch: int


class BatchTable:
    """A table below ``path``; ``keys`` are the columns that its files are ordered or split by.

    With ``split`` the first key names folders, else rows are only sorted by the keys, so that
    readers skip what they don't look for.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, keys: list[str], split: bool = True):
        self._spark, self._path = spark, path.rstrip("/")
        self._schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self._keys, self._split = keys, split
        # Folders that this run wrote and has since merged; readers may still hold the newest.
        self._own: set[str] = set()
        self._merged: list[str] = []

    def _listed(self) -> tuple[int, list[Part]]:
        # two lists take turns, so the newest complete one is never touched
        self._spark.createDataFrame([], f"{_LIST_FIELDS}, slot int").write.mode("ignore").partitionBy("slot").parquet(
            f"{self._path}/list")
        rows = self._spark.read.schema(f"{_LIST_FIELDS}, slot int").parquet(f"{self._path}/list").collect()
        newest = max((r["number"] for r in rows), default=0)
        parts = sorted((r for r in rows if r["number"] == newest), key=lambda r: r["place"])
        return newest, [Part(r["folder"], r["level"], r["last_batch"]) for r in parts]

    def _read(self, parts: list[Part]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._schema)
        names = [f.name for f in self._schema.fields]
        return (self._spark.read.schema(self._schema).option("basePath", f"{self._path}/data")
                .parquet(*[f"{self._path}/data/folder={p.folder}" for p in parts]).select(*names))

    def read(self) -> DataFrame:
        """All rows of the batches that are complete."""
        return self._read(self._listed()[1])

    def _write(self, rows: DataFrame) -> str:
        folder = uuid4().hex[:12]
        self._own.add(folder)
        # as many files as the rows need, each with neighbouring keys
        dealt = rows.hint("rebalance", *self._keys[:1]).sortWithinPartitions(*self._keys)
        writer = dealt.write.partitionBy(self._keys[0]) if self._split else dealt.write
        writer.parquet(f"{self._path}/data/folder={folder}")
        return folder

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch, unless the table has this batch."""
        number, parts = self._listed()
        if any(p.last_batch >= batch_id for p in parts):
            return
        parts.append(Part(self._write(rows), 0, batch_id))
        replaced = []
        while len(parts) >= MERGE and parts[-MERGE].level == parts[-1].level:
            last = parts[-MERGE:]
            parts[-MERGE:] = [Part(self._write(self._read(last)), last[0].level + 1, batch_id)]
            replaced += [p.folder for p in last]
        listed = [(number + 1, i, *p, (number + 1) % 2) for i, p in enumerate(parts)]
        (self._spark.createDataFrame(listed, f"{_LIST_FIELDS}, slot int").coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{self._path}/list"))
        if replaced:
            self._drop(self._merged)
            self._merged = [f for f in replaced if f in self._own]

    def _drop(self, folders: list[str]) -> None:
        """Remove merged folders that this run has written itself; those of earlier runs stay."""
        jvm = self._spark._jvm
        for folder in folders:
            path = jvm.org.apache.hadoop.fs.Path(f"{self._path}/data/folder={folder}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._own.discard(folder)
