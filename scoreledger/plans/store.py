"""An append-only Parquet store of the ledger tables.

Parquet has no update or merge, so nothing is ever rewritten: publications, begin calls, end calls and
predictions are appended, and the registry and request log are derived from them. A store may sit on
top of a read-only base folder of the same tables (``<table>.parquet``); reads return the base rows plus
everything appended under ``root/<table>/``.

Each append goes to its own sub-folder ``batch=<label>``. Nothing is deleted or overwritten. A batch is written
into a hidden folder first, which readers skip, and gets its own name only when it is complete; a batch whose
folder exists is skipped. So a replayed batch adds no rows, whenever the first attempt ended.
The store assumes one writer at a time.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, table_path


@contextmanager
def _footer_aggregates(spark: SparkSession):
    """Within the block, read Parquet through the v2 source with MIN/MAX/COUNT push-down; the
    session's previous settings are restored afterwards."""
    keys = {
        "spark.sql.sources.useV1SourceList": None,
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    saved = {k: spark.conf.get(k, None) for k in keys}
    v1 = [s for s in (saved["spark.sql.sources.useV1SourceList"] or "").split(",") if s and s.strip() != "parquet"]
    keys["spark.sql.sources.useV1SourceList"] = ",".join(v1)
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def write_once(df: DataFrame, path: str) -> None:
    """Write a folder as a whole, unless it exists. An attempt that fails leaves a hidden folder at most."""
    target = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    parent = path.rstrip("/").rpartition("/")[0]
    attempt = f"{parent}/_writing-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    if not fs.rename(df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt), target):
        raise OSError(f"could not publish {path}")


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    # ------------------------------------------------------------------ files
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def has_parquet(self, path: str) -> bool:
        """True when the folder holds at least one Parquet file."""
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return False
        it = fs.listFiles(p, True)
        while it.hasNext():
            name = it.next().getPath().getName()
            if name.endswith(".parquet"):
                return True
        return False

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------------ reads
    def parts(self, name: str, schema: str | None = None) -> list[DataFrame]:
        """The base table and the appended rows, each as read from its own files."""
        schema = schema or SCHEMAS[name]
        parts = []
        if self.base and self.exists(table_path(self.base, name)):
            parts.append(self.spark.read.schema(schema).parquet(table_path(self.base, name)))
        if self.has_parquet(self.table_dir(name)):
            parts.append(
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet")
                .parquet(self.table_dir(name))
            )
        return parts

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Base rows plus every appended part of one table, with the declared schema."""
        schema = schema or SCHEMAS[name]
        parts = self.parts(name, schema)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_appended(self, name: str, batch: str | None = None, schema: str | None = None) -> DataFrame:
        """Rows appended to one table (all parts, or one batch label) with its declared schema."""
        schema = schema or SCHEMAS[name]
        path = self.table_dir(name) if batch is None else self.batch_path(name, batch)
        if not self.has_parquet(path):
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(path)
        )

    def max_of(self, name: str, col: str, schema: str | None = None) -> int:
        """Largest value of an id column over base and appended rows (0 when empty).

        The maximum is read from Parquet footer statistics (Spark's aggregate push-down through the
        file source v2), so finding the next id does not scan the table; when a footer has no
        statistics the column is scanned instead.
        """
        schema = schema or SCHEMAS[name]

        def largest() -> list:
            return [p.agg(F.max(col)).collect()[0][0] for p in self.parts(name, schema)]

        try:
            with _footer_aggregates(self.spark):
                found = largest()
        except Exception:
            found = largest()
        found = [v for v in found if v is not None]
        return int(max(found)) if found else 0

    # ------------------------------------------------------------------ writes
    def batch_path(self, name: str, batch: str) -> str:
        return f"{self.table_dir(name)}/batch={batch}"

    def append(self, name: str, df: DataFrame, batch: str | None = None, sort_by: str | None = None,
               schema: str | None = None) -> str:
        """Append rows (cast to the declared schema) as one new part; returns the part folder.

        With a ``batch`` label the write happens at most once: an existing folder is left as it is.
        Tables outside the ledger pass their own ``schema``.
        """
        cols = [c.split(" ", 1) for c in (schema or SCHEMAS[name]).split(", ")]
        label = batch if batch is not None else f"part-{uuid.uuid4().hex[:12]}"
        path = self.batch_path(name, label)
        if self.exists(path):
            return path
        shaped = df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])
        if sort_by:
            shaped = shaped.sortWithinPartitions(sort_by)
        write_once(shaped, path)
        return path

    def append_rows(self, name: str, rows: list[tuple], batch: str | None = None, schema: str | None = None) -> str:
        """Append a few literal rows (request events, publications) in one small file."""
        schema = schema or SCHEMAS[name]
        return self.append(name, self.spark.createDataFrame(rows, schema).coalesce(1), batch=batch, schema=schema)
