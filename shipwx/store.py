"""Stored layer tables.

Tables live under a lake root, in two namespaces: ``staging`` holds bronze
and its quarantines, ``production`` holds silver, observations and gold.
The root is the Spark conf ``spark.shipwx.lake.dir`` when set, otherwise a
folder in the session's warehouse directory, so on a cluster the tables land
on the shared storage the cluster is configured with.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shipwx import __version__

NAMESPACES = ("staging", "production")
LAKE_CONF = "spark.shipwx.lake.dir"
#: Start of the markers that publish a table's states; names starting so are no data to Spark.
PUBLISHED = "_published-"
#: Folders of one write are named as a partition, so that folders of several writes read as one table.
BUILD = "lake_build"


class UnknownNamespaceError(ValueError):
    """Raised for a namespace other than staging or production."""


class MissingTableError(LookupError):
    """Raised when a stored table does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs write one table at once; the later one must run again."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, p = _hadoop_path(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_text_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, used as a commit marker; an error if it exists."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one in the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


class Lake:
    """Namespaced Parquet tables under one root folder.

    Every write goes to a new folder. A small numbered marker then publishes
    the table's next state: its columns and the folders that hold its rows,
    new ones and those kept from before. So a write shows whole or not at all,
    a partition is replaced without copying the others, and whoever reads an
    earlier state keeps its files. Nothing is deleted; old folders go by the
    owner's own retention rule.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get(LAKE_CONF, None) or (
                spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shipwx_lake"
            )
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> Lake:
        """A lake of its own for one input folder (and library version), so
        jobs over different inputs never overwrite each other's tables and a
        new release never resumes from state an older one wrote."""
        base = Lake(spark).root
        key = f"{data_dir.rstrip('/')}|{__version__}"
        tag = hashlib.sha1(key.encode()).hexdigest()[:12]
        return cls(spark, f"{base}/inputs_{tag}")

    def child(self, name: str) -> Lake:
        """A separate lake nested under this one, for an independent job."""
        return Lake(self.spark, f"{self.root}/{name}")

    def path(self, namespace: str, table: str) -> str:
        if namespace not in NAMESPACES:
            raise UnknownNamespaceError(
                f"unknown namespace {namespace!r}; expected one of {NAMESPACES}"
            )
        return f"{self.root}/{namespace}/{table}"

    def _latest(self, path: str) -> tuple[int, dict | None]:
        """Number and content of the latest whole marker; (0, None) if there is none."""
        fs, p = _hadoop_path(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        numbers = sorted((int(n[len(PUBLISHED) :]) for n in names if n.startswith(PUBLISHED)), reverse=True)
        for n in numbers:
            text = read_text(self.spark, f"{path}/{PUBLISHED}{n:012d}")
            if text:  # a writer that stopped halfway leaves an empty marker
                return numbers[0], json.loads(text)
        return max(numbers, default=0), None

    def _state(self, namespace: str, table: str) -> dict | None:
        state = self._latest(self.path(namespace, table))[1]
        return None if state is None or state.get("dropped") else state

    def _publish(self, path: str, after: int, state: dict) -> None:
        """Make ``state`` the table's next one, unless another writer was faster."""
        marker = f"{path}/{PUBLISHED}{after + 1:012d}"
        if path_exists(self.spark, marker):
            raise ConcurrentWriteError(f"{path} was written by another job in the meantime")
        write_text_marker(self.spark, marker, json.dumps(state))

    def _write(self, df: DataFrame, path: str, partition_by: list[str], balanced: bool = False) -> list[str]:
        """Write rows to a new folder; returns it, or the folder of each partition.

        Partitioned rows are rebalanced on the partition columns first: the
        adaptive planner splits hot days and merges small ones, so every day
        is written as a few right-sized files instead of one file per task.
        ``balanced`` rows lie so already and are written where they are.
        """
        build = f"{BUILD}={uuid.uuid4().hex}"
        if not partition_by:
            df.write.parquet(f"{path}/{build}")
            return [build]
        rows = df if balanced else df.hint("rebalance", *partition_by)
        rows.write.partitionBy(*partition_by).parquet(f"{path}/{build}")
        fs, p = _hadoop_path(self.spark, f"{path}/{build}")
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return [f"{build}/{n}" for n in sorted(names) if "=" in n]

    def exists(self, namespace: str, table: str) -> bool:
        return self._state(namespace, table) is not None

    def read(self, namespace: str, table: str) -> DataFrame:
        state = self._state(namespace, table)
        path = self.path(namespace, table)
        if state is None:
            raise MissingTableError(f"table {namespace}.{table} does not exist at {path}")
        schema = T.StructType.fromJson(state["schema"])
        if not state["folders"]:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", path)
        return rows.parquet(*[f"{path}/{f}" for f in state["folders"]]).select(*schema.names)

    def create(
        self, namespace: str, table: str, schema: T.StructType, partition_by: str | list[str] = ()
    ) -> DataFrame:
        """Create an empty table; one that exists keeps its rows and columns."""
        path = self.path(namespace, table)
        number, state = self._latest(path)
        if state is None or state.get("dropped"):
            self._publish(path, number, _table_state(schema, _names(partition_by), []))
        return self.read(namespace, table)

    def drop(self, namespace: str, table: str) -> None:
        """Drop a table; no error if there is none. Its files stay for those who still read them."""
        path = self.path(namespace, table)
        number, state = self._latest(path)
        if state is not None and not state.get("dropped"):
            self._publish(path, number, {"dropped": True})

    def overwrite(
        self,
        df: DataFrame,
        namespace: str,
        table: str,
        partition_by: str | list[str] = (),
        balanced: bool = False,
    ) -> DataFrame:
        """Replace a table, columns included, and return it as stored.

        Here and in the other writes, ``balanced`` tells that the rows come
        rebalanced by the partition columns, so that they need not be moved again.
        """
        path, by = self.path(namespace, table), _names(partition_by)
        number, _ = self._latest(path)
        self._publish(path, number, _table_state(df.schema, by, self._write(df, path, by, balanced)))
        return self.read(namespace, table)

    def append(
        self,
        df: DataFrame,
        namespace: str,
        table: str,
        partition_by: str | list[str] = (),
        batch: int | None = None,
        balanced: bool = False,
    ) -> DataFrame:
        """Add rows to a table, created if missing, and return it.

        The rows must have the table's columns. With ``batch``, the number of
        a stream's micro-batch, a batch that was added before is left out.
        """
        path = self.path(namespace, table)
        number, state = self._latest(path)
        if state is None or state.get("dropped"):
            state = _table_state(df.schema, _names(partition_by), [])
        if batch is not None and batch <= state.get("batch", -1):
            return self.read(namespace, table)
        stored = {f["name"]: f["type"] for f in state["schema"]["fields"]}
        given = {f["name"]: f["type"] for f in df.schema.jsonValue()["fields"]}
        if given != stored:
            raise ValueError(f"columns {given} do not fit {namespace}.{table}, which has {stored}")
        added = self._write(df.select(*stored), path, state["partition_by"], balanced)
        state = state | {"folders": state["folders"] + added}
        self._publish(path, number, state if batch is None else state | {"batch": batch})
        return self.read(namespace, table)

    def replace_partitions(
        self,
        df: DataFrame,
        namespace: str,
        table: str,
        partition_by: str,
        emptied: Iterable = (),
        batch: int | None = None,
        balanced: bool = False,
    ) -> DataFrame:
        """Replace the partitions that ``df`` has rows of, and empty those of the values ``emptied``.

        Other partitions keep their files. A missing table is created. With
        ``batch``, the number of a stream's micro-batch, a batch that was
        written before changes nothing.
        """
        path = self.path(namespace, table)
        number, state = self._latest(path)
        known = {} if state is None or state.get("dropped") else state
        old, last = known.get("folders", []), known.get("batch", -1)
        if batch is not None and batch <= last:
            return self.read(namespace, table)
        if old and state["partition_by"] != [partition_by]:
            raise ValueError(f"{namespace}.{table} is not partitioned by {partition_by}")
        new = self._write(df, path, [partition_by], balanced)
        gone = {f.split("/")[1] for f in new} | {f"{partition_by}={v}" for v in emptied}
        kept = [f for f in old if f.split("/")[1] not in gone]
        state = _table_state(df.schema, [partition_by], kept + new)
        self._publish(path, number, state | {"batch": last if batch is None else batch})
        return self.read(namespace, table)


def _names(columns: str | Iterable[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _table_state(schema: T.StructType, partition_by: list[str], folders: list[str]) -> dict:
    fields = [T.StructField(f.name, f.dataType) for f in schema]
    return {"schema": T.StructType(fields).jsonValue(), "partition_by": partition_by, "folders": folders}
