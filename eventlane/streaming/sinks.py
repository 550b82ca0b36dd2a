"""Sinks for micro-batches that stay correct when a batch is replayed.

After a failure Spark may run the last micro-batch again with the same batch
id.  Every sink here writes a batch to a place named by its batch id, so a
replay overwrites instead of duplicating; readers resolve the current content
(the latest row per key, or the newest row by some order).  External systems
(Kafka, a relational database, a key-value store, a search index) are reached
through clients whose connection settings come from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"
# An id that no batch reaches.
NEVER = 2**62
# Batches after which a keyed table's whole content is stored again.
SNAPSHOT_EVERY = 20


def stored_batches(spark: SparkSession, path: str, folders: str = "") -> DataFrame | None:
    """What the micro-batches so far have written, or None before the first;
    ``folders`` is a pattern of folders in ``path`` to read alone.  Any other
    failure to read is an error, never an empty table."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/{folders}" if folders else path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@dataclass(frozen=True)
class BatchTable:
    """A table that receives one folder per micro-batch (append semantics)."""

    path: str

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        rows = stored_batches(spark, self.path)
        return spark.createDataFrame([], schema) if rows is None else rows.drop(BATCH)


@dataclass(frozen=True)
class NewestTable:
    """A keyed table where a row replaces the stored one only when it is newer
    by ``order``; an older or replayed row never wins.

    Every SNAPSHOT_EVERY batches the content is stored as a whole; a reader
    takes the latest such snapshot and the batches after it, so that reading
    doesn't slow down with the number of past batches.
    """

    path: str
    keys: Sequence[str]
    order: Sequence[str]

    def write(self, batch: DataFrame, batch_id: int) -> None:
        BatchTable(self.path).write(batch, batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            content = self._content(batch.sparkSession, batch_id, batch_id - 1)
            BatchTable(self._snapshots).write(content, batch_id)

    @property
    def _snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def _content(self, spark: SparkSession, last_batch: int, last_snapshot: int) -> DataFrame | None:
        at = (last_snapshot + 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY - 1
        if last_batch < NEVER - 1 and at >= 0:  # a batch lists and reads no more than the snapshot before it and what came since
            snapshot = stored_batches(spark, self._snapshots, f"{BATCH}={at}")
            since = ",".join(str(k) for k in range(at + 1, last_batch + 1))
            rows = stored_batches(spark, self.path, f"{BATCH}={{{since}}}") if since else None
            if snapshot is not None:
                return newest_per_key(snapshot if rows is None else rows.unionByName(snapshot), self.keys, self.order)
        rows, snapshots = stored_batches(spark, self.path), stored_batches(spark, self._snapshots)
        if rows is None:
            return None
        rows = rows.where(F.col(BATCH) <= last_batch)
        if snapshots is not None:
            latest = snapshots.where(F.col(BATCH) <= last_snapshot).agg(F.max(BATCH)).first()[0]
            if latest is not None:
                rows = rows.where(F.col(BATCH) > latest).unionByName(snapshots.where(F.col(BATCH) == latest))
        return newest_per_key(rows, self.keys, self.order)

    def read(self, spark: SparkSession, schema: StructType, before: int = NEVER) -> DataFrame:
        """The content, or what it was ``before`` a batch."""
        content = self._content(spark, before - 1, before - 1)
        return spark.createDataFrame([], schema) if content is None else content


class UpsertTable(NewestTable):
    """A keyed table: each micro-batch upserts rows by ``keys``.

    A batch holds at most one row per key and stores full values (totals, not
    deltas), so replaying a batch leaves the content unchanged.  The content
    is the row of the latest batch per key; keys absent from later batches
    keep their earlier row.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        super().__init__(path, keys, [BATCH])


def newest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (used for "newer wins" merges)."""
    cols = [c for c in rows.columns if c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return latest.select("_row.*")


# ---------------------------------------------------------------- clients used from executors

class KeyValueClient:
    """What a key-value store client offers the sink: a bulk ``set`` and ``close``."""

    def set_many(self, pairs: list[tuple[str, str]]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class SearchIndexClient:
    """A search index client: bulk index of (id, document) and ``close``."""

    def index_many(self, docs: list[tuple[str, dict]]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


def write_key_values(batch: DataFrame, key: str, value: str,
                     client_factory: Callable[[], KeyValueClient], chunk: int = 1000) -> None:
    """SET key value for every row, one client per partition, in chunks.

    The batch should hold the latest value per key; the client is always
    closed, also when a write fails.
    """
    def per_partition(rows: Iterable):
        client = client_factory()
        try:
            buffer = []
            for row in rows:
                buffer.append((row[key], row[value]))
                if len(buffer) >= chunk:
                    client.set_many(buffer)
                    buffer = []
            if buffer:
                client.set_many(buffer)
        finally:
            client.close()

    batch.select(key, value).foreachPartition(per_partition)


def write_documents(batch: DataFrame, doc_id: str, client_factory: Callable[[], SearchIndexClient],
                    bulk_size: int = 500) -> None:
    """Bulk-index every row as a document under a deterministic id, so a
    replayed batch overwrites the same documents."""
    fields = [c for c in batch.columns if c != doc_id]

    def per_partition(rows: Iterable):
        client = client_factory()
        try:
            buffer = []
            for row in rows:
                buffer.append((row[doc_id], {f: row[f] for f in fields}))
                if len(buffer) >= bulk_size:
                    client.index_many(buffer)
                    buffer = []
            if buffer:
                client.index_many(buffer)
        finally:
            client.close()

    batch.foreachPartition(per_partition)


# ---------------------------------------------------------------- relational database and topics

def upsert_statement(url: str, table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """SQL that moves staged rows into a table with a unique key, in the words
    of the database that the JDBC URL names.  At least one column is no key."""
    names, others = ", ".join(columns), [c for c in columns if c not in keys]
    staged = f"SELECT {', '.join('s.' + c for c in columns)} FROM {staging} s"
    kind = url.split(":")[1]
    if kind in ("mysql", "mariadb"):
        return (f"INSERT INTO {table} ({names}) {staged} "
                f"ON DUPLICATE KEY UPDATE {', '.join(f'{c} = s.{c}' for c in others)}")
    if kind == "postgresql":
        return (f"INSERT INTO {table} ({names}) {staged} "
                f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {', '.join(f'{c} = EXCLUDED.{c}' for c in others)}")
    end = ";" if kind == "sqlserver" else ""  # which that database requires and others refuse
    return (f"MERGE INTO {table} t USING {staging} s ON ({' AND '.join(f't.{k} = s.{k}' for k in keys)}) "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in others)} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({', '.join('s.' + c for c in columns)}){end}")


# Column types by database.  Text that is part of a key is compared byte by byte, with
# trailing spaces, so that texts which differ only in case or spaces keep rows of their own.
_COLUMN_TYPES = {
    "mysql": {"text": "VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin", "timestamp": "DATETIME(6)", "bigint": "BIGINT", "double": "DOUBLE"},
    "mariadb": {"text": "VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_nopad_bin", "timestamp": "DATETIME(6)", "bigint": "BIGINT", "double": "DOUBLE"},
    "postgresql": {"text": 'TEXT COLLATE "C"', "timestamp": "TIMESTAMP", "bigint": "BIGINT", "double": "DOUBLE PRECISION"},
}


def create_statement(url: str, table: str, columns: dict[str, str], keys: Sequence[str]) -> str | None:
    """SQL that creates a table with a unique key unless it exists; None for
    databases whose tables must be created beforehand."""
    types = _COLUMN_TYPES.get(url.split(":")[1])
    if types is None:
        return None
    body = ", ".join(f"{name} {types[kind]}{' NOT NULL' if name in keys else ''}" for name, kind in columns.items())
    return f"CREATE TABLE IF NOT EXISTS {table} ({body}, PRIMARY KEY ({', '.join(keys)}))"


def _execute(spark: SparkSession, url: str, properties: dict, statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()


def create_keyed_table(spark: SparkSession, url: str, table: str, columns: dict[str, str], keys: Sequence[str], properties: dict) -> None:
    statement = create_statement(url, table, columns, keys)
    if statement:
        _execute(spark, url, properties, statement)


def jdbc_upsert(batch: DataFrame, url: str, table: str, keys: Sequence[str], staging: str,
                properties: dict) -> None:
    """Upsert a micro-batch into a relational table over JDBC.

    The batch (one row per key, full values) is written to a staging table by
    the executors, then one statement updates matching rows and inserts the
    rest.  Replays are harmless because values are totals.
    """
    batch.write.mode("overwrite").jdbc(url, staging, properties=properties)
    _execute(batch.sparkSession, url, properties, upsert_statement(url, table, staging, batch.columns, keys))


def write_kafka(batch: DataFrame, bootstrap_servers: str, topic: str, **options) -> None:
    """Publish rows with a ``value`` (and optional ``key``) column to Kafka."""
    writer = batch.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
