"""Upserting shipment records into a keyed table of a SQL database (PostgreSQL).

Spark's JDBC writer commits per task, so writing straight into the target
would make rows visible piecemeal. A load therefore has four statements
(``load_statements``): create the target if absent, create a staging table,
merge the staging rows into the target, drop the staging table. Between the
second and the third the executors fill the staging table in parallel. The
last two run in one transaction, so all incoming rows become visible together,
or none do.

Incoming rows must be deduplicated first: PostgreSQL rejects a statement
that updates one key twice. Table names are validated as identifiers, and
credentials travel only in the connection properties, never in SQL text or
logs. Connections use TLS (``sslmode=verify-full`` with the given CA).
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waybill.schemas import DATA_COLUMNS, KEY, SHIPMENT_COLUMNS

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,62}(\.[A-Za-z_][A-Za-z0-9_]{0,62})?$")
LONGEST_NAME = 63

# PostgreSQL column types of the shipment table, in table order.
PG_TYPES = {
    "topic": "TEXT NOT NULL",
    "partition_id": "INTEGER NOT NULL",
    "kafka_offset": "BIGINT NOT NULL",
    "kafka_timestamp": "TIMESTAMPTZ",
    "ingested_at": "TIMESTAMPTZ",
    "tracking_id": "TEXT",
    "event_message": "TEXT",
    "carrier": "TEXT",
    "item_list": "TEXT",
    "destination_code": "TEXT",
    "shipment_status": "TEXT",
    "raw_message": "TEXT NOT NULL",
    "message_size_bytes": "INTEGER",
    "loaded_at": "TIMESTAMPTZ NOT NULL DEFAULT NOW()",
}


def identifier(name: str) -> str:
    """The name if it is a plain (optionally schema-qualified) SQL identifier, else ValueError."""
    if not isinstance(name, str) or not _IDENT.fullmatch(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


def create_table_sql(table: str) -> str:
    """DDL for the shipment table with its primary key; a no-op if it exists."""
    cols = ",\n  ".join(f"{c} {PG_TYPES[c]}" for c in SHIPMENT_COLUMNS)
    return (
        f"CREATE TABLE IF NOT EXISTS {identifier(table)} (\n  {cols},\n"
        f"  PRIMARY KEY ({', '.join(KEY)})\n)"
    )


def create_staging_sql(staging: str) -> str:
    """DDL for a staging table with the shipment columns; fails if it exists, so two loads never share one."""
    cols = ",\n  ".join(f"{c} {PG_TYPES[c].split()[0]}" for c in SHIPMENT_COLUMNS)
    return f"CREATE TABLE {identifier(staging)} (\n  {cols}\n)"


def merge_sql(table: str, staging: str) -> str:
    """One statement publishing the staging rows: insert new keys, replace matched ones."""
    cols = ", ".join(SHIPMENT_COLUMNS)
    updates = ",\n  ".join(f"{c} = EXCLUDED.{c}" for c in DATA_COLUMNS + ["loaded_at"])
    return (
        f"INSERT INTO {identifier(table)} ({cols})\n"
        f"SELECT {cols} FROM {identifier(staging)}\n"
        f"ON CONFLICT ({', '.join(KEY)}) DO UPDATE SET\n  {updates}"
    )


@dataclass(frozen=True)
class Statement:
    """One SQL statement of a load: its place, what it does, its text, and the rows it affects."""

    step: int
    action: str
    statement: str
    affected: int


def load_statements(table: str, staging: str, rows: int) -> list:
    """The statements that publish ``rows`` staged rows in ``table``, in running order; none for no rows."""
    if not rows:
        return []
    texts = {
        "create_target": create_table_sql(table),
        "create_staging": create_staging_sql(staging),
        "merge": merge_sql(table, staging),
        "drop_staging": f"DROP TABLE {identifier(staging)}",
    }
    return [Statement(n, action, text, rows if action == "merge" else 0) for n, (action, text) in enumerate(texts.items(), 1)]


def staging_name(table: str) -> str:
    """A new staging table name beside ``table``, in its schema."""
    schema, _, name = identifier(table).rpartition(".")
    suffix = f"_staging_{uuid.uuid4().hex[:12]}"
    return f"{schema}{'.' if schema else ''}{name[: LONGEST_NAME - len(suffix)]}{suffix}"


class ConnectionProperties(dict):
    """JDBC connection properties whose printed form hides the password."""

    def __repr__(self):
        return repr({k: ("***" if k == "password" else v) for k, v in self.items()})

    __str__ = __repr__


def connection_properties(user: str, password: str, ca_file: str, driver: str = "org.postgresql.Driver") -> ConnectionProperties:
    """Properties for a TLS connection that verifies the server against ``ca_file``."""
    return ConnectionProperties(
        user=user, password=password, driver=driver, ssl="true", sslmode="verify-full", sslrootcert=ca_file
    )


def publish(statements: list, connect, fill) -> None:
    """Run a load's statements: create the tables, ``fill()`` the staging table, then merge and drop it in one transaction.

    ``connect()`` gives a new JDBC connection. If a step fails, the target
    keeps its rows and the staging table is dropped before the error goes on.
    """
    run = {s.action: s.statement for s in statements}
    _execute(connect, [run["create_target"], run["create_staging"]])
    try:
        fill()
        _execute(connect, [run["merge"], run["drop_staging"]])
    except Exception:
        _execute(connect, [run["drop_staging"]])
        raise


def _execute(connect, texts: list) -> None:
    """Run statements in one transaction."""
    conn = connect()
    try:
        conn.setAutoCommit(False)
        for text in texts:
            conn.createStatement().execute(text)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_via_jdbc(
    spark: SparkSession,
    incoming: DataFrame,
    url: str,
    table: str,
    properties: ConnectionProperties,
    batch_size: int = 1000,
    max_connections: int = 16,
    rows: int = None,
) -> bool:
    """Publish deduplicated shipment rows (with loaded_at) in ``table``, all in one transaction.

    ``rows`` is their number if known. Returns False, without connecting,
    when there is nothing to load.
    """
    staging = staging_name(table)
    statements = load_statements(table, staging, incoming.count() if rows is None else rows)
    if not statements:
        return False
    jvm = spark.sparkContext._jvm

    def connect():
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(url, props)

    def fill():
        writer_props = dict(properties, batchsize=str(batch_size), numPartitions=str(max_connections))
        incoming.select(*SHIPMENT_COLUMNS).write.jdbc(url, staging, mode="append", properties=writer_props)

    publish(statements, connect, fill)
    return True
