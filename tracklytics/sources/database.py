"""JDBC database access, with parallel reads and writes from the executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tracklytics.sources.dialects import DIALECTS, Dialect, TableLayout

SETTINGS_PREFIX = "spark.tracklytics.jdbc."
DEFAULT_CONNECTIONS = 8

# A SQL string, or a tuple of SQL followed by its string bind parameters.
Statement = str | tuple[str, ...]

_ROWS_PER_BATCH = 10_000


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a plain identifier that is safe to interpolate in SQL, or raise."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain table name: {name!r}")
    return name


@dataclass(frozen=True)
class Database:
    """A JDBC client. ``properties`` holds connection properties such as ``user`` and ``password``.

    At most ``connections`` tasks use the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Create a client for ``url`` or ``spark.tracklytics.jdbc.url``, defaulting to `embedded`.

        Connection properties come from the settings with the same prefix.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        url = url or get_setting("url")
        if url is None:
            return cls.embedded(spark)
        settings = {name: get_setting(name) for name in ("user", "password", "driver")}
        properties = {
            name: value for name, value in settings.items() if value is not None
        }
        return cls(
            spark,
            url,
            properties,
            int(get_setting("connections") or DEFAULT_CONNECTIONS),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database, visible only to this process, for local sessions."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Executors can't reach an embedded database. Set {SETTINGS_PREFIX}url."
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
        )

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect used for writes. Reads work with any JDBC source."""
        subprotocol = self.url.split(":")[1]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"Only {sorted(DIALECTS)} databases can be written, not {subprotocol}."
            )
        return DIALECTS[subprotocol]

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table or aliased subquery, in parallel given an integer ``partition_column``."""
        options = {"url": self.url, "dbtable": table, "fetchsize": _ROWS_PER_BATCH}
        if partition_column is not None:
            column = validate_identifier(partition_column)
            min_val, max_val = self._numbers(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
            options |= {
                "partitionColumn": column,
                "lowerBound": min_val,
                "upperBound": max_val + 1,
                "numPartitions": self.connections,
            }
        return (
            self.spark.read.format("jdbc").options(**options, **self.properties).load()
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table`` in parallel. Task retries may insert duplicate rows."""
        writer = df.write.options(
            numPartitions=self.connections, batchsize=_ROWS_PER_BATCH
        )
        writer.jdbc(
            self.url, validate_identifier(table), "append", dict(self.properties)
        )

    @contextmanager
    def staged(self, df: DataFrame, layout: TableLayout) -> Iterator[str]:
        """Load ``df`` into a temporary staging table and yield a deduplicated subquery over it.

        ``df`` must have the layout's columns and a unique ``row_no``, which distinguishes
        identical input rows from duplicates inserted by task retries after executor loss.
        """
        dialect = self.dialect
        table = f"staging_{uuid.uuid4().hex}"
        column_defs = [
            f"{col.name} {dialect.staging_type(col, layout)}" for col in layout.schema
        ]
        select_list = ", ".join(
            dialect.from_staging(col, layout) for col in layout.schema
        )
        self.execute(f"CREATE TABLE {table} ({', '.join(column_defs)}, row_no BIGINT)")
        try:
            self.append(df.select(*layout.schema.names, "row_no"), table)
            source = table
            if self._numbers(f"SELECT COUNT(*) FROM {table}") != [df.count()]:
                self.execute(
                    f"ALTER TABLE {table} ADD COLUMN copy_no {dialect.counter}"
                )
                dedup_query = (
                    f"SELECT MIN(copy_no) AS first_no FROM {table} GROUP BY row_no"
                )
                source = f"({dedup_query}) AS firsts JOIN {table} ON copy_no = first_no"
            yield f"(SELECT {select_list}, row_no FROM {source})"
        finally:
            self.execute(f"DROP TABLE {table}")

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), table, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == table:
                    return True
            return False

    def nullable_columns(self, table: str) -> dict[str, bool]:
        """Map each lowercase column name in the table to its nullability."""
        query = f"SELECT * FROM {validate_identifier(table)} WHERE 1 = 0"
        with self._transaction() as connection:
            metadata = connection.createStatement().executeQuery(query).getMetaData()
            indices = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i).lower(): bool(metadata.isNullable(i))
                for i in indices
            }

    def execute(self, *statements: Statement) -> None:
        """Run ``statements`` in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                sql, *params = (statement,) if isinstance(statement, str) else statement
                with closing(connection.prepareStatement(sql)) as prepared:
                    for index, param in enumerate(params, 1):
                        prepared.setString(index, param)
                    prepared.execute()

    def _numbers(self, query: str) -> list[int]:
        """Run a single-row aggregate query and return its values as integers, with 0 for null."""
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            if name == "driver":
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                    value
                )
            else:
                properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                # Rollback fails on a broken connection; don't let that mask the original error.
                with suppress(Py4JJavaError):
                    connection.rollback()
                raise
