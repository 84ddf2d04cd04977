"""JDBC access to a relational database: SQL statements, bulk loads and parallel scans.

Bulk data is always transferred between the executors and the database. The driver runs only short statements.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.constraints import conform_to_schema
from freshet.schemas import TableSpec
from freshet.session import is_local

URL_SETTING = "spark.freshet.database.url"
EMBEDDED_URL = "jdbc:derby:memory:freshet_{};create=true"
ROWS_PER_FLUSH = 1000
BYTES_PER_FLUSH = 10_000_000
ROWS_PER_FETCH = 10_000
DERBY_MAX_PRECISION = 31
# Upper bound on the serialized size of a numeric or date/time value.
_FIXED_VALUE_BYTES = 40


@dataclass(frozen=True)
class Database:
    """JDBC connection details. The JDBC driver JAR must be on the classpath of all Spark processes."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession, embedded_id: str = "") -> "Database":
        """Return the database configured by ``spark.freshet.database.url``.

        In local mode, an unset URL falls back to Spark's embedded in-memory Derby, with one database
        per ``embedded_id``. Other processes cannot access it, so it cannot be used on a cluster.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url and not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(
            spark,
            url or EMBEDDED_URL.format(uuid.uuid5(uuid.NAMESPACE_URL, embedded_id).hex),
        )

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def number(self, query: str) -> int | None:
        """Run ``query`` and return its first value as an integer, or None if it is null or there are no rows."""
        values = self.texts(query)
        return int(values[0]) if values and values[0] is not None else None

    def texts(self, query: str) -> list[str | None]:
        """Run ``query`` and return its first column as strings. Intended for small result sets."""
        values = []
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            while result_set.next():
                values.append(result_set.getString(1))
        return values

    def has_table(self, table: str) -> bool:
        with self._transaction() as connection:
            # getTables treats the name as a LIKE pattern, so check each result for an exact match.
            matches = connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
            while matches.next():
                if matches.getString("TABLE_NAME") == table:
                    return True
        return False

    def column_definitions(self, spec: TableSpec) -> str:
        """Return the ``CREATE TABLE`` column definitions for ``spec``, using this database's types."""
        return ", ".join(
            f"{quote_identifiers(name)} {self._column_type(sql_type, name in spec.key)}"
            + (" NOT NULL" if name in spec.key else "")
            for name, sql_type in spec.types.items()
        )

    def create_table(self, table: str, spec: TableSpec) -> None:
        """Create ``table`` with its primary key if it does not exist."""
        if not self.has_table(table):
            columns = self.column_definitions(spec)
            primary_key = quote_identifiers(*spec.key)
            self.execute(
                f"CREATE TABLE {quote_identifiers(table)} ({columns}, PRIMARY KEY ({primary_key}))"
            )

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` from the executors. Each task flushes a batch as soon as it is full, with no delay."""
        writer = df.write.options(
            batchsize=compute_rows_per_flush(df), numPartitions=self.max_connections
        )
        writer.jdbc(self.url, quote_identifiers(table), "append", dict(self.properties))

    def scan(
        self, table: str, spec: TableSpec, split_column: str, num_partitions: int
    ) -> DataFrame:
        """Read ``table`` in up to ``num_partitions`` parallel ranges of the integer or string ``split_column``."""
        column = quote_identifiers(split_column)
        literal = text_literal if spec.types[split_column] == "string" else int
        bounds = [
            literal(bound)
            for bound in self.range_bounds(table, split_column, num_partitions)
        ]
        predicates = ["1 = 1"]
        if bounds:
            inner_predicates = [
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ]
            predicates = [
                f"{column} < {bounds[0]}",
                *inner_predicates,
                f"{column} >= {bounds[-1]}",
            ]
            if split_column not in spec.key:
                predicates.append(f"{column} IS NULL")
        # Without a fetch size, some databases send the entire result set before the first row is available.
        reader = self.spark.read.option("fetchsize", ROWS_PER_FETCH)
        df = reader.jdbc(
            self.url,
            quote_identifiers(table),
            predicates=predicates,
            properties=dict(self.properties),
        )
        return conform_to_schema(df, spec)

    def range_bounds(
        self, table: str, split_column: str, num_partitions: int
    ) -> list[str]:
        """Return partition bounds that split the table into ranges with equal row counts.

        Equal-width ranges between the minimum and maximum would be heavily skewed if the IDs have a
        large gap. One query finds all bounds in a single scan of the column's index.
        """
        if num_partitions <= 1:
            return []
        source = quote_identifiers(table)
        column = quote_identifiers(split_column)
        ordered = f"SELECT {column} FROM {source} WHERE {column} IS NOT NULL ORDER BY {column}"
        numbered = f'SELECT {column}, ROW_NUMBER() OVER () AS "place" FROM ({ordered}) in_order'
        stride = f"SELECT (COUNT({column}) + {num_partitions - 1:d}) / {num_partitions:d} FROM {source}"
        query = f'SELECT {column} FROM ({numbered}) numbered WHERE "place" > 1 AND MOD("place" - 1, ({stride})) = 0'
        return list(dict.fromkeys(self.texts(f"{query} ORDER BY {column}")))

    def _column_type(self, sql_type: str, is_key: bool) -> str:
        is_derby = self.url.startswith("jdbc:derby:")
        if sql_type == "string":
            return "VARCHAR(1000)" if is_key else "CLOB" if is_derby else "TEXT"
        if is_derby and (
            decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type)
        ):
            return f"DECIMAL({min(int(decimal_match[1]), DERBY_MAX_PRECISION)},{decimal_match[2]})"
        return "DOUBLE PRECISION" if sql_type == "double" else sql_type.upper()

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def quote_identifiers(*names: str) -> str:
    """Return ``names`` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)


def text_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def compute_rows_per_flush(df: DataFrame) -> int:
    """Return a batch size, capped at ``ROWS_PER_FLUSH``, that fits ``BYTES_PER_FLUSH`` at the maximum row size."""
    size_exprs = [
        (
            f"coalesce(octet_length(`{name}`), 0)"
            if sql_type == "string"
            else str(_FIXED_VALUE_BYTES)
        )
        for name, sql_type in df.dtypes
    ]
    max_row_bytes = df.selectExpr(f"max({' + '.join(size_exprs)})").first()[0] or 1
    return max(1, min(ROWS_PER_FLUSH, BYTES_PER_FLUSH // max_row_bytes))
