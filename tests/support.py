"""Helpers for writing small input tables and comparing results against DuckDB."""

import json
import math
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.schemas import TableSpec

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(seconds: float = 0, *, days: int = 0, hours: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-03-04 00:00 UTC."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(
        days=days, hours=hours, seconds=seconds
    )


def deliver(data_dir: Path, spec: TableSpec, rows: Sequence[dict]) -> None:
    """Append a Parquet file to an input table, with omitted columns set to null. Streams read files in write order."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(spec.ddl))),
        temp_path,
    )
    os.utime(temp_path, (at(file_index).timestamp(),) * 2)
    temp_path.rename(table_dir / f"part-{file_index:04d}.parquet")


def remove_last_checkpoint_commit(root: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    for commits_dir in Path(root).glob("**/checkpoints/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def create_df(spark: SparkSession, ddl: str, rows: Sequence[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def query_tables(data_dir: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            if table_path.stem in sql:
                connection.sql(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql``, allowing one trailing processing-time column."""
    expected, actual = query_tables(data_dir, sql), df.toArrow()
    if actual.column_names[expected.num_columns :] in (["etl_time"], ["update_time"]):
        assert actual.column(expected.num_columns).null_count == 0
        actual = actual.remove_column(expected.num_columns)
    assert actual.column_names == expected.column_names
    assert [_normalized_type_name(field) for field in actual.schema] == [
        _normalized_type_name(field) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        assert actual_row == expected_row or all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_read_by(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and count the rows read from files, using an event log in ``log_dir`` (must not exist yet)."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _task_metrics(spark, action, log_dir)
    )


def rows_shuffled_by(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and count the shuffle records written. See ``rows_read_by`` for ``log_dir``."""
    tasks = _task_metrics(spark, action, log_dir)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def bytes_shuffled_by(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and count the shuffle bytes written. See ``rows_read_by`` for ``log_dir``."""
    tasks = _task_metrics(spark, action, log_dir)
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def rows_written_by(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Run ``action`` and count the rows written to files. See ``rows_read_by`` for ``log_dir``."""
    return sum(
        task["Output Metrics"]["Records Written"]
        for task in _task_metrics(spark, action, log_dir)
    )


def _task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    log_dir.mkdir(parents=True)
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as event_log:
        tasks = [
            json.loads(line)
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
    return [task["Task Metrics"] for task in tasks if "Task Metrics" in task]


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    if isinstance(value, dict):
        return (1, [_sort_key(field) for field in value.values()])
    return (0, 0) if value is None else (1, value)


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _normalized_type_name(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
