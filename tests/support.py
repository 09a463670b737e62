"""Helpers to write small test tables, query them with DuckDB and compare rows."""

import datetime
import importlib
import importlib.util
import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blogsieve.jobs import JOBS
from blogsieve.schemas import TABLE_SCHEMAS
from blogsieve.session import create_small_df

LARGE_SCALE_CONF = {
    "spark.blogsieve.broadcastBytes": "0",
    "spark.blogsieve.rowsPerSalt": "3",
    "spark.blogsieve.rowsPerVector": "15",
    "spark.blogsieve.shardEntries": "150",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_timestamp(hours: float = 0) -> datetime.datetime:
    """Return the timestamp ``hours`` hours after 2023-03-01 00:00 UTC."""
    return datetime.datetime(2023, 3, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hours
    )


def write_rows(path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **rows_by_table) -> str:
    """Write every table to ``folder``; tables that are not provided are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(
            Path(folder) / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def get_job_sql(job_name: str) -> str | None:
    """Return the DuckDB query from the job's companion ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def run_duckdb_query(folder, sql: str) -> list[dict]:
    """Run SQL in DuckDB with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def evaluate_expression(spark, expression, values, schema="value string") -> list:
    """Evaluate the expression for each input value or tuple of values, preserving input order."""
    rows = [
        (i, *(value if isinstance(value, tuple) else [value]))
        for i, value in enumerate(values)
    ]
    input_df = create_small_df(spark, rows, f"at int, {schema}").repartition(2)
    results = collect_dicts(input_df.select("at", expression).toDF("at", "result"))
    return [row["result"] for row in sorted(results, key=lambda row: row["at"])]


def list_data_files(folder) -> list[Path]:
    """List the data files under ``folder``, skipping hidden and metadata files."""
    return sorted(path for path in Path(folder).rglob("[!._]*") if path.is_file())


def read_json_lines(folder) -> list[dict]:
    texts = [path.read_text(encoding="utf-8") for path in list_data_files(folder)]
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    def is_float_valued(value) -> bool:
        return isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    values = [value for _, value in sorted(row.items())]
    return repr([v for v in values if not is_float_valued(v)]), [
        v for v in values if is_float_valued(v)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected: list[dict], tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(
            ({name: _normalize_value(v) for name, v in row.items()} for row in rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        if not all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ):
            raise AssertionError(f"got {actual_row}\nnot {expected_row}")
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]
