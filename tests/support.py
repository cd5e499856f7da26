"""Helpers for building small test tables and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stewardry.catalog import prepend_shared_sql
from stewardry.schemas import TABLES

ROLE_IDS = {
    "System Administrator": 1,
    "Contact Administrator": 2,
    "Survey Administrator": 3,
    "Report Administrator": 4,
    "Survey Editor": 5,
    "Respondent": 6,
    "Report Viewer": 7,
    "Translator": 8,
}

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

at = datetime.fromisoformat


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with its declared schema from dicts or tuples of leading columns."""
    schema = to_arrow_schema(TABLES[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    unknown_columns = {column for record in records for column in record} - set(
        schema.names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all tables as Parquet and return the directory path.

    Omitted tables are empty, except ``app_roles``, which defaults to the standard roles.
    """
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault(
        "app_roles", [(role_id, name) for name, role_id in ROLE_IDS.items()]
    )
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def make_reply(
    reply_id: int, resource: str, body=None, status: int | None = 200, **columns
) -> dict:
    """Build an ``api_replies`` row, serializing the body as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    metadata = {
        "reply_id": reply_id,
        "resource": resource,
        "received_at": at("2024-05-01"),
    }
    return {**metadata, "http_status": status, "body": body_text, **columns}


def page(reply_id: int, resource: str, *items, **columns) -> dict:
    """Build an ``api_replies`` row for a valid page with the given items."""
    return make_reply(reply_id, resource, {"items": list(items)}, **columns)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement).arrow())


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared SQL definitions prepended and return its rows."""
    return _to_tuples(run_sql(data_dir, prepend_shared_sql(query)))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        _to_hashable(row)
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Convert rows to a multiset of nested tuples, ignoring order but preserving duplicates."""
    if isinstance(rows, DataFrame):
        return Counter(
            _to_tuples((rows.select(*columns) if columns else rows).toArrow())
        )
    return Counter(map(_to_hashable, rows))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type)


def assert_equals_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert [*map(_normalize_type, actual.schema.types)] == [
        *map(_normalize_type, expected.schema.types)
    ]
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected
    ), f"surplus {unexpected[:3]!s:.900}, missing {missing[:3]!s:.900}"
    assert not missing, f"missing {missing[:3]!s:.900}"


def get_run_output_path(output_dir: str, name: str) -> Path:
    """Return the path of the named output from the latest run."""
    return max((Path(output_dir) / "runs").iterdir()) / name


def figures(output_dir: str) -> dict:
    """Load the JSON report from the latest run."""
    return json.loads(get_run_output_path(output_dir, "report.json").read_text())


def read_part_files(folder: Path | str) -> str:
    """Concatenate the text of a directory's part files in filename order."""
    parts = sorted(Path(str(folder).removeprefix("file:")).glob("part-*"))
    return "".join(part.read_text() for part in parts)


def read_json_lines(folder: Path | str) -> list[dict]:
    """Read the records from all JSON part files under a directory without Spark."""
    parts = sorted(Path(folder).rglob("part-*.json"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def read_pending_requests(
    output_dir: str, *fields: str, outbox: str = "outbox"
) -> list[tuple]:
    """Read pending requests as a non-Spark sender would, returning sorted tuples of ``fields``."""
    root = Path(output_dir, outbox)
    table_dirs = json.loads(max(root.glob("_snapshots/*.json")).read_text())["tables"]
    parts = [
        part
        for name in table_dirs.get("withdrawn", [])
        for part in root.glob(f"{name}/part-*")
    ]
    withdrawn_keys = {line for part in parts for line in part.read_text().splitlines()}
    return sorted(
        tuple(row[name] for name in fields)
        for request_dir in table_dirs["requests"]
        for row in read_json_lines(root / request_dir)
        if f"{row['plan']} {row['request_id']}" not in withdrawn_keys
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
