"""Helpers for building small test tables and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicrec.sources.schemas import TABLE_SCHEMAS


def create_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def write_shop_tables(folder, **tables):
    """Write all shop tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def _sort_rows(rows):
    return sorted(
        rows, key=lambda row: [(v is not None, v) for v in row if type(v) is not float]
    )


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def collect_sorted_rows(df):
    """Collect a DataFrame as tuples, sorted by their non-float values with nulls first."""
    return _sort_rows(_to_tuples(df.toArrow()))


def run_sql(data_dir, sql):
    """Run a DuckDB query against the shop tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir, sql):
    return _sort_rows(_to_tuples(run_sql(data_dir, sql)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, allowing for floating-point rounding error."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, _sort_rows(expected), strict=True):
        if row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if type(v) is float else v
                for v in expected_row
            ]
            assert list(row) == approx_row


def assert_matches_sql(actual, data_dir, sql):
    """Assert that an Arrow table has the same columns, non-nested types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    flat_columns = [
        field.name for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    assert (
        actual.select(flat_columns).schema.types
        == expected.select(flat_columns).schema.types
    )
    assert_same_rows(_sort_rows(_to_tuples(actual)), list(_to_tuples(expected)))


@contextmanager
def run_queries_concurrently(spark, queries, data_dir):
    """Run queries in a thread pool and yield a function that waits for a query's Arrow table."""
    pool = ThreadPoolExecutor(5)
    futures = {
        q: pool.submit(lambda query: query(spark, data_dir).toArrow(), q)
        for q in queries
    }
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)


def read_part_file_lines(folder):
    """Return the lines of each part file in a Spark output directory."""
    parts = sorted(Path(folder).glob("part-*"))
    return [part.read_bytes().decode().split("\n")[:-1] for part in parts]


def list_shuffle_files(spark):
    """Return the shuffle data files that a local Spark session has on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for folder in local_dirs
        for file in Path(str(folder)).glob("*/shuffle_*.data")
    }


class SimulatedInterruption(Exception):
    """Raised by tests to simulate a job being interrupted before it completes."""
