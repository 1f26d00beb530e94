"""Shared test helpers: DuckDB views over Parquet tables and order-insensitive result comparison."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeslice.catalogue import Query, plain_sql
from spokeslice.sources.tables import SCHEMAS


def get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def expected_result(query: Query, data_dir: str) -> pa.Table:
    """Run the query's reference SQL in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(plain_sql(query)).to_arrow_table()


def read_parquet_records(path: Path | str) -> list[dict]:
    """Read a Parquet file or directory into a list of dicts without using Spark."""
    return pq.read_table(path).to_pylist()


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, records: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys become null). ``schema`` is DDL or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    rows = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(arrow_schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records),
        StructType.fromDDL(SCHEMAS.get(schema, schema)),
    )


def _sort_key(row: Sequence) -> tuple:
    """Return a key that sorts by non-float values first, so floating-point error cannot misalign compared rows."""
    non_floats = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    floats = [
        (True, 0) if math.isnan(value) else (False, round(value, 6))
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], non_floats, floats


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 2e-9
) -> None:
    """Assert that ``result`` contains exactly the expected rows, including duplicates, in any order."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_rows(actual, collect_rows(expected))


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after AQE, including subqueries, with nodes in pre-order."""

    def seq_to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def flatten_plan(node) -> list[str]:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = [*seq_to_list(node.children()), *seq_to_list(node.subqueries())]
        return [
            node.simpleString(100),
            *[line for child in children for line in flatten_plan(child)],
        ]

    df.collect()
    return "\n".join(flatten_plan(df._jdf.queryExecution().executedPlan()))


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return df.where(udf(increment_counter, "boolean").asNondeterministic()())
