"""Test helpers for comparing results and manually driving streaming queries."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from clicktide.sources.tables import SCHEMAS, table_path
from clicktide.streaming.clock import END_OF_INPUT
from clicktide.streaming.queries import RESULTS, Outputs, drain


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(table_path(data_dir, name)))
        return conn.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, sql))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as plain tuples. Timestamps become epoch microseconds, since some exceed Python's datetime range."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
            for column in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))
    return [_normalize_value(row) for row in result]


def assert_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    if missing or extra:
        raise AssertionError(
            f"{len(missing)} missing: {missing[:3]!r:.600}; {len(extra)} extra: {extra[:3]!r:.600}"
        )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema} differs from {expected.schema}"
    assert_rows(actual, expected)


class ManualStream:
    """A file-based streaming source whose input is controlled by the test."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        folder.mkdir()
        self._folder = folder
        self.stream = spark.readStream.schema(
            f"{schema}, {END_OF_INPUT} boolean"
        ).parquet(str(folder))
        self._schema = to_arrow_schema(self.stream.schema)

    def send(self, *rows: Sequence) -> None:
        self._write([(*row, False) for row in rows])

    def end(self) -> None:
        self._write(
            [
                (
                    *(
                        pa.scalar(0).cast(dtype).as_py()
                        for dtype in self._schema.types[:-1]
                    ),
                    True,
                )
            ]
        )

    def _write(self, rows: list[Sequence]) -> None:
        records = [dict(zip(self._schema.names, row, strict=True)) for row in rows]
        staging_path = self._folder / "_next"
        pq.write_table(pa.Table.from_pylist(records, self._schema), staging_path)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


class RestartingJob:
    """A streaming job that restarts on every step, so each step also tests checkpoint recovery."""

    def __init__(
        self, spark: SparkSession, folder: Path, start: Callable[[str], StreamingQuery]
    ) -> None:
        self.folder = folder
        self._start = start
        self.outputs = Outputs(spark, str(folder))

    def step(self, output: str = RESULTS) -> DataFrame:
        """Process all available input and return all rows written to ``output`` so far."""
        self.process()
        return self.outputs.read(output)

    def process(self) -> None:
        drain(self._start(str(self.folder)))

    @contextmanager
    def running(self) -> Iterator[Callable[[], None]]:
        """Run a single query without restarts and yield a function that processes all available input."""
        query = self._start(str(self.folder))
        try:
            yield query.processAllAvailable
        finally:
            query.stop()
