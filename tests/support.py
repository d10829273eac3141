"""Helpers for building small tables and comparing results."""

import itertools
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewright.schemas import INPUT_SCHEMAS
from stagewright.sources.storage import Storage


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, casting values to the schema. Missing columns are null."""
    arrow_schema = to_arrow_schema(schema)
    return pa.table(
        [
            pa.array([row.get(f.name) for row in rows]).cast(f.type)
            for f in arrow_schema
        ],
        arrow_schema,
    )


def make_dataframe(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, records(" ".join(schema.names), *rows)), schema
    )


def records(columns, *rows, **constants):
    """Convert tuples to dicts keyed by the space-separated `columns`, adding `constants` to each."""
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_warehouse(folder, **tables):
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def add_input_file(data_dir, name, rows):
    """Add a Parquet file to an input table stored as a directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[name], rows), table_dir / f"{file_index}.parquet"
    )


def write_tree(root, files):
    """Write a mapping of relative paths to bytes as a directory tree."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def query_duckdb(data_dir, query):
    """Run a DuckDB query over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).to_arrow_table()


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(result):
    """Return a Counter of rows for order-independent comparison.

    Decimals, dates and timestamps are converted to strings so expected rows can use string literals.
    """
    rows = result if isinstance(result, list) else collect_tuples(result)
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value if isinstance(value, int | bytes | None) else str(value)


def assert_rows(result, *expected):
    assert to_multiset(result) == to_multiset(list(expected))


def get_executed_plan(rows):
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def published_plans():
    """Capture the physical plans of writes to partitioned tables within the context."""
    plans, original_save = [], DataFrameWriter.save

    def record_and_save(writer, *args):
        if "part_key" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", record_and_save)
        yield plans


def count_rows_read(spark, action):
    """Run `action` and return the number of rows that Spark tasks read from files."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stage_input_counts():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    # Stages are listed newest first.
    last_stage_id, _ = next(iter_stage_input_counts(), (-1, 0))
    action()
    return sum(
        count
        for _, count in itertools.takewhile(
            lambda entry: entry[0] > last_stage_id, iter_stage_input_counts()
        )
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stop_before_change(number, or_just_after=False):
    """Inject a failure just before the job's `number`-th commit and assert that it is raised.

    At that point the data files are written, but the table does not reference them yet.
    If `or_just_after` is set, fail immediately after the commit instead.
    """
    original_create_text = Storage.create_text
    commit_counter = itertools.count(1)

    def create_or_fail(storage, path, text):
        is_new_table = Path(path).stem == "0" * 10
        should_fail = not is_new_table and next(commit_counter) == number
        if or_just_after or not should_fail:
            original_create_text(storage, path, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Storage, "create_text", create_or_fail)
        yield


@contextmanager
def stop_at_call(owner, name, number, counts=lambda *_: True):
    """Inject a failure on the `number`-th call to a method and assert that it is raised.

    Only calls whose positional arguments satisfy the `counts` predicate are counted.
    """
    original_method = getattr(owner, name)
    call_counter = itertools.count(1)

    def call_or_fail(*args, **kwargs):
        if counts(*args) and next(call_counter) == number:
            raise RuntimeError("stopped on purpose")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, call_or_fail)
        yield


def read_catalog_table(spark, table_name):
    """Read a catalog table from a new Spark session, bypassing all library code."""
    return spark.newSession().table(table_name)
