"""Serialize rows as JSON objects, SQL value tuples and multi-row upsert statements."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    lit,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

# By default Spark omits null fields, truncates timestamps to milliseconds, and parses malformed or
# very long strings as null.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def serialize_row(columns: Sequence[str], indented: bool = False) -> Column:
    """Serialize the columns as a JSON object that round-trips exactly through `deserialize_row`."""
    options = {**LOSSLESS_JSON_OPTIONS, "pretty": str(indented).lower()}
    return to_json(struct(*map(named_column, columns)), options)


def deserialize_row(json_col: Column | str, schema: StructType) -> Column:
    """Parse the output of `serialize_row` into a struct. Malformed JSON fails the job."""
    return from_json(json_col, schema, LOSSLESS_JSON_OPTIONS)


def named_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sql_literal(column: str) -> Column:
    """Format a value as a quoted MySQL literal, or bare NULL. The string 'NULL' stays quoted."""
    escaped = regexp_replace(col(column).cast("string"), r"['\\]", "$0$0")
    return coalesce(concat(lit("'"), escaped, lit("'")), lit("NULL"))


def sql_tuple(columns: Sequence[str], template: str | None = None) -> Column:
    """Format the columns as `('a','b',NULL)`, or using a `template` with one `%s` per column."""
    literals = [sql_literal(column) for column in columns]
    if template:
        return format_string(template, *literals)
    return concat(lit("("), concat_ws(",", *literals), lit(")"))


@dataclass(frozen=True)
class UpsertStatement:
    """A multi-row MySQL upsert that inserts `columns` or, on conflict, updates `update_columns`."""

    table: str
    columns: Sequence[str]
    update_columns: Sequence[str]

    @property
    def head(self) -> str:
        """The `INSERT INTO ... VALUES` prefix that precedes the value tuples."""
        return f"INSERT INTO {self.table} ({', '.join(self.columns)}) VALUES "

    @property
    def tail(self) -> str:
        """The `ON DUPLICATE KEY UPDATE` clause that follows the value tuples."""
        assignments = ", ".join(
            f"{name} = VALUES({name})" for name in self.update_columns
        )
        return f" ON DUPLICATE KEY UPDATE {assignments};"

    def render(self, tuples: Column) -> Column:
        """Build the full statement from an array of `sql_tuple` strings."""
        return concat(lit(self.head), array_join(tuples, ","), lit(self.tail))
