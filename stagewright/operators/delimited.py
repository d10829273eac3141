"""Parse CSV files that each have their own header.

Spark's CSV source applies one schema to all files and provides no line numbers, but these input
files vary in column order, case and count. Quoted fields are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    get,
    greatest,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from stagewright.operators.joins import enrich, anti_join
from stagewright.sources.scratch import Workspace

_LINES_PER_CHUNK = 2000


def is_valid_utf8_content() -> Column:
    """Check whether a file's `content` is valid UTF-8."""
    return is_valid_utf8(col("content").cast("string"))


def split_decodable(
    parts: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the parts of files that are entirely valid UTF-8, and the paths of all other files."""
    invalid_paths = workspace.store(
        parts.filter(~is_valid_utf8_content().eqNullSafe(True))
        .select("path")
        .distinct()
    )
    return anti_join(parts, invalid_paths, ["path"]), invalid_paths


def prepend_headers(parts: DataFrame) -> DataFrame:
    """Prepend the file header to line-aligned parts so that each can be parsed independently.

    `skipped_lines` is the number of lines between the header and the part in the original file.
    """
    text = col("content").cast("string")
    records_before = col("records_before")
    headers = parts.filter((records_before == 0) & ~col("is_last")).select(
        "path", substring_index(text, "\n", 1).alias("header")
    )
    continuation_parts = enrich(parts.filter(records_before > 0), headers, ["path"])
    # Restore the line feed at each split point to keep CRLF line endings intact.
    content = concat_ws("\n", "header", text, when(~col("is_last"), ""))
    return (
        parts.filter(records_before == 0)
        .unionByName(continuation_parts, allowMissingColumns=True)
        .select(
            "path",
            "modified_ts",
            greatest(records_before - 1, lit(0)).cast("int").alias("skipped_lines"),
            content.cast("binary").alias("content"),
        )
    )


def parse_delimited_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each valid UTF-8 file into one row per non-empty line after the header.

    Returns `path`, `modified_ts`, `line_no`, `well_formed` and each of `columns` as a string.
    Header matching ignores case, surrounding spaces and leading underscores. A field is null if it
    is blank, the file lacks the column, or the line's field count differs from the header's.
    """
    text = regexp_replace(col("content").cast("string"), r"\A\uFEFF", "")
    decoded_files = files.filter(is_valid_utf8_content()).withColumn(
        "lines", split(text, r"\r?\n")
    )
    header_names = transform(split(col("lines")[0], ","), _normalize_column_name)
    positions = array(
        *[array_position("names", name).cast("int") - 1 for name in columns]
    )
    skipped_lines = col("skipped_lines") if "skipped_lines" in files.columns else lit(0)
    files_with_headers = decoded_files.withColumn("names", header_names).select(
        "path",
        "modified_ts",
        "lines",
        skipped_lines.alias("skipped"),
        size("names").alias("width"),
        positions.alias("positions"),
    )
    lines = _explode_lines(files_with_headers).filter(
        (col("line_no") > 1) & (col("line") != "")
    )
    is_well_formed = size("fields") == col("width")
    fields = [
        when(is_well_formed, nullif(trim(get("fields", col("positions")[i])), lit("")))
        for i in range(len(columns))
    ]
    return lines.withColumn("fields", split("line", ",")).select(
        "path",
        "modified_ts",
        (col("line_no") + col("skipped")).alias("line_no"),
        is_well_formed.alias("well_formed"),
        *[field.alias(name) for field, name in zip(fields, columns)],
    )


def _normalize_column_name(name: Column) -> Column:
    return lower(regexp_replace(trim(name), r"\A_+", ""))


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode `lines` into `line` and `line_no` rows, repartitioning large files across tasks."""
    chunk_starts = sequence(lit(1), size("lines"), lit(_LINES_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("lines", start, lit(_LINES_PER_CHUNK))
    )
    partitioned_df = (
        files.select("*", posexplode(chunks).alias("chunk_no", "chunk"))
        .drop("lines")
        .repartition("path", "chunk_no")
    )
    line_no = col("chunk_no") * _LINES_PER_CHUNK + col("index") + 1
    lines = partitioned_df.select("*", posexplode("chunk").alias("index", "line"))
    return lines.withColumn("line_no", line_no).drop("chunk_no", "chunk", "index")
