"""Document keys and helpers for joining operator results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, xxhash64


def document_key() -> Column:
    """Build the non-null join key `doc` from `doc_id` and a text hash. It sorts by `doc_id`."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and `text` of every row."""
    return docs.select(document_key(), text_or_empty())


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Inner-join `results` to the input rows on `doc`, and deduplicate on that key.

    Input columns are nested in a `row` struct so that they cannot collide with result columns.
    """
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    return results.dropDuplicates(["doc"]).join(keyed_df, "doc").dropDuplicates(["doc"])


def filter_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one unmodified input row for each `doc` key in `keys_df`."""
    return join_results(docs, keys_df.select("doc")).select("row.*")
