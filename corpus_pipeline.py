"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve the input columns, including extra columns of any name, and
deduplicate rows on id and text. The last stage would sample each duplicate row separately.
Empty input produces empty output, and nulls are handled as described in `stagewright.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    octet_length,
    regexp_count,
    when,
)

from stagewright.llm.corpus import join_results, filter_documents
from stagewright.llm.decontamination import find_contamination
from stagewright.llm.expressions import WORD_PATTERN
from stagewright.llm.line_duplicates import remove_duplicate_lines
from stagewright.llm.mixing import plan_mix
from stagewright.llm.near_duplicates import group_near_duplicates
from stagewright.llm.quality_rules import QualityRules, evaluate_quality
from stagewright.llm.queries import MIX_SETTINGS, read_table, source_weight
from stagewright.sources.scratch import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or outliers in their language and source."""
    return filter_documents(docs, evaluate_quality(docs).filter("kept"))


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and update `n_chars`.

    A document is dropped if this removes at least half of its bytes or leaves it too short for the
    quality rules. Only a fragment of such a near-duplicate remains, which no later stage detects.
    """
    results = remove_duplicate_lines(docs).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    deduped_text = when(col("n_removed") > 0, col("text")).alias("shortened")
    text = coalesce("shortened", "row.text")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    is_fragment = (2 * octet_length("shortened") <= octet_length("row.text")) | (
        regexp_count("shortened", lit(WORD_PATTERN)) < QualityRules().min_words
    )
    joined_df = join_results(docs, results.select("doc", deduped_text))
    filtered_df = joined_df.filter(isnull("shortened") | ~is_fragment)
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    return filter_documents(docs, group_near_duplicates(docs).filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents(docs, contamination_df.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled passage, with its `doc_id`, shard position and `text`."""
    return plan_mix(docs, source_weight(), MIX_SETTINGS).passages(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.discard(previous_docs)
    return docs
