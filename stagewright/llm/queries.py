"""Report queries that run the operators with production settings on a directory of corpus tables.

It contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `NAME.parquet`.
"""

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    url_decode,
)

from stagewright.llm.clustering import cluster_vectors, quantise_embeddings
from stagewright.llm.decontamination import find_contamination
from stagewright.llm.line_duplicates import remove_duplicate_lines
from stagewright.llm.minhash import DocumentSimilarity
from stagewright.llm.mixing import MixSettings, plan_mix
from stagewright.llm.near_duplicates import group_near_duplicates
from stagewright.llm.packing import pack_documents, explode_sequence_pieces
from stagewright.llm.prefix_trie import build_trie
from stagewright.llm.quality_classifier import train_classifier
from stagewright.llm.quality_rules import evaluate_quality
from stagewright.llm.repeated_passages import remove_repeated_passages
from stagewright.llm.text_encoder import TextEncoder
from stagewright.llm.token_counts import Vocabulary, count_tokens
from stagewright.llm.url_filters import ALLOW, BLOCK, build_rule_index, apply_url_rules
from stagewright.llm.warc import PAGE_ID_FIELD, read_records, write_archives
from stagewright.sources.scratch import create_scratch_folder
from stagewright.sources.warehouse import Warehouse

QUALITY_SCORE_THRESHOLD = 0.7
MIX_SETTINGS = MixSettings(budget=1.5, max_repeats=2)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]
# Host, path and verdict.
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table."""
    return Warehouse(spark, data_dir).read_as_stored(name)


def get_tokenizer_path(name: str) -> str:
    """Resolve a file name against the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_weight() -> Column:
    """Assign `SOURCE_WEIGHTS` round-robin to sources sorted by code point, nulls last."""
    return lit(SOURCE_WEIGHTS)[col("rank") % len(SOURCE_WEIGHTS)]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and score each document. A quarter of the labels are `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    classifier = train_classifier(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory and read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(
        pages, create_scratch_folder(spark), datetime.now(timezone.utc)
    )

    def parse_page_id(fields_column: str) -> Column:
        decoded_id = url_decode(col(fields_column)[PAGE_ID_FIELD.lower()])
        return decoded_id.cast(pages.schema["page_id"].dataType)

    return read_records(archives).select(
        parse_page_id("fields").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("original_fields").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, DocumentSimilarity(shingle_words=4)).drop("doc")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and summarise each document's removed and retained bytes."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_index(rules)).drop("url")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words taken from each document for a data mix 1.5 times the corpus size."""
    mix = plan_mix(
        read_table(spark, data_dir, "documents"), source_weight(), MIX_SETTINGS
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents")
    return remove_duplicate_lines(docs).drop("doc")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count subword tokens per document, using the vocabulary in TOKENIZER_DIR by default."""
    vocabulary = Vocabulary.from_ranks(
        ranks_path or get_tokenizer_path(VOCABULARY_FILE)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid embeddings to 16 clusters over three iterations and report the inertia."""
    vectors = quantise_embeddings(
        read_table(spark, data_dir, "embeddings"), dimensions=64, scale=64
    )
    clustering = cluster_vectors(vectors)
    centroid_csv = concat_ws(",", col("centroid").cast("array<string>"))
    clusters = clustering.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clustering.clusters.select(F.sum("inertia")).scalar().alias("inertia"),
        sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    assignments = clustering.members.join(broadcast(clusters), "cluster")
    return assignments.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    encoder = TextEncoder(tokenizer_path or get_tokenizer_path(TOKENIZER_FILE))
    sequences = pack_documents(read_table(spark, data_dir, "documents"), encoder)
    checksum = crc32("ids").alias("ids_crc32")
    return explode_sequence_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shared_prefixes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return every node of the conversations' prefix trie, counting each text byte as a token."""
    trie = build_trie(turns, conv_ids)
    return trie.nodes.join(trie.end_digests(), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved_bytes").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )
