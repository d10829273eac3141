"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Each distinct shingle set is indexed under all its (coordinate, value) pairs. Two sets that collide
in at least T of K coordinates must co-occur in one of the K - T + 1 shortest posting lists of each.
Only that prefix is merged, which skips the long lists caused by common boilerplate. Candidate pairs
with at least T collisions are then verified against their full shingle sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from stagewright.llm.components import find_component_roots
from stagewright.llm.corpus import select_keyed_texts
from stagewright.llm.linking import (
    BLOCK_BYTES,
    SimilarityComparator,
    find_similar_pairs,
)
from stagewright.llm.minhash import DocumentSimilarity
from stagewright.operators.skew import splittable_join
from stagewright.sources.scratch import Workspace, materialise


def group_near_duplicates(
    docs: DataFrame,
    similarity: DocumentSimilarity = DocumentSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc`, `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace and compared after ASCII lowercasing. A text shorter than one
    shingle forms a single shingle, and a text without words matches nothing. Near duplicates are
    grouped into connected components, each identified by its smallest `doc_id`. Exactly one
    document per component is marked `kept`: the one with that id, or one of them if the id is shared.
    """
    texts = select_keyed_texts(docs)
    sketch_schema = StructType.fromDDL(
        "n_shingles long, digest binary, signature array<long>"
    )

    def build_shingle_sets(items: DataFrame) -> DataFrame:
        texts = items.select("id", "content.text")
        return texts.mapInArrow(similarity.hashed_sets, "id long, elements array<long>")

    def search_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(similarity.search, "id long, other long")

    with Workspace(docs.sparkSession) as workspace:
        schema = StructType([texts.schema["doc"], *sketch_schema])
        sketches = workspace.store(texts.mapInArrow(similarity.sketch, schema))
        distinct_sets = workspace.store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc").alias("doc"), first("signature").alias("signature"))
            .withColumn("id", monotonically_increasing_id())
        )
        prefixes = workspace.store(
            _compute_prefix_keys(distinct_sets, similarity.min_collisions)
        )
        items = workspace.store(_with_content(prefixes, distinct_sets, texts))
        comparator = SimilarityComparator(
            similarity.min_percent,
            build_shingle_sets,
            confirm=search_tiles,
            search=search_tiles,
        )
        roots = find_component_roots(
            find_similar_pairs(items, comparator, workspace, block_bytes), workspace
        )

        labelled = distinct_sets.join(roots, "id", "left").withColumn(
            "root", coalesce("root", "id")
        )
        canonical_docs = labelled.groupBy("root").agg(F.min("doc").alias("first"))
        canonical_by_digest = splittable_join(
            labelled, canonical_docs, ["root"], "inner"
        ).select("digest", "first")
        canonical_doc = coalesce("first", "doc")
        return materialise(
            splittable_join(sketches, canonical_by_digest, ["digest"], "left").select(
                "doc",
                "doc.doc_id",
                "n_shingles",
                canonical_doc["doc_id"].alias("component_id"),
                (canonical_doc == col("doc")).alias("kept"),
            )
        )


def _compute_prefix_keys(distinct_sets: DataFrame, min_collisions: int) -> DataFrame:
    """Return the prefix posting list `keys` for each set that can reach `min_collisions`.

    Singleton posting lists sort first in the prefix but yield no candidates, so they are omitted.
    """
    postings = distinct_sets.select(
        "id", posexplode("signature").alias("coordinate", "value")
    ).select("id", xxhash64("coordinate", "value").alias("key"))
    key_counts = (
        postings.groupBy("key").agg(count("*").alias("length")).filter("length > 1")
    )
    candidates = (
        splittable_join(postings, key_counts, ["key"], "inner")
        .groupBy("id")
        .agg(
            collect_list(struct("length", "key")).alias("lists"),
            F.sum("length").alias("centrality"),
        )
        .filter(size("lists") >= min_collisions)
    )
    prefix = F.slice(sort_array("lists")["key"], 1, size("lists") - min_collisions + 1)
    return candidates.select("id", prefix.alias("keys"), "centrality")


def _with_content(
    prefixes: DataFrame, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    candidates = prefixes.join(distinct_sets.select("id", "doc", "signature"), "id")
    return (
        candidates.join(texts, "doc")
        .dropDuplicates(["doc"])
        .select(
            *prefixes.columns,
            struct("signature", "text").alias("content"),
            octet_length("text").cast("long").alias("bytes"),
        )
    )
