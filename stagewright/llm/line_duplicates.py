"""Removing lines that repeat across a corpus, exactly or nearly.

Equal lines are reduced to their first occurrence. The distinct ones get MinHash signatures of all
their character shingles, and those that agree in a band of the signature are compared on their full
sets. Union-find joins similar lines into components, of which the earliest line stays.

Everything is done with built-in functions, unless the caller asks for the `vectorised` form. That
hands the work per character and per band to NumPy, and leaves the linking and union-find the same.
"""

import random
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_union,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    encode,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stagewright.llm.components import find_component_roots
from stagewright.llm.corpus import select_keyed_texts
from stagewright.llm.expressions import bind, index_range
from stagewright.llm.line_signatures import LineHasher
from stagewright.llm.linking import (
    BLOCK_BYTES,
    SimilarityComparator,
    find_similar_pairs,
)
from stagewright.llm.repeated_keys import find_duplicate_postings
from stagewright.llm.shared_keys import find_shared_postings
from stagewright.operators.skew import splittable_join
from stagewright.session import defaults
from stagewright.sources.scratch import Workspace, materialise

# Shingles are cut from this encoding, in which a position is found without reading up to it.
_ENCODING, _CHARACTER_BYTES = "UTF-16LE", 2
_SHINGLES_PER_ROW = 32
_SMALL_TILE_MAX_LINES = 12
# The scratch tables hold ids and hashes, for which Parquet would build dictionaries in vain.
_SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineSimilarity:
    """When two lines are near duplicates, and the banding that finds them.

    They are if their sets of `shingle_chars` consecutive UTF-16 characters have a Jaccard
    similarity of at least `min_percent`. A pair with similarity s shares a band with a probability
    of about 1 - (1 - s ** `band_size`) ** `bands`: by default 0.995 at 0.8, and 0.99998 at 0.9.
    """

    shingle_chars: int = 8
    min_percent: int = 80
    bands: int = 10
    band_size: int = 4

    @property
    def shingle_bytes(self) -> int:
        """The length of an encoded shingle."""
        return self.shingle_chars * _CHARACTER_BYTES


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_bytes: int = BLOCK_BYTES,
    vectorised: bool = False,
) -> DataFrame:
    """Per row: `doc`, `doc_id`, `n_lines`, `n_removed` and the `text` that is left.

    Lines end at a line feed and are compared as they are; one that is shorter than a shingle
    matches only its exact copies. Of each component the line in the document with the smallest id
    stays, and within a document the earliest. Lines without a word always stay and are not counted,
    so a null or empty text gives an empty one.

    The `vectorised` form needs Python workers, and much less processor time. Its hash functions are
    different, so the two forms may differ in the rare similar pairs that share no band.
    """
    texts = select_keyed_texts(docs)
    signed, comparison = (
        _prepare_lines_numpy if vectorised else _prepare_lines_native
    )(texts, similarity)
    with Workspace(docs.sparkSession) as work, defaults(
        docs.sparkSession, _SCRATCH_WRITE_OPTIONS
    ):
        lines = work.store(signed)
        keyed = lines.withColumnRenamed("bands", "keys")
        if vectorised:
            postings = find_shared_postings(keyed, lines.count() * similarity.bands)
        else:
            postings = find_duplicate_postings(keyed)
        candidates = work.store(_sharing_a_band(work.store(postings)))
        items = work.store(_with_content(candidates, lines, texts))
        links = find_similar_pairs(items, comparison, work, block_bytes)
        kept = materialise(
            _select_surviving_lines(lines, items, find_component_roots(links, work))
        )

    def rebuild(all_lines: Column) -> Column:
        numbers = coalesce("line_numbers", array())

        def result(blank: Column) -> Column:
            staying = transform(
                sort_array(concat(numbers, blank)), lambda n: all_lines[n]
            )
            n_lines = (F.size(all_lines) - F.size(blank)).cast("long")
            return struct(
                n_lines.alias("n_lines"),
                (n_lines - F.size(numbers)).alias("n_removed"),
                concat_ws("\n", staying).alias("text"),
            )

        all_numbers = index_range(F.size(all_lines))
        return bind(F.filter(all_numbers, lambda n: ~_has_word(all_lines[n])), result)

    rebuilt = inline(array(bind(_split_lines(), rebuild)))
    return texts.join(kept, "doc", "left").select("doc", "doc.doc_id", rebuilt)


def _prepare_lines_native(
    texts: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, SimilarityComparator]:
    """The distinct lines with their bands, and the way to compare them."""
    elements = array_distinct(_shingles(col("content"), similarity)).alias("elements")
    comparison = SimilarityComparator(
        similarity.min_percent,
        sets=lambda items: items.select("id", elements),
        confirm=lambda tiles: _verify_pairs(tiles, similarity),
        search=lambda tiles: _search_tiles(tiles, similarity),
    )
    return _with_lsh_bands(_get_distinct_lines(texts), similarity), comparison


def _prepare_lines_numpy(
    texts: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, SimilarityComparator]:
    """As `_built_in`. Lines are signed where they are read, so only their bands are shuffled."""
    hasher = LineHasher(**asdict(similarity))

    def shingle_sets(items: DataFrame) -> DataFrame:
        lines = items.select("id", "content")
        return lines.mapInArrow(hasher.hashed_sets, "id long, elements array<long>")

    def search(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(hasher.search, "id long, other long")

    line = StructType.fromDDL(
        "line_no int, digest0 long, digest1 long, bands array<long>"
    )
    signed = (
        texts.withColumn("text", col("text").cast("binary"))
        .mapInArrow(hasher.sign, StructType([texts.schema["doc"], *line]))
        .groupBy("digest0", "digest1")
        .agg(
            F.min(struct("doc", "line_no")).alias("place"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        .select(monotonically_increasing_id().alias("id"), "place", "copies", "bands")
    )
    return signed, SimilarityComparator(
        similarity.min_percent, shingle_sets, confirm=search, search=search
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _has_word(line: Column) -> Column:
    """Most lines show it by their first byte, which spares decoding them for the pattern."""
    return (line >= "!") | line.rlike(r"\S")


def _encode_line(line: Column) -> Column:
    return encode(make_valid_utf8(line), _ENCODING)


def _last_shingle_offset(encoded: Column, similarity: LineSimilarity) -> Column:
    """The byte at which the last shingle of an encoded line starts, counting from 1."""
    return greatest(length(encoded) - similarity.shingle_bytes + 1, lit(1))


def _shingle_hash(encoded: Column, start: Column, similarity: LineSimilarity) -> Column:
    return xxhash64(substring(encoded, start, similarity.shingle_bytes))


def _shingles(line: Column, similarity: LineSimilarity) -> Column:
    def hashes(encoded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_offset(encoded, similarity), lit(_CHARACTER_BYTES)
        )
        return transform(
            starts, lambda start: _shingle_hash(encoded, start, similarity)
        )

    return bind(_encode_line(line), hashes)


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Each distinct `line`, by a 128-bit digest, with its first `place` and its `copies`."""
    lines = texts.select("doc", posexplode(_split_lines()).alias("line_no", "line"))
    digest = [xxhash64(lit(seed), "line").alias(f"digest{seed}") for seed in range(2)]
    return (
        lines.filter(_has_word(col("line")))
        .groupBy(digest)
        .agg(
            F.min(struct("doc", "line_no")).alias("place"),
            count("*").alias("copies"),
            first("line").alias("line"),
        )
    )


def _with_lsh_bands(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """For each distinct line: an `id`, its `place` and `copies`, and a hash of each of its `bands`.

    Lambdas over arrays are interpreted, which is several times too slow for every character of a
    corpus. So a line becomes rows of several shingles each, whose minima an aggregate takes in
    generated code. The rows of a line stay in its task, as they are grouped by its digest again.
    """
    carried = [name for name in lines.columns if name != "line"]
    encoded = col("encoded")
    start = col("start")
    last = col("last")
    stride = _SHINGLES_PER_ROW * _CHARACTER_BYTES
    # Columns that cannot be null keep the generated code short enough for the JVM to compile.
    piece = coalesce(
        substring(encoded, start, stride + similarity.shingle_bytes), lit(b"")
    )
    end = coalesce(last - start + 1, lit(1))
    pieces = (
        lines.select(*carried, _encode_line(col("line")).alias("encoded"))
        .withColumn("last", _last_shingle_offset(encoded, similarity))
        .withColumn("start", explode(sequence(lit(1), last, lit(stride))))
        .select(*carried, piece.alias("piece"), end.alias("end"))
    )
    hashes = {
        f"hash{at}": _shingle_hash(col("piece"), least(lit(at), "end"), similarity)
        for at in range(1, stride, _CHARACTER_BYTES)
    }
    shingles = pieces.withColumns(hashes)
    masks = random.Random(0)

    def coordinate() -> Column:
        """Flipping the bits of a mask of its own puts the hashes' upper halves in another order."""
        mask = (masks.getrandbits(32) - 2**31) << 32
        flipped = ", ".join(f"{name} ^ {mask}L" for name in hashes)
        return shiftright(F.min(expr(f"least({flipped})")), 32).cast("int")

    bands = [
        xxhash64(*[coordinate() for _ in range(similarity.band_size)])
        for _ in range(similarity.bands)
    ]
    signed = shingles.groupBy(carried).agg(array(bands).alias("bands"))
    return signed.select(
        monotonically_increasing_id().alias("id"), "place", "copies", "bands"
    )


def _sharing_a_band(postings: DataFrame) -> DataFrame:
    """The lines that share a band with another, and as their `keys` the groups that they are in.

    Near copies share many bands. Bands with the same members lead to the same pairs, so they get
    one key, a hash of these members.
    """
    members = bit_xor(xxhash64("id")).alias("members")
    buckets = (
        postings.groupBy("key")
        .agg(count("*").alias("size"), members)
        .filter("size > 1")
    )
    return (
        splittable_join(postings, buckets, ["key"], "inner")
        .groupBy("id")
        .agg(collect_set("members").alias("keys"), F.sum("size").alias("company"))
    )


def _with_content(
    candidates: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    centrality = (col("company") + col("copies")).alias("centrality")
    wanted = (
        candidates.join(lines.drop("bands"), "id")
        .groupBy("place.doc")
        .agg(
            collect_list(struct("id", "keys", centrality, "place.line_no")).alias(
                "wanted"
            )
        )
    )

    def fetch(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda x: x.withField("content", all_lines[x["line_no"]])
        )

    holders = wanted.join(texts, "doc").dropDuplicates(["doc"])
    found = holders.select("doc", inline(bind(_split_lines(), fetch)))
    return found.withColumn("bytes", octet_length("content").cast("long"))


def _verify_pairs(tiles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """The links from left lines to the one on the right.

    Lines get rows of their own, since set operations are far quicker outside a lambda. A union
    lists a line's own shingles first, so the place of a mark before the anchor's gives their count.
    """
    anchor = col("right")[0]
    mark = lit(0).cast("long")
    anchor_set = array_distinct(_shingles(anchor["content"], similarity)).alias(
        "anchor"
    )
    anchors = tiles.select("left", anchor["label"].alias("other"), anchor_set)
    lines = anchors.select("other", "anchor", inline_outer("left"))
    marked = concat(array(mark), "anchor")
    lines = lines.withColumn(
        "both", array_union(_shingles(col("content"), similarity), marked)
    )
    together = F.size("both").cast("long") - 1
    common = array_position("both", mark) - 1 + F.size("anchor") - together
    link = when(100 * common >= similarity.min_percent * together, array("other"))
    # A filter in place of this generator would be moved before the sets, and compute them again.
    return lines.select("id", explode(link).alias("other"))


def _search_tiles(tiles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """The links in each tile, from a left line to each other label with a similar right line.

    A tiny tile has too few pairs to share any work, so these are confirmed one by one.
    """
    is_tiny = F.size("left") + F.size("right") <= _SMALL_TILE_MAX_LINES
    others = tiles.filter(is_tiny).withColumn("other", explode("right"))
    partners = F.filter("left", lambda item: _is_candidate_pair(item, col("other")))
    pairs = others.select(partners.alias("left"), array("other").alias("right"))
    confirmed = _verify_pairs(pairs.filter(F.size("left") > 0), similarity)
    return confirmed.union(
        _search_tiles_by_reference(tiles.filter(~is_tiny), similarity)
    )


def _is_candidate_pair(item: Column, other: Column) -> Column:
    """Whether two lines share a key but not a label. A mirrored tile has each pair once."""
    return (
        (~col("is_mirrored") | (other["id"] > item["id"]))
        & (item["label"] != other["label"])
        & arrays_overlap(item["keys"], other["keys"])
    )


def _search_tiles_by_reference(
    tiles: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """`_search` in tiles of at least three lines.

    A tile's lines are much alike, so each set is held as the shingles that it has `extra` to, and
    is `missing` from, a reference set. Two sets differ in exactly the shingles in which these much
    smaller parts do. The reference is what two of three of the lines have.
    """
    everyone = concat("left", "right")

    def majority(sets: Column) -> Column:
        either = array_intersect(sets[2], concat(sets[0], sets[1]))
        return array_union(array_intersect(sets[0], sets[1]), either)

    def reduced(side: str) -> Column:
        def parts(shingles: Column) -> Column:
            pair = shingles, col("reference")
            return array(array_except(*pair), array_except(*pair[::-1]))

        def content(both: Column) -> Column:
            size = (F.size("reference") + F.size(both[0]) - F.size(both[1])).cast(
                "long"
            )
            return struct(
                size.alias("size"), both[0].alias("extra"), both[1].alias("missing")
            )

        def with_parts(item: Column) -> Column:
            shingles = _shingles(item["content"], similarity)
            return item.withField("content", bind(bind(shingles, parts), content))

        return transform(side, with_parts)

    def links(right: Column) -> Column:
        left = when(col("is_mirrored"), right).otherwise(reduced("left"))
        return flatten(
            transform(left, lambda x: _links(x, right, similarity.min_percent))
        )

    first_sets = transform(
        F.slice(everyone, 1, 3), lambda x: _shingles(x["content"], similarity)
    )
    reference = bind(first_sets, majority)
    found = inline(bind(reduced("right"), links))
    return tiles.withColumn("reference", reference).select(found).toDF("id", "other")


def _links(item: Column, others: Column, min_percent: int) -> Column:
    def add_label(labels: Column, other: Column) -> Column:
        is_new_link = (
            ~array_contains(labels, other["label"])
            & _is_candidate_pair(item, other)
            & _is_similar(item["content"], other["content"], min_percent)
        )
        return when(is_new_link, array_append(labels, other["label"])).otherwise(labels)

    labels = aggregate(others, array().cast("array<long>"), add_label)
    return transform(labels, lambda label: struct(item["id"], label))


def _is_similar(one: Column, other: Column, min_percent: int) -> Column:
    """The Jaccard similarity of two sets with n elements together, d unshared, is (n-d) / (n+d)."""
    extra, missing = ((one[part], other[part]) for part in ("extra", "missing"))

    def suffices(common: Column) -> Column:
        unshared = (sum(map(F.size, extra + missing)) - 2 * common).cast("long")
        return (100 + min_percent) * unshared <= (100 - min_percent) * (
            one["size"] + other["size"]
        )

    # Two upper bounds spare most pairs the intersections.
    most_extra, most_missing = (least(*map(F.size, pair)) for pair in (extra, missing))
    return (
        suffices(most_extra + most_missing)
        & (suffices(most_missing) | arrays_overlap(*extra))
        & suffices(F.size(array_intersect(*extra)) + F.size(array_intersect(*missing)))
    )


def _select_surviving_lines(
    lines: DataFrame, items: DataFrame, roots: DataFrame
) -> DataFrame:
    """For each `doc`, the `line_numbers` that stay. Only `items` can have lost to another line."""
    members = roots.union(roots.select(col("root").alias("id"), "root").distinct())
    linked = items.join(members, "id").select(
        "root", struct("doc", "line_no").alias("place")
    )
    earliest = linked.groupBy("root").agg(F.min("place").alias("place"))
    earliest = earliest.withColumn("first", col("place.line_no"))
    numbers = collect_list("place.line_no")
    later = (
        linked.unionByName(earliest, allowMissingColumns=True)
        .groupBy("place.doc")
        .agg(array_except(numbers, collect_list("first")).alias("later"))
    )
    distinct = lines.groupBy("place.doc").agg(numbers.alias("numbers"))
    staying = coalesce(array_except("numbers", "later"), "numbers")
    return distinct.join(later, "doc", "left").select(
        "doc", staying.alias("line_numbers")
    )
