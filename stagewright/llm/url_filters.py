"""Match URLs against allow and block rules stored in memory-mapped arrays of sorted hashes.

Spark builds the arrays, one file per shard of the key space, and distributes them to executors. All
tasks on a machine share one copy through the OS page cache, so millions of rules use no heap memory
and the input pages are never shuffled.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    xxhash64,
)

from stagewright.llm.expressions import ascii_lower
from stagewright.llm.files import create_file
from stagewright.sources.scratch import create_scratch_folder

ALLOW, BLOCK = "allow", "block"
# Must match the seed of Spark's xxhash64, which generates the stored keys.
_HASH_SEED = 42
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class RuleIndex:
    """Metadata that executors use to locate indexed rules. Create it with `build_rule_index`."""

    files: Mapping[int, str]
    shards: int
    key_shift: int
    longest_host: int


def build_rule_index(
    rules: DataFrame, shards: int = 16, key_bits: int = 64
) -> RuleIndex:
    """Index rules with `host`, `path` and `verdict` columns for use in this Spark application.

    Paths must start with `/`; a null or empty path matches every URL on the host. Rules with a
    missing host, an invalid path or a verdict other than allow or block are ignored. Block takes
    precedence when duplicate rules conflict. Each shard is built by a single task, so use one shard
    per few million rules.
    """
    spark = rules.sparkSession
    folder = create_scratch_folder(spark)
    index_id = uuid.uuid4().hex
    key = shiftright(xxhash64("entry"), 64 - key_bits)
    entries = _entries(rules).withColumns({"key": key, "shard": pmod(key, lit(shards))})

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        name = f"url-rules-{index_id}-{shard}.arrow"
        sorted_rows = rows.select(["key", "entry", "verdict", "path_lengths"]).sort_by(
            "key"
        )
        with create_file(f"{folder}/{name}") as stream:
            with pa.ipc.new_file(stream, sorted_rows.schema) as writer:
                writer.write_table(sorted_rows.combine_chunks())
        max_length = pc.max(rows["host_length"]).as_py()
        return pa.table(
            {"shard": [shard], "name": [name], "longest_host": [max_length]}
        )

    manifest_schema = "shard long, name string, longest_host long"
    manifest = (
        entries.groupBy("shard").applyInArrow(write_shard, manifest_schema).collect()
    )
    for file in manifest:
        spark.sparkContext.addFile(f"{folder}/{file.name}")
    max_host_length = max((file.longest_host for file in manifest), default=0)
    return RuleIndex(
        {f.shard: f.name for f in manifest}, shards, 64 - key_bits, max_host_length
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the matching `rule` and its `verdict`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. If no rule matches, `rule`
    is null and the verdict is `default`. Host matching is ASCII case-insensitive; paths are
    compared exactly. A null URL, or one without `://`, has an empty host and path. Each row is
    evaluated independently on its full URL, regardless of length, and empty input gives empty
    output. Existing columns with any of the four output names are overwritten.
    """

    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        rules = _MemoryMappedRules(index)
        for hosts, paths in batches:
            yield rules.decide(_as_bytes(hosts), _as_bytes(paths))

    host = ascii_lower(_extract_url_part(1))
    path = _extract_url_part(2)
    decision = arrow_udf(match_rules, "rule string, verdict string")(host, path)
    verdict = coalesce(decision["verdict"], lit(default))
    return pages.withColumns(
        {"host": host, "path": path, "rule": decision["rule"], "verdict": verdict}
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _entries(rules: DataFrame) -> DataFrame:
    """Build one index entry per rule, plus one per host listing the path lengths of its rules."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )

    def build_entry(text: Column, verdict: Column, path_length: Column) -> Column:
        return struct(
            text.alias("entry"), verdict.alias("verdict"), path_length.alias("length")
        )

    rule_entry = build_entry(concat(host, path), col("verdict"), lit(None))
    host_entry = build_entry(host, lit(None), octet_length(path))
    return (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .select(
            octet_length(host).alias("host_length"),
            inline(array(rule_entry, host_entry)),
        )
        .groupBy(col("entry").cast("binary").alias("entry"))
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("length").alias("path_lengths"),
            F.max("host_length").alias("host_length"),
        )
    )


class _MemoryMappedRules:
    """A task-local, zero-copy view of the memory-mapped index files."""

    def __init__(self, index: RuleIndex):
        self._index = index
        self._shards = {
            shard: pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
            for shard, name in index.files.items()
        }

    def decide(self, hosts: list[bytes], paths: list[bytes]) -> pa.StructArray:
        """Return the longest matching rule and its verdict for each host and path.

        Each batch takes two lookups: first the domains that have rules, then their candidate paths.
        """
        domains = {host: self._domains(host) for host in set(hosts)}
        path_lengths = self._look_up(set().union(*domains.values()), "path_lengths")
        candidates = [
            [
                domain + path[:n]
                for domain in domains[host]
                for n in path_lengths.get(domain, ())
            ]
            for host, path in zip(hosts, paths)
        ]
        verdicts = self._look_up(set().union(*candidates), "verdict")
        rules = [
            max(filter(verdicts.get, entries), key=len, default=None)
            for entries in candidates
        ]
        columns = [
            pa.array(rules, pa.string()),
            pa.array(map(verdicts.get, rules), pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    def _domains(self, host: bytes) -> list[bytes]:
        """Return the host and parent domains short enough to have a rule, longest first."""
        suffix = (b"." + host)[-self._index.longest_host - 1 :]
        labels = suffix.split(b".")[1:]
        return [b".".join(labels[start:]) for start in range(len(labels))]

    def _look_up(self, entries: set[bytes], column: str) -> dict:
        """Map each entry to its stored `column` value, omitting entries not in the index."""
        hashes = (xxhash.xxh64_intdigest(entry, _HASH_SEED) for entry in entries)
        keys = (
            np.fromiter(hashes, np.uint64, len(entries)).view(np.int64)
            >> self._index.key_shift
        )
        entry_array = pa.array(list(entries), pa.binary())
        matches = {}
        for shard_id, shard in self._shards.items():
            probes = np.flatnonzero(keys % self._index.shards == shard_id)
            shard_keys = shard["key"].to_numpy()
            slots, ends = (
                shard_keys.searchsorted(keys[probes], side)
                for side in ("left", "right")
            )
            # Entries with the same key are adjacent; compare full strings to resolve collisions.
            while (is_active := slots < ends).any():
                probes, slots, ends = (
                    probes[is_active],
                    slots[is_active],
                    ends[is_active],
                )
                rows = shard.take(slots)
                rows = rows.filter(pc.equal(rows["entry"], entry_array.take(probes)))
                matches.update(zip(rows["entry"].to_pylist(), rows[column].to_pylist()))
                slots = slots + 1
        return matches
