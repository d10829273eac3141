"""Share one shuffle between a keyed merge and the partitioned write that follows it.

If a table's partition is determined by its key, each partition can be hash-bucketed by key into
slices of bounded size. A slice holds every row for its keys and belongs to a single partition, so
one task can merge it and write it as one file.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, create_map, expr, lit, pmod, xxhash64

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 1_000_000
# Hash buckets per partition for skew detection. A hot key's bucket is far larger than the mean.
_CELLS = 256
_SLICE_MARKER = "stagewright.slices"


@dataclass(frozen=True)
class Slices:
    """A hash partitioning on `keys`, with `counts` slices for each value of `partition_by`."""

    partition_by: str
    keys: Sequence[str]
    counts: Mapping[str, int]

    @classmethod
    def measure(
        cls,
        rows: DataFrame | None,
        partition_by: str,
        keys: Sequence[str],
        count_extra_rows: Callable[[Collection[str]], Mapping[str, int]] | None = None,
    ) -> "Slices | None":
        """Size the slices by scanning the keys. Return None if a hot key would overflow a slice.

        `count_extra_rows` receives the partitions found in `rows` and returns additional row counts
        for those and any other partitions. The extra rows are not scanned, so they must have no hot
        key. Pass None for `rows` if the callback supplies all the counts.
        """
        partition_stats = []
        if rows is not None:
            bucket = pmod(xxhash64(*keys), lit(_CELLS))
            bucket_counts = rows.groupBy(
                expr(partition_by).alias("partition"), bucket
            ).count()
            partition_stats = (
                bucket_counts.groupBy("partition")
                .agg(F.sum("count"), F.max("count"))
                .collect()
            )
        if any(
            max_bucket_size - size / _CELLS > ROWS_PER_SLICE
            for _, size, max_bucket_size in partition_stats
        ):
            return None
        row_counts = Counter(
            {partition: size for partition, size, _ in partition_stats}
        )
        row_counts.update(count_extra_rows(set(row_counts)) if count_extra_rows else {})
        slice_counts = {
            partition: math.ceil(total / ROWS_PER_SLICE)
            for partition, total in row_counts.items()
        }
        return cls(partition_by, [*keys], slice_counts) if slice_counts else None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Slices | None":
        """Return the slice layout from the column metadata, if it co-locates rows with equal `keys`."""
        markers = (
            field.metadata.get(_SLICE_MARKER)
            for field in rows.schema
            if field.name in keys
        )
        return next(
            (
                cls(**marker)
                for marker in markers
                if marker and {*marker["keys"]} <= {*keys}
            ),
            None,
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Store this layout in column metadata, so that a merge into `rows` uses and preserves it."""
        return rows.withMetadata(self.keys[0], {_SLICE_MARKER: asdict(self)})

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per slice, adding the slice id as `SLICE_COLUMN`."""
        map_entries, offset = [], 0
        for partition, count in sorted(self.counts.items()):
            map_entries += [lit(partition), array(lit(offset), lit(count))]
            offset += count
        slice_range = create_map(map_entries)[expr(self.partition_by)]
        slice_id = slice_range[0] + pmod(xxhash64(*self.keys), slice_range[1])
        return rows.withColumn(SLICE_COLUMN, slice_id.cast("int")).repartitionById(
            offset, SLICE_COLUMN
        )
