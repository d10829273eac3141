"""Count rows per partition with observed metrics, avoiding an extra scan."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, expr, when

_PARTITION_LABEL_COLUMN = "_tallied_partition"
_MAX_TRACKED_PARTITIONS = 1000


class PartitionRowCounter:
    """Count the rows for each value of `partition_by`, optionally only those matching a condition.

    Run an action that reads all of `self.rows` before calling `sizes`, which blocks until then.
    """

    def __init__(
        self, rows: DataFrame, partition_by: str, condition: Column | None = None
    ):
        self.partition_by = partition_by
        self._observation = Observation()
        label = (
            expr(partition_by)
            if condition is None
            else when(condition, expr(partition_by))
        )
        partition_names = collect_set(_PARTITION_LABEL_COLUMN).alias("names")
        top_counts = expr(
            f"approx_top_k({_PARTITION_LABEL_COLUMN}, {_MAX_TRACKED_PARTITIONS})"
        ).alias("largest")
        labelled = rows.withColumn(_PARTITION_LABEL_COLUMN, label)
        self.rows = labelled.observe(
            self._observation, partition_names, top_counts
        ).drop(_PARTITION_LABEL_COLUMN)

    def sizes(self) -> dict[str, int]:
        """Return row counts for exactly the non-empty partitions. Those outside the top k are estimates."""
        metrics = self._observation.get
        top_counts = dict(metrics["largest"] or [])
        fallback_count = min(top_counts.values(), default=1)
        return {
            partition: top_counts.get(partition, fallback_count)
            for partition in metrics["names"]
        }
