"""Settings and run context shared by all jobs: table locations and run identity."""

import dataclasses
import uuid
from collections.abc import Mapping
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stagewright.functions.calendar import timestamp_ntz_literal
from stagewright.operators.blocks import files_to_blocks
from stagewright.operators.joins import anti_join
from stagewright.plans.targets import MONTH_PARTITION_EXPR, TARGETS, with_month_column
from stagewright.schemas import INPUT_SCHEMAS
from stagewright.sources.archive import Archive
from stagewright.sources.catalog import open_warehouse
from stagewright.sources.exports import ExportFolder
from stagewright.sources.folder_source import BLOCK_BYTES
from stagewright.sources.folders import list_files, read_blocks
from stagewright.sources.named_tables import NamedTable
from stagewright.sources.scratch import create_scratch_folder
from stagewright.sources.storage import join_path
from stagewright.sources.tables import MissingTableError, RunId, Table


@dataclasses.dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    Attributes:
        output_dir: the directory of the published tables. If unset, the job is a dry run: it runs in
            full, but against new tables in a scratch directory that lasts as long as the session.
        run_time: the UTC timestamp written to changed rows. It also identifies the run, so
            rerunning a job with the same timestamp is idempotent.
        landing_dir: a directory tree of delivered files, used instead of the `landing_files` table.
        strict: fail on conflicting or ambiguous input instead of reporting it and continuing.
        check_inputs: validate an input's columns before use, except in dry runs, so that a renamed
            column cannot overwrite published values with nulls.
        backlog_batches: the approximate number of batches a streaming job uses to read existing files.
        max_batch_bytes: the maximum total file size per batch, regardless of backlog size.
        named_targets: maps entries of `TARGETS` to catalog tables that jobs read and write instead.
        from_archive: read recent loads from the archive in `output_dir` instead of the raw table.
        block_bytes: the maximum bytes one task reads from a file in `landing_dir`, for jobs that
            split files.
    """

    output_dir: str | None
    run_time: datetime
    landing_dir: str | None = None
    strict: bool = False
    check_inputs: bool = True
    backlog_batches: int = 3
    max_batch_bytes: int = 64 * 1024**3
    named_targets: Mapping[str, str] = dataclasses.field(default_factory=dict)
    from_archive: bool = False
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError("give the run time in UTC, without a zone")
        if unknown := sorted(self.named_targets.keys() - TARGETS.keys()):
            raise ValueError(f"no job has the target {unknown[0]}")

    def with_targets(self, **tables: str) -> "Settings":
        """Return a copy of the settings with `tables` merged into `named_targets`."""
        return dataclasses.replace(self, named_targets={**self.named_targets, **tables})


# Default job settings: a dry run on the as-of date of the sample warehouses.
DRY_RUN_SETTINGS = Settings(output_dir=None, run_time=datetime(2024, 2, 1))


class StrictModeError(ValueError):
    """Raised when the input has conflicts and strict mode is enabled."""


class Run:
    """Gives a job access to its inputs in `data_dir` and to the published tables."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
    ):
        self.spark = spark
        self.inputs = open_warehouse(spark, data_dir)
        self.settings = settings

    @cached_property
    def output_dir(self) -> str:
        """The directory of the published tables."""
        return str(self.settings.output_dir or create_scratch_folder(self.spark))

    @property
    def time(self) -> Column:
        """The run time as a literal column."""
        return timestamp_ntz_literal(self.settings.run_time)

    def id(self, job: str) -> RunId:
        """Return the ID that tables record to mark this run of `job` as applied."""
        return RunId(job, self.settings.run_time.isoformat())

    def read(self, name: str) -> DataFrame:
        """Read an input table, preferring the latest published version if it is a target."""
        if name in TARGETS and (table := self.published(name)):
            return table.read().select(TARGETS[name].schema.names)
        self._check(name)
        return self.inputs.read_table(name)

    def read_recent(self, name: str, start_date: date | None = None) -> DataFrame:
        """Read raw rows loaded on or after `start_date`, which defaults to the latest load date."""
        if self.settings.from_archive:
            return self.archive(name).read_recent(start_date)
        self._check(name)
        return self.inputs.read_recent(name, start_date)

    def archive(self, name: str) -> Archive:
        """Return a handle to a raw table's archive, which may not exist yet."""
        path = join_path(self.output_dir, f"{name}_archive")
        return Archive(self.spark, path, INPUT_SCHEMAS[name])

    def published(self, name: str) -> Table | NamedTable | None:
        """Return the named target or the existing table in the output directory, otherwise None."""
        if name in self.settings.named_targets:
            return NamedTable(self.spark, self.settings.named_targets[name])
        if self.settings.output_dir and (table := self.table(name)).exists():
            return table
        return None

    def landing_files(self) -> DataFrame:
        """List the landing files. Filter them by path, then pass them to `with_content`."""
        if self.settings.landing_dir:
            return list_files(self.spark, self.settings.landing_dir)
        return self.read("landing_files")

    def landing_blocks(self, path_pattern: str, path_prefix: str = "") -> DataFrame:
        """Read landing files as blocks, filtered by the `path_pattern` regex and `path_prefix`."""
        has_prefix = col("path").startswith(path_prefix)
        if root := self.settings.landing_dir:
            options = {
                "pathFilter": path_pattern,
                "blockBytes": self.settings.block_bytes,
            }
            return read_blocks(self.spark, root, has_prefix, **options)
        files_df = self.read("landing_files")
        return files_to_blocks(
            files_df.filter(has_prefix & col("path").rlike(path_pattern))
        )

    def table(self, name: str) -> Table:
        """Return a handle to a table in the output directory. The table may not exist yet."""
        return Table(self.spark, join_path(self.output_dir, name))

    def target(self, name: str) -> Table | NamedTable:
        """Return a table from `TARGETS`. Except in dry runs it must exist, to catch mistyped paths."""
        if not self.settings.output_dir or name in self.settings.named_targets:
            return self.create_target(name)
        if table := self.published(name):
            return table
        path = self.table(name).path
        raise MissingTableError(
            f"there is no table at {path}; run create_targets first"
        )

    def create_target(self, name: str) -> Table | NamedTable:
        """Return a table from `TARGETS`, creating it from its seed table if it does not exist."""
        if name in self.settings.named_targets:
            table = self.published(name).recover()
            return (
                with_month_column(table)
                if TARGETS[name].partition_by == MONTH_PARTITION_EXPR
                else table
            )
        target, table = TARGETS[name], self.table(name)
        if table.exists():
            return table
        schema = target.schema
        if target.seed:
            self._check(target.seed)
        if target.keeps_other_columns and self.settings.output_dir:
            stored_schema = self.inputs.read_as_stored(target.seed).schema
            extra_fields = [
                field
                for field in stored_schema
                if field.name.lower() not in schema.names
            ]
            schema = StructType([*schema, *extra_fields])
        seed_path = self._seed(target.seed, table) if target.seed else None
        return table.create_if_missing(schema, target.partition_by, seed_path)

    def save(self, name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Overwrite a derived table, creating it if needed, and read it back."""
        table = self.table(name).create_if_missing(df.schema, file_format=file_format)
        table.redefine(df)
        return table.read()

    def export(self, name: str) -> ExportFolder:
        """Return a folder in the output directory for exporting plain files to other tools."""
        return ExportFolder(self.spark, self.output_dir, name)

    def append(
        self, name: str, df: DataFrame, run_id: RunId | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and read back the full table."""
        table = self.table(name).create_if_missing(df.schema)
        table.append(df, run_id)
        return table.read()

    def unseen(self, df: DataFrame, name: str) -> DataFrame:
        """Return the rows whose file `path` is not yet in table `name`."""
        table = self.table(name)
        return anti_join(df, table.read(), ["path"]) if table.exists() else df

    def _seed(self, name: str, table: Table) -> str:
        """Return a new target's seed path, using the input files in place if possible, or else a copy."""
        if self.inputs.is_in_place(name):
            return self.inputs.path(name)
        copy_path = join_path(table.path, f"seed-{uuid.uuid4().hex}")
        self.inputs.read_as_stored(name).write.parquet(copy_path)
        return copy_path

    def _check(self, name: str) -> None:
        if (
            self.settings.output_dir
            and self.settings.check_inputs
            and name in INPUT_SCHEMAS
        ):
            self.inputs.check_columns([name])


def create_targets(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Create any missing target tables in `output_dir`, seeded from the stage tables in `data_dir`.

    No rows are copied: a target reads the files in `data_dir` until a job rewrites it.
    """
    run = Run(
        spark, data_dir, dataclasses.replace(DRY_RUN_SETTINGS, output_dir=output_dir)
    )
    available_tables = run.inputs.table_names()
    for name, target in TARGETS.items():
        if target.seed is None or target.seed in available_tables:
            run.create_target(name)
