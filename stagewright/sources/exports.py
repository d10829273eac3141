"""File exports for downstream tools, versioned so that readers always find a complete export.

Each export is written directly to a new numbered directory, with `_SUCCESS` written last. The
current export is the highest-numbered directory with that marker. Once a new version is committed,
previous versions are moved to `_exports`, next to the export's own directory; they are not deleted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stagewright.sources.storage import Storage, join_path

SUCCESS_MARKER = "_SUCCESS"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class ExportFolder:
    """A directory that holds the output of an export job's last successful run."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = join_path(parent, name)
        self._aside = join_path(parent, "_exports", name)
        self._storage = Storage(spark, self.path)

    def current(self) -> str | None:
        """Return the directory of the latest complete export, if any."""
        version_dirs = (
            join_path(self.path, version) for version in reversed(self._numbered())
        )
        return next(
            (
                path
                for path in version_dirs
                if self._storage.exists(f"{path}/{SUCCESS_MARKER}")
            ),
            None,
        )

    def write_json(self, df: DataFrame) -> None:
        """Replace the export with `df`, written as JSON Lines."""
        self._replace(df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).json)

    def write_scripts(self, statements_df: DataFrame) -> None:
        """Replace the export with UTF-8 `.sql` files written from a single-column DataFrame."""

        def write_sql_files(output_dir: str) -> None:
            statements_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).text(
                output_dir, compression="none"
            )
            for file_name in self._storage.data_files(output_dir):
                script_name = file_name.removesuffix(".txt") + ".sql"
                self._storage.rename(
                    join_path(output_dir, file_name), join_path(output_dir, script_name)
                )

        self._replace(write_sql_files)

    def _numbered(self) -> list[str]:
        names = (
            self._storage.names(self.path) if self._storage.exists(self.path) else []
        )
        return [name for name in names if name.isdecimal()]

    def _replace(self, write_fn: Callable[[str], None]) -> None:
        previous_versions = self._numbered()
        version_dir = join_path(
            self.path, f"{max(map(int, previous_versions), default=0) + 1:010d}"
        )
        write_fn(version_dir)
        self._storage.create_text(join_path(version_dir, SUCCESS_MARKER), "")
        for version in previous_versions:
            self._storage.make_folder(self._aside)
            self._storage.rename(
                join_path(self.path, version), join_path(self._aside, version)
            )
