"""Ingest every landing file into the file store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, substring_index

from stagewright.operators.joins import flag_in_values
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.sources.folders import with_content


def folder_upload(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Append each new file's binary content to `file_store`, and return the store's manifest.

    Files are keyed by full path, so files with the same name cannot overwrite each other; they are
    flagged with `name_clash`. Lengths and checksums are computed from the stored bytes.
    """
    run = Run(spark, data_dir, settings)
    stored_files = run.append(
        "file_store", with_content(run.unseen(run.landing_files(), "file_store"))
    )
    manifest = stored_files.select(
        "path",
        substring_index("path", "/", -1).alias("name"),
        octet_length("content").cast("long").alias("length"),
        sha2("content", 256).alias("sha256"),
    )
    duplicate_names = (
        manifest.groupBy("name").count().filter(col("count") > 1).select("name")
    )
    return flag_in_values(manifest, "name", duplicate_names, "name_clash")
