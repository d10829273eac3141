"""Extract text from statements delivered as PDFs or print files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from stagewright.functions.pdf import plain_pdf_pages
from stagewright.operators.joins import enrich
from stagewright.operators.pages import (
    Extractor,
    assemble_pages,
    extract_pages,
    explode_pages,
    split_print_page_rows,
    split_print_files,
)
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY
from stagewright.sources.folders import with_content
from stagewright.sources.scratch import Workspace

ACCOUNT_MENTION_PATTERN = r"(?i)\baccount\s+([0-9]{9})(?![0-9])"
_PDF_PATH = r"(?i)\.pdf(?![\s\S])"
_PRINT_PATH = r"(?i)\.txt(?![\s\S])"


def is_pdf() -> Column:
    """Check whether the path has a `.pdf` extension, ignoring case."""
    return col("path").rlike(_PDF_PATH)


def is_print_file() -> Column:
    """Check whether the path has the print file extension `.txt`, ignoring case."""
    return col("path").rlike(_PRINT_PATH)


def document_text(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    extractor: Extractor = plain_pdf_pages,
) -> DataFrame:
    """Extract every PDF's text page by page, and write one row per document to `document_texts`.

    `extractor` converts a file's bytes to page texts. Extraction errors do not fail the run; the
    file and its error are recorded in `unreadable_documents`. `bare_text` has whitespace removed,
    for layout-independent comparison.
    """
    run = Run(spark, data_dir, settings)
    documents = run.save("pdf_pages", _read_pdf_documents(run, extractor)).select(
        "path",
        isnull("error").alias("readable"),
        array_size("pages").alias("pages"),
        array_join("pages", "").alias("text"),
        "error",
    )
    run.save(
        "document_texts", documents.filter("readable").select("path", "text"), "json"
    )
    run.save(
        "unreadable_documents", documents.filter("NOT readable").select("path", "error")
    )
    normalised_text = regexp_replace("text", r"[ \t\r\n]+", "")
    return documents.drop("error").withColumn("bare_text", normalised_text)


def document_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    path_prefix: str = "",
) -> DataFrame:
    """Split print files into `print_pages`, and write each readable file's text to `print_texts`.

    A file that is not UTF-8 produces one error row and does not fail the run. A file larger than a
    block is read by several tasks, and its text spans several rows, ordered by `first_page`.
    With a `path_prefix`, other landing directories are pruned from the file listing.
    """
    run = Run(spark, data_dir, settings)
    with Workspace(spark) as workspace:
        pages = split_print_page_rows(
            workspace.store(run.landing_blocks(_PRINT_PATH, path_prefix)), workspace
        )
        run.save(
            "print_texts", assemble_pages(pages, keys=["path", "first_page"]), "json"
        )
        return run.save("print_pages", pages.drop("first_page"))


def document_account_index(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    extractor: Extractor = plain_pdf_pages,
    pattern: str = ACCOUNT_MENTION_PATTERN,
) -> DataFrame:
    """Write the accounts in each PDF or print file, with their first page, to `document_accounts`.

    Use the index to find all documents for an account or merchant, or those addressed to unknown
    accounts. The first capture group of `pattern` is the account id.
    """
    run = Run(spark, data_dir, settings)
    documents = _read_pdf_documents(run, extractor).unionByName(
        _read_print_documents(run)
    )
    mentions = (
        explode_pages(documents)
        .withColumn(
            "internal_mid", explode(regexp_extract_all("text", lit(pattern), 1))
        )
        .groupBy("path", "internal_mid")
        .agg(F.min("page_no").alias("first_page"), count("*").alias("mentions"))
    )
    accounts = (
        run.read("raw_accounts")
        .groupBy("internal_mid")
        .agg(lit(True).alias("is_known"), F.min("merchant_mid").alias("merchant_mid"))
    )
    index = enrich(mentions, accounts, ACCOUNT_KEY).fillna({"is_known": False})
    return run.save("document_accounts", index)


def _read_pdf_documents(run: Run, extractor: Extractor) -> DataFrame:
    return extract_pages(
        with_content(run.landing_files().filter(is_pdf()), spread=True), extractor
    )


def _read_print_documents(run: Run) -> DataFrame:
    return split_print_files(with_content(run.landing_files().filter(is_print_file())))
