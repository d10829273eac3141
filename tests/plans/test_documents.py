import re
import zlib
from collections import Counter

from stagewright.definitions import load_sql_definition
from stagewright.plans.documents.text import (
    document_account_index,
    document_pages,
    document_text,
)
from stagewright.plans.documents.upload import folder_upload
from tests.awkward_tables import FILES
from tests.sample_pdf import make_pdf
from tests.support import (
    assert_rows,
    to_multiset,
    query_duckdb,
    records,
    collect_tuples,
    write_tree,
)


def test_pdf_extraction_publishes_text_or_error_reason(
    spark, empty_dir, tmp_path, publishing, published
):
    settings = publishing(
        empty_dir, landing_dir=write_tree(tmp_path / "landing", FILES)
    )
    text = "Café (net) \\ £5end"
    assert_rows(
        document_text(spark, empty_dir, settings),
        ("pdf/relevé.pdf", True, 3, text, "Café(net)\\£5end"),
        ("pdf/blank.PDF", True, 1, "", ""),
        ("pdf/cut.pdf", False, None, None, None),
        ("pdf/false.pdf", False, None, None, None),
    )
    assert_rows(
        published("document_texts").read(),
        ("pdf/relevé.pdf", text),
        ("pdf/blank.PDF", ""),
    )
    assert_rows(
        published("unreadable_documents").read(),
        ("pdf/cut.pdf", "ValueError: the file lacks the closing %%EOF"),
        ("pdf/false.pdf", "ValueError: the file does not start with %PDF-"),
    )


def test_statement_extraction_preserves_page_footer_order(spark, large_dir):
    files = dict(
        collect_tuples(
            query_duckdb(
                large_dir,
                "SELECT path, content FROM landing_files WHERE path ILIKE '%.pdf'",
            )
        )
    )
    documents = document_text(spark, large_dir).collect()
    assert sorted(document.path for document in documents) == sorted(files)
    for document in documents:
        assert document.readable == files[document.path].endswith(b"%%EOF\n")
        footers = [
            tuple(map(int, pair))
            for pair in re.findall(r"Page (\d+) of (\d+)", document.text or "")
        ]
        assert footers == sorted(set(footers))
        assert {page_count for _, page_count in footers} == (
            {document.pages} if document.text else set()
        )


def test_statement_extraction_preserves_character_counts(spark, medium_dir):
    def count_rendered_characters(content):
        streams = re.findall(
            rb"(FlateDecode)? >>\nstream\n(.*?)\nendstream", content, re.DOTALL
        )
        commands = b"\n".join(
            zlib.decompress(body) if compressed else body
            for compressed, body in streams
        )
        strings = b"".join(re.findall(rb"^\((.*)\) Tj", commands, re.MULTILINE))
        return Counter(
            re.sub(rb"\\(.)", rb"\1", strings).decode("cp1252").replace(" ", "")
        )

    files = dict(
        collect_tuples(
            query_duckdb(medium_dir, "SELECT path, content FROM landing_files")
        )
    )
    readable_documents = document_text(spark, medium_dir).filter("readable").collect()
    assert readable_documents
    for document in readable_documents:
        assert Counter(document.bare_text) == count_rendered_characters(
            files[document.path]
        )


def test_document_text_accepts_custom_extractor(spark, awkward_dir):
    documents_df = document_text(
        spark, awkward_dir, extractor=lambda content: ["a b", "c"]
    )
    assert_rows(documents_df.drop("path").distinct(), (True, 2, "a bc", "abc"))


def test_print_texts_concatenate_pages_without_separators(
    spark, awkward_dir, publishing, published
):
    document_pages(spark, awkward_dir, publishing(awkward_dir))
    assert_rows(
        published("print_texts").read().drop("first_page"),
        ("print/one.txt", "\ufeffa\n b é"),
        ("print/[two] 100%.TXT", ""),
        ("print/letter.txt", "Account\n000000001"),
    )


def test_index_links_pdf_and_print_files_to_accounts(spark, warehouse):
    # The statements and account numbers are synthetic test data.
    pdf = make_pdf([["Welcome"], ["Account 000000001"], ["account", "000000001"]])
    print_file = b"account 1234567890\faccount 000000002, account 000000001"
    files = [
        ("a.pdf", pdf),
        ("b.txt", print_file),
        ("c.txt", b"\xff"),
        ("d.csv", print_file),
    ]
    data_dir = warehouse(
        landing_files=records("path content", *files),
        raw_accounts=records(
            "internal_mid merchant_mid", ("000000001", None), ("000000001", "M")
        ),
    )
    assert_rows(
        document_account_index(spark, data_dir),
        ("a.pdf", "000000001", 2, 2, True, "M"),
        ("b.txt", "000000001", 2, 1, True, "M"),
        ("b.txt", "000000002", 2, 1, False, None),
    )


def test_upload_stores_each_file_once_and_unchanged(
    spark, awkward_dir, tmp_path, publishing, published
):
    settings = publishing(
        awkward_dir, landing_dir=write_tree(tmp_path / "landing", {"_READY": b""})
    )
    folder_upload(spark, awkward_dir, settings)
    write_tree(tmp_path / "landing", FILES)
    manifest_df = folder_upload(spark, awkward_dir, settings)
    assert to_multiset(manifest_df) == to_multiset(
        query_duckdb(awkward_dir, load_sql_definition("folder_upload"))
    )
    assert_rows(
        published("file_store").read().select("path", "content"), *FILES.items()
    )
