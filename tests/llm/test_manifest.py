from collections import Counter

import pytest
from pyspark.sql.functions import col

from daybrief.llm.manifest import Manifest, compute_root_from_proof
from tests.llm import plain_manifest as plain
from tests.llm.corpora import make_edge_case_rows, with_extra_columns
from tests.support import collect_tuples

DOCUMENTS_DDL = "doc_id long, source string, lang string, n_chars long, text string"

# Sizes are near powers of three. The last two names sort differently in UTF-16 and UTF-8.
SOURCE_SIZES = {None: 2, "": 1, "Web": 3, "web": 4, "books": 9, "～": 10, "🙂": 28}
ROWS = [
    (100 * source_index + doc_index, source, "en", doc_index, f"text\n{doc_index}")
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for doc_index in range(size)
]


def table(spark, rows):
    return with_extra_columns(spark.createDataFrame(rows[::-1], DOCUMENTS_DDL))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    Manifest.build(table(spark, ROWS), manifest_dir)
    return manifest_dir


def test_audit_matches_reference_and_flags_changed_missing_and_unknown_rows(
    spark, folder
):
    def maybe_corrupt(row: tuple) -> tuple:
        return (*row[:4], row[4].replace("\n", "")) if row[0] % 5 == 0 else row

    missing_row, *remaining_rows = ROWS[::-1]
    modified_df = table(
        spark, [*map(maybe_corrupt, remaining_rows), (7777, "web", "en", 3, "new")]
    )
    actual = {
        row[0]: row
        for row in collect_tuples(Manifest(spark, folder).audit(modified_df))
    }
    expected = {row[0]: row for row in plain.audit(ROWS, maybe_corrupt)}
    root = expected[missing_row[0]][3]
    expected[missing_row[0]] = (*expected[missing_row[0]][:5], None, False)
    expected[7777] = (7777, None, None, root, None, None, False)
    assert actual == expected
    assert Counter(row[-1] for row in actual.values()) == {True: 42, False: 16}


def test_proofs_for_requested_documents_verify_against_merkle_root(spark, folder):
    manifest = Manifest(spark, folder)
    expected = {row[0]: row for row in plain.audit(ROWS)}
    proofs_df = manifest.prove(
        spark.createDataFrame([(100,), (627,), (627,), (5,)], "doc_id long")
    )
    roots_df = proofs_df.withColumn(
        "proof", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert sorted(collect_tuples(roots_df)) == [
        (*expected[i][:4], manifest.root) for i in (100, 627)
    ]
    assert dict(collect_tuples(manifest.subroots())) == {
        row[1]: expected[row[0]][2] for row in ROWS
    }


def test_manifest_diff_reports_added_changed_and_removed_rows(
    spark, as_if_large, folder, tmp_path
):
    rows = [row for row in ROWS if row[0] not in (0, 100, 401, 610)]
    rows += [(0, None, "en", 0, None), (401, "web", "en", 1, "text\n1"), ROWS[-1]]
    rows += [(610, "🙂", "de", 10, "text\n10"), (None, "new", None, None, "")]
    old_manifest = Manifest(spark, folder)
    new_manifest = Manifest.build(table(spark, rows), str(tmp_path))
    assert Counter(collect_tuples(new_manifest.changes_since(old_manifest))) == Counter(
        [
            (None, 0, "changed"),
            ("🙂", 610, "changed"),
            ("", 100, "removed"),
            ("books", 401, "removed"),
            ("web", 401, "added"),
            ("🙂", 627, "added"),
            ("new", None, "added"),
        ]
    )
    assert old_manifest.changes_since(Manifest(spark, folder)).isEmpty()


def test_edge_case_and_heavily_duplicated_rows_match_reference(
    spark, as_if_large, tmp_path
):
    rows = [
        (i, None if i is None else "odd", None, None, text)
        for i, text in make_edge_case_rows()
    ]
    rows += [(1, "odd", "-", -1, "-")] * 60
    docs_df = table(spark, rows)
    audit_df = Manifest.build(docs_df, str(tmp_path)).audit(docs_df)
    assert Counter(collect_tuples(audit_df)) == Counter(plain.audit(rows))


def test_tree_sizes_at_page_boundaries_match_reference(spark, tmp_path):
    sizes = (81, 82, 242, 243, 244, 487, 243**2 + 1)
    rows = [
        (size * 10**5 + n, str(size), "en", 0, "")
        for size in sizes
        for n in range(size)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_DDL)
    audit_df = Manifest.build(docs_df, str(tmp_path)).audit(docs_df)
    assert Counter(collect_tuples(audit_df)) == Counter(plain.audit(rows))
    assert len(list((tmp_path / "documents" / "pages").iterdir())) == 3


def test_audit_flags_extra_duplicate_across_identical_pages(
    spark, as_if_large, settings, tmp_path
):
    settings({"spark.daybrief.hotKeyRows": "2"})
    rows = [(1, "web", "en", 4, "same")] * (3 * 243 + 1) + [
        (2, "web", "en", 5, "other")
    ]
    manifest = Manifest.build(table(spark, rows), str(tmp_path))
    unmatched_row = (1, None, None, manifest.root, None, None, False)
    audit_df = manifest.audit(table(spark, [rows[0], *rows]))
    assert Counter(collect_tuples(audit_df)) == Counter(
        [*plain.audit(rows), unmatched_row]
    )


def test_single_document_root_equals_leaf_hash(spark, tmp_path):
    leaf_hash = plain.digest("1:7", "-", "2:de", "1:1", "2:ß")
    manifest = Manifest.build(table(spark, [(7, None, "de", 1, "ß")]), str(tmp_path))
    assert collect_tuples(manifest.prove()) == [
        (7, leaf_hash, leaf_hash, leaf_hash, [])
    ]


def test_empty_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path))
    manifest = Manifest.build(table(spark, []), str(tmp_path))
    assert manifest.root is None and manifest.audit(table(spark, [])).isEmpty()
    assert manifest.changes_since(manifest).isEmpty()
