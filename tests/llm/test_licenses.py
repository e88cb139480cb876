import pytest
from pyspark.sql.functions import inline, size

from pacetally.llm.licenses import LicenseTemplate, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_substitutions,
    words,
)
from tests.support import assert_rows_equal


def explode_spans(scan_results):
    return scan_results.select("doc_id", inline("spans")).drop("template")


def test_phrases_match_only_as_consecutive_whole_words(spark):
    texts = [
        "The MIT\nLicense, mit-license; GNU General Public LICENSE",
        "permit license, MIT licenses, apache 2 license, general license, public license, mit license",
        f"{generate_text('long', 30_000)} Apache License",
    ]
    assert_rows_equal(
        explode_spans(scan_licenses(create_documents_df(spark, enumerate(texts)))),
        [
            (0, 1, 3, "mit", 1.0),
            (0, 3, 5, "mit", 1.0),
            (0, 6, 9, "gpl", 1.0),
            (2, 30_000, 30_002, "apache", 1.0),
        ],
    )


def test_merges_adjacent_diagonals_across_edits_and_verifies_spans(spark):
    notice = words("notice", 30)
    texts = [
        " ".join([*notice[:10], "an", "insertion", *notice[10:20], *notice[21:]]),
        with_substitutions(" ".join(notice), [5, 15]),
        " ".join([*notice, generate_text("between", 50), *notice]),
        " ".join(notice[:15]),
        " ".join(notice[15:] + notice[:15]),
        with_substitutions(" ".join(notice), range(3, 30, 4)),
    ]
    assert_rows_equal(
        explode_spans(
            scan_licenses(
                create_documents_df(spark, enumerate(texts)),
                [LicenseTemplate("own", " ".join(notice))],
            )
        ),
        [
            (0, 0, 31, "own", 0.9),
            (1, 0, 30, "own", 28 / 30),
            (2, 0, 30, "own", 1.0),
            (2, 80, 110, "own", 1.0),
        ],
    )


def test_returns_one_result_per_row_for_edge_cases_and_duplicates(spark):
    scan_results = scan_licenses(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, *[(None, "MIT license mit license")] * 3]
        )
    )
    word_counts = zip(
        EDGE_CASE_TEXTS, [0, 0, 0, 30, 0, 30, 30, 30, 30, 4, 40_000], strict=True
    )
    expected = [(doc_id, count, 0) for (doc_id, _), count in word_counts] + [
        (None, 4, 2)
    ] * 3
    assert_rows_equal(scan_results.select("doc_id", "n_words", size("spans")), expected)


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too long to broadcast"):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("huge", "word " * 30_000)]
        )


def test_counts_clustered_edits_over_entire_gap_between_matches(spark):
    notice = generate_text("notice", 29)
    texts = [with_substitutions(notice, range(6, end, 3)) for end in (16, 19, 22)]
    assert_rows_equal(
        explode_spans(
            scan_licenses(
                create_documents_df(spark, enumerate(texts)),
                [LicenseTemplate("own", notice)],
            )
        ),
        [(0, 0, 29, "own", 1 - 4 / 29), (1, 0, 29, "own", 1 - 5 / 29)],
    )
