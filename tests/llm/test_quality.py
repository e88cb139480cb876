import random

from pacetally.llm.corpus import DOCUMENTS, LABELS
from pacetally.llm.quality import CoTraining, score_quality
from pacetally.llm.queries import quality_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df, sort_rows, collect_sorted_rows


def test_classifies_held_out_documents_of_both_classes(spark, large_dir):
    scored = (
        quality_scores(spark, large_dir)
        .where("held_out")
        .join(LABELS.read(spark, large_dir), "doc_id")
    )
    keep_rates = dict(
        collect_sorted_rows(
            scored.selectExpr("quality", "int(keep) AS keep")
            .groupBy("quality")
            .avg("keep")
        )
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_co_training_extends_metadata_model_to_unlabelled_sources(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(1200):
        is_high_quality = rng.random() < 0.5
        source_prefix = ("known", "unlabelled")[doc_id >= 400]
        text = (
            generate_text(doc_id)
            if is_high_quality
            else generate_text(doc_id).upper().replace(" ", "!")
        )
        rows.append(
            (
                doc_id,
                text,
                "en",
                f"{source_prefix} {'library' if is_high_quality else 'spam'}",
                500,
                int(is_high_quality),
            )
        )
    docs = create_df(spark, [row[:-1] for row in rows], DOCUMENTS.schema)
    labels = create_df(
        spark, [(row[0], row[-1], 0) for row in rows[:400]], LABELS.schema
    )

    def compute_metadata_score_gap(exchanges):
        scores = score_quality(docs, labels, CoTraining(exchanges=exchanges)).join(
            docs, "doc_id"
        )
        score_by_source = dict(
            collect_sorted_rows(scores.groupBy("source").avg("metadata_score"))
        )
        return (
            score_by_source["unlabelled library"] - score_by_source["unlabelled spam"]
        )

    assert abs(compute_metadata_score_gap(0)) < 0.1
    assert compute_metadata_score_gap(2) > 0.8


def test_scores_edge_case_rows_with_null_or_conflicting_labels(spark):
    labels = create_df(
        spark,
        [(9001, 0, 0), (9004, 1, 0), (9004, 0, 0), (None, 1, 0), (9005, None, 0)],
        LABELS.schema,
    )
    scores = collect_sorted_rows(
        score_quality(create_documents_df(spark, EDGE_CASE_TEXTS), labels)
    )
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in EDGE_CASE_TEXTS)
    assert all(
        0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep, *_ in scores
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    scores = score_quality(
        create_documents_df(spark, [(1, "text")]), create_df(spark, [], LABELS.schema)
    )
    assert_rows_equal(scores, [(1, 0.5, True, 0.5, 0.5)])
