"""Corpus query tests on stored, edge-case and empty tables, plus end-to-end pipeline tests."""

import random
import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pacetally.llm import queries
from pacetally.llm.__main__ import main
from pacetally.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from pacetally.sources.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    document_rows,
    create_documents_df,
    reference_token_ids,
    generate_text,
    with_substitutions,
)
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)

NATIVE_QUERIES = [
    queries.benchmark_leaks,
    queries.texts_without_boilerplate,
    queries.license_report,
]
CLASSIFIER_QUERIES = [queries.quality_scores, queries.toxicity_scores]
PER_DOCUMENT_QUERIES = [
    *NATIVE_QUERIES,
    *CLASSIFIER_QUERIES,
    queries.token_counts,
    queries.duplicate_groups,
]
OTHER_QUERIES = [
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.archived_pages,
    corpus_pipeline.run,
]


def write_dataset(dataset_dir, tables):
    for table in (DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS):
        pq.write_table(
            create_arrow_table(tables.get(table, []), table.schema),
            table.path(str(dataset_dir)),
        )
    return str(dataset_dir)


def test_duplicate_groups_match_connected_components(spark, small_dir):
    assert_matches_sql(
        queries.duplicate_groups(spark, small_dir),
        small_dir,
        queries.DUPLICATE_GROUPS_SQL,
    )


def test_archive_contains_all_pages(spark, medium_dir):
    assert_matches_sql(
        queries.archived_pages(spark, medium_dir),
        medium_dir,
        queries.ARCHIVED_PAGES_SQL,
    )


def test_license_voting_finds_all_base_phrase_matches(spark, medium_dir):
    report = queries.license_report(spark, medium_dir)
    assert_matches_sql(
        report.drop("labels", "score"), medium_dir, queries.BASE_LICENSE_PLACES_SQL
    )
    for base_labels, labels, score in collect_sorted_rows(
        report.select("base_labels", "labels", "score").distinct()
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and bool(
            labels
        ) == (0 < score <= 1)


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "token-counts",
            write_dataset(tmp_path, {DOCUMENTS: document_rows([(1, "a b c")])}),
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(1, 5, 3, False)])


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES + OTHER_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_dataset(tmp_path, {})).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_null_rows_are_preserved(spark, tmp_path, query):
    tables = {
        DOCUMENTS: [(None,) * 5, (1, *[None] * 4)],
        LABELS: [(None,) * 3, (1, 1, 1)],
        BENCHMARK: [(None,) * 2],
    }
    assert len(query(spark, write_dataset(tmp_path, tables)).collect()) == 2


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_avoid_python_and_cross_joins(
    spark, small_dir, monkeypatch, query
):
    intermediate_dfs = []
    original_save = Workspace.save

    def spy_save(workspace, df):
        intermediate_dfs.append(df)
        return original_save(workspace, df)

    monkeypatch.setattr(Workspace, "save", spy_save)
    for df in [query(spark, small_dir), *intermediate_dfs]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a dataset path, its rows and the IDs each filter stage should drop. The insults are synthetic."""
    rng = random.Random(1)
    benchmark_text = generate_text("item", 30)
    texts = {
        doc_id: f"{generate_text(doc_id)}\nShare this page with {doc_id} friends"
        for doc_id in range(150)
    }
    toxic_texts = {
        doc_id: f"{generate_text(doc_id)} {' '.join(rng.choices(['idiot', 'loser'], k=4))}"
        for doc_id in range(200, 240)
    }
    texts |= toxic_texts | {300: "Share this page with 300 friends"}
    texts |= {
        400: generate_text(1),
        401: with_substitutions(generate_text(2), [50]),
        500: f"{generate_text(500)} {benchmark_text.title()}",
    }
    # Add a line break so these duplicates share no lines with their originals.
    texts |= {
        402: generate_text(3).replace(" ", "\n", 1),
        403: with_substitutions(generate_text(4), [50]).replace(" ", "\n", 1),
    }
    labels = [(doc_id, 1, int(doc_id in toxic_texts)) for doc_id in texts if doc_id % 4]
    rows = [*texts.items(), *EDGE_CASE_TEXTS]
    tables = {
        DOCUMENTS: document_rows(rows),
        LABELS: labels,
        BENCHMARK: [(1, benchmark_text)],
    }
    dropped_ids_by_stage = [set(toxic_texts), {300, 400, 401}, {402, 403}, {500}]
    return (
        write_dataset(tmp_path_factory.mktemp("planted"), tables),
        rows,
        dropped_ids_by_stage,
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, planted):
    dataset_dir, rows, dropped_ids_by_stage = planted
    docs = create_documents_df(spark, rows)
    workspace = Workspace(spark, "stages")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_docs = workspace.save(stage(spark, docs, dataset_dir))
        assert filtered_docs.dtypes == docs.dtypes
        assert_rows_equal(
            docs.select("doc_id").subtract(filtered_docs.select("doc_id")),
            [(doc_id,) for doc_id in dropped_ids],
        )
        docs = filtered_docs
    assert_rows_equal(
        docs.where("doc_id = 7").select("text", "n_chars"),
        [(generate_text(7), len(generate_text(7)))],
    )


def test_pipeline_packs_documents_that_pass_all_filters(spark, planted):
    dataset_dir, rows, dropped_ids_by_stage = planted
    token_counts = dict(
        collect_sorted_rows(
            corpus_pipeline.run(spark, dataset_dir).groupBy("doc_id").sum("length")
        )
    )
    assert token_counts.keys() == dict(rows).keys() - set().union(*dropped_ids_by_stage)
    assert token_counts[7] == len(reference_token_ids(generate_text(7))) + 1
