import pytest
from pyspark.sql.functions import sha2

import corpus_pipeline
from navforge.runtime import materialize_as_parquet, create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 3000 if doc_id < 103 else 60)
    for doc_id in range(100, 160)
}
# Synthetic test data: deliberately corrupted texts and injected duplicates.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 60).upper().replace(" ", "!! ")
    for doc_id in range(200, 230)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[100].replace(" ", "\n"),
    301: f"{CLEAN_DOCS[101]} ta",
    302: f"{generate_text(1, 50)} {generate_text(2, 12)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(f"{path}/documents.parquet")
    label_rows = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    create_small_df(spark, label_rows, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_small_df(
        spark, [(1, generate_text(2, 30))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_encodes_only_clean_documents(spark, folder):
    expected_df = make_documents_df(spark, CLEAN_DOCS.items()).select(
        "doc_id", sha2("text", 256)
    )
    assert rows(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256") == rows(
        expected_df
    )


def test_each_stage_drops_expected_documents_without_modifying_rows(spark, folder):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), *EDGE_CASE_ROWS],
        )
    )
    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [set(LOW_QUALITY_DOCS), {300}, {301}, {302}]
    ):
        filtered_df = materialize_as_parquet(stage(spark, docs_df, folder))
        before, after = set(rows(docs_df)), set(rows(filtered_df))
        assert filtered_df.dtypes == docs_df.dtypes and after <= before
        assert {row[0] for row in before - after} - dict(
            EDGE_CASE_ROWS
        ).keys() == expected_dropped_ids
        docs_df = filtered_df


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
