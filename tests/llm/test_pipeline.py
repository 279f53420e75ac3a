import pytest

import corpus_pipeline
from tallyhouse.scratch import materialize
from tests.llm import test_decontamination, test_near_dedup
from tests.llm.corpora import documents, edge_case_rows, generate_text, sample_rows
from tests.support import assert_rows, sample_data_dir

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = documents(
        spark,
        [(1, generate_text(50, 20)), (None, None)],
        test_decontamination.ITEMS_SCHEMA,
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, data_dir):
    rows = [
        (1, generate_text(1, 100)),
        (2, generate_text(1, 100)),
        (3, generate_text(1, 99)),
        (4, f"{generate_text(4, 300)} {generate_text(50, 20)}"),
        (5, "1 2"),
    ]
    docs_df = documents(
        spark,
        [(*row, None if row[0] == 905 else "xx") for row in rows + edge_case_rows()],
        LABELLED_SCHEMA,
    )
    remaining_ids = [row.doc_id for row in docs_df.collect()]
    dropped_ids_by_stage = {
        "language_id": [5, 900, 901, 902, None],
        "exact_dedup": [1, 904],
        "near_dedup": [3],
        "decontamination": [4],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        assert_rows(filtered_df.select("doc_id"), zip(remaining_ids))
        docs_df = filtered_df
    assert_rows(
        packing_stage(spark, docs_df, data_dir).filter("start = 0").select("doc_id"),
        zip(remaining_ids),
    )


def test_empty_input(spark, data_dir):
    documents(spark, [], LABELLED_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_pipeline_retains_clean_sample_documents(spark):
    rows = [
        (doc_id, text)
        for text, doc_id in {
            text: doc_id for doc_id, text in sorted(sample_rows())
        }.items()
    ]
    rows = [
        row
        for row, (*_, is_kept) in zip(rows, test_near_dedup.brute_force(rows))
        if is_kept
    ]
    matches = test_decontamination.brute_force(
        rows, sample_rows("benchmark", ["item_id", "text"]), 0.8
    )
    clean_ids = {doc_id for doc_id, doc_matches in matches if not doc_matches}

    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_data_dir("sf0.01")).collect()
    }
    assert packed_ids <= clean_ids and len(packed_ids) >= 0.995 * len(clean_ids)
