"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from curbflow.llm import jobs
from curbflow.llm.pii_candidates import find_base_spans
from curbflow.sources.tables import store
from tests.llm.support import assert_packed, make_documents_df, reference_token_ids
from tests.llm.test_simhash import reference_groups


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, tokenizer_file
):
    stage_dfs = [jobs.read_corpus_table(spark, sample_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            store(stage(spark, stage_dfs[-1], sample_dir), f"{tmp_path}/{name}")
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    stage_texts = (dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted = stage_texts

    labels = jobs.read_corpus_table(spark, sample_dir, "labels").collect()
    assert filtered.items() <= raw.items()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) > 0.98 * len(
        labels
    )
    assert deduplicated == {
        doc_id: filtered[doc_id] for doc_id in reference_groups(filtered)[1].values()
    }
    assert len(deduplicated) < len(filtered)

    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    assert not any(find_base_spans(text) for text in redacted.values())
    assert all(
        redacted[doc_id] == text
        for doc_id, text in deduplicated.items()
        if not find_base_spans(text)
    )
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    token_ids = reference_token_ids(tokenizer_file, redacted)
    assert_packed(stage_dfs[-1].collect(), token_ids, 2048)
    assert_packed(corpus_pipeline.run(spark, sample_dir).collect(), token_ids, 2048)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (1, ""), (2, "word " * 300_000)]]
)
def test_each_stage_handles_edge_case_and_empty_input(spark, small_dir, rows):
    docs = make_documents_df(
        spark, rows, score="mine", fingerprint="mine", spans="mine", n_chars=None
    )
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir)
        assert name == "packing" or result.columns == docs.columns
        counts[name] = result.toArrow().num_rows
    assert counts["pii"] == len(rows) and counts["simhash_near_dedup"] == len(rows) // 2
    assert counts["quality_classifier"] <= len(rows) <= counts["packing"]
