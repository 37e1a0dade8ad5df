"""Test the corpus pipeline end to end. All texts and email addresses are synthetic."""

from __future__ import annotations

import random

import corpus_pipeline
from hourmill.llm.inputs import SCHEMAS
from hourmill.llm.scratch import MaterializedDataFrame
from tests.llm.corpora import documents, generate_text, table, with_conflicting_columns


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    benchmark_item = generate_text(rng, 30)
    texts = [generate_text(rng, 200) for _ in range(8)]
    table(spark, [(1, benchmark_item)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean_rows = [(n, texts[n], "ka", "web") for n in range(4)]
    clean_rows += [
        (4, generate_text(rng, 30_000, "zu xe"), "zu", "books"),
        (None, texts[4], None, None),
    ]
    pii_row = (5, f"{texts[5]} ada@mail.example.org", "ka", "web")
    dropped_by_stage = {
        "language_id": [(10, None), (11, ""), (12, "12 34", "ka")],
        "near_duplicates": [(20, texts[0] + " more", "ka", "web"), clean_rows[1]],
        "decontamination": [(30, f"{texts[6]} {benchmark_item}", "ka", "web")],
    }
    docs_df = documents(
        spark, [*clean_rows, pii_row, *sum(dropped_by_stage.values(), [])]
    )
    expected_count = docs_df.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = MaterializedDataFrame(
            stage(spark, with_conflicting_columns(docs_df), str(tmp_path))
        ).rows
        expected_count -= len(dropped_by_stage.get(name, []))
        assert (docs_df.columns, docs_df.count()) == (
            corpus_pipeline.COLUMNS,
            expected_count,
        )

    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert all(rows_by_id[row[0]][:4] == row for row in clean_rows)
    assert (
        rows_by_id[5].text.startswith(texts[5]) and "ada@mail" not in rows_by_id[5].text
    )
    mixed_rows = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs_df), str(tmp_path)
    ).collect()
    assert {row.source for row in mixed_rows} == {"web", "books", None}
    assert all(row.text in rows_by_id[row.doc_id].text for row in mixed_rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
