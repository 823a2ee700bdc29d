"""Tests for the built-in corpus jobs and pipeline stages on the sample tables."""

import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lendwatch.llm import queries
from lendwatch.llm.neighbours import measure_recall
from lendwatch.sources.scratch import materialize
from tests.llm.builders import make_dataframe, generate_text, with_conflicting_columns


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def test_toxicity_scores_meet_accuracy_targets_on_holdout_set(spark, large_data_dir):
    labels = read_column_by_id(large_data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in holdout_rows]
    ).T
    assert (y_pred == y_true).mean() >= 0.99
    # Recall is limited because 5% of the sample texts labelled toxic contain no toxic words.
    assert y_pred[y_true == 1].mean() >= 0.93
    assert y_pred[y_true == 0].mean() <= 0.01


def test_embedding_neighbours_meet_recall_target(spark, large_data_dir):
    embeddings_df = spark.read.parquet(f"{large_data_dir}/embeddings.parquet")
    neighbours_df = queries.embedding_neighbours(spark, large_data_dir)
    assert (
        measure_recall(
            neighbours_df, embeddings_df, embeddings_df.filter("vec_id % 100 = 0")
        )
        >= 0.9
    )


def test_license_report_counts_base_notices_separately(spark, tmp_path):
    rows = [(0, "Under CC BY-NC, not the MIT License. All rights reserved."), (1, None)]
    make_dataframe(spark, rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.license_report(spark, str(tmp_path)).collect()) == [
        (0, 11, 2, 1, 6, "cc-by,mit", "all-rights-reserved,cc-by,cc-by-nc,mit", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
    ]


def test_shard_manifest_covers_every_document(spark, small_data_dir):
    texts = read_column_by_id(small_data_dir, "documents", "text")
    rows = queries.shard_manifest(spark, small_data_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(row.grown_shard in (row.shard, 40) for row in rows)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "toxic")
    texts, languages = (
        read_column_by_id(data_dir, "documents", name) for name in ("text", "lang")
    )
    toxic_text = next(
        texts[doc_id]
        for doc_id in labels
        if labels[doc_id] and languages[doc_id] == "en"
    )
    long_body = generate_text(0, 30_000)
    footer = generate_text(1, 12)
    short_body = generate_text(2, 40)
    rows = [
        (1, f"{long_body}\n{footer}"),
        (2, toxic_text),
        (3, f"{short_body}\n{footer}!"),
        (4, footer),
    ]
    rows += [
        (5, f"{long_body} {footer}"),
        (6, None),
        (7, ""),
        rows[0],
        (None, generate_text(3, 40)),
    ]
    docs = with_conflicting_columns(
        make_dataframe(
            spark, rows, "doc_id long, text string, lang string, n_chars long"
        )
    )

    retained_ids, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        retained_ids.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert retained_ids == [
        [None, 1, 1, 3, 4, 5, 6, 7],
        [None, 1, 1, 3, 5, 6, 7],
        [None, 1, 3, 6],
    ]
    assert docs.filter("doc_id = 3").select("text", "n_chars").first() == (
        short_body,
        len(short_body),
    )

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {None, 1, 3, 6}
    assert all(zlib.crc32(chunk.tokens) == chunk.ids_crc32 for chunk in chunks)


def test_pipeline_deletes_intermediate_tables_once_consumed(
    spark, small_data_dir, tmp_path, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def record_input(spark, docs, sf_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths[1:]])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", record_input)] * 4)
    output_df = corpus_pipeline.run(spark, small_data_dir, str(tmp_path / "out"))
    assert output_df.count() == len(
        read_column_by_id(small_data_dir, "documents", "text")
    )
    assert exists_by_stage == [[], [True], [False, True], [False, False, True]]
    assert [path.exists() for path in input_paths] == [True, False, False, False]


def test_pipeline_handles_empty_tables(spark, small_data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{small_data_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_cli_fails_fast_if_output_dir_exists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([str(tmp_path / "no tables"), str(tmp_path)])
