"""End-to-end tests that each pipeline stage consumes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import assert_rows, collect_rows


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(collect_rows(docs))
            return stage(spark, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = collect_rows(corpus_pipeline.run(spark, sample_dir))
    raw, non_toxic, cleaned, deduplicated, mixed = stage_inputs

    labels = dict(
        collect_rows(
            spark.read.parquet(f"{sample_dir}/labels.parquet").select("doc_id", "toxic")
        )
    )
    dropped_by_label = Counter(labels.get(row[0]) for row in set(raw) - set(non_toxic))
    assert (
        set(non_toxic) < set(raw)
        and dropped_by_label[1] > 0.7 * sum(labels.values())
        and dropped_by_label[0] < 0.01 * len(labels)
    )

    assert {row[0] for row in cleaned} == {row[0] for row in non_toxic} and set(
        cleaned
    ) != set(non_toxic)
    assert all(n_chars == len(text) for _, text, _, _, n_chars in cleaned)

    assert set(deduplicated) < set(cleaned) and len(
        {tuple(words_of(row[1])) for row in deduplicated}
    ) == len(deduplicated)
    assert set(mixed) < set(deduplicated) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(row[0] for row in pieces if row[1] == 0) == Counter(
        row[0] for row in mixed
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)))


def test_pipeline_handles_edge_case_rows_and_extra_columns(
    spark, documents, frame, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "a repeated row")] * 2,
        (None, "no id"),
        (51, generate_text(0, 30_000)),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id long, toxic int", (3, 0), (4, None), (None, 1)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    first_pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert_rows(
        first_pieces.select("doc_id"),
        *{(doc_id,) for doc_id, text in rows if words_of(text)},
    )
