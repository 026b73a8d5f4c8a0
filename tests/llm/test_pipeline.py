"""Pipeline integration tests using synthetic documents with one type of defect per stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tarn.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpus import table, text
from tests.support import assert_same_rows


def test_each_filter_drops_its_defects_and_final_stage_mixes_remaining_rows(
    spark, tmp_path
):
    benchmark_text = text("item", 30)
    clean_texts = {n: text(n, 100) for n in range(70)}
    defects_by_stage = {
        "language_id": {100: None, 101: "", 102: "12 34", 103: "Привет, мир"},
        "toxicity": {n: f"{text(n, 50)} grok" for n in range(110, 130)},
        "minhash_near_dedup": {
            140: clean_texts[1].upper(),
            141: f"{clean_texts[2]} and more",
        },
        "benchmark_decontamination": {150: f"{text('long', 60_000)} {benchmark_text}"},
    }
    texts = clean_texts | {
        doc_id: content
        for cases in defects_by_stage.values()
        for doc_id, content in cases.items()
    }
    rows = [
        (n, content, "xx" if n < 50 else None, "a" if n % 2 else None, None, 7)
        for n, content in texts.items()
    ]
    labelled_ids = [*range(50), *range(110, 125)]
    pq.write_table(
        pa.table(
            {"doc_id": labelled_ids, "toxic": [int(n > 100) for n in labelled_ids]}
        ),
        LABELS.path(tmp_path),
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}), BENCHMARK.path(tmp_path)
    )

    schema = f"{DOCUMENTS.schema}, score int"
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = stage(spark, table(spark, rows, schema), str(tmp_path))
        rows = [row for row in rows if row[0] not in defects_by_stage[name]]
        assert_same_rows(filtered_df, rows)
    mixed_df = mix_stage(spark, table(spark, rows, schema), str(tmp_path))
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 50, None: 20}


def test_end_to_end_on_sample_data(spark, data_root):
    mixed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert mixed_df.columns == [*DOCUMENTS.types, "copy"]
    texts = [row.text for row in mixed_df.filter("copy = 1").collect()]
    assert 50 < len(texts) == len(set(texts))


def test_end_to_end_on_empty_tables(spark, tmp_path):
    for source in (DOCUMENTS, LABELS, BENCHMARK):
        table(spark, [], source.schema).write.parquet(source.path(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
