"""Test the corpus pipeline end to end. All contact details in the texts are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text

TABLES = {
    "documents": {"doc_id": "int64", "text": "string", "n_chars": "int64"}
    | dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(output_dir, **rows_by_table) -> str:
    for name, columns in TABLES.items():
        records = [
            dict(zip(columns, row, strict=False)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns.items())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = {i: generate_text(i, 150) for i in range(60)} | {
        60: generate_text(60, 30_000)
    }
    low_quality = {
        100 + i: generate_text(100 + i, 150).replace(" ", "$$$ ") for i in range(12)
    } | {120: None, 121: ""}
    duplicates = {200: clean[1], 201: clean[2].replace(".", ". Added.", 1)}
    benchmark_text = generate_text(300, 30)
    contaminated = {300: f"{generate_text(301, 100)} {benchmark_text}"}
    with_pii = {400: f"{generate_text(400, 150)} ann@example.org"}
    rows = [
        *(clean | low_quality | duplicates | contaminated | with_pii).items(),
        (3, clean[3]),
        (None, generate_text(500, 150)),
    ]
    rows = [(doc_id, text, len(text or "")) for doc_id, text in rows]
    labels = [*((i, 1) for i in range(30)), *((100 + i, 0) for i in range(6))]

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def capture_input_and_run(session, docs, sf_dir):
            assert docs.columns == list(TABLES["documents"])
            stage_inputs[name] = docs.select("doc_id", "text", "n_chars").collect()
            return stage(session, docs, sf_dir)

        return name, capture_input_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(
        spark,
        write_tables(
            tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
        ),
    )

    ids_by_stage = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in list(stage_inputs.items())[1:]
    }
    assert ids_by_stage["near_duplicates"] == list(
        clean | duplicates | contaminated | with_pii
    )
    assert ids_by_stage["decontamination"] == list(clean | contaminated | with_pii)
    assert ids_by_stage["pii"] == ids_by_stage["bpe"] == list(clean | with_pii)
    assert all(row.n_chars == len(row.text) for row in stage_inputs["bpe"])
    tokens = {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in encoded_df.collect()
    }
    expected_texts = clean | {400: with_pii[400].replace("ann@example.org", "[EMAIL]")}
    assert tokens == dict(
        zip(expected_texts, brute_force.token_ids(expected_texts.values()), strict=True)
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
