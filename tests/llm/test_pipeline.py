"""End-to-end corpus pipeline tests on synthetic documents, edge cases and empty input."""

import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from payloom.llm.steps import checkpoint
from tests.llm.samples import (
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    tokenizer_file,
    words,
)
from tests.support import assert_rows_equal


def test_each_stage_processes_previous_stage_output(spark):
    clean_docs = {i: generate_text(i, 80) for i in range(40)}
    passage = generate_text("passage", 60)
    rewrapped = words(generate_text("rewrapped", 120))
    injected_docs = {
        100: "too short",
        101: f"{generate_text(101, 60)}\n{passage}",
        102: f"{generate_text(102, 60)}\n{replace_random_words(passage, 0, 2)}",
        103: clean_docs[0],
        104: " ".join(rewrapped),
        105: " ".join(rewrapped[:60]) + "\n" + " ".join(rewrapped[60:]),
    }
    rows = [
        (doc_id, f"Menu line\n{text}", "site") for doc_id, text in clean_docs.items()
    ]
    rows += [
        (doc_id, text, "other") for doc_id, text in injected_docs.items()
    ] + edge_case_documents()
    input_df = docs_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint(stage(spark, docs_df, ""))
        outputs[name] = docs_df.collect()
        if name != "packing":
            assert docs_df.dtypes == input_df.dtypes
            assert all(
                row[3:] == (*["extra"] * (len(row) - 4), len(row.text))
                for row in outputs[name]
            )

    def get_texts(stage_name):
        return {
            row.doc_id: row.text
            for row in outputs[stage_name]
            if row.source in ("site", "other")
        }

    del injected_docs[100]
    assert get_texts("quality_rules") == clean_docs | injected_docs
    del injected_docs[103]
    injected_docs[102] = generate_text(102, 60)
    assert get_texts("line_dedup") == clean_docs | injected_docs
    del injected_docs[105]
    assert get_texts("near_dedup") == clean_docs | injected_docs
    sample_counts = Counter(outputs["source_mix"])
    assert (
        sample_counts.keys() <= set(outputs["near_dedup"])
        and max(sample_counts.values()) > 1
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for row, copies in sample_counts.items():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 2_048):
            expected += [
                (row.doc_id, start, zlib.crc32(ids[start : start + 2_048]))
            ] * copies
    assert_rows_equal(
        [(row.doc_id, row.start, row.ids_crc32) for row in outputs["packing"]], expected
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
