"""Tests for each corpus pipeline stage on synthetic documents, edge-case rows and empty tables."""

import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
import lodgeclime
from lodgeclime.llm import __main__ as command_line
from lodgeclime.llm.tables import read_corpus_table
from lodgeclime.sources.scratch import materialize
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    generate_text,
    token_ids,
    write_corpus,
)

# Synthetic abusive text for the toxicity stage to detect.
TOXIC_SUFFIX = " you idiot, you stupid moron"


def test_stages_drop_expected_documents_and_keep_clean_ones(spark, tmp_path):
    clean = [
        make_document(n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["en", "de"] * 40)
    ]
    toxic = [
        make_document(n, generate_text(n, 300) + TOXIC_SUFFIX) for n in range(100, 125)
    ]
    unknown_language = [
        make_document(200, "12 34"),
        make_document(201, None),
        make_document(202, "日本語", None),
    ]
    duplicates = [
        make_document(300, clean[0][1]),
        make_document(301, clean[2][1].upper() + " more"),
        clean[4],
    ]
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic[:20]]
    tables_dir = write_corpus(
        tmp_path, documents=clean + toxic + unknown_language + duplicates, labels=labels
    )

    docs, ids_by_stage = read_corpus_table(spark, tables_dir, "documents"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, tables_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["toxicity"] == Counter(
        row[0] for row in clean + unknown_language + duplicates
    )
    assert ids_by_stage["language_id"] == Counter(row[0] for row in clean + duplicates)
    assert ids_by_stage["simhash_near_dedup"] == Counter(range(80))
    # The mixing weights are 0.55 for English and 0.15 for German, so English is upsampled and German downsampled.
    assert Counter(
        clean[doc_id][2] for doc_id in ids_by_stage["mixing"].elements()
    ) == {"en": 63, "de": 17}
    expected_tokens = sum(
        n * (len(token_ids(clean[doc_id][1])) + 1)
        for doc_id, n in ids_by_stage["mixing"].items()
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
    assert (
        sum(row.length for row in corpus_pipeline.run(spark, tables_dir).collect())
        == expected_tokens
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_clashing_columns(
    spark,
    tmp_path,
    odd_docs,
    with_clashing_columns,
    assert_clashing_columns_kept,
    name,
    stage,
):
    labels = [(row[0], None, 0) for row in make_edge_case_documents()] + [(3, 1, None)]
    docs = with_clashing_columns(odd_docs)
    docs = docs.withColumns(
        dict.fromkeys(["score", "epoch", "domain", "length"], odd_docs.lang)
    )
    result = stage(spark, docs, write_corpus(tmp_path, labels=labels))
    if name == "packing":
        assert result.where("piece = 0").count() == len(make_edge_case_documents())
    else:
        assert result.dtypes == docs.dtypes
        assert_clashing_columns_kept(result)


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert pieces.count() == 0 and "sequence_id" in pieces.columns


def test_query_runs_from_command_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    tables_dir = write_corpus(tmp_path, documents=[make_document(1, "Hello world")])
    command_line.main(
        ["packed_pieces", "--tables", tables_dir, "--output", f"{tmp_path}/pieces"]
    )
    assert [
        row.length for row in spark.read.parquet(f"{tmp_path}/pieces").collect()
    ] == [3]


def test_core_library_does_not_import_llm_package():
    package_dir = Path(lodgeclime.__file__).parent
    core_modules = [
        path for path in package_dir.rglob("*.py") if path.parent.name != "llm"
    ]
    assert not [
        path
        for path in core_modules
        if re.search(r"\bllm\b", path.read_text(encoding="utf-8"))
    ]
