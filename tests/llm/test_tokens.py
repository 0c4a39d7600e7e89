"""Tests that cached segment tokenization matches full-text tokenization and that token files round-trip."""

import json
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lodgeclime.llm import queries, stream_vbyte
from lodgeclime.llm.token_files import read_token_files, write_token_files
from lodgeclime.llm.tokens import Encoder, tokenizer_file
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    checksum,
    make_document,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    token_ids,
    unpack_token_ids,
)
from tests.support import to_sorted_tuples

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'",
    "'s",
    "'ll",
    ".",
    "!?",
    "a",
    "Word",
    "7",
]
TEXT_FRAGMENTS += [
    "é",
    "ß",
    "×",
    "я",
    "日",
    "́",
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
    "\0",
    "Ā",
    "ſ",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_segment_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [[*token_ids(text), 2] for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_is_exact_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr("lodgeclime.llm.tokens.REMEMBERED_BYTES", 100)
    small_cache_encoder = Encoder(tokenizer_file(name))
    for texts in pairwise(EDGE_CASE_TEXTS[1:-1]):
        assert encode_texts(small_cache_encoder, texts) == [
            [*token_ids(text, name), 2] for text in texts
        ]


def merge_across_zero_bytes(definition):
    definition["model"]["vocab"]["eĀ"] = 50_257
    merges = definition["model"]["merges"]
    merges.insert(0, "e Ā" if isinstance(merges[0], str) else ["e", "Ā"])


def enable_ignore_merges(definition):
    definition["model"]["vocab"]["Ġzqx"] = 50_257
    definition["model"]["ignore_merges"] = True


def add_alphabetic_token(definition):
    definition["added_tokens"].append(
        definition["added_tokens"][0] | dict(id=50_257, content="qx")
    )


@pytest.mark.parametrize(
    "alter", [merge_across_zero_bytes, enable_ignore_merges, add_alphabetic_token]
)
def test_encoding_is_exact_with_edge_case_vocabularies(alter, tmp_path):
    definition = json.loads(Path(tokenizer_file()).read_text(encoding="utf-8"))
    alter(definition)
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(definition))
    text = "the zqx came, the azqxe\0 one more time"
    expected_ids = (
        Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )
    assert encode_texts(Encoder(str(path)), [text]) == [[*expected_ids, 2]]


def test_stream_vbyte_rejects_truncated_data():
    control, data = stream_vbyte.encode(np.array([1, 256, 65_536, 7], np.uint32))
    with pytest.raises(ValueError, match="control bytes"):
        stream_vbyte.decode(control, data[:-1], 4)


def test_stream_vbyte_separates_control_and_data_bytes():
    numbers = np.array([1, 256, 65_536, 2**32 - 1, 255], np.uint32)
    control, data = stream_vbyte.encode(numbers)
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255, 0, 0, 0]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips(numbers):
    encoded = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(*encoded, len(numbers)).tolist() == numbers


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, odd_docs, with_clashing_columns, tmp_path
):
    output_dir = tmp_path / "100% of tokens"
    write_token_files(
        with_clashing_columns(odd_docs), str(output_dir), tokenizer_file(), 2
    )
    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    expected = [(row[0], (*token_ids(row[1]), 2)) for row in make_edge_case_documents()]
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in rows
    ) == Counter(expected)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    counts = Counter(token for _, tokens in expected for token in tokens)
    tokens_by_rank = np.fromfile(output_dir / "ranks.bin", "<u4").tolist()
    assert tokens_by_rank[: len(counts)] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        sum(path.stat().st_size for path in output_dir.glob("shard-*"))
        < 1.4 * counts.total()
    )


def test_identical_rows_are_distributed_across_shards(spark, tmp_path):
    duplicates = spark.range(4000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'a b c' AS text"
    )
    write_token_files(duplicates, str(tmp_path), tokenizer_file(), 2, shard_tokens=2000)
    sizes = [shard["documents"] for shard in read_table_rows(str(tmp_path), "shards")]
    assert sum(sizes) == 4000 and max(sizes) <= 1000


def test_empty_corpus_round_trips(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_file(), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_existing_output_and_detects_corrupt_shard(spark, frame, tmp_path):
    docs = frame([make_document(1, generate_text(1))], DOCUMENTS_SCHEMA)
    write_token_files(docs, str(tmp_path), tokenizer_file(), 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_file(), 2)
    (shard,) = tmp_path.glob("shard-*")
    shard.write_bytes(shard.read_bytes()[:-9] + b"corrupted")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_query_matches_reference_on_sample_data(spark, data_dir):
    docs = sorted(read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids = [[*token_ids(doc["text"]), 2] for doc in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(
        zip([doc["doc_id"] for doc in docs], starts, map(len, ids), map(checksum, ids))
    )
    assert to_sorted_tuples(queries.token_file_contents(spark, data_dir)) == expected
