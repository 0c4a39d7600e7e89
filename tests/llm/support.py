"""Small test corpora and reference implementations of several operators. All text is synthetic."""

import functools
import random
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lodgeclime.llm.tables import COLUMNS
from lodgeclime.llm.tokens import tokenizer_file
from lodgeclime.sources.tables import table_path
from tests.support import arrow_table, assert_same_rows

SCHEMAS = {
    table: ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    for table, columns in COLUMNS.items()
}
DOCUMENTS_SCHEMA = SCHEMAS["documents"]

SYLLABLES = {
    "en": "the and ing er on th wh ed ly st".split(),
    "de": "sch ung ei ch ber keit zu pf ü ach".split(),
    "ru": "ов на ст ко ра ни то ль ен ий".split(),
}


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 14 + [",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two  Words",
    "  it's  a\n\n\nTEST of spaces \u0085 and \x1c controls\x00 ",
    "É é İ ß 日本語 \U0001f3e8\U0001f3e8 é × 1,5 <|endoftext|> a<|endoftext|>b",
    "12345 !!! ### ...",
    "same line\nsame line\n \n \nsame line\r\nother",
    "la " * 40,
    "z" * 20_000,
    generate_text(0, 230_000),
]


def make_document(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def make_edge_case_documents() -> list[tuple]:
    """Return documents with edge-case texts, duplicate rows, a duplicate id and nulls in every column."""
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [make_document(50, generate_text(1))] * 3 + [
        make_document(50, generate_text(2), None, None)
    ]
    return [
        *rows,
        make_document(None, generate_text(3)),
        make_document(-7, generate_text(1)),
        (None,) * 5,
    ]


def write_corpus(corpus_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables to `corpus_dir`; unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(corpus_dir), name),
        )
    return str(corpus_dir)


def assert_matches_corpus_sql(result: DataFrame, corpus_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match a DuckDB query over the tables in `corpus_dir`."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.register(name, pq.read_table(table_path(corpus_dir, name)))
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def read_table_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(corpus_dir, name)).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@functools.cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))
