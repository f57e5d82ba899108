"""Helpers for building and querying small test corpora. All texts are synthetic."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from offerlake.sql import load_statement

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} e\N{COMBINING ACUTE ACCENT} 数据 🚀",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}and\x85next\x1fline \x00",
    "it's we'll I'M 'tis don't <|endoftext|> <|ENDOFTEXT|> 12345 x<|startoftext|>y",
    "z" * 5_000,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi su te ra no vi"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables to a directory as Parquet. Omitted tables are empty, and missing columns are null."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table().to_pylist()


def run_statement(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, load_statement(name))
