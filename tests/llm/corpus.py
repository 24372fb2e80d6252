"""Small test corpora. All texts are synthetic, including those that are corrupt or resemble personal data."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hourcast.frames import create_local_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_SCHEMAS = {
    "documents": pa.schema(
        {
            name: dtype.replace("bigint", "int64")
            for name, dtype in DOCUMENT_SCHEMA.items()
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

SYLLABLES = {
    "north": "ka ri to mu sen va lo the an pri os gen bu di el fa hop in ju ne qua ste ur wi".split(),
    "south": "ña ción es lla do qué bo mi ez cha gue rá ya zo ce pa ti lu ho xa ble cor nue vi".split(),
    "east": "ка ри то му сен ва ло жи ан при ос ген бу ди ел фа хоп ин ю не ща сте ур вы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ß 雨 😀\u00a0no\u2003break\x1cnor\x85here",
    "12345 67890 !!!",
    "nul\x00inside <b>#1</b> $5 & 10% * | it's",
    "same line\nsame line\n\n \n \nsame line\r\nother",
    "a a a a a a",
    "x" * 70_000,
]


def generate_prose(seed: object, n_words: int = 80, language: str = "north") -> str:
    """Generate synthetic sentences with a word frequency distribution similar to natural language."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = (
        "".join(rng.choices(syllables, weights, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_document_rows(texts: Iterable[str | None], **columns: list) -> list[dict]:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "north",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]
    return [
        row | {name: values[i] for name, values in columns.items()}
        for i, row in enumerate(rows)
    ]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs from 0 unless ``doc_id`` is given."""
    return create_local_df(
        spark, make_document_rows(texts, **columns), DOCUMENT_SCHEMA
    ).coalesce(2)


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_statement(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in _SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))
