"""Helpers for building small test corpora. All texts here and in the tests are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import make_df, sample_folder

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi ren tas vu é ñu zor be 水 qui".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's <|endoftext|> THEY'LL say, 12345!  \n\n  and more\x1c ΟΔΟΣ İ",
    "é ́ 👩‍👩‍👧 \x00 水水水。水、水",
    "trailing spaces   ",
]


def prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, texts, num_partitions: int = 3):
    return make_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).repartition(num_partitions)


def make_embeddings_df(spark, rows):
    return make_df(spark, "vec_id bigint, embedding array<double>", rows).repartition(3)


def with_conflicting_columns(rows, *column_names: str):
    """Add string columns whose names collide with columns an operator uses internally."""
    return rows.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def by_id(rows, key: str = "doc_id") -> dict:
    collected = rows.collect()
    assert len({row[key] for row in collected}) == len(collected)
    return {row[key]: row for row in collected}
