"""Small synthetic test corpora, generated from random syllables."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": ("the", "ing", "er", "ly", "wh", "and", "of", "sh", "ea", "th"),
    "de": ("sch", "ung", "keit", "ü", "ß", "der", "ein", "pf", "zu", "ä"),
    "es": ("ción", "ñ", "ado", "que", "ll", "os", "ez", "í", "rr", "ja"),
    "ru": ("ст", "ов", "ни", "ра", "ко", "ый", "же", "ть"),
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = (None, "", " \t\r\n", "x", "12 34 !!", "\x00\x0b\x85\xa0", "😀 é 語")


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate text with about 12 words per sentence and a few sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    parts = []
    is_sentence_start = True
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices((" ", ". ", ".\n"), (33, 2, 1))[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator != " "
    return "".join(parts).rstrip(". \n") + "."


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return (
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word.strip(".").lower() for word in words),
        " ".join(words[:1] * 100),
    )[seed % 4]


def make_df(spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with operators' own column names, plus one that needs quoting."""
    conflicting_names = (
        "row",
        "value",
        "key",
        "order",
        "source",
        "_serial",
        "a.b c",
        *extra_names,
    )
    return df.withColumns({name: F.lit("mine") for name in conflicting_names})


def save(data_dir: Path, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
