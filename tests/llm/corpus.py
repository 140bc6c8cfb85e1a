"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.control import create_small_table
from tests.support.compare import REFERENCE_SQL

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñá ßü".split()
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "one",
    " leading and trailing ",
    "it's  two   spaces\n\n\nand\r\nlines \n x\x1c y\x00z",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} wide\N{LINE SEPARATOR}\n\x85 \x85\nnext",
    "a <|endoftext|> b\n\n<|endoftext|>\n<s> c",
    "漢字かな交じり文。\n👩‍👩‍👧 e\N{COMBINING ACUTE ACCENT} Привет, мир! ١٢٣",
    " " + "a" * 5000,
    "line\n" * 300,
    generate_text(0, 40_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_table(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def run_reference_sql(query_name: str, data_dir: str | Path) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(REFERENCE_SQL[query_name]).fetchall()
