"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.sql_checks import load_sql
from tests.samples import table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text of `num_words` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, unusual and very long texts, null ids, and duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "Ünï CÖDE \x00 nul \x1c 🙂 İstanbul ΣΑΣ é"),
        (9005, generate_text(9005, 120_000)),
        (9006, "x" * 30_000),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9008, 40)),
        (None, generate_text(9009, 40)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition documents DataFrame from (id, text) pairs, without metadata."""
    df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    return df.repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    common_names = (
        "count",
        "label",
        "row",
        "size",
        "digest",
        "key",
        "group",
        "odd.name",
    )
    return df.withColumns(dict.fromkeys((*common_names, *names), lit("extra")))


def run_reference_sql(query_name: str, data_dir: Path) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings", "pages"):
            connection.read_parquet(str(data_dir / f"{view}.parquet")).create_view(view)
        return connection.sql(load_sql()[query_name]).fetchall()
