"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row _lane _piece _amount _start key identity before ticket amount slots size group first "
    "root verdict content place page pieces converted node vector digest a.b `q`"
).split()

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "sch ber ung ein ach ör keit zu pf ver".split(),
    "cc": "ра ло ми ст во не ка ту".split(),
}


def words(count: int, seed, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(count: int, seed, lang: str = "aa") -> str:
    return " ".join(words(count, seed, lang))


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return frame(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df):
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_NAMES])


def assert_clashing_columns_preserved(rows) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_corpus_sql(df, data_dir: str, table: str, query: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected: pa.Table = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.types == expected.schema.types
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )
