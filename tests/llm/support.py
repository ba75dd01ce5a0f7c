"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bitmap blocks bucket count digest document key kept length listed margins mentions node page place position "
    "range row score size stored_at target text_key toxic window"
).split()

_SYLLABLES = "an be cor dal en fi gor hu ix jo ka lem né or pa ru sa ti ul ve".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame of up to two partitions, with extra columns that collide with the operators' internal names."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.coalesce(2).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``. Omitted fields are null."""
    return table(
        spark,
        rows,
        "doc_id BIGINT, text STRING, source STRING, lang STRING, n_chars BIGINT",
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def assert_equals_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result_df.columns == list(expected.columns)
        assert_same_rows(
            result_df.toArrow(),
            [dict(zip(result_df.columns, row)) for row in expected.fetchall()],
        )
