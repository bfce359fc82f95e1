"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import get_sample_dir

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "doc digest salt count rows tokens rate copies score fingerprint label leader spans head position length piece "
    "features key token host rule verdict list vector shard gram word bucket domain quality"
).split()


def random_text(seed: object, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, whitespace, non-Latin, very long and duplicate text, and duplicate or null ids."""
    return [
        (-(2**63), None),
        (-1, ""),
        (0, " \t\r\n\x0b\x0c"),
        (1, "One"),
        (2, "oNE"),
        (3, "Éa\u00a0b  C\n\x00 日本語 🙂 e\u0301"),
        (4, "12 + 34 = 46"),
        (5, random_text("long", 70_000)),
        (6, random_text("copied", 80)),
        (6, random_text("copied", 80)),
        (7, random_text("copied", 80)),
        (8, random_text("one text", 70)),
        (8, random_text("another under the same id", 70)),
        (None, random_text("copied", 80)),
        (None, random_text("without an id", 60)),
        (None, None),
        (2**63 - 2, random_text("last", 55)),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame, adding a sentinel column for each conflicting name not in the schema."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    sentinel_cols = (
        F.create_map(F.lit(name), F.lit(1)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    )
    return spark.createDataFrame(table).repartition(3).select("*", *sentinel_cols)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_corpus_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def assert_preserves_input_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's columns and types, and that the sentinel values are unchanged."""
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == {name: 1}
        for row in result_df.drop("text").take(1)
        for name in CONFLICTING_COLUMN_NAMES
    )


def sample_rows(scale_factor: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{get_sample_dir(scale_factor)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))
