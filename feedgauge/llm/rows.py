"""Document keys, and helpers for joining results back to documents without column name collisions."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents are keyed and ordered by id (nulls last), then by text hash. Rows with the same key are
# duplicates of one document and get the same result.
DOCUMENT_KEY = ("doc", "digest")
_NULL_ID_SENTINEL = 2**63 - 1


def document_key_columns() -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` column expressions by name. Neither is ever null."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        "digest": F.xxhash64("text"),
    }


def select_with_document_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, followed by ``columns``."""
    return documents.select(
        *(key.alias(name) for name, key in document_key_columns().items()), *columns
    )


def with_temp_column(df: DataFrame, value: Column) -> tuple[DataFrame, Column]:
    """Add ``value`` under a unique temporary name. Return the DataFrame and the new column, to drop after use."""
    temp_name = f"_{uuid.uuid4().hex}"
    return df.select("*", value.alias(temp_name)), F.col(temp_name)


def with_lookup_struct(
    df: DataFrame, keys: Mapping[str, Column], lookup: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join ``lookup`` on ``keys``, adding its non-key columns as a struct that is null for unmatched rows.

    Return the joined DataFrame and the struct column, to drop after use.
    """
    struct_name = f"_{uuid.uuid4().hex}"
    alias_to_key = {f"{struct_name}_{key}": key for key in keys}
    keyed_df = df.select(
        "*", *(keys[key].alias(alias) for alias, key in alias_to_key.items())
    )
    keyed_lookup = lookup.select(
        *(F.col(key).alias(alias) for alias, key in alias_to_key.items()),
        F.struct(*(column for column in lookup.columns if column not in keys)).alias(
            struct_name
        ),
    )
    return keyed_df.join(keyed_lookup, list(alias_to_key), "left").drop(
        *alias_to_key
    ), F.col(struct_name)
