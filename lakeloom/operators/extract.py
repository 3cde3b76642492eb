"""Bronze extraction: keep the rows a domain needs, project, stamp audit columns.

Extraction runs right after the scan so that Catalyst pushes the row filter
and the projection into the file reader, and the key semi-join keeps only
rows of entities an earlier table already extracted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
AUDIT_COLUMNS = (INGESTED_AT, SOURCE_FILE)


def keep_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where ``predicate`` is true; a NULL predicate drops the row."""
    return df.where(predicate)


def project(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Exactly the given SQL expressions, in order."""
    return df.selectExpr(*expressions)


def semi_join(df: DataFrame, keys: DataFrame, column: str, key_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals some ``key_column`` value of ``keys``.

    A true semi-join: a row appears at most once however often its key
    repeats, NULL keys never match, and the columns of ``df`` keep their
    order.  Catalyst plans it as a left-semi join; with adaptive execution a
    small key side is broadcast once its measured size is under the
    broadcast threshold, and a large one is joined by sort-merge.
    """
    key_column = key_column or column
    wanted = keys.select(F.col(key_column).alias("_semi_key")).where(F.col("_semi_key").isNotNull())
    return df.join(wanted, df[column] == wanted["_semi_key"], "left_semi")


def split_keys(df: DataFrame, column: str, sep: str = ",", none_marker: str | None = "\\N") -> DataFrame:
    """One row per id of a delimited id list in ``column``, as column ``column``.

    Empty pieces and the ``none_marker`` are skipped.
    """
    piece = F.explode(F.split(F.col(column), sep, -1)).alias(column)
    out = df.select(piece).where(F.col(column) != "")
    if none_marker is not None:
        out = out.where(F.col(column) != none_marker)
    return out


def stamp_audit(df: DataFrame, source_file: str, ingested_at: datetime | None = None) -> DataFrame:
    """Append ``_ingested_at`` (one value for the whole write) and ``_source_file``."""
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({INGESTED_AT: stamp, SOURCE_FILE: F.lit(source_file)})
