"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeloom.workspace import new_work_dir

TOKENIZER_DIR = "TOKENIZER_DIR"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder ``$TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder on the shared storage and read it back.

    Cuts the lineage with files that outlive the executors that wrote them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
