"""Source scans for the bronze layer.

Three formats, each a preset of Spark reader options that a table's own
``options`` override key by key:

* ``tsv_gz`` -- tab-separated text with a header.  The double quote is both
  quote and escape character (a doubled quote inside a quoted field is one
  quote character); a
  backslash is plain text, so the ``\\N`` marker stays a two-character
  string.  Compression is detected from the file name.
* ``csv`` -- comma-separated text with a header and Spark's own escaping,
  where a backslash escapes a quote.
* ``json`` -- JSON Lines; the nested schema is inferred across all matched
  files unless one is declared.
* ``parquet`` -- tables that already sit in a columnar store.

Delimited files are read without schema inference: every column is a
string and typing is the silver layer's job.  Paths may be globs, so
``dir/year_*.json`` reads every matching page and skips other files.  Spark lists
each match of a glob on its own, so for very many files name the folder and set
the option ``pathGlobFilter``.
Parallelism comes from the number of files (a gzip file is one split).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# format name -> (Spark data source, preset reader options)
FORMATS: dict[str, tuple[str, dict[str, str]]] = {
    "tsv_gz": (
        "csv",
        {
            "header": "true",
            "sep": "\t",
            "quote": '"',
            "escape": '"',
            "inferSchema": "false",
            "encoding": "UTF-8",
            # no text is this, so an empty string stays one and only an empty field is NULL
            "nullValue": "\u0001",
        },
    ),
    "csv": ("csv", {"header": "true", "inferSchema": "false"}),
    "json": ("json", {}),
    "parquet": ("parquet", {}),
}


def _options(fmt: str, options: Mapping[str, object] | None) -> tuple[str, dict[str, str]]:
    if fmt not in FORMATS:
        raise ValueError(f"unknown source format {fmt!r}; expected one of {sorted(FORMATS)}")
    source, preset = FORMATS[fmt]
    merged = dict(preset)
    for key, value in (options or {}).items():
        merged[key] = str(value).lower() if isinstance(value, bool) else str(value)
    return source, merged


def read_source(
    spark: SparkSession,
    path: str,
    fmt: str = "tsv_gz",
    options: Mapping[str, object] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Batch scan of ``path`` (file, folder or glob) in one of :data:`FORMATS`."""
    source, merged = _options(fmt, options)
    reader = spark.read.format(source).options(**merged)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def stream_source(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | str,
    options: Mapping[str, object] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of the files arriving under ``path``; the schema is declared."""
    source, merged = _options(fmt, options)
    if max_files_per_trigger:
        merged["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.format(source).options(**merged).schema(schema).load(path)


def scan_tsv_gz(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Gzip (or plain) tab-separated text with a header, every column a string."""
    return read_source(spark, path, "tsv_gz", options)


def scan_csv(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Comma-separated text with a header, every column a string."""
    return read_source(spark, path, "csv", options)


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options: object
) -> DataFrame:
    """JSON Lines pages, schema inferred over every matched file unless declared."""
    return read_source(spark, path, "json", options, schema)
