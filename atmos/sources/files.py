"""File sources and sinks: CSV raw zone, Parquet clean zone, Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def normalize_header(df: DataFrame) -> DataFrame:
    """Rename columns the way the raw zone names them: lower case, spaces as '_'."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Scan a directory of CSV files with a header line; every column is text.

    No schema inference: the cleaner decides how each field is parsed.  Quoted fields may
    hold line breaks; where none do, ``multiLine=False`` lets Spark split large files."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    return normalize_header(reader.csv(path))


# CSV writer options that keep text exactly: Spark trims leading and trailing
# white space on write unless told not to.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, text (white space included) kept exactly."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or append to) a Parquet table."""
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table path names one file (rather than a folder of files)."""
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table stored as ``<folder>/<name>.parquet`` as a file stream.

    A table stored as a folder of files is watched directly; a table stored as a
    single file is watched through its folder with a glob admitting only that file
    (a file stream needs a directory)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
