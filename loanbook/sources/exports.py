"""Report exports for users and downstream systems, written to round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.functions.csv_fields import QUOTING
from loanbook.sources.files import FileSystem

TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Nulls are written as empty fields and empty strings as "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **QUOTING,
    **TIMESTAMP_OPTIONS,
}

FORMAT_OPTIONS = {
    "csv": CSV_OPTIONS,
    "json": TIMESTAMP_OPTIONS,
    "parquet": {},
    "orc": {},
}

# Multiline CSV files are not splittable across tasks, so cap the rows per file.
# This also keeps each file within spreadsheet row limits.
ROWS_PER_CSV_FILE = 1_000_000


def write_export(report: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write ``report`` with column names to a new directory; each task writes its own files."""
    writer = report.write.format(file_format).options(
        **_get_format_options(file_format)
    )
    if file_format == "csv":
        writer = writer.option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
    writer.save(path)


def replace_export(
    report: DataFrame, parent: str, name: str, file_format: str = "csv"
) -> str:
    """Write ``report`` to a staging directory, move it to ``<parent>/<name>`` and return that path.

    Any previous export is archived under ``_replaced``, which Spark's readers skip.
    """
    fs = FileSystem(report.sparkSession, parent)
    run_id = f"{name}-{uuid.uuid4().hex}"
    target_dir = f"{parent}/{name}"
    staging_dir = f"{parent}/_{run_id}"
    write_export(report, staging_dir, file_format)
    if fs.exists(target_dir):
        fs.move(target_dir, f"{parent}/_replaced/{run_id}")
    fs.move(staging_dir, target_dir)
    return target_dir


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read an export with the report's schema, failing on malformed records."""
    reader = spark.read.format(file_format).schema(schema)
    reader = reader.options(mode="FAILFAST", **_get_format_options(file_format))
    if file_format == "csv":
        # By default "" is also read as null. Use a sentinel nullValue that matches no real
        # string, so only unquoted empty fields become null.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.load(path)


def _get_format_options(file_format: str) -> dict:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {sorted(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]
