"""Dated CSV exports: UTF-8, a header, CRLF line endings, doubled quotes and empty fields for null.

An export is a directory of part files, each with its own header. File names sort in record order,
so multiple tasks can write the export in parallel.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featureloom.errors import MissingTableError
from featureloom.partitioning import sort_balanced
from featureloom.plans.schema import Field, Table
from featureloom.sources import files

# With lineSep set to CRLF, Spark's reader also normalizes CRLF inside fields. Split on LF instead
# and trim the CR as trailing whitespace. Fields that end in whitespace are quoted on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreTrailingWhiteSpace": True,
}
_LINE_END = "\r\n"
_ROW_IDS_PER_PARTITION = 2**33


def export_name(view_name: str, day: date) -> str:
    """Return the export name for `view_name` on `day`."""
    return f"{view_name}_{day:%Y%m%d}.csv"


def write_export(
    rows: DataFrame, path: str, table: Table, order: Sequence[str]
) -> None:
    """Overwrite `path` with a CSV export of `rows`, using the columns of `table` sorted by `order`.

    Lines are formatted manually because Spark's CSV writer normalizes line endings inside fields.
    """
    spark = rows.sparkSession
    header = ",".join(table.columns) + _LINE_END
    line = F.concat_ws(",", *map(_format_csv_field, table.fields))
    needs_header = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    lines = sort_balanced(rows, order).select(
        F.concat_ws("", F.when(needs_header, header), line)
    )
    with files.replacing(spark, path) as staging_dir:
        lines.write.option("maxRecordsPerFile", 0).text(staging_dir, lineSep=_LINE_END)
        if not files.get_size_bytes(spark, staging_dir):
            files.write_text(
                spark, files.join_path(staging_dir, "part-header.csv"), header
            )


def read_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read an export with the schema of `table`, failing on a bad header or malformed record."""
    df = spark.read.csv(
        path,
        table.ddl,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        **_CSV_OPTIONS,
    )
    # The reader parses empty strings as null. Restore them in columns that cannot be null.
    required_string_cols = [
        field.name
        for field in table.fields
        if field.required and field.type == "string"
    ]
    return df.fillna("", required_string_cols) if required_string_cols else df


def first_records(
    spark: SparkSession, path: str, table: Table, limit: int
) -> list[Row]:
    """Return the first `limit` records of an export, reading only the part files needed."""
    records: list[Row] = []
    for file_name in files.list_names(spark, path):
        if file_name.startswith("part-") and len(records) < limit:
            part_df = read_export(spark, files.join_path(path, file_name), table)
            records += part_df.take(limit - len(records))
    return records


def find_latest_export(spark: SparkSession, folder: str, view_name: str) -> str:
    """Return the path of the latest complete export of `view_name` in `folder`, by export date."""
    pattern = re.compile(rf"{re.escape(view_name)}_\d{{8}}\.csv")
    for candidate in filter(
        pattern.fullmatch, reversed(files.list_names(spark, folder))
    ):
        if files.is_complete(spark, files.join_path(folder, candidate)):
            return files.join_path(folder, candidate)
    raise MissingTableError(f"{folder} holds no export of {view_name}")


def read_object_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `line` of every file under `folder`, with its `object_name` and sort key `place`.

    Large files are split across multiple tasks.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("object_name"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("line"),
    )


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under `folder`. `export_name` is the path, or its parent for part files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_path = F.col("_metadata.file_path")
    return files_df.select(
        file_path.alias("object_name"),
        F.regexp_replace(file_path, r"/part-[^/]+\z", "").alias("export_name"),
    )


def _format_csv_field(field: Field) -> Column:
    if field.type != "string":
        is_timestamp = field.type == "timestamp"
        text = (
            F.to_csv(F.struct(field.name))
            if is_timestamp
            else F.col(field.name).cast("string")
        )
        return F.coalesce(text, F.lit(""))
    text = F.col(field.name)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = text.rlike(r'[",\r\n]|(\A|[\x00-\x20])\z')
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(text, F.lit("")))
