"""CSV exports of the job dimension, where column order varies between files.

Spark's CSV reader applies one column order to all files in a directory, so the files are read as
text and each line is parsed using its own file's header. Quotes are literal in this format.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.numbers import floor_div
from tracklytics.operators.joins import lookup_join
from tracklytics.schema import JOB_DIMENSION_SCHEMA
from tracklytics.session import materialize
from tracklytics.sources.files import HadoopFileSystem
from tracklytics.sources.manifest import NULL_PARTITION

NULL_MARKER = r"\N"
LINES_PER_CHUNK = 100_000

_PADDING = " \t\r"
_CHUNK_PATH_PATTERN = r"/file_name=([^/]*)/piece=[^/]*/[^/]*\z"


@dataclass(frozen=True)
class CsvExport:
    """A parsed export.

    ``listings`` has a row for each non-blank data line of an accepted file: ``file_name``, the four
    ids, and ``well_formed``, true if the line had exactly four fields. ``refused_files`` has the
    ``file_name`` and first line of each file that doesn't start with a valid header.
    """

    listings: DataFrame
    refused_files: DataFrame


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_PADDING))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _strip_uri_scheme(path: Column) -> Column:
    """Strip the URI scheme and the slashes after it, whose count differs in Spark and Hadoop."""
    return F.regexp_replace(path, r"\A[^/]*/+", "")


def _source_file_name(path: Column) -> Column:
    """Extract the file name from the URI ``path``. For a chunk, return the original file's name."""
    original_name = _percent_decode(
        _percent_decode(F.regexp_extract(path, _CHUNK_PATH_PATTERN, 1))
    )
    return (
        F.when(
            ~path.rlike(_CHUNK_PATH_PATTERN),
            _percent_decode(F.substring_index(path, "/", -1)),
        )
        .when(original_name != NULL_PARTITION, original_name)
        .otherwise("")
    )


def read_export(spark: SparkSession, export_dir: str) -> CsvExport:
    """Parse or reject every file under ``export_dir``. Large files are split across tasks as usual.

    Empty files and files that Spark treats as hidden (a path component starts with ``_`` or ``.``)
    are rejected with a null first line. The ``_SUCCESS`` marker is ignored.
    """
    raw_df = spark.read.text(export_dir, lineSep="\n", recursiveFileLookup=True)
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    # Materialize so that the generated line positions are stable across later scans.
    lines = materialize(
        raw_df.select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            line_position.alias("place"),
        )
    )
    fields = F.transform(F.split("value", ","), _trim_whitespace)
    headers = materialize(
        lines.filter("place.file_block_start = 0")
        .groupBy("path")
        .agg(
            F.min_by("value", "place").alias("value"),
            F.min("place").alias("header_place"),
        )
        .withColumns({"file_name": _source_file_name(F.col("path")), "header": fields})
        .withColumnRenamed("value", "first_line")
    )
    is_valid_header = F.array_sort("header") == F.lit(
        sorted(JOB_DIMENSION_SCHEMA.names)
    )
    data_lines = (
        lookup_join(
            lines.filter(_trim_whitespace(F.col("value")) != ""),
            headers.filter(is_valid_header),
            ["path"],
        )
        .filter("place != header_place")
        .withColumn("fields", fields)
    )

    def extract_field(name: str) -> Column:
        value = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.when(~value.isin("", NULL_MARKER), value).alias(name)

    listings = data_lines.select(
        "file_name",
        *map(extract_field, JOB_DIMENSION_SCHEMA.names),
        (F.size("fields") == len(JOB_DIMENSION_SCHEMA)).alias("well_formed"),
    )
    paths = [
        path
        for path in HadoopFileSystem(spark, export_dir).uris()
        if not path.endswith("/_SUCCESS")
    ]
    all_files = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    rejected_files = (
        all_files.join(
            headers,
            _strip_uri_scheme(all_files["path"]) == _strip_uri_scheme(headers["path"]),
            "left",
        )
        .filter(~is_valid_header.eqNullSafe(True))
        .select(_source_file_name(all_files["path"]).alias("file_name"), "first_line")
    )
    return CsvExport(listings, rejected_files.distinct())


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Restore archived lines ``(file_name, line_no, line_text)`` as files under ``output_dir``.

    Files are split into chunks so that no single task writes a huge file. Each chunk starts with
    line 1, or an empty line if the archive lacks it. `read_export` reads the chunks as one file.
    """
    chunked_lines = lines.withColumn(
        "piece", floor_div(F.col("line_no"), lines_per_chunk)
    )
    headers = lines.filter("line_no = 1").select("file_name", "line_text")
    chunks = chunked_lines.select("file_name", "piece").distinct()
    chunk_headers = lookup_join(chunks, headers, ["file_name"], "left").fillna(
        "", ["line_text"]
    )
    (
        chunked_lines.filter("line_no > 1")
        .unionByName(chunk_headers.withColumn("line_no", F.lit(1)))
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "line_text")
        .write.partitionBy("file_name", "piece")
        .text(output_dir)
    )
