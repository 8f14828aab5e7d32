"""Write, list and read CSV exports in the landing folder.

The first line of each file is its header, blank lines are skipped, and the rest are records.
Path characters that Spark cannot read are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.csv_fields import is_blank, parse_field, split_fields
from larder.operators.joins import broadcast_if_small
from larder.sources import files, schemas
from larder.workspace import materialize, new_folder, create_small_df

BYTES_PER_MB = 1024 * 1024
RENAME_THREADS = 16
MAX_WRITING_TASKS = 1024


class LandingFolderError(OSError):
    """The landing folder is missing or cannot be listed."""


class StagedFile(NamedTuple):
    """A fully written file, the only one in `folder`, to move to the landing folder as `name`."""

    name: str
    folder: str


def stage_files(text_lines: DataFrame, landing: str) -> list[StagedFile]:
    """Write (source_file, line_no, line) rows to staged files, ready to be moved to `landing`.

    Each file is sorted and written by a single task, which spills to disk if needed. Files are
    assigned to partitions round-robin by descending line count to spread the largest across tasks.
    """
    spark = text_lines.sparkSession
    staging = files.staging_path(spark, landing)
    line_counts = dict(text_lines.groupBy("source_file").count().collect())
    names = sorted(line_counts, key=lambda name: (-line_counts[name], name))
    file_ids = [
        {"source_file": name, "file": file_id} for file_id, name in enumerate(names)
    ]
    file_ids_df = create_small_df(spark, file_ids, "source_file string, file int")
    (
        text_lines.join(broadcast_if_small(file_ids_df), "source_file")
        .select("file", "line_no", "line")
        .repartitionById(max(1, min(len(names), MAX_WRITING_TASKS)), "file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file")
        .text(staging, compression="none", lineSep="\n")
    )
    return sorted(
        StagedFile(_safe_relative_path(name), f"{staging}/file={file_id}")
        for file_id, name in enumerate(names)
    )


def deliver_files(
    spark: SparkSession, staged_files: Iterable[StagedFile], landing: str
) -> None:
    """Atomically move each staged file into the landing folder, skipping existing targets."""

    def move_file(staged_file: StagedFile) -> None:
        target = f"{landing}/{staged_file.name}"
        if not files.exists(spark, target):
            (part_file,) = files.list_names(spark, staged_file.folder)
            files.move(spark, f"{staged_file.folder}/{part_file}", target)

    files.make_folder(spark, landing)
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        list(pool.map(move_file, staged_files))


def land_files(text_lines: DataFrame, landing: str | None = None) -> str:
    """Write (source_file, line_no, line) rows to files in `landing`, or in a new folder.

    Returns the folder path. A folder that already has a `_LANDED` marker is left unchanged.
    """
    spark = text_lines.sparkSession
    landing = landing or new_folder(spark, "landing")
    marker_path = f"{landing}/_LANDED"
    if not files.exists(spark, marker_path):
        deliver_files(spark, stage_files(text_lines, landing), landing)
        files.write_text(spark, marker_path, "")
    return landing


def check_landing(spark: SparkSession, landing: str) -> None:
    """Raise `LandingFolderError` unless the folder exists and can be listed."""
    try:
        folder_exists = files.exists(spark, landing)
        files.list_names(spark, landing)
    except Py4JJavaError as error:
        raise LandingFolderError(
            f"The landing folder {landing} cannot be read"
        ) from error
    if not folder_exists:
        raise LandingFolderError(f"The landing folder {landing} does not exist")


def file_inventory(
    spark: SparkSession, landing: str, file_names: Sequence[str] = ("*",)
) -> DataFrame:
    """Compute each non-empty file's size and record count, plus a 'TOTAL' row, in one scan."""
    check_landing(spark, landing)
    non_blank_flag = (~is_blank(F.col("value"))).cast("long")
    position_in_first_split = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    line_counts = (
        spark.read.text(
            landing,
            pathGlobFilter=_file_name_glob(file_names),
            recursiveFileLookup=True,
        )
        .select(
            "_metadata.file_path",
            "_metadata.file_size",
            non_blank_flag.alias("filled"),
            position_in_first_split.alias("position"),
        )
        .groupBy("file_path", "file_size")
        .agg(
            F.sum("filled").alias("lines"),
            F.min_by("filled", "position").alias("first_line"),
        )
    )
    agg_exprs = [
        F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_bytes"),
        F.coalesce(F.sum(F.col("lines") - F.col("first_line")), F.lit(0)).alias(
            "records"
        ),
    ]
    source_file = _source_file(spark, landing, F.col("file_path"))
    per_file = line_counts.groupBy(source_file.alias("source_file")).agg(*agg_exprs)
    total = line_counts.agg(F.lit("TOTAL").alias("source_file"), *agg_exprs)
    size_mb = (F.col("size_bytes") / BYTES_PER_MB).alias("size_mb")
    return per_file.unionByName(total).select(
        "source_file", "size_bytes", size_mb, "records"
    )


def read_text_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read all files as (source_file, line_no, line) rows; the inverse of `land_files`.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by
    the line count of the file's preceding splits.
    """
    check_landing(spark, landing)
    path = F.col("_metadata.file_path")
    split_keys = ["source_file", "file_block_start"]
    lines = materialize(
        spark.read.text(landing, recursiveFileLookup=True).select(
            _source_file(spark, landing, path).alias("source_file"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    cumulative_window = Window.partitionBy("source_file").orderBy("file_block_start")
    offset = F.sum(F.count("*")).over(cumulative_window) - F.max("position")
    split_offsets = lines.groupBy(*split_keys).agg(offset.alias("shift"))
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines.join(split_offsets, split_keys, "left").select(
        "source_file", line_no, "line"
    )


def read_exports(
    spark: SparkSession,
    landing: str,
    file_names: Sequence[str],
    streaming: bool = False,
) -> DataFrame:
    """Read the CSV files matching `file_names` with their declared schema, adding `source_file`.

    Fields are read as strings and cast individually, so a malformed value becomes null without
    affecting the rest of the record.
    """
    check_landing(spark, landing)
    columns = schemas.CSV_FILES[file_names[0]]
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(
        landing, pathGlobFilter=_file_name_glob(file_names), recursiveFileLookup=True
    )
    records = (
        lines.select("value", "_metadata.file_path", _is_header().alias("is_header"))
        .filter(~F.col("is_header") & ~is_blank(F.col("value")))
        .select(split_fields(F.col("value")).alias("fields"), "file_path")
    )
    typed_columns = [
        parse_field(F.get("fields", position), data_type).alias(name)
        for position, (name, data_type) in enumerate(columns.items())
    ]
    source_file = _source_file(spark, landing, F.col("file_path"))
    return records.select(*typed_columns, source_file.alias("source_file"))


def _file_name_glob(file_names: Sequence[str]) -> str:
    return "{" + ",".join(file_names) + "}"


def _is_header() -> Column:
    """Return a boolean column that flags the first line of each file in a text scan.

    Spark's CSV reader detects headers but also drops lines consisting of control characters, and
    streaming DataFrames have no row numbers. Instead, an Arrow UDF receives one file path hash per
    line and detects where it changes.
    """

    @F.arrow_udf("boolean")
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            hashes = np.append(previous_hash, batch.to_numpy())
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))
            previous_hash = hashes[-1]

    in_first_split = F.col("_metadata.file_block_start") == 0
    path_hash = F.when(
        in_first_split, F.xxhash64("_metadata.file_path").bitwiseOR(1)
    ).otherwise(0)
    # The result depends on preceding rows, so mark it nondeterministic to block predicate pushdown.
    return is_first_line.asNondeterministic()(path_hash)


def _safe_relative_path(source_file: str) -> str:
    """Percent-encode a relative path to prevent path traversal and hidden file or folder names."""
    return re.sub(
        r"(?<![^/])[._]", lambda match: f"%{ord(match[0]):02X}", quote(source_file)
    )


def _source_file(spark: SparkSession, landing: str, file_uri: Column) -> Column:
    """Extract the export's original relative path from its URI."""
    prefix = files.uri_without_scheme(spark, landing) + "/"
    rel_path = F.substr(file_uri, F.instr(file_uri, prefix) + len(prefix))
    # Decode twice: once for the URI and once for the percent-encoded file name.
    return F.when(rel_path.contains("%"), _url_decode(_url_decode(rel_path))).otherwise(
        rel_path
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
