"""Discover, batch-read and write delivered text files.

A file's name is its path relative to the delivery folder. Spark cannot name its output files, and
large files should be written in parallel, so a logical file may also be a folder of part files,
``object=<name>.parts``. If such a folder is delivered twice, the path that sorts last is used.
"""

from __future__ import annotations

import gzip
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hourmill.functions.text import extract_first_match
from hourmill.schemas import LONG, STRING, build_struct
from hourmill.session import limit_listing_parallelism, parallel_writing
from hourmill.sources.folders import Folder, materialize, escape_glob
from hourmill.sources.literals import create_literal_df, create_empty_df

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
PARTITION_COLUMN = "object"
EMPTY_GZIP = gzip.compress(b"", mtime=0)

# By default, a stream ignores files over a week older than the newest, such as backfilled files.
UNLIMITED_FILE_AGE = "36500d"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PART_FILE_NAME_PATTERN = rf"(?:\A|/){PARTITION_COLUMN}=([^/]*)\.parts/[^/]+\z"
_PART_FOLDER_PATTERN = rf"(?s)\A(.*/{PARTITION_COLUMN}=[^/]*\.parts)/[^/]+\z"
_PART_NUMBER_PATTERNS = (r"\Apart-(\d+)-", r"[.-]c(\d+)\.[a-z]{3}")
# File names that readers will not treat as hidden, compressed or otherwise special.
_SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9._-]{0,200}\.json\z"
_SCHEME_AND_HOST_PATTERN = r"\A[^:]+:(?://[^/]*)?"
_READ_FAILURE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[^\]]*\] .*?reading file (\S+)\.\s"
)

# Byte sizes refer to compressed input. Lines are repartitioned in chunks of 2**12.
_REPARTITION_THRESHOLD_BYTES = 1 << 20
_PARSING_TASK_BYTES = 32 << 20
_RUN_LENGTH_BITS = 12
_LINES_PER_PART = 20_000


@dataclass(frozen=True)
class FileBatch:
    """A bounded batch of files, with :func:`list_files` metadata and the ``largest`` part size."""

    folder: Folder
    files: tuple[Row, ...]

    def names(self) -> DataFrame:
        """Return one ``file_name`` row per file, including empty files."""
        names = ([file.file_name] for file in self.files)
        return create_literal_df(
            self.folder.spark, names, build_struct(file_name=STRING)
        )

    def listing(self) -> DataFrame:
        """Return the ``file_name``, ``size`` and ``modified`` time of each file."""
        rows = ([file.file_name, file.size, file.modified] for file in self.files)
        schema = build_struct(file_name=STRING, size=LONG, modified=LONG)
        return create_literal_df(self.folder.spark, rows, schema)

    def lines(self, file_filter: Column | None = None) -> DataFrame:
        """Read lines as ``file_name``, ``raw_line`` and ``line_id`` (increasing within a part).

        Args:
            file_filter: A predicate on ``file_name``. Files that do not match are not opened.
        """
        return self.lines_by_part(file_filter).drop("part")

    def lines_by_part(self, file_filter: Column | None = None) -> DataFrame:
        """Return :meth:`lines` with a ``part`` column that, with ``line_id``, gives file order.

        Gzip files are not splittable, so a single task decompresses each one. If one exceeds the
        batch's per-core size, its lines are repartitioned in chunks so that the expensive parsing
        step uses every core. Each chunk becomes a part. Other files are parsed without a shuffle.
        """
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        size_threshold = max(
            sum(file.size for file in self.files) / num_cores,
            _REPARTITION_THRESHOLD_BYTES,
        )

        def read_files(files: list[Row]) -> DataFrame:
            lines = self._text(files, "raw_line", lineSep="\n")
            lines = lines if file_filter is None else lines.where(file_filter)
            return lines.withColumn("line_id", F.monotonically_increasing_id())

        small_files = [file for file in self.files if file.largest <= size_threshold]
        if not (
            large_files := [
                file for file in self.files if file.largest > size_threshold
            ]
        ):
            return read_files(small_files)
        num_partitions = max(
            num_cores, sum(file.size for file in large_files) // _PARSING_TASK_BYTES
        )
        chunk_id = F.shiftright("line_id", _RUN_LENGTH_BITS)
        partition_id = (chunk_id + F.spark_partition_id()) % num_partitions
        repartitioned_df = read_files(large_files).repartitionById(
            num_partitions, partition_id.cast("int")
        )
        repartitioned_df = repartitioned_df.withColumn(
            "part", F.concat("part", F.array(chunk_id))
        )
        return (
            repartitioned_df.union(read_files(small_files))
            if small_files
            else repartitioned_df
        )

    def documents(self) -> DataFrame:
        """Read each file as a single row with ``file_name`` and ``raw_json``.

        The partition count is based on total size. By default, Spark would start a task for every
        few small files.
        """
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        num_partitions = max(
            num_cores, sum(file.size for file in self.files) // _PARSING_TASK_BYTES
        )
        return (
            self._text(self.files, "raw_json", wholetext=True)
            .drop("part")
            .coalesce(num_partitions)
        )

    def process(self, handler: Callable[[FileBatch], None]) -> FileBatch:
        """Call ``handler`` on the readable files and return the corrupt ones (e.g. truncated gzip).

        Corruption is only detected on read. After a read failure, all files are checked in one pass
        and the readable ones are retried, so ``handler`` must leave no side effects when it fails.
        """
        readable_files, corrupt_paths = self.files, set()
        while readable_files:
            try:
                handler(FileBatch(self.folder, readable_files))
                break
            except (Py4JJavaError, PySparkException) as error:
                if (
                    failed_file := _find_failed_file(readable_files, str(error))
                ) is None:
                    raise
                corrupt_paths = (corrupt_paths or self._damaged_paths()) | {
                    failed_file.path
                }
                readable_files = tuple(
                    file for file in readable_files if file.path not in corrupt_paths
                )
        for path in sorted(corrupt_paths):
            logger.error("Could not read %s", path)
        return FileBatch(
            self.folder,
            tuple(file for file in self.files if file.path in corrupt_paths),
        )

    def _damaged_paths(self) -> set[str]:
        """Return paths of files that fail to decompress fully, skipping any Arrow cannot open."""

        def find_corrupt_files(batches):
            for part in (row for batch in batches for row in batch.to_pylist()):
                try:
                    filesystem, part_path = fs.FileSystem.from_uri(part["uri"])
                    stream = filesystem.open_input_stream(part_path)
                except (OSError, pa.ArrowException):
                    continue
                try:
                    with stream:
                        while stream.read(1 << 20):
                            pass
                except OSError:
                    yield pa.record_batch({"path": [part["path"]]})

        reader = self.folder.spark.read.format("binaryFile")
        with limit_listing_parallelism(self.folder.spark):
            parts_df = reader.load([escape_glob(file.path) for file in self.files])
        paths_df = parts_df.select(
            F.col("_metadata.file_path").alias("uri"), _extract_file_path()
        )
        return {
            row.path
            for row in paths_df.mapInArrow(find_corrupt_files, "path string")
            .distinct()
            .collect()
        }

    def _text(
        self, files: Sequence[Row], column_name: str, **options: str | bool
    ) -> DataFrame:
        with limit_listing_parallelism(self.folder.spark):
            text_df = self.folder.spark.read.text(
                [escape_glob(file.path) for file in files], **options
            )
        return text_df.select(
            _extract_file_name(self.folder), F.col("value").alias(column_name), _part()
        )


def list_files(folder: Folder) -> DataFrame:
    """Recursively list the files and part files in a folder without opening them.

    Returns ``file_name``, ``path``, ``size`` and the ``modified`` time in Unix microseconds.
    """
    if not folder.exists():
        return create_empty_df(
            folder.spark,
            build_struct(file_name=STRING, path=STRING, size=LONG, modified=LONG),
        )
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with limit_listing_parallelism(folder.spark):
        return _select_file_metadata(reader.load(escape_glob(folder.path)), folder)


def watch_files(folder: Folder, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Return a streaming version of :func:`list_files` that emits a row as each file arrives."""
    reader = (
        folder.spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
    )
    with limit_listing_parallelism(folder.spark):
        return _select_file_metadata(reader.load(escape_glob(folder.path)), folder)


def iter_file_batches(
    folder: Folder,
    listing_df: DataFrame,
    processed_df: DataFrame | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    order: Column | None = None,
) -> Iterator[FileBatch]:
    """Yield bounded batches of the listed files whose ``file_name`` is not in ``processed_df``."""
    if processed_df is not None:
        listing_df = listing_df.join(processed_df, "file_name", "left_anti")
    latest_files_df = (
        listing_df.repartition("file_name")
        .groupBy("file_name", "path")
        .agg(
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.max("modified").alias("modified"),
        )
        .groupBy("file_name")
        .agg(F.max(F.struct("path", "size", "largest", "modified")).alias("newest"))
        .select("file_name", "newest.*")
    )
    if order is not None:
        latest_files_df = latest_files_df.orderBy(order)
    for files in batched(latest_files_df.toLocalIterator(), files_per_batch):
        yield FileBatch(folder, files)


def read_lines(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read all files under a folder with :meth:`FileBatch.lines`."""
    folder = Folder(spark, path)
    return _read_batch_lines(
        spark, iter_file_batches(folder, list_files(folder)), file_filter
    )


def read_lines_skip_corrupt_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, with an extra pass to log and skip corrupt files."""
    folder, readable_batches = Folder(spark, path), []

    def validate_batch(file_batch: FileBatch) -> None:
        file_batch.lines().count()
        readable_batches.append(file_batch)

    for batch in iter_file_batches(folder, list_files(folder)):
        batch.process(validate_batch)
    return _read_batch_lines(spark, readable_batches)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert ``line_id``, consecutive within each ``part``, to the line number within the file.

    The input is read twice, and the job fails if the IDs change between reads. Only one row per
    part is sorted. Those rows are materialized so Spark knows their size and can avoid shuffling
    the lines.
    """
    join_keys = ["file_name", "part"]
    line_id = F.col("line_id")
    bounds_df = lines.groupBy(*join_keys).agg(
        F.min(line_id).alias("low"), F.max(line_id).alias("high")
    )
    cumulative_count = F.sum(F.expr("high - low + 1")).over(
        Window.partitionBy("file_name").orderBy("part")
    )
    offsets_df = materialize(
        bounds_df.withColumn("shift", cumulative_count - F.col("high"))
    )
    line_number = F.when(
        line_id.between(F.col("low"), F.col("high")), line_id + F.col("shift")
    )
    validated_line_number = line_number.otherwise(
        F.raise_error("the lines changed their ids between two reads")
    )
    return (
        lines.join(offsets_df, join_keys)
        .withColumn("line_id", validated_line_number)
        .select(*lines.columns)
    )


def build_partition_column(name_column: Column | str) -> Column:
    """Build ``PARTITION_COLUMN``, which partitions a write into one logical file per name."""
    return F.concat(name_column, F.lit(".parts")).alias(PARTITION_COLUMN)


def get_partition_folder(file_name: str) -> str:
    """Return the partition folder for a file name whose only special characters are slashes."""
    return f"{PARTITION_COLUMN}={quote(file_name, safe='')}.parts"


def write_lines(lines: DataFrame, name_column: str, path: str) -> None:
    """Write ``raw_line`` rows to a new folder as gzip part files, partitioned by file name."""
    sorted_df = (
        lines.select(build_partition_column(name_column), "line_id", "raw_line")
        .repartitionByRange(PARTITION_COLUMN, "line_id")
        .sortWithinPartitions(PARTITION_COLUMN, "line_id")
        .drop("line_id")
    )
    writer = sorted_df.write.partitionBy(PARTITION_COLUMN).option(
        "maxRecordsPerFile", _LINES_PER_PART
    )
    with parallel_writing(lines.sparkSession):
        writer.text(path, compression="gzip")


def write_documents(lines: DataFrame, name_column: str, path: str) -> None:
    """Write lines as many small JSON documents, each meant to be read whole.

    Executors write plain files directly, since one folder per document would be reported to the
    driver on write and on every listing. Falls back to :func:`write_lines` for unsafe file names
    and for file systems that Arrow cannot access.
    """
    spark = lines.sparkSession
    try:
        filesystem, root = fs.FileSystem.from_uri(
            quote(Folder(spark, path).path, safe="/:@")
        )
    except (OSError, pa.ArrowException):
        write_lines(lines, name_column, path)
        return

    def write_files(batches):
        for batch in batches:
            for file in batch.to_pylist():
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(file["content"])
                filesystem.move(temp_path, f"{root}/{file['name']}")
            yield batch.select(["name"])

    is_safe_name = F.coalesce(
        F.col(name_column).rlike(_SAFE_NAME_PATTERN), F.lit(False)
    )
    write_lines(lines.where(~is_safe_name), name_column, path)
    line = F.concat_ws("", "raw_line", F.lit("\n")).alias("line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", line)))["line"]
    documents_df = (
        lines.where(is_safe_name)
        .groupBy(F.col(name_column).alias("name"))
        .agg(F.array_join(sorted_lines, "").cast("binary").alias("content"))
    )
    with parallel_writing(spark):
        documents_df.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()


def merge_part_files(folder: Folder, path: str) -> None:
    """Copy :func:`write_lines` output to a new folder, merging each file's parts into one.

    Concatenated gzip members form a valid gzip file, so executors only copy bytes. The text writer
    requires a line separator, so an empty gzip member is used.
    """
    spark = folder.spark
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with limit_listing_parallelism(spark):
        parts_df = reader.load(escape_glob(folder.path))
    sorted_df = (
        parts_df.select(
            build_partition_column(_extract_file_name(folder)),
            _part(),
            F.col("content").cast("string"),
        )
        .repartition(PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, "part")
        .drop("part")
    )
    writer = sorted_df.write.partitionBy(PARTITION_COLUMN).option(
        "encoding", "ISO-8859-1"
    )
    with parallel_writing(spark):
        writer.text(path, lineSep=EMPTY_GZIP.decode("latin-1"))


def _read_batch_lines(
    spark: SparkSession, batches: Iterable[FileBatch], file_filter: Column | None = None
) -> DataFrame:
    lines = create_empty_df(
        spark, build_struct(file_name=STRING, raw_line=STRING, line_id=LONG)
    )
    for batch in batches:
        lines = lines.union(batch.lines(file_filter))
    return lines


def _part() -> Column:
    """Build a sort key that restores the write order of part files and their input splits."""
    file_name = F.col("_metadata.file_name")
    part_numbers = (
        extract_first_match(file_name, pattern).try_cast("long")
        for pattern in _PART_NUMBER_PATTERNS
    )
    return F.array(*part_numbers, "_metadata.file_block_start").alias("part")


def _extract_file_path() -> Column:
    return F.coalesce(extract_first_match("path", _PART_FOLDER_PATTERN), "path").alias(
        "path"
    )


def _find_failed_file(files: Sequence[Row], error_message: str) -> Row | None:
    if not (match := _READ_FAILURE_PATTERN.search(error_message)):
        return None
    failed_path = f"{_strip_scheme_and_host(unquote(match[1]))}/"
    return next(
        (
            file
            for file in files
            if failed_path.startswith(f"{_strip_scheme_and_host(file.path)}/")
        ),
        None,
    )


def _strip_scheme_and_host(path: str) -> str:
    return re.sub(_SCHEME_AND_HOST_PATTERN, "", path)


def _select_file_metadata(files_df: DataFrame, folder: Folder) -> DataFrame:
    size = F.col("length").alias("size")
    modified = F.unix_micros("modificationTime")
    return files_df.select(
        _extract_file_name(folder),
        _extract_file_path(),
        size,
        modified.alias("modified"),
    )


def _extract_file_name(folder: Folder) -> Column:
    depth = _strip_scheme_and_host(folder.path).count("/")
    prefix_pattern = rf"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]+){{{depth}}}/"
    relative_path = _unescape(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    )
    return F.coalesce(
        _unescape(extract_first_match(relative_path, _PART_FILE_NAME_PATTERN)),
        relative_path,
    ).alias("file_name")


def _unescape(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
