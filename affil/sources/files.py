"""Readers for the file formats of the batch job.

Delivered works arrive as gzip JSON-lines files at any folder depth; the
stages exchange JSON-lines files (relationships, matches, failures) and the
registry arrives as one JSON array.  Spark lists the delivered files and deals them to tasks
by size; a task unpacks each of its files once, block by block, so a file may have any length.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affil import schemas

LINE = pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), ("value", pa.string()), ("error", pa.string())])


def open_stored(path: str) -> io.RawIOBase:
    """A file of any storage that Arrow knows (local, HDFS, S3, GCS, Azure), by its URI."""
    from pyarrow import fs
    storage, name = fs.FileSystem.from_uri(path)
    return storage.open_input_stream(name, compression=None)


def _unpacked(packed: io.RawIOBase, size: int) -> Iterator[bytes]:
    """Blocks of an unpacked gzip file, cut at line ends."""
    rest: list[bytes] = []
    with gzip.open(packed) as unpacked:
        while block := unpacked.read1(size):
            lines, found, after = block.rpartition(b"\n")
            if found:
                yield b"".join([*rest, lines])
                rest = []
            rest.append(after)
    if last := b"".join(rest):
        yield last


def file_lines(path: str, opened: Callable = open_stored, block_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The lines of one gzip file as (file_path, line_no, value, error).

    Damage to its bytes ends the file with a row that has only ``file_path`` and ``error``; an error of the
    storage is raised."""
    number = 1
    with opened(path) as packed:
        try:
            for block in _unpacked(packed, block_bytes):
                values = pa.array([line.removesuffix(b"\r") for line in block.split(b"\n")], pa.binary())
                n = len(values)
                # Bytes that are no UTF-8 stay as they are.
                yield pa.RecordBatch.from_arrays([pa.array([path] * n), pa.array(range(number, number + n), pa.int64()),
                                                  values.cast(pa.string(), safe=False), pa.nulls(n, pa.string())], schema=LINE)
                number += n
        except (gzip.BadGzipFile, EOFError, zlib.error) as error:
            yield pa.RecordBatch.from_pylist([{"file_path": path, "error": str(error) or type(error).__name__}], schema=LINE)


def work_files(spark: SparkSession, root: str, pattern: str = "*.jsonl.gz") -> DataFrame:
    """``file_path`` of every delivered file under ``root``, at any depth; the files are not read."""
    if not pattern.endswith(".gz"):
        raise ValueError(f"delivered files must be gzip files (*.gz), got pattern {pattern!r}")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .load(root).select(F.col("_metadata.file_path").alias("file_path")))


def read_work_files(spark: SparkSession, root: str, pattern: str = "*.jsonl.gz", list_damaged: bool = False,
                    opened: Callable = open_stored) -> DataFrame:
    """All lines of the delivered files as (file_path, line_no from 1, value, error).

    A damaged file fails the job.  With ``list_damaged`` it gives the lines before the damage and
    then a row with the ``error`` and no line.  ``opened`` opens a file by its path, as ``open_stored`` does.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for lines in file_lines(path, opened):
                    if not list_damaged and lines.column(3).null_count < len(lines):
                        raise OSError(f"{path} is damaged: {lines.column(3)[0]}")
                    yield lines

    return work_files(spark, root, pattern).mapInArrow(
        run, "file_path string, line_no bigint, value string, error string")


def _required(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def read_relationship_lines(spark: SparkSession, path: str) -> DataFrame:
    """Relationship JSON lines; malformed lines and lines missing a required field are skipped."""
    df = spark.read.schema(schemas.RELATIONSHIP).option("mode", "DROPMALFORMED").json(path)
    return _required(df, ["doi", "author_idx", "author_name", "affiliation_idx",
                          "affiliation", "affiliation_hash"])


def _ordered_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON lines with their write order (file, then line) kept as ``ord``."""
    df = spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)
    return df.withColumn("ord", F.monotonically_increasing_id())


def read_match_lines(spark: SparkSession, path: str) -> DataFrame:
    """Match JSON lines (affiliation, affiliation_hash, ror_id, ord); bad lines skipped."""
    return _required(_ordered_lines(spark, path, schemas.MATCH),
                     ["affiliation", "affiliation_hash", "ror_id"])


def read_failed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Failure JSON lines (affiliation, affiliation_hash, error, ord); bad lines skipped."""
    return _required(_ordered_lines(spark, path, schemas.FAILED),
                     ["affiliation", "affiliation_hash", "error"])


def read_registry_dump(spark: SparkSession, path: str) -> DataFrame:
    """Registry dump (one JSON array of records) as (org_id, names, dump_seq).

    The load is strict: a malformed file fails the read, and a record without
    id, names, or a name without value or types fails the job.
    """
    df = (spark.read.schema(schemas.REGISTRY_RECORD).option("multiLine", "true")
          .option("mode", "FAILFAST").json(path))
    bad = (F.col("id").isNull() | F.col("names").isNull()
           | F.exists("names", lambda n: n.isNull() | n.value.isNull() | n.types.isNull()))
    checked = df.select(
        F.when(bad, F.raise_error(F.lit("registry record without id or complete names")))
        .otherwise(F.col("id")).alias("org_id"),
        "names",
        F.monotonically_increasing_id().alias("dump_seq"))
    return checked


def read_unique_list(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of strings file as one ``affiliation`` column (small files)."""
    return (spark.read.option("wholetext", "true").text(path)
            .select(F.explode(F.from_json("value", "array<string>")).alias("affiliation")))


def read_processed_list(spark: SparkSession, path: str) -> DataFrame:
    """A processed-fingerprint file (one hash per line) without blank lines."""
    return (spark.read.text(path).select(F.trim("value").alias("affiliation_hash"))
            .where(F.col("affiliation_hash") != ""))


def read_jsonl_strict(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON lines where every line must be an object of ``schema``; any malformed
    line fails the read (for inputs that are trusted to be well formed)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
