"""Lossless reading and writing of UTF-8 CSV files with a header row."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import dropwhile
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch.functions.text import snake_case
from tillwatch.sources.csv_records import (
    has_unclosed_quote,
    records,
    merge_multiline_records,
)
from tillwatch.sources.files import read_first_bytes

# Maximum bytes to read per file when looking for the header, and maximum number of files to read concurrently.
_HEADER_BYTES, _OPEN_FILES = 1 << 16, 32

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only when nullValue is
# non-empty, so use a random sentinel that won't appear in the data.
_NULL_SENTINEL = uuid4().hex

# Cap the file size, since files that may contain quoted newlines are expensive to split across tasks.
_RECORDS_PER_FILE = 1_000_000
# A compressed file is read by a single task.
RECORDS_PER_COMPRESSED_FILE = 250_000


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite a directory with CSV files, uncompressed unless a ``compression`` codec such as 'gzip' is given."""
    max_records = RECORDS_PER_COMPRESSED_FILE if compression else _RECORDS_PER_FILE
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=max_records,
    ).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``. The job fails if a file's header doesn't match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=_NULL_SENTINEL, enforceSchema=False
    )
    return reader.csv(path, multiLine=True)


class _Header(NamedTuple):
    """A CSV header: its raw text, normalized column names, and the last character of its line terminator."""

    text: str
    names: tuple[str, ...]
    line_end: str


def _parse_column_names(file: str, fields: Sequence[str]) -> tuple[str, ...]:
    names = [
        *(snake_case(name) or f"unnamed:_{i}" for i, name in enumerate(fields)),
        "file_position",
    ]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"{file} has several columns named {', '.join(duplicates)}")
    return tuple(names[:-1])


def _read_header(spark: SparkSession, file: str) -> _Header | None:
    """Parse the header from the first bytes of a file. Return None if the file is blank."""
    try:
        head = read_first_bytes(spark, file, _HEADER_BYTES)
    except Py4JJavaError as error:
        raise OSError(f"{file} can't be read") from error
    lines = list(
        dropwhile(
            str.isspace,
            io.StringIO(head.decode("utf-8-sig", "surrogateescape"), newline=""),
        )
    )
    if len(head) == _HEADER_BYTES:
        lines = lines[:-1]
    elif not lines:
        return None
    reader = csv.reader([*lines, ""])
    fields = next(reader)
    text = "".join(lines[: reader.line_num])
    if re.search("[\0\udc80-\udcff]", text):
        raise ValueError(f"{file} isn't UTF-8")
    if reader.line_num > len(lines):
        raise ValueError(f"{file} has a header that doesn't end")
    return _Header(
        text.rstrip("\r\n"),
        _parse_column_names(file, fields),
        "\r" if text.endswith("\r") else "\n",
    )


def _normalize_path(uri: str) -> str:
    """Normalize a file URI reported by Spark by percent-decoding it and removing any empty authority."""
    return unquote(uri).replace(":///", ":/", 1)


def _read_lines(spark: SparkSession, files: Sequence[str], line_end: str) -> DataFrame:
    """Read each line's ``value`` and position. Corrupt or missing files fail the job regardless of session config."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    lines = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False).text(
        escaped_paths, lineSep=line_end
    )
    position_exprs = (
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
    )
    return lines.selectExpr("value", *position_exprs)


def _read_complete_lines(
    spark: SparkSession, files: Sequence[str], line_end: str
) -> DataFrame:
    """Read lines with ``_read_lines`` and merge multiline records. Only files with quoted newlines are shuffled."""
    lines = _read_lines(spark, files, line_end)
    multiline_files = (
        lines.where(has_unclosed_quote(col("value")))
        .select("path")
        .distinct()
        .collect()
    )
    if not (multiline_files := {_normalize_path(row.path) for row in multiline_files}):
        return lines
    lines = merge_multiline_records(
        _read_lines(spark, sorted(multiline_files), line_end), line_end
    )
    other_files = sorted(set(files) - multiline_files)
    return (
        lines.union(_read_lines(spark, other_files, line_end)) if other_files else lines
    )


def read_csv_text(
    spark: SparkSession, path: str, multiline: bool = True
) -> list[DataFrame]:
    """Read a CSV file, or a directory recursively, and return one DataFrame per distinct header.

    All columns are read as strings with snake_case names, followed by ``file_position``. Unnamed columns are named by
    position, e.g. ``unnamed:_0``. Unquoted empty fields and missing trailing fields are null. Blank lines and repeated
    headers in concatenated files are skipped.

    All files are parsed in blocks using the same rules, so results don't depend on file size, line endings or how rows
    are distributed across files. Invalid UTF-8, an unclosed quote or values beyond the header's columns raise an error
    naming the file. ``multiline=False`` skips the scan for quoted newlines, so files containing them may also fail.
    """
    file_uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    files = sorted(map(_normalize_path, file_uris))
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        for file, header in zip(files, pool.map(partial(_read_header, spark), files)):
            if header:
                files_by_header[header].append(file)
    if not files_by_header:
        raise ValueError(f"{path} has no header line")
    read_lines = _read_complete_lines if multiline else _read_lines
    return [
        records(read_lines(spark, paths, line_end), text, names)
        for (text, names, line_end), paths in files_by_header.items()
    ]
