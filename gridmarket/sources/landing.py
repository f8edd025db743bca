"""Read raw report files as ``(file_name, line_text)`` rows.

Only ``*.csv`` files (case-insensitive) are reports; partial downloads have a different extension. A report in a
subdirectory is named by its path relative to the landing directory. Large files are split across tasks, so downstream
code must not rely on line order.

Spark skips names that start with ``_`` or ``.`` and cannot open names containing a colon. Such reports must be saved
under their ``landing_name``, and are then read back under their original name. An unescaped name fails the job, so no
report is silently dropped.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.sources.folders import encoded_path, file_stream_reader, list_entries

# Recursive lookup also prevents duplicate reads when streaming. Without it, Spark 4.1 rereads every file in a
# micro-batch once for each name in that batch that looks like a glob pattern, such as "report [1].CSV".
_REPORT_READ_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]",
    "lineSep": "\r\n",
    "recursiveFileLookup": True,
}

_ESCAPE_PREFIX = "escaped~"
_UNREADABLE_NAME_PATTERN = re.compile(r"(^|/)[_.]|:")
_NON_REPORT_GLOB = "{_*,.*,*:*,?,??,???,*[!vV],*[!sS]?,*[!cC]??,*[!.]???}"


class LandingError(ValueError):
    """Raised when the landing directory contains reports with names that Spark cannot read."""


def landing_name(file_name: str) -> str:
    """Return the name to use in the landing directory, escaping ``file_name`` if Spark could not read it as is."""
    needs_escape = (
        _UNREADABLE_NAME_PATTERN.search(file_name)
        or file_name.startswith(_ESCAPE_PREFIX)
        or "/" in file_name
    )
    return (
        _ESCAPE_PREFIX
        + re.sub("[%:/]", lambda match: f"%{ord(match[0]):02X}", file_name)
        if needs_escape
        else file_name
    )


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the lines of all reports in the landing directory, leaving the files in place."""
    _require_readable_names(spark, landing_dir)
    return _with_file_name(
        spark.read.options(**_REPORT_READ_OPTIONS).text(landing_dir), landing_dir
    )


def stream_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the ``uri`` of each new report, oldest first. Files are not opened and must not change after landing."""
    _require_readable_names(spark, landing_dir)
    reader = (
        file_stream_reader(spark).format("binaryFile").options(**_REPORT_READ_OPTIONS)
    )
    files = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(landing_dir)
    return files.select(F.col("_metadata.file_path").alias("uri"))


def read_landed_files(
    spark: SparkSession, landing_dir: str, uris: Sequence[str]
) -> DataFrame:
    """Read the lines of the given reports in the landing directory."""
    glob_escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris
    ]
    return _with_file_name(
        spark.read.options(**_REPORT_READ_OPTIONS).text(glob_escaped_paths), landing_dir
    )


def filter_report_files(files: DataFrame) -> DataFrame:
    """Filter a file listing to CSV reports."""
    return files.filter(F.lower("file_name").endswith(".csv"))


def join_archived_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join archived report lines, including their ``line_no``, to their file metadata."""
    return lines.join(filter_report_files(files), "file_id")


def _require_readable_names(spark: SparkSession, landing_dir: str) -> None:
    if unreadable := list(_find_unreadable_reports(spark, landing_dir)):
        raise LandingError(
            f"Rename these reports in {landing_dir}, as landing_name does: {', '.join(unreadable)}"
        )


def _find_unreadable_reports(
    spark: SparkSession, landing_dir: str, subdir: str = ""
) -> Iterator[str]:
    candidate_glob = (
        "*" if _UNREADABLE_NAME_PATTERN.search(subdir) else _NON_REPORT_GLOB
    )
    for name, is_dir in list_entries(
        spark, f"{landing_dir}/{subdir}", candidate_glob
    ).items():
        if is_dir:
            yield from _find_unreadable_reports(spark, landing_dir, f"{subdir}{name}/")
        elif name.lower().endswith(".csv"):
            yield subdir + name


def _with_file_name(text_df: DataFrame, landing_dir: str) -> DataFrame:
    def unescape_file_name(path: Column) -> Column:
        name = F.substring_index(path, "/", -1)
        subdir = F.left(path, F.length(path) - F.length(name))
        unescaped = F.concat(
            subdir, _percent_decode(F.substr(name, F.lit(len(_ESCAPE_PREFIX) + 1)))
        )
        return F.coalesce(F.when(name.startswith(_ESCAPE_PREFIX), unescaped), path)

    relative_uri = F.substring_index(
        "_metadata.file_path", f"{encoded_path(text_df.sparkSession, landing_dir)}/", -1
    )
    lines = text_df.select(
        _percent_decode(relative_uri).alias("path"), F.col("value").alias("line_text")
    )
    return lines.select(
        unescape_file_name(F.col("path")).alias("file_name"), "line_text"
    )


def _percent_decode(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
