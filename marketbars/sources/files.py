"""Read text files into rows of `file_id`, `path` and `content`, the schema that the file decoders expect."""

from collections.abc import Sequence

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from marketbars.sinks.folders import Folder

# Options for reading a folder recursively. Hadoop's default local file system cannot open file names with a colon,
# such as `X:SOLUSD_1d_2025-01-02.csv`.
RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_folder(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively read the non-hidden, non-empty files that match a glob `pattern`, with their `modified_at` time."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, **RECURSIVE_READ_OPTIONS)
        .load(path)
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "path",
        "modificationTime AS modified_at",
        "string(content) AS content",
    )


def read_named_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files, numbering `file_id` from 0. `content` is null for missing files.

    Spark's built-in readers skip dotfiles, such as progress files, so tasks read the files with Arrow instead.
    """
    rows = [
        (file_id, path, Folder(spark, path).arrow_uri)
        for file_id, path in enumerate(paths)
    ]
    files = spark.createDataFrame(rows, "file_id bigint, path string, uri string")
    return files.select(
        "file_id",
        "path",
        udf(_read_text, "string", useArrow=True)("uri").alias("content"),
    )


def _read_text(uri: str) -> str | None:
    filesystem, path = FileSystem.from_uri(uri)
    try:
        with filesystem.open_input_stream(path) as stream:
            return stream.read().decode(errors="replace")
    except FileNotFoundError:
        return None
