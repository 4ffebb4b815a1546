"""Files with exact names as rows of a DataFrame, read and written in parallel.

Spark's own writers choose part-file names, and its readers pass over names
that start with `_` or `.`. Sheets and logos may have any name, so tasks list,
read and write them through Arrow's filesystem layer (local paths, HDFS or
object stores alike). Writes are whole-file overwrites of deterministic
content, so a retried task leaves the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import written
from tallyspark.sources.tables import spread

#: The longest name that local disks and HDFS take, in bytes.
NAME_BYTES = 255
#: Files of one folder that are passed on together.
LISTED_ROWS = 10_000
_LISTED = "path string, is_folder boolean, size long, modified_at timestamp"


def _uri(root: str) -> str:
    root = root.rstrip("/")
    return root if "://" in root else re.sub(r"^(file:)?(?=/)", "file://", root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below a folder at any depth, whatever its name: path below `root`, size and modified_at.

    The folders of one level are listed side by side, then those of the next.
    """
    root = _uri(root)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["path"]:
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                # A folder may hold millions of files, so few of them are rows at a time.
                for k in range(0, len(found), LISTED_ROWS):
                    part = found[k : k + LISTED_ROWS]
                    rows = [(f"{folder}/{x.base_name}".lstrip("/"), x.type == fs.FileType.Directory, x.size, x.mtime) for x in part]
                    yield pd.DataFrame(rows, columns=["path", "is_folder", "size", "modified_at"])

    level, files = spark.createDataFrame([("",)], "path string"), None
    while files is None or not level.isEmpty():
        found = written(spread(level, "path").mapInPandas(entries, _LISTED), "listed-files")
        own = found.where(~F.col("is_folder")).drop("is_folder")
        files = own if files is None else files.unionByName(own)
        level = found.where("is_folder").select("path")
    return files


def read_files(files: DataFrame, root: str) -> DataFrame:
    """`files` of `list_files` with their bytes as `content`, read once, so that all later steps see one state of each file."""
    root = _uri(root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for k in range(len(batch)):
                row = batch.iloc[k : k + 1]
                with filesystem.open_input_stream(f"{base}/{row['path'].iloc[0]}", compression=None) as f:
                    yield row.assign(content=[f.read()])

    rows = files.select("path", "size", "modified_at")
    return written(spread(rows, "path").mapInPandas(read, "path string, size long, modified_at timestamp, content binary"), "read-files")


def nested_name(path: str) -> str:
    """`path` with a last name of any length: one too long for a disk goes on below a folder `<its start>+`.

    So the whole name can still be read off the path, and no two names meet.
    """
    folder, slash, name = path.rpartition("/")
    parts = []
    while len(name.encode("utf-8")) > NAME_BYTES:
        start = name.encode("utf-8")[: NAME_BYTES - 1].decode("utf-8", "ignore")
        parts, name = [*parts, f"{start}+"], name[len(start) :]
    return folder + slash + "/".join([*parts, name])


def write_text_files(df: DataFrame, root: str, path_col: str = "target_path", content_col: str = "content") -> DataFrame:
    """Write each row's content (text as UTF-8, or bytes) to `<root>/<path>`; returns (path, n_bytes) of the written files.

    Where the store refuses a name for its length, the file goes to its `nested_name`.
    """
    root = _uri(root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)

        def put(rel: str, data: bytes) -> None:
            full = f"{base}/{rel}"
            filesystem.create_dir(full.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(full) as f:
                f.write(data)

        for batch in batches:
            out = []
            for rel, text in zip(batch[path_col], batch[content_col]):
                data = text.encode("utf-8") if isinstance(text, str) else bytes(text)
                try:
                    put(rel, data)
                except OSError:
                    if nested_name(rel) == rel:
                        raise
                    rel = nested_name(rel)
                    put(rel, data)
                out.append((rel, len(data)))
            yield pd.DataFrame(out, columns=["path", "n_bytes"])

    rows = df.select(F.col(path_col), F.col(content_col)).where(F.col(content_col).isNotNull())
    return rows.mapInPandas(write, "path string, n_bytes long")
