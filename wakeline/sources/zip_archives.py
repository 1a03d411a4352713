"""Read zipped daily CSV files as raw lines.

Archives are read with the ``binaryFile`` source, one archive per row, and
unpacked on the executors with ``mapInPandas``: each member is streamed in
chunks and split on newlines, so an archive never has to fit in memory as
text. Each archive is read exactly once; a folder of archives spreads over
the cluster one archive per task at most.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LINES_DDL = "archive string, src_file string, line_no int, line string"
CHUNK_BYTES = 1 << 20
BATCH_LINES = 50_000


def _archive_lines(path: str, content: bytes) -> Iterator[pd.DataFrame]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for member in zf.infolist():
            if member.is_dir():
                continue
            name = member.filename.rsplit("/", 1)[-1]
            batch: list[str] = []
            line_no = 0
            rest = b""
            with zf.open(member) as fh:
                while True:
                    chunk = fh.read(CHUNK_BYTES)
                    if not chunk:
                        break
                    parts = (rest + chunk).split(b"\n")
                    rest = parts.pop()
                    for part in parts:
                        batch.append(part.decode("utf-8", errors="replace"))
                        if len(batch) >= BATCH_LINES:
                            yield _frame(path, name, line_no, batch)
                            line_no += len(batch)
                            batch = []
            batch.append(rest.decode("utf-8", errors="replace"))
            yield _frame(path, name, line_no, batch)


def _frame(path: str, name: str, first: int, lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame({
        "archive": path, "src_file": name,
        "line_no": pd.Series(range(first + 1, first + 1 + len(lines)), dtype="int32"),
        "line": lines,
    })


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from _archive_lines(path, content)


def read_zip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every CSV inside the ``*.zip`` archives of ``folder``.

    Returns ``archive, src_file, line_no, line`` with 1-based line numbers,
    lines split on newline only (carriage returns stay for the parser).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path", "content")
    return files.mapInPandas(_unzip, LINES_DDL)
