"""Monthly dump files (plain or zstd-compressed JSON Lines), read into lines and written from them.

Spark lists the files; each file is then one task that streams it through a
decompressor and emits (dump_file, line_number, line) in Arrow batches, so a
file of any size never sits whole in memory and line numbers are exact.
Spark's built-in codec rejects zstd frames with windows above 2^27 bytes,
which large monthly dumps use; the streaming reader accepts up to 2^31.
Ingest the result once to Parquet (see :func:`commonground.plans.ingest.ingest_lines`).
"""

from __future__ import annotations

import io
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.schema import LINE_SCHEMA
from commonground.sources.folders import replace_folder

MAX_WINDOW = 2**31
BATCH_LINES = 8192


def _open_stream(path: str):
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    raw = filesystem.open_input_stream(inner, compression=None)
    if path.endswith(".zst"):
        import zstandard

        raw = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW).stream_reader(raw)
    return io.TextIOWrapper(io.BufferedReader(raw), encoding="utf-8", errors="replace", newline="\n")


def _read_files(batches):
    import pandas as pd

    for pdf in batches:
        for path in pdf["path"]:
            name = os.path.basename(path)
            if name.endswith(".zst"):
                name = name[: -len(".zst")]
            numbers, texts = [], []
            with _open_stream(path) as stream:
                for i, text in enumerate(stream, start=1):
                    numbers.append(i)
                    texts.append(text[:-1] if text.endswith("\n") else text)
                    if len(texts) >= BATCH_LINES:
                        yield pd.DataFrame({"dump_file": name, "line_number": numbers, "line": texts})
                        numbers, texts = [], []
            if texts:
                yield pd.DataFrame({"dump_file": name, "line_number": numbers, "line": texts})


def read_dump_files(spark: SparkSession, pattern: str) -> DataFrame:
    """All lines of the files matching ``pattern`` (a path or glob on any Hadoop file system)."""
    files = spark.read.format("binaryFile").load(pattern).select("path")  # split by file size: large files get tasks of their own
    return files.mapInPandas(_read_files, LINE_SCHEMA)


def _write_files(folder: str):
    def write(batches):
        import pyarrow as pa
        import zstandard
        from pyarrow import fs as pafs

        filesystem, inner = pafs.FileSystem.from_uri(folder)
        name, stream, lines, attempt = None, None, 0, uuid.uuid4().hex

        def finished():
            stream.close()  # closes the file below it as well
            filesystem.move(f"{inner}/_{attempt}-{name}", f"{inner}/{name}.zst")
            return pa.RecordBatch.from_pydict({"dump_file": [name], "lines": [lines]})

        for batch in batches:
            for file, line in zip(batch.column("dump_file").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if file != name:
                    if stream:
                        yield finished()
                    name, lines = file, 0
                    stream = zstandard.ZstdCompressor().stream_writer(filesystem.open_output_stream(f"{inner}/_{attempt}-{name}", compression=None))
                stream.write(f"{line}\n".encode())
                lines += 1
        if stream:
            yield finished()

    return write


def write_dump_files(lines: DataFrame, folder: str) -> int:
    """Writes each ``dump_file`` of ``lines`` as a .zst file in ``folder``, its lines in order; returns the number of files.

    One task streams each file. It gets its name when it is complete, so
    an attempt that was lost leaves no half file behind under that name. The folder is replaced if this library wrote it.
    """
    spark = lines.sparkSession

    def write(path: str) -> None:
        lines.limit(0).select("dump_file", "line").write.mode("overwrite").partitionBy("dump_file").text(path)  # empties the folder
        ordered = lines.select("dump_file", "line_number", "line").repartition("dump_file").sortWithinPartitions("dump_file", "line_number")
        written.append(ordered.mapInArrow(_write_files(path), "dump_file string, lines bigint").count())

    written: list[int] = []
    replace_folder(spark, folder, write)
    return written[0]


CORRUPT_RECORD = "_corrupt_record"


def read_json_lines(spark: SparkSession, pattern: str, schema=None) -> DataFrame:
    """Spark's own JSON Lines reader in PERMISSIVE mode.

    With ``schema`` no inference pass is made; a value that does not fit its
    declared type becomes null while the rest of the row is kept, and a line
    that is not JSON at all lands in ``_corrupt_record``. Typing here follows
    Spark's reader (a quoted number is not a bigint); :mod:`commonground.sources.jsonlines`
    applies the archive's own typing rules instead.
    """
    from pyspark.sql import types as T

    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_RECORD)
    if schema is not None:
        fields = list(schema.fields)
        if CORRUPT_RECORD not in schema.fieldNames():
            fields.append(T.StructField(CORRUPT_RECORD, T.StringType(), True))
        reader = reader.schema(T.StructType(fields))
    return reader.json(pattern)
