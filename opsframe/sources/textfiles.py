"""Text files with given names, such as one log file for each run of a job.

Spark's own writers name files by task. Here each row says which file its line
belongs to, so that other tools find the files where they expect them and a job
that runs again replaces its files instead of adding to them.

Files of a few lines take a block of the disk each. Many such files can lie one after
another in a pack, beside a list of their names and lengths.
"""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

READ_BYTES = 1 << 20
WRITE_BYTES = 1 << 16
# The list of a pack's files has the pack's name and this ending. It is compressed, but does
# not end in ".gz", as those who unpack the gzip files of a folder want the texts alone.
LIST = ".files"
# Their number is fixed, so that a job that runs again makes packs of the same names.
PACKS = 128


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or URI, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder.rstrip("/"))


class TextFilesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "text_files"

    def schema(self) -> str:
        return "pack string, file string, line string"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return TextFilesWriter(self.options["path"], uuid.uuid4().hex)


@dataclass
class TextFilesWriter(DataSourceArrowWriter):
    """Writes each task's files apart and moves them to their names once all are complete.

    Another attempt of a lost task writes the same files again, so readers find either
    the old file or the whole new one. What is left of failed attempts goes at the end.
    """

    folder: str
    job: str

    def _apart(self) -> tuple[fs.FileSystem, str, str]:
        files, root = located(self.folder)
        return files, root, f"{root}/_writing-{self.job}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root, apart = self._apart()
        apart = f"{apart}/{TaskContext.get().taskAttemptId()}"
        files.create_dir(apart)
        names = []

        def opened(name: str) -> pa.NativeFile:
            names.append(name)
            return files.open_output_stream(f"{apart}/{len(names)}", compression=None, buffer_size=WRITE_BYTES)

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for pack, packed in groupby(rows, key=itemgetter(0)):
            texts = groupby(packed, key=itemgetter(1))
            if pack is None:
                for name, lines in texts:
                    with opened(name) as stream:
                        _write_lines(stream, name, lines)
                continue
            with opened(pack) as stream, opened(pack + LIST) as listed, _zipped(listed) as entries:
                for name, lines in texts:
                    start = stream.tell()
                    _write_lines(stream, name, lines)
                    entries.write(f"{json.dumps([name, stream.tell() - start])}\n".encode())
        for folder in {name.rpartition("/")[0] for name in names}:
            files.create_dir(f"{root}/{folder}")
        for i, name in enumerate(names, 1):
            files.move(f"{apart}/{i}", f"{root}/{name}")
        return WriterCommitMessage()

    def commit(self, messages) -> None:
        files, _, apart = self._apart()
        if files.get_file_info(apart).type != fs.FileType.NotFound:
            files.delete_dir(apart)

    abort = commit


def _zipped(stream: pa.NativeFile) -> gzip.GzipFile:
    """Without a time inside, equal lines make equal files."""
    return gzip.GzipFile("", "wb", fileobj=stream, mtime=0)


def _write_lines(stream: pa.NativeFile, name: str, rows: Iterator[tuple]) -> None:
    out = _zipped(stream) if name.endswith(".gz") else stream
    for _, _, line in rows:
        if line is not None:
            out.write(f"{line}\n".encode())
    if out is not stream:
        out.close()


def pack_number(*keys: str) -> Column:
    """The number of the pack for the files of these keys, with leading zeros."""
    return F.format_string("%04d", F.pmod(F.xxhash64(*keys), F.lit(PACKS)))


def write_text_files(lines: DataFrame, folder: str, order: list[str], replace: bool = False) -> None:
    """Write ``line`` to the file that ``file`` names below ``folder``, in the order of the columns ``order``.

    A name that ends in ``.gz`` makes a gzip file. A null line writes nothing, so a
    file with null lines only is empty. A folder that holds anything is an error unless
    ``replace`` is set: files of the same names are then replaced and others stay.
    Each file is written by one task, line by line, so its size is no matter of memory.
    With a column ``pack``, files lie in the packs that it names; :func:`read_text_files`
    gives them back one by one. In a pack of gzip files each is a gzip member, so common
    tools unpack them all at once.
    """
    files, root = located(folder)
    if not replace and files.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty; set replace to write into it")
    files.create_dir(root)
    spark = lines.sparkSession
    spark.dataSource.register(TextFilesSource)
    if "pack" not in lines.columns:
        lines = lines.withColumn("pack", F.lit(None).cast("string"))
    # An explicit count keeps adaptive execution from merging small partitions: creating files is the cost here.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    (lines.repartition(parts, F.coalesce("pack", "file")).sortWithinPartitions("pack", "file", *order)
     .select("pack", "file", "line").write.format("text_files").mode("append").save(folder))


def _contents(stream: pa.NativeFile, entries: Iterable[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Files that lie one after another, about ``READ_BYTES`` of them at a time."""
    def batch() -> pa.RecordBatch:
        names, sizes, data = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(sizes, pa.int64()), pa.array(data, pa.binary())],
            ["path", "length", "content"])

    found, size = [], 0
    for name, length in entries:
        parts, left = [], length
        while left and (part := stream.read(min(left, READ_BYTES))):
            parts.append(part)
            left -= len(part)
        if left:
            raise EOFError(f"{name} is cut off")
        found.append((name, length, b"".join(parts)))
        size += length
        if size >= READ_BYTES:
            yield batch()
            found, size = [], 0
    if found:
        yield batch()


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below a folder as ``(path, length, content)``, paths relative to it.

    Spark's file sources pass over names that begin with '_' or '.'; here such files
    are read too. The folders right below ``folder`` are listed in parallel. Packs are
    read as the files that they hold.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = located(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = {f.path[len(root) + 1:]: f.size
                         for f in files.get_file_info(fs.FileSelector(f"{root}/{name}", recursive=True))
                         if f.type == fs.FileType.File}
                single = [path for path in found if path.removesuffix(LIST) not in found or not path.endswith(LIST)]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array(single, pa.string()),
                    "length": pa.array([found[path] for path in single], pa.int64()),
                    "packed": pa.array([path + LIST in found for path in single], pa.bool_())})

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = located(folder)
        for batch in batches:
            for path, length, packed in zip(*(column.to_pylist() for column in batch.columns)):
                entries = [(path, length)]
                if packed:
                    with files.open_input_stream(f"{root}/{path}{LIST}", compression="gzip") as listed:
                        entries = map(json.loads, listed.read().splitlines())
                with files.open_input_stream(f"{root}/{path}", compression=None, buffer_size=WRITE_BYTES) as stream:
                    yield from _contents(stream, entries)

    files, root = located(folder)
    top = [(f.base_name,) for f in files.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory]
    parts = spark.sparkContext.defaultParallelism
    names = spark.createDataFrame(top, "name string").repartition(parts, "name")
    return (names.mapInArrow(listed, "path string, length long, packed boolean").repartition(parts, F.xxhash64("path"))
            .mapInArrow(contents, "path string, length long, content binary"))
