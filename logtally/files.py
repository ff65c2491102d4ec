"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    byte_size: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers ignore this entry, as they do ``_SUCCESS``."""
        return self.name.startswith(("_", "."))

    @property
    def is_data_file(self) -> bool:
        return not (self.is_folder or self.is_hidden)


class FileStore:
    """Lists and renames paths and stores small metadata files. All data I/O uses Spark jobs."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, with its scheme and no trailing slash."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.isDirectory(hadoop_path)

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files at or under ``path`` and their total size in bytes."""
        fs, hadoop_path = self.locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names in ``directory``, avoiding the per-entry JVM calls of ``entries``."""
        fs, hadoop_path = self.locate(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = self.strings(file_util.stat2Paths(fs.listStatus(hadoop_path)))
        return sorted(map(posixpath.basename, paths))

    def strings(self, java_array) -> list[str]:
        """Convert a JVM array to a list of strings in a single transfer."""
        array_seq = getattr(self._jvm, "scala.collection.immutable.ArraySeq")
        joined = array_seq.unsafeWrapArray(java_array).mkString("\0")
        return joined.split("\0") if joined else []

    def entries(self, directory: str) -> list[FileEntry]:
        """List the direct children of ``directory``, sorted by name; empty if it does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        children = []
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            path = posixpath.join(directory, name)
            children.append(
                FileEntry(name, path, status.isDirectory(), status.getLen())
            )
        return sorted(children)

    def data_files(self, directory: str) -> list[FileEntry]:
        """List the files directly in ``directory`` that Spark would read."""
        return [entry for entry in self.entries(directory) if entry.is_data_file]

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raises FileExistsError if ``target`` exists."""
        fs, hadoop_path = self.locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f".note_tmp_{uuid.uuid4().hex}"
        )
        fs, hadoop_path = self.locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)


class MarkerFile:
    """A small marker file newly created by this run, which can therefore safely delete it."""

    def __init__(self, store: FileStore, path: str, text: str):
        store.write_text(path, text)
        self._system, self._location = store.locate(path)

    def discard(self) -> None:
        self._system.delete(self._location, False)


class StagingDirectory:
    """A directory with a unique random name, so it contains only files written by this run.

    The library only ever deletes staging directories and marker files.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}{uuid.uuid4().hex}"
        self.name = posixpath.basename(self.path)
        self._store = FileStore(spark)

    def relative(self, path: str) -> str:
        """Return ``path`` relative to this directory. Raises ValueError if it is outside."""
        relative_path = f"{path}/".removeprefix(f"{self.path}/")
        if relative_path == f"{path}/" or ".." in relative_path.split("/"):
            raise ValueError(f"{path} is not in a folder that this run made")
        return relative_path.rstrip("/")

    def discard(self, subdirectory: str = "") -> None:
        """Delete this directory or one of its subdirectories. A no-op once it has been moved."""
        relative_path = self.relative(f"{self.path}/{subdirectory}")
        fs, hadoop_path = self._store.locate(f"{self.path}/{relative_path}")
        fs.delete(hadoop_path, True)

    def discard_at_exit(self) -> None:
        fs, hadoop_path = self._store.locate(self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def relative_paths(store: FileStore, directory: str, uris: Iterable[str]) -> list[str]:
    """Convert Spark file URIs to sorted paths relative to ``directory``."""
    fs, hadoop_path = store.locate(directory)
    root = fs.makeQualified(hadoop_path).toUri().getPath()
    return sorted(posixpath.relpath(unquote(urlsplit(uri).path), root) for uri in uris)


def list_input_files(df: DataFrame, directory: str) -> list[str]:
    """Return the input files of ``df`` as paths relative to its source ``directory``."""
    store = FileStore(df.sparkSession)
    return relative_paths(store, directory, store.strings(df._jdf.inputFiles()))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the non-empty files that Spark would read from ``directory``, without opening them.

    The result has ``file`` (relative to ``directory``), ``byte_size``, and any partition columns.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(directory)
        .drop("content", "modificationTime")
    )
    relative_path = F.substr(
        "path", F.lit(len(FileStore(spark).qualified(directory)) + 2)
    )
    renamed_df = files_df.withColumn("path", relative_path).withColumnsRenamed(
        {"path": "file", "length": "byte_size"}
    )
    # Coalesce because Spark plans tasks by file size, even though no content is read.
    return renamed_df.coalesce(spark.sparkContext.defaultParallelism)
