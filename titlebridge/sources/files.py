"""File utilities built on the Hadoop FileSystem API, so that they support any path Spark can read."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder listed by :meth:`FileSystemClient.entries`."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_ms: int


class FileSystemClient:
    """A client for the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def entries(self, folder: str) -> list[FileEntry]:
        """List the direct children of a folder, sorted by name; empty if the folder does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        children = []
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            metadata = (
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            children.append(FileEntry(path.getName(), path.toString(), *metadata))
        return sorted(children, key=lambda entry: entry.name)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves to the same location outside Hadoop."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that must not exist yet."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path_class(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a new text file by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary folder under ``parent``."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        return TemporaryFolder(path, *self._locate(path))


class TemporaryFolder:
    """A folder created by this process and deleted on :meth:`discard` or when the application exits."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._location = hadoop_path
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
