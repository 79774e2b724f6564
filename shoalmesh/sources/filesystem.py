"""Small-file I/O and directory listing on any file system that Spark is configured for."""

import uuid

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a file or folder, as required on executors."""
    return Folder(spark, path).uri


def resolve_uri_on_executor(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use on an executor."""
    if uri.startswith("file:"):
        return LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip(
            "/"
        )
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_on_executor(uri: str) -> bytes:
    """Read a file's contents as bytes."""
    fs, path = resolve_uri_on_executor(uri)
    with fs.open_input_file(path) as file:
        return file.read()


def write_on_executor(uri: str, content: bytes) -> None:
    """Write a file, creating its parent folder if needed."""
    fs, path = resolve_uri_on_executor(uri)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path, compression=None) as stream:
        stream.write(content)


class Folder:
    """A folder on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists in the folder."""
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names in the folder that match a glob pattern, in sorted order."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def count(self, pattern: str) -> int:
        """Count the paths under the folder that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or [])

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def total_bytes(self) -> int:
        """Return the total size of the files under the folder, including checksums and markers."""
        fs = self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        return fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> "OwnFile":
        """Atomically create a small text file. Raises FileExistsError if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")
        return OwnFile(self._fs, self._child(name))

    def _child(self, name: str):
        return self._path_class(self._path, name)


class OwnFile:
    """A file that the current run created and is therefore allowed to delete."""

    def __init__(self, fs, path):
        self._fs, self._path = fs, path

    def remove(self) -> int:
        """Delete the file if it exists and return the number of bytes freed."""
        if not self._fs.exists(self._path):
            return 0
        length = self._fs.getFileStatus(self._path).getLen()
        return length if self._fs.delete(self._path, False) else 0


class ScratchFolder(Folder):
    """A new, uniquely named folder under `parent`. This is the only deletable folder type."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.name = f"shoalmesh-{purpose}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)

    def file(self, name: str) -> OwnFile:
        """Return a handle to a file that the current run wrote to the folder."""
        return OwnFile(self._fs, self._child(name))

    def remove_if_empty(self) -> None:
        """Delete the folder if it is empty."""
        if not self.count("*"):
            self._fs.delete(self._path, False)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._fs.deleteOnExit(self._path)
