"""Basic file operations on any file system Spark supports, using the Hadoop FileSystem API."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on shared storage, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, resolved against the session's default file system."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._open()
        file_system.mkdirs(path)

    def size_bytes(self) -> int:
        """Return the total size of all files in the directory, recursively."""
        file_system, path = self._open()
        return file_system.getContentSummary(path).getLength()

    def subfolders(self) -> list["Folder"]:
        """List the immediate subdirectories, sorted by name."""
        file_system, path = self._open()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [self / name for name in names]

    def write_note(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically, by writing a temporary file and renaming it."""
        file_system, target_path = (self / name)._open()
        temp_path = target_path.suffix(".draft")
        stream = file_system.create(temp_path)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, target_path):
            raise OSError(f"Could not create {name} in {self.path}")

    def read_note(self, name: str) -> str | None:
        """Read a small file as text, or return None if it does not exist."""
        file_system, path = (self / name)._open()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
