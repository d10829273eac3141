"""Directory listings and small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class Storage:
    """Wrapper around the Hadoop FileSystem for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)
        self._temporary = {}

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri_parts(self, path: str) -> tuple[str, str]:
        """Return the file system URI and the URI-encoded absolute path."""
        raw_path = self._files.makeQualified(self._path(path)).toUri().getRawPath()
        return self._files.getUri().toString(), raw_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._files.isDirectory(self._path(path))

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory, recursively."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children."""
        statuses = self._files.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def data_files(self, directory: str) -> list[str]:
        """List a directory, excluding the hidden marker and checksum files that Spark ignores."""
        return [
            name for name in self.names(directory) if not name.startswith(("_", "."))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} already exists")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory, failing if the destination exists."""
        if self.exists(new_path) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"cannot move {path} to {new_path}")

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = self.absolute(join_path(parent, f"{prefix}{uuid.uuid4().hex}"))
        hadoop_path = self._temporary[temp_dir] = self._path(temp_dir)
        self._files.mkdirs(hadoop_path)
        self._files.deleteOnExit(hadoop_path)
        return temp_dir

    def remove_temporary_folder(self, temp_dir: str) -> None:
        """Delete a temporary directory immediately. It must have been created by this instance."""
        hadoop_path = self._temporary.pop(temp_dir)
        self._files.delete(hadoop_path, True)
        self._files.cancelDeleteOnExit(hadoop_path)
