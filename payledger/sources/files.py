"""Small-file operations on any file system that Spark can read."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class HadoopFiles:
    """Wrapper around the session's Hadoop file systems for non-DataFrame file operations."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        fs, source_path = self._locate(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(source_path, self._hadoop_path(target)):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"cannot rename {source} to {target}")

    def remove(self, scratch_folder: str) -> None:
        """Recursively delete a scratch folder created by this process."""
        fs, hadoop_path = self._locate(scratch_folder)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not exist."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
