"""Directory operations on any file system supported by the session's Hadoop configuration."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for directory operations outside Spark's reads and writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._gateway.jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including its scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._locate(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._locate(subdir))
        )

    def last_name(self, subdir: str) -> str | None:
        """Return the last of :meth:`names` without fetching every entry from the JVM."""
        entries = self._fs.listStatus(self._locate(subdir)) if self.has(subdir) else []
        if not len(entries):
            return None
        java = self._gateway.jvm.java
        entry_array = self._gateway.new_array(java.lang.Object, len(entries))
        java.lang.System.arraycopy(entries, 0, entry_array, 0, len(entries))
        java.util.Arrays.sort(entry_array)
        return entry_array[-1].getPath().getName()

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._locate("."))

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as owned by this instance."""
        name = prefix + uuid.uuid4().hex
        self._made.add(name)
        return name

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file. Not atomic, so readers must not be using the path yet."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small file atomically. Return False if it already exists."""
        temp_name = self.new_name("_draft-")
        self.write_text(temp_name, text)
        return self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> bool:
        """Rename ``temp_name`` to ``name``. On conflict, discard ``temp_name`` and return False."""
        target = self._locate(name)
        self._fs.mkdirs(target.getParent())
        if not self.has(name) and self._fs.rename(self._locate(temp_name), target):
            self._made ^= {temp_name, name}
            return True
        if not self.has(name):
            raise OSError(
                f"cannot rename {self.child(temp_name)} to {self.child(name)}"
            )
        self.discard(temp_name)
        return False

    def discard(self, name: str) -> bool:
        """Delete an entry if this instance created it; otherwise leave it and return False."""
        parts = name.split("/")
        if self._made.isdisjoint((name, parts[0])) or ".." in parts:
            return False
        self._made.discard(name)
        return self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()
