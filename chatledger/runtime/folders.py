"""Directory listings and small marker files on any file system that Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a directory that may not exist yet. Not for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that doesn't know Spark's default file system."""
        return self._system.makeQualified(self._location).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to make one Py4J call instead of several per entry.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._location)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._system.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._system.getContentSummary(self._location).getLength()

    def mark(self, name: str) -> bool:
        """Atomically create an empty marker file. Return False if it already exists."""
        return self._system.createNewFile(self._child(name))

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
