"""Directory listing and small-file I/O on any file system accessible to the Spark session."""

from functools import cache, partial

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._class = cache(partial(getattr, spark._jvm))
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and host, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the paths as one string, which takes a single JVM call instead of several per file.
        joined_paths = (
            self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def write(self, path: str, text: str = "") -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"{source} could not be moved to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is removed when this application ends."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def remove_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Return a fingerprint that changes when a file in these paths is added, removed or rewritten.

    It is computed from file paths, sizes and modification times, so no files are opened.
    """
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    fingerprint_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return files.selectExpr(fingerprint_expr).first()[0]
