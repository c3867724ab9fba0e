"""Filesystem helpers for any storage accessible through the session's Hadoop configuration."""

from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = partial(getattr, spark._jvm)
        self._to_path = self._jvm("org.apache.hadoop.fs.Path")
        self._root = self._to_path(str(path))
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        # Join the paths in the JVM, since one Py4J call per entry would take far longer than the listing itself.
        paths = self._jvm("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._root)
        )
        joined_paths = self._jvm("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.getFileStatus(self._root).isFile()

    def version(self) -> str:
        """Return a fingerprint (URI, size and modification time) that changes when the file is replaced."""
        status = self._files.getFileStatus(self._root)
        return f"{self.uri} {status.getLen()} {status.getModificationTime()}"

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or subfolder exists at ``relative_path``."""
        return self._files.exists(self._to_path(self._root, relative_path))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)


class OwnedFolders:
    """Tracks the folders created by one run. The library never deletes any other folder."""

    def __init__(self) -> None:
        self._made: dict[str, Folder] = {}

    def claim(self, folder: Folder) -> None:
        """Take ownership of a folder that this run is about to create. Existing folders are never claimed."""
        if not folder.holds("."):
            self._made[folder.uri] = folder

    def delete(self, uri: str) -> bool:
        """Delete a folder if this run created it, and return whether it was deleted."""
        if (folder := self._made.get(uri)) is None:
            return False
        if not folder._files.delete(folder._root, True) and folder.holds("."):
            raise OSError(f"could not delete {uri}")
        del self._made[uri]
        return True

    def delete_all(self) -> None:
        """Delete every folder created by this run."""
        for uri in list(self._made):
            self.delete(uri)
