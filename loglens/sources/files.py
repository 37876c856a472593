"""File system utilities that use the Hadoop FileSystem API to support any path Spark can read."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FileSystemClient:
    """Client for the file systems configured in a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._temporary = {}

    def _locate(self, path: str):
        fs_path = self._hadoop_path(path)
        return fs_path.getFileSystem(self._conf), fs_path

    def exists(self, path: str) -> bool:
        """Return whether ``path`` exists."""
        fs, fs_path = self._locate(path)
        return fs.exists(fs_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is an existing folder, without expanding globs."""
        fs, fs_path = self._locate(path)
        return fs.exists(fs_path) and fs.getFileStatus(fs_path).isDirectory()

    def is_finished(self, folder: str) -> bool:
        """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def require_absent(self, path: str) -> None:
        """Raise ``FileExistsError`` if ``path`` exists, to avoid overwriting earlier output."""
        if self.exists(path):
            raise FileExistsError(f"output path already exists: {path}")

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of ``path``."""
        fs, fs_path = self._locate(path)
        return fs.makeQualified(fs_path).toUri().toASCIIString()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of ``path``."""
        fs, fs_path = self._locate(path)
        return fs.makeQualified(fs_path).depth()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, fs_path = self._locate(folder)
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(fs_path))
            if fs.exists(fs_path)
            else []
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, fs_path = self._locate(path)
        with closing(fs.open(fs_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        fs, fs_path = self._locate(path)
        with closing(fs.create(fs_path, False)) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        self.require_absent(target)
        fs, source_path = self._locate(source)
        target_path = self._hadoop_path(target)
        if not fs.exists(parent := fs.makeQualified(target_path).getParent()):
            fs.mkdirs(parent)
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target}")

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is removed when the Spark application ends."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, fs_path = self._locate(folder)
        fs.mkdirs(fs_path)
        fs.deleteOnExit(fs_path)
        self._temporary[folder] = fs, fs_path
        return folder

    def remove_temporary_folder(self, folder: str) -> None:
        """Remove a temporary folder before the application ends. It must have been created by this instance."""
        fs, fs_path = self._temporary.pop(folder)
        fs.delete(fs_path, True)
        fs.cancelDeleteOnExit(fs_path)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder, and remove it when the context exits."""
        folder = self.new_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_temporary_folder(folder)

    @contextmanager
    def publishing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to ``path`` once the write succeeds.

        An interrupted run leaves no partial output at ``path``, so it is safe to retry.
        """
        self.require_absent(path)
        staging_path = make_hidden_sibling_path(path, "draft")
        yield staging_path
        self.rename(staging_path, path)


def make_hidden_sibling_path(path: str, purpose: str) -> str:
    """Return a unique sibling of ``path``, prefixed with an underscore so that readers skip it."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(
        parent, f"_{name}.{purpose}-{uuid.uuid4().hex}".replace("=", "-")
    )
