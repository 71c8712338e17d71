"""File operations that use the Hadoop API to support any file system Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark writes this marker to the output folder once all write tasks have committed.
SUCCESS_MARKER = "_SUCCESS"


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)
        self._is_local = self._fs.getScheme() == "file"
        if self._is_local:
            self._fs = self._fs.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def partitions(self, folder: str, column: str) -> list[str]:
        """Return the partition values from a folder's ``column=value`` subfolders."""
        return [
            name.partition("=")[2]
            for name in self.names(folder)
            if name.startswith(f"{column}=")
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file."""
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(content)

    def read_bytes(self, path: str) -> bytes:
        """Read the contents of a small file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def replace_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file via a temporary file so that readers never see a partial write."""
        self.write_text(f"{path}.next", text)
        self.publish(f"{path}.next", path)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller created."""
        self._fs.delete(self._path(folder), True)

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file over ``target`` so that readers never see a partial write."""
        # A local rename already overwrites its target, and does not move Hadoop's checksum file.
        if self._is_local and self._fs.rename(self._path(source), self._path(target)):
            return
        rename_enum = self._hadoop_class("fs.Options$Rename")
        file_context = self._hadoop_class("fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        file_context.rename(
            self._path(source),
            self._path(target),
            _to_java_array(rename_enum, [rename_enum.OVERWRITE]),
        )

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Create a hidden staging folder next to the given path and delete it on exit."""
        folder = self._path(
            self._path(beside).getParent(), f".staging-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self.remove(folder.toString())

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")


def _to_java_array(
    element_class: JavaClass, elements: Sequence[JavaObject]
) -> JavaObject:
    array = SparkContext._gateway.new_array(element_class, len(elements))
    for index, element in enumerate(elements):
        array[index] = element
    return array
