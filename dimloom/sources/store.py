"""Versioned Parquet tables: every write lands in a new folder.

Spark cannot overwrite a Parquet path that the same plan reads, and a merge
reads the table it replaces.  So a table here is a folder of versions,
``version-<n>-<tag>``, each written whole; the newest version holding a
``_SUCCESS`` marker is the table's content.  A write that dies halfway
leaves a version without the marker, which readers ignore.

The tag names the batch that wrote a version.  A rerun of a stopped batch
asks for the newest version *not* written by that batch, so it merges from
the same state as the first attempt and repeats nothing.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version-(\d{8})-(.*)$")


def tag_for(value: str | None) -> str:
    """A folder-safe tag naming a batch by its lower bound."""
    if value is None:
        return "initial"
    return "b" + "".join(c if c.isalnum() else f"_{ord(c):x}_" for c in value)


class HadoopFiles:
    """The few file-system calls the store needs, through Hadoop's API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()


    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        source = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def remove(self, path: str) -> int:
        """Delete a file, or a folder with all it holds; returns the number of files."""
        files = self.count(path)
        fs, p = self._fs(path)
        fs.delete(p, True)
        return files

    def count(self, path: str) -> int:
        """Files at or below a path."""
        fs, p = self._fs(path)
        return int(fs.getContentSummary(p).getFileCount()) if fs.exists(p) else 0

    def publish_text(self, path: str, text: str) -> None:
        """Write a small file that readers find whole or not at all."""
        fs, p = self._fs(path)
        draft = f"{path}.{uuid.uuid4().hex}"
        self.write_text(draft, text)
        if not fs.rename(self._jvm.org.apache.hadoop.fs.Path(draft), p):
            raise OSError(f"could not put {path} in place")


@dataclass
class TableStore:
    """Versioned tables under ``root``; ``seeds`` give initial contents.

    A seed is a read-only Parquet path standing for a table's state before
    the first write in this store, such as a dimension loaded earlier.
    """

    spark: SparkSession
    root: str
    seeds: dict[str, str] = field(default_factory=dict)
    register_schema: str | None = None
    #: Folders that this store wrote itself; no others are ever removed.
    made: set[str] = field(default_factory=set, init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.files = HadoopFiles(self.spark)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def versions(self, table: str) -> list[tuple[int, str, str]]:
        """Number, tag and folder of every version, committed or not, oldest first."""
        found = []
        for name in self.files.list_dirs(self.path(table)):
            m = _VERSION.match(name)
            if m:
                found.append((int(m.group(1)), m.group(2), name))
        return sorted(found)

    def next_version(self, table: str, tag: str) -> str:
        """Folder name for a new version."""
        versions = self.versions(table)
        return f"version-{versions[-1][0] + 1 if versions else 1:08d}-{tag}"

    def current(self, table: str, excluding_tag: str | None = None) -> str | None:
        """Newest committed version, skipping those tagged ``excluding_tag``.

        Falls back to the table's seed, and to None for a table never written.
        """
        for _, tag, name in reversed(self.versions(table)):
            if tag == excluding_tag:
                continue
            folder = self.path(table, name)
            if self.files.exists(folder + "/_SUCCESS"):
                return folder
        return self.seeds.get(table)

    def read(self, table: str, excluding_tag: str | None = None) -> DataFrame | None:
        path = self.current(table, excluding_tag)
        return None if path is None else self.spark.read.parquet(path)

    def write(self, table: str, df: DataFrame, tag: str) -> DataFrame:
        """Write ``df`` as the table's next version and read it back."""
        folder = self.path(table, self.next_version(table, tag))
        df.write.mode("errorifexists").parquet(folder)
        self.made.add(folder)
        self.register(table, folder)
        return self.spark.read.parquet(folder)

    def unused(self, table: str, pending_tag: str) -> list[str]:
        """Versions that neither readers nor a rerun of the batch ``pending_tag`` would take."""
        needed = {self.current(table), self.current(table, excluding_tag=pending_tag)}
        return [f for f in (self.path(table, name) for _, _, name in self.versions(table)) if f not in needed]

    def register(self, table: str, folder: str, parts: bool = False) -> None:
        """Point the catalog table ``<register_schema>.<table>`` at ``folder``.

        A table kept as plain part folders (``parts``) is read from every file
        below it.
        """
        if not self.register_schema:
            return
        name = f"{self.register_schema}.{table}"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.register_schema}")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        options = " OPTIONS (recursiveFileLookup 'true')" if parts else ""
        self.spark.sql(f"CREATE TABLE {name} USING parquet{options} LOCATION '{location}'")
