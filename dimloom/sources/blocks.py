"""Tables kept in blocks of rows, changed a few blocks at a time.

A change writes its new blocks into a folder of its own and, last of all, a
small list that names the folders of every block of the table.  The newest list
is the table's content.  It appears whole or not at all, so a change that stops
anywhere before leaves the table as it was, and readers of an older list keep
their files.  A merge reads and writes only the blocks that it touches.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimloom.sources.store import TableStore

LIST_FILE = "_blocks.json"


@dataclass(frozen=True)
class Snapshot:
    """The folders that hold each block, relative to the table's folder."""

    version: str
    blocks: dict[int, list[str]]


@dataclass(frozen=True)
class BlockTable:
    """One table of a store; ``partition`` is the column that numbers its blocks.

    ``schema`` holds the other columns, as DDL.
    """

    store: TableStore
    name: str
    schema: str
    partition: str

    @property
    def folder(self) -> str:
        return self.store.path(self.name)

    def snapshot(self, excluding_tag: str | None = None) -> Snapshot | None:
        """The newest committed content, skipping changes tagged ``excluding_tag``."""
        for _, tag, version in reversed(self.store.versions(self.name)):
            listed = f"{self.folder}/{version}/{LIST_FILE}"
            if tag != excluding_tag and self.store.files.exists(listed):
                blocks = json.loads(self.store.files.read_text(listed))
                return Snapshot(version, {int(b): folders for b, folders in blocks.items()})
        return None

    def read(self, snapshot: Snapshot, blocks: set[int] | None = None) -> DataFrame:
        """The rows of some blocks, or of all.  Other blocks are not even listed."""
        wanted = sorted(snapshot.blocks if blocks is None else snapshot.blocks.keys() & blocks)
        paths = [f"{self.folder}/{folder}" for block in wanted for folder in snapshot.blocks[block]]
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, tag: str, base: Snapshot | None = None, replaced: set[int] = frozenset()) -> Snapshot:
        """Commit ``rows``, which carry the partition column, as the newest content.

        Of ``base``, the ``replaced`` blocks are given up and the others kept;
        rows for a kept block are added to it.
        """
        version = self.store.next_version(self.name, tag)
        folder = f"{self.folder}/{version}"
        # Few files per block; adaptive execution splits a block with a large share of the rows.
        rows.hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(folder)
        blocks = {b: list(f) for b, f in base.blocks.items() if b not in replaced} if base else {}
        for name in self.store.files.list_dirs(folder):
            column, _, block = name.partition("=")
            if column == self.partition:
                blocks.setdefault(int(block), []).append(f"{version}/{name}")
        return self._commit(version, blocks)

    def restore(self, snapshot: Snapshot, tag: str) -> Snapshot:
        """Make an earlier content the newest again, without copying rows."""
        return self._commit(self.store.next_version(self.name, tag), snapshot.blocks)

    def unused(self, pending_tag: str) -> list[str]:
        """Lists and folders that neither readers nor a rerun of the batch ``pending_tag`` would take.

        A list comes before the folders that it names, so that removing them in
        this order never leaves a list without its rows.
        """
        needed = [s for s in (self.snapshot(), self.snapshot(pending_tag)) if s is not None]
        lists = {s.version for s in needed}
        blocks = {folder for s in needed for folders in s.blocks.values() for folder in folders}
        found = []
        for _, _, version in self.store.versions(self.name):
            inside = [f"{version}/{name}" for name in self.store.files.list_dirs(f"{self.folder}/{version}")]
            if version not in lists:
                found.append(f"{version}/{LIST_FILE}")
            if version in lists or blocks.intersection(inside):
                found += [folder for folder in inside if folder not in blocks]
            else:
                found.append(version)
        return [f"{self.folder}/{name}" for name in found]

    def _commit(self, version: str, blocks: dict[int, list[str]]) -> Snapshot:
        self.store.files.publish_text(f"{self.folder}/{version}/{LIST_FILE}", json.dumps(blocks, sort_keys=True))
        self.store.made.add(f"{self.folder}/{version}")
        snapshot = Snapshot(version, blocks)
        self._register(snapshot)
        return snapshot

    def _register(self, snapshot: Snapshot) -> None:
        """Point the catalog's table at the folders of a snapshot."""
        if not self.store.register_schema:
            return
        name = f"{self.store.register_schema}.{self.name}"
        sql, quoted = self.store.spark.sql, lambda path: path.replace("\\", "\\\\").replace("'", "\\'")
        sql(f"CREATE SCHEMA IF NOT EXISTS {self.store.register_schema}")
        sql(f"DROP TABLE IF EXISTS {name}")
        sql(
            f"CREATE TABLE {name} ({self.schema}, _version string, {self.partition} bigint) USING parquet "
            f"PARTITIONED BY (_version, {self.partition}) LOCATION '{quoted(self.folder)}'"
        )
        places = [
            f"PARTITION (_version='{quoted(folder.split('/')[0])}', {self.partition}={block}) "
            f"LOCATION '{quoted(self.folder)}/{quoted(folder)}'"
            for block, folders in snapshot.blocks.items() for folder in folders
        ]
        if places:
            sql(f"ALTER TABLE {name} ADD {' '.join(places)}")
