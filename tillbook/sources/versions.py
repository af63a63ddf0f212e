"""Immutable table versions, stored as Parquet files in numbered folders."""

import json
import re
import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from tillbook.sources.folders import Folder
from tillbook.sources.scratch import OwnFolder

# Written to a version's folder after the data, so it doubles as the commit marker.
_DEFINITION_FILE = "_definition.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{9})_[0-9a-f]{32}")


@dataclass(frozen=True)
class TableOptions:
    """Catalog metadata for a table, excluding its schema.

    `views` maps derived view names to queries, which use `{table}` as a placeholder for the table.
    """

    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 0
    views: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A table snapshot, or a single commit of changes to a snapshot."""

    table: str
    folder: Folder
    columns: str
    options: TableOptions
    row_count: int
    written_at: float = 0

    @property
    def changes(self) -> "Versions":
        """The upserts committed on top of this version."""
        return Versions(self.table, self.folder / "_changes")

    @classmethod
    def complete(
        cls,
        table: str,
        folder: Folder,
        schema_ddl: str,
        options: TableOptions,
        row_count: int,
    ) -> "Version":
        """Commit a fully written version, making it recoverable after a crash."""
        metadata = {
            "columns": schema_ddl,
            "row_count": row_count,
            "written_at": time.time(),
        }
        folder.write_note(
            _DEFINITION_FILE, json.dumps(metadata | {"options": asdict(options)})
        )
        return cls(table, folder, options=options, **metadata)


@dataclass(frozen=True)
class Versions:
    """A version history, stored as `v<number>_<random>` folders under `parent`."""

    table: str
    parent: Folder

    def folders(self) -> list[Folder]:
        """List all version folders, including incomplete ones, oldest first."""
        return [
            f
            for f in self.parent.subfolders()
            if _VERSION_NAME_PATTERN.fullmatch(f.name)
        ]

    def next_folder(self) -> OwnFolder:
        next_number = max(map(number_of, self.folders()), default=0) + 1
        return OwnFolder.inside(self.parent, f"v{next_number:09d}")

    def read(self, folder: Folder) -> Version | None:
        """Return the version stored in `folder`, or None if it was never committed."""
        metadata_json = folder.read_note(_DEFINITION_FILE)
        if metadata_json is None:
            return None
        metadata = json.loads(metadata_json)
        return Version(
            self.table,
            folder,
            options=TableOptions(**metadata.pop("options")),
            **metadata,
        )

    def newest(self) -> Version | None:
        return next(filter(None, map(self.read, reversed(self.folders()))), None)


def number_of(folder: Folder) -> int:
    return int(_VERSION_NAME_PATTERN.match(folder.name)[1])
