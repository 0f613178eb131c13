"""Convert legacy ARC web archives to WARC with payload deduplication, and write and read archived pages."""

from touchmark.llm.archives.conversion import (
    convert_archives,
    list_archives,
    read_warc,
    resolve_revisits,
)
from touchmark.llm.archives.pages import (
    ArchiveError,
    archive_pages,
    read_pages,
    write_arc,
)

__all__ = [
    "ArchiveError",
    "archive_pages",
    "convert_archives",
    "list_archives",
    "read_pages",
    "read_warc",
    "resolve_revisits",
    "write_arc",
]
