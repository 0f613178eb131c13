"""Files that tasks read and write themselves, on a shared mount, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs


def get_local_path(uri: str) -> str | None:
    """The path of a file that the operating system can open, or None if it lies in a remote store."""
    path = re.sub(r"^file:(//)?", "", uri)
    return None if re.match(r"[\w+.-]+:/", path) else path


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading from any place."""
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


@contextmanager
def publish_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a new file under a hidden name, and give it its own name once it is whole.

    All attempts of a task must write the same content. A lost attempt then leaves no partial file
    in sight, and a repeated one changes nothing.
    """
    system, path = _resolve_filesystem(uri)
    system.create_dir(dirname(path))
    draft = f"{dirname(path)}/.{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    if system.get_file_info(path).type == fs.FileType.NotFound:
        system.move(draft, path)
    else:
        system.delete_file(draft)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    path = get_local_path(uri)
    return (
        (fs.LocalFileSystem(), path)
        if path
        else fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    )
