"""Binary files that tasks write to and read from the shared folder.

Each attempt of a task writes files under names of its own and returns rows that
describe them.  Only the rows of successful tasks reach the stored list, so a
file that a lost executor left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from urllib.parse import urlparse


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a URI or an absolute path) and the path within it."""
    url = urlparse(path)
    return (fs.LocalFileSystem(), url.path) if url.scheme in ("", "file") else fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """A new file in ``folder``, made if missing: its path and the open file."""
    name = f"{uuid.uuid4().hex}{suffix}"
    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    with store.open_output_stream(f"{inner}/{name}", compression=None) as file:
        yield f"{folder}/{name}", file


def open_file(path: str) -> NativeFile:
    store, inner = open_store(path)
    return store.open_input_file(inner)
