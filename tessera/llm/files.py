"""Files that tasks write to and read from the shared work folder, in whatever store it lies."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri)


def create_file(folder: str, name: str):
    """A new file for one attempt of one task: its address and an open output stream.

    A repeated attempt gets another address, so it never meets what a lost one left behind.
    """
    stem, _, suffix = name.partition(".")
    uri = f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex[:8]}.{suffix}"
    store, path = _open(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A file of the work folder, open for reading at any position."""
    store, path = _open(uri)
    return store.open_input_file(path)
