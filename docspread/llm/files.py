"""Binary files that executors write and read in the cluster's shared storage.

A task writes each file under a new name and reports it in a manifest table.
Spark commits the manifest with the files of successful tasks only, so files
that a lost or repeated task leaves behind are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, data: bytes, suffix: str = "") -> str:
    """Write a file under a new name; returns its URI."""
    return create_at(f"{folder}/{uuid.uuid4().hex}{suffix}", data)


def create_at(uri: str, data: bytes) -> str:
    store, path = fs.FileSystem.from_uri(uri)
    if store.type_name == "local":
        store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as file:
        file.write(data)
    return uri


def load(uri: str) -> bytes:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path) as file:
        return file.read()


def load_part(uri: str, start: int, size: int) -> bytes:
    """``size`` bytes from ``start`` on, without reading the rest."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        return file.read_at(size, start)
