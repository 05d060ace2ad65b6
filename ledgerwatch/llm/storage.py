"""Shared storage for intermediate tables and for files written by tasks.

Everything goes below the session's ``spark.checkpoint.dir``, which the Spark
driver and all executors can reach.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as pafs

from ledgerwatch.sources.scratch import new_folder, stored

__all__ = ["create", "new_file", "new_folder", "open_for_ranges", "open_store", "stored"]


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path within it for a local path or a URI."""
    if re.match(r"file:/(?!/)", path):
        path = "file://" + path[len("file:") :]
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def new_file(folder: str, stem: str, suffix: str) -> str:
    """A file name that no other attempt of the same task uses.

    A retried or speculative task writes a file of its own. Only the files named
    in the rows of successful tasks are read later, so leftovers do no harm.
    """
    return f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def create(path: str):
    """Open a new file for writing, creating its folder where that applies."""
    store, inner = open_store(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner)


def open_for_ranges(path: str):
    """Open a file for reads at any offset."""
    store, inner = open_store(path)
    return store.open_input_file(inner)
