"""Files that one task writes and every other task can read, in the shared folder of the cluster."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":" in uri.partition("/")[0] else (fs.LocalFileSystem(), uri)


def write_parts(uri: str, parts) -> int:
    """Write byte strings or arrays one after the other; returns the size.

    The file gets its name when it is whole, so a task that runs again replaces it and no reader sees half of it.
    """
    files, path = _located(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    draft, size = f"{path}.{uuid.uuid4().hex}", 0
    with files.open_output_stream(draft) as out:
        for part in parts:
            size += out.write(memoryview(part).cast("B")) if len(part) else 0
    files.move(draft, path)
    return size


def mapped(uri: str) -> np.ndarray:
    """The file's bytes, memory-mapped.

    A file on a mounted file system is mapped where it lies.  From another store it is copied to an unnamed
    temporary file first, which the system frees as soon as the worker lets go of it.
    """
    files, path = _located(uri)
    if isinstance(files, fs.LocalFileSystem):
        size = files.get_file_info(path).size
        return np.memmap(path, np.uint8, "r") if size else np.zeros(0, np.uint8)
    with tempfile.TemporaryFile() as local, files.open_input_stream(path) as source:
        while block := source.read(8 << 20):
            local.write(block)
        local.flush()
        return np.memmap(local, np.uint8, "r") if local.tell() else np.zeros(0, np.uint8)
