"""NumPy arrays in the shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import io
import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its name. It appears whole or not at all, so a task can be run again."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    head = io.BytesIO()
    np.lib.format.write_array_header_1_0(head, np.lib.format.header_data_from_array_1_0(array))
    with store.open_output_stream(part) as out:
        out.write(head.getvalue())
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if array.size else b"")
    store.move(part, f"{path}/{name}.npy")


def map_array(folder: str, name: str) -> np.ndarray:
    """An array as a read-only memory map. From a remote store it is copied once, to a file that ends with its use."""
    store, path = _store(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as own:
        with store.open_input_stream(f"{path}/{name}.npy") as source:
            while block := source.read(1 << 24):
                own.write(block)
        own.flush()
        return np.load(own.name, mmap_mode="r")
