"""Numpy arrays in a shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder; Arrow knows the store that Hadoop names s3a as s3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its name; a repeated task replaces the file with an equal one."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    own = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        np.save(out, values, allow_pickle=False)
    store.move(own, f"{path}/{name}.npy")


def map_array(folder: str, name: str) -> np.ndarray:
    """Map an array into memory, from the shared folder itself or from a local copy of the file."""
    store, path = _store(folder)
    file = f"{path}/{name}.npy"
    if isinstance(store, fs.LocalFileSystem):
        return np.load(file, mmap_mode="r")
    with tempfile.TemporaryDirectory() as local:
        copy = os.path.join(local, "array.npy")
        fs.copy_files(file, copy, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        return np.load(copy, mmap_mode="r")  # the mapping outlives the file's name
