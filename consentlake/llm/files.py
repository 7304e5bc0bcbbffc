"""Whole binary files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or a plain path."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


class NewFile:
    """A file that appears under its name only when complete, so that a task may be repeated."""

    def __init__(self, folder: str, name: str):
        self._system, path = open_folder(folder)
        self._system.create_dir(path, recursive=True)
        self._path, self._part = f"{path}/{name}", f"{path}/.{name}.{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(self._part)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        self._stream.close()
        self._system.move(self._part, self._path)
