"""Binary files in the session's shared folder, written and read by tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path in it.

    Takes local paths and the addresses that Spark uses, ``s3a`` and the
    one-slash form of ``file`` included.
    """
    if "://" not in location and not location.startswith("file:"):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", location)))


def new_name(folder: str, suffix: str) -> str:
    """A file name of this task attempt alone: a repeated attempt never touches an earlier one's file.

    Writers return the names of finished files as rows, so files of lost
    attempts are in no manifest and are never read.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
