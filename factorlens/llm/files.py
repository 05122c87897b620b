"""Reading and writing plain files from tasks, by the same addresses Spark uses."""

from __future__ import annotations

import re
import sys
import uuid

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system an address names, and the path in it; an address without a scheme is local."""
    uri = re.sub("^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def put_whole(uri: str, write) -> int:
    """Let ``write`` fill a file that appears under ``uri`` only when complete; returns its size.

    A task that runs again after a lost executor replaces its own file.
    """
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part, compression=None) as out:
        write(out)
        size = out.tell()
    store.move(part, path)
    return size
