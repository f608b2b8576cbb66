"""Files that tasks write and read themselves, in any store that Arrow can open."""

from __future__ import annotations

import uuid

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it of a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, ending: str) -> tuple[str, object]:
    """A new file of its own for one attempt of a task: its URI and its open stream.

    A retried or repeated task writes another file, so no attempt can damage what
    another one wrote.  A file counts only once a table that Spark has committed names it.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, path = located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)
