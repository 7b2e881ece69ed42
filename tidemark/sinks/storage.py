"""Files that tasks write themselves to the shared folder, whatever file system it is on."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``folder``, a local path or a URI such as ``hdfs:///shared/out``.

    The folder is created if it does not exist.  Executors need the client
    library of the URI's file system (``libhdfs`` for HDFS).
    """
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", folder):
        # Hadoop also writes local URIs with a single slash.
        system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
    else:
        system, path = fs.LocalFileSystem(), folder
    system.create_dir(path, recursive=True)
    return system, path
