"""Shared storage access from executor tasks, where the Hadoop FileSystem API is unavailable."""

import hashlib
import sys
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it."""
    scheme = urlsplit(location).scheme
    if not scheme:
        return fs.LocalFileSystem(), location
    rest = location[len(scheme) + 1 :]
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def layout_of(location: str) -> str | None:
    """Return a hash of the schema in a Parquet dataset's footer.

    Returns ``None`` when Spark must infer the schema: for partitioned datasets, whose directory
    names encode columns, and for file systems or files that Arrow cannot open.
    """
    try:
        filesystem, path = resolve_filesystem(location)
        if not filesystem.get_file_info(path).is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path))
            parts = [
                entry for entry in entries if not entry.base_name.startswith(("_", "."))
            ]
            if not parts or not all(part.is_file for part in parts):
                return None
            path = min(part.path for part in parts)
        schema = pq.read_metadata(path, filesystem=filesystem).schema
    except (OSError, pa.ArrowException):
        return None
    columns = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in schema
    ]
    return hashlib.sha256(repr(columns).encode()).hexdigest()
