"""Incremental file discovery: detect the files added to a source table since the last run."""

import json
import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from demandcast.sources.readers import read_paths
from demandcast.sources.storage import exists, list_names, read_text, write_text

log = logging.getLogger(__name__)


class FileBatch(NamedTuple):
    """Files discovered together. ``whole`` marks a full reload that supersedes earlier batches."""

    name: str
    rows: DataFrame
    whole: bool


def iter_pending_batches(
    spark: SparkSession, source_path: str, journal_dir: str
) -> Iterator[FileBatch]:
    """Yield any uncommitted batch from a previous run, then one batch of all new files.

    A batch's manifest is written to ``journal_dir`` before it is yielded, and the batch is
    committed when the caller requests the next one. Files are identified by path, size and
    modification time, so no monotonically increasing column is needed. If a tracked file has been
    modified or deleted, the entire table is reloaded.
    """
    files_df = spark.read.format("binaryFile").load(source_path)
    metadata_df = files_df.select("path", "length", unix_millis("modificationTime"))
    current_files = set(map(tuple, metadata_df.collect()))

    batch_ids = [name for name in list_names(spark, journal_dir) if name.isdigit()]
    manifests = {
        batch_id: json.loads(read_text(spark, f"{journal_dir}/{batch_id}"))
        for batch_id in batch_ids
    }
    tracked_files = set()
    for manifest in manifests.values():
        if manifest["whole"]:
            tracked_files.clear()
        tracked_files.update(map(tuple, manifest["files"]))

    pending_ids = [
        batch_id
        for batch_id in batch_ids[-1:]
        if not exists(spark, f"{journal_dir}/{batch_id}.done")
    ]
    if not tracked_files <= current_files:
        log.warning(
            "Files of %s have changed or are gone, so all are read again", source_path
        )
        tracked_files, pending_ids = set(), []
    if current_files - tracked_files:
        pending_ids.append(f"{len(batch_ids):06d}")
        manifests[pending_ids[-1]] = {
            "whole": not tracked_files,
            "files": sorted(current_files - tracked_files),
        }

    for batch_id in pending_ids:
        if batch_id not in batch_ids:
            write_text(
                spark,
                f"{journal_dir}/{batch_id}",
                json.dumps(manifests[batch_id]),
                atomic=True,
            )
        paths = [path for path, *_ in manifests[batch_id]["files"]]
        yield FileBatch(
            batch_id,
            read_paths(spark, paths, base=source_path),
            manifests[batch_id]["whole"],
        )
        write_text(spark, f"{journal_dir}/{batch_id}.done", "")
