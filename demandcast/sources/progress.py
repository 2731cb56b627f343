"""Progress tracking for resuming an interrupted multi-stage pipeline."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.readers import SUFFIX, read_table, table_path
from demandcast.sources.sinks import write_parquet
from demandcast.sources.storage import exists, read_text, write_text

log = logging.getLogger(__name__)


class ProgressTracker:
    """Records each completed stage and its settings as a JSON line in the output directory.

    A stage is skipped if it and all preceding stages completed with the same settings and its
    outputs still exist. Once a stage runs, all downstream stages run too.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._path = f"{folder}/progress.jsonl"
        self._finished = (read_text(spark, self._path) or "").splitlines()
        self._position = 0

    def run(
        self, outputs: Sequence[str], write_fn: Callable[[], object], **settings: object
    ) -> None:
        """Call ``write_fn`` to create the ``outputs`` paths unless the stage already completed."""
        entry = json.dumps({"outputs": outputs, **settings}, default=str)
        is_recorded = self._finished[self._position : self._position + 1] == [entry]
        if is_recorded and all(
            exists(self._spark, f"{self._folder}/{name}") for name in outputs
        ):
            log.info("Keeping %s from an earlier run", ", ".join(outputs))
        else:
            self._save(self._finished[: self._position])
            write_fn()
            self._save([*self._finished, entry])
        self._position += 1

    def table(
        self, name: str, build_fn: Callable[[], DataFrame], **settings: object
    ) -> DataFrame:
        """Run a stage that writes one Parquet table, and return the stored table."""
        path = table_path(self._folder, name)
        written_dfs = []
        self.run(
            [name + SUFFIX],
            lambda: written_dfs.append(write_parquet(build_fn(), path)),
            **settings,
        )
        return (
            written_dfs[0]
            if written_dfs
            else read_table(self._spark, self._folder, name)
        )

    def _save(self, entries: list[str]) -> None:
        self._finished = entries
        write_text(self._spark, self._path, "".join(f"{entry}\n" for entry in entries))
