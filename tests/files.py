"""Helpers for reading job output without Spark, as downstream consumers would."""

import csv
import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def list_part_files(folder: Path) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def read_csv(folder: Path, sep: str = ",") -> tuple[list[str], list[list[str]]]:
    """Return the common header and the rows of all part files, in file name order."""
    headers, rows = set(), []
    for part in list_part_files(folder):
        opener = gzip.open if part.suffix == ".gz" else open
        with opener(part, "rt", encoding="utf-8", newline="") as file:
            header, *part_rows = csv.reader(file, delimiter=sep)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), rows


def read_parquet(folder: Path) -> pa.Table:
    return pa.concat_tables(
        pq.ParquetFile(part).read() for part in sorted(data_files(folder))
    )


def count_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def read_json(path: Path) -> dict | list[dict]:
    """Read a single JSON report or a directory of JSON Lines part files."""
    if path.is_file():
        return json.loads(path.read_text())
    return [
        json.loads(line)
        for part in list_part_files(path)
        for line in part.read_text().splitlines()
    ]


def data_files(folder: Path) -> set[Path]:
    """List part files recursively. Names are unique per write, so equal sets imply no rewrite."""
    return set(Path(folder).rglob("part-*"))
