"""Read and write web archives packaged as ZIP files in the WACZ layout.

A package contains WARC files under ``archive/``, stored without ZIP compression, and CDXJ indexes
under ``indexes/``. Reading has two steps, so that filtering the index limits the data fetched:
:func:`read_indexes` maps each index line to a byte range of the package, and
:func:`read_records` reads those ranges. No member is ever extracted.
"""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from posixpath import basename

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.llm import warc_records
from demandcast.llm.arrays import split_batches
from demandcast.llm.tables import (
    build_salted_lookup,
    lookup,
    map_blocks,
    deduplicate_by_id,
)
from demandcast.llm.zip_directory import DEFLATED, STORED, Member, read_directory
from demandcast.operators.joins import get_shuffle_partitions
from demandcast.sources.storage import list_names, materialize, qualify_path
from demandcast.sources.task_files import resolve_filesystem

SUFFIX = ".wacz"
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

# Bounds memory use, since a writer buffers the index of one package.
RECORDS_PER_PACKAGE = 100_000

# Records that start in the same span of a package are read by one task. Those at most
# MAX_GAP_BYTES apart are coalesced into one range request.
SPAN_BYTES = 4 * 1024 * 1024
MAX_GAP_BYTES = 64 * 1024

_PACKAGE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_INDEX_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(["path", "url", "timestamp", "mime", "digest"], pa.string())
    | dict.fromkeys(["offset", "length"], pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(warc_records.Record._fields, pa.string())
    | {"page_id": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_records: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Archive each page's ``html`` in UTF-8 under its ``url``, in a new folder on shared storage.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is written as a response record and the others as revisit records. Returns the ``path`` and
    ``n_records`` of each package. Packages are written to a temporary file and renamed on
    completion, and a retried task overwrites its own output.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Payloads
    are never truncated. Rows with a null id are dropped, duplicate ids keep the greatest html, and
    other columns are ignored. Empty input produces no packages.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(col("page_id").cast("long"), "url", payload)
    write_partition = partial(
        _write_partition,
        folder=qualify_path(spark, folder),
        captured=(captured or datetime.now(UTC)).astimezone(UTC),
        package_records=package_records,
    )
    records = pages.join(
        lookup(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    return materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_PACKAGE_SCHEMA))
    )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each package in a folder."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select("path")


def read_indexes(packages: DataFrame) -> DataFrame:
    """Read the index entries of the packages at ``path``, with ``offset`` relative to the package.

    Indexes may be stored, deflated or gzipped. The job fails with the package's path if a package
    is corrupt, has no index, or contains ZIP-compressed WARC files.
    """
    paths = packages.select("path").repartition(
        get_shuffle_partitions(packages), "path"
    )
    return paths.mapInArrow(_read_index_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch and validate the records for these index entries; see :class:`warc_records.Record`.

    Large packages are split across tasks. Revisit records have a null payload.
    """
    block = xxhash64("path", floor(col("offset") / SPAN_BYTES)).alias("block")
    ranges = entries.select(block, "path", "offset", "length")
    return map_blocks(ranges, _read_ranges, from_arrow_schema(_RECORD_SCHEMA).toDDL())


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a larger id, by SHA-256 (not SHA-1)."""
    digests = materialize(
        pages.where(octet_length("payload") >= min_bytes).select(
            "page_id", "url", unhex(sha2("payload", 256)).alias("digest")
        )
    )
    responses = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("response"), count("*").alias("count")
        )
        .where(col("count") > 1)
        .select("digest", "response.*")
        .toDF("digest", "refers_to", "refers_to_url")
    )
    duplicates = build_salted_lookup(responses, "digest").attach_to(
        digests, "inner", spread=["page_id"]
    )
    return duplicates.where(col("page_id") != col("refers_to")).drop("digest", "url")


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured: datetime,
    package_records: int,
) -> Iterator[pa.RecordBatch]:
    fs, base_dir = resolve_filesystem(folder)
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    for package_id, group in groupby(
        enumerate(pages), lambda item: item[0] // package_records
    ):
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{package_id:03d}{SUFFIX}"
        )
        temp_path = f"{base_dir}/.{filename}.{uuid.uuid4().hex}"
        fs.create_dir(base_dir)
        with fs.open_output_stream(temp_path) as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            n_records = _write_package(package, (page for _, page in group), captured)
        fs.move(temp_path, f"{base_dir}/{filename}")
        yield pa.record_batch(
            [[f"{folder}/{filename}"], [n_records]], schema=_PACKAGE_SCHEMA
        )


def _write_package(
    package: zipfile.ZipFile, pages: Iterator[dict], captured: datetime
) -> int:
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured:%Y%m%d%H%M%S}"
    index_lines, size, checksum = [], 0, hashlib.sha256()
    with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
        for page in pages:
            digest = warc_records.payload_digest(page["payload"])
            record = warc_records.encode_record(**page, digest=digest, date=date)
            entry = {
                "url": warc_records.target_uri(page["url"]),
                "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
                "status": 200,
                "digest": digest,
                "offset": size,
                "length": len(record),
                "filename": basename(WARC_MEMBER),
            }
            index_lines.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
            )
            warc.write(record)
            checksum.update(record)
            size += len(record)
    index = "".join(sorted(index_lines)).encode()
    package.writestr(INDEX_MEMBER, index)
    contents = [
        (WARC_MEMBER, checksum, size),
        (INDEX_MEMBER, hashlib.sha256(index), len(index)),
    ]
    resources = [
        {
            "name": basename(path),
            "path": path,
            "hash": f"sha256:{sha.hexdigest()}",
            "bytes": size,
        }
        for path, sha, size in contents
    ]
    manifest = {"profile": "data-package", "created": date, "resources": resources}
    package.writestr("datapackage.json", json.dumps(manifest, indent=2))
    return len(index_lines)


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, which reverses the host so that a site's pages sort together."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.split("."))) + ")/" + path


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, fs_path = resolve_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            try:
                yield from _read_package_entries(file, path)
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


def _read_package_entries(file: pa.NativeFile, path: str) -> Iterator[pa.RecordBatch]:
    members = list(read_directory(file))
    extents = {
        member.name.removeprefix("archive/"): (member.data_offset(file), member.size)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for member in members
        if member.name.startswith("indexes/")
        and member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError("The package has no index")

    def parse(line: bytes) -> dict:
        _, timestamp, fields = line.decode().split(" ", 2)
        fields = json.loads(fields)
        offset = int(fields["offset"])
        length = int(fields["length"])
        start, size = extents.get(fields["filename"], (0, -1))
        if not 0 <= offset <= offset + length <= size:
            raise ValueError(
                f"No stored member {fields['filename']} has a record at {offset}"
            )
        location = {"path": path, "offset": start + offset, "length": length}
        return {**fields, **location, "timestamp": timestamp}

    for index in indexes:
        for lines in _read_member_lines(file, index):
            entries = [
                parse(line)
                for line in lines
                if line.strip() and not line.startswith(b"!")
            ]
            yield pa.RecordBatch.from_pylist(entries, _INDEX_ENTRY_SCHEMA)


def _read_member_lines(file: pa.NativeFile, member: Member) -> Iterator[list[bytes]]:
    """Yield a member's lines in batches, reading ``SPAN_BYTES`` at a time."""
    start = member.data_offset(file)
    chunks = (
        file.read_at(min(SPAN_BYTES, member.stored_size - offset), start + offset)
        for offset in range(0, member.stored_size, SPAN_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    elif member.method != STORED:
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield lines
    yield [partial_line]


def _inflate(chunks: Iterator[bytes], window: int) -> Iterator[bytes]:
    """Decompress concatenated streams, such as a block-gzipped index."""
    decompressor = zlib.decompressobj(window)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window)


def _read_ranges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ordered = batch.sort_by(
        [(name, "ascending") for name in ("block", "path", "offset")]
    )
    for (_, path), group in groupby(
        ordered.to_pylist(), lambda row: (row["block"], row["path"])
    ):
        fs, fs_path = resolve_filesystem(path)
        records = []
        with fs.open_input_file(fs_path) as file:
            for offset, data in _fetch_byte_ranges(
                file, [(row["offset"], row["length"]) for row in group]
            ):
                try:
                    records.append(warc_records.decode_record(data)._asdict())
                except ValueError as error:
                    raise ValueError(f"{path} at byte {offset}: {error}") from error
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _fetch_byte_ranges(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Read sorted ``(offset, length)`` ranges, coalescing nearby ranges into one request."""
    requests = [[ranges[0]]]
    for previous, current in zip(ranges, ranges[1:]):
        if current[0] - sum(previous) > MAX_GAP_BYTES:
            requests.append([])
        requests[-1].append(current)
    for request in requests:
        start = request[0][0]
        data = file.read_at(max(map(sum, request)) - start, start)
        for offset, length in request:
            yield offset, data[offset - start : offset - start + length]
