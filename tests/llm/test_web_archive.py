import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from demandcast.llm import warc_records, web_archive
from demandcast.llm.zip_directory import read_directory

SCHEMA = "page_id long, url string, html string"
DATE = "2024-05-06T07:08:09Z"

# Synthetic pages, some containing text that mimics WARC and ZIP syntax.
PAGES = [
    (1, "https://a.example/", "<p>same é</p>"),
    (2, "https://b.example/x y\r\nPage-ID: 9", "\r\n\r\nWARC/1.1\r\nPK\x05\x06\x00"),
    (3, None, None),
    (4, "", ""),
    (5, "https://ü.example/", "<p>long</p>" * 500_000),
    (7, "https://c.example/", "<p>same é</p>"),
]


def read_archive_records(packages_df):
    records = web_archive.read_records(web_archive.read_indexes(packages_df)).collect()
    return sorted(records, key=lambda record: record.page_id or 0)


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, content, compression in members:
            zip_file.writestr(name, content, compression)
    return buffer.getvalue()


def test_pages_round_trip_through_valid_wacz_packages(table, tmp_path, as_on_a_cluster):
    pages_df = table([*PAGES, PAGES[0], (None, "https://d.example/", "no id")], SCHEMA)
    captured_at = datetime.fromisoformat(DATE).astimezone(UTC)
    packages_df = web_archive.write_packages(
        pages_df, str(tmp_path / "a b"), captured_at, package_records=2
    )
    records = read_archive_records(packages_df)
    assert [
        (r.page_id, r.record_type, r.refers_to) for r in records if r.payload is None
    ] == [
        (1, "revisit", 7),
        (3, "revisit", 4),
    ]
    payloads = {record.page_id: record.payload for record in records}
    for record, (page_id, _, html) in zip(records, PAGES, strict=True):
        assert payloads[record.refers_to or page_id] == (html or "").encode()
        assert record.payload_digest == warc_records.payload_digest(
            (html or "").encode()
        )
    assert [record.url for record in records[1:5]] == [
        "https://b.example/x%20y%0D%0APage-ID:%209",
        "about:blank",
        "about:blank",
        "https://%C3%BC.example/",
    ]
    assert {record.date for record in records} == {DATE}

    paths = list((tmp_path / "a b").iterdir())
    assert len(paths) == packages_df.count() >= 3
    for path in paths:
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            assert gzip.decompress(package.read(web_archive.WARC_MEMBER)).startswith(
                b"WARC/1.1"
            )
    with pytest.raises(FileExistsError):
        web_archive.write_packages(pages_df, str(tmp_path / "a b"))


def test_small_payloads_are_not_written_as_revisit_records(table, tmp_path):
    packages_df = web_archive.write_packages(
        table(PAGES, SCHEMA), str(tmp_path), min_revisit_bytes=1
    )
    assert [
        record.page_id
        for record in read_archive_records(packages_df)
        if record.refers_to
    ] == [1]


def test_reads_only_selected_records_from_third_party_package(spark, tmp_path):
    def make_warc_record(url, body):
        header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {url}\r\n"
        return f"{header}content-length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()

    def make_index_line(url, offset, length):
        fields = {
            "url": url,
            "offset": str(offset),
            "length": str(length),
            "filename": "w.warc",
        }
        return gzip.compress(
            f"example)/ 20240506070809 {json.dumps(fields)}\n".encode()
        )

    # The first record is deliberately corrupt.
    corrupt = b"not a record"
    valid = make_warc_record("https://good.example/", "hello")
    index = make_index_line("broken", 0, len(corrupt)) + make_index_line(
        "good", len(corrupt), len(valid)
    )
    members = [
        ("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED),
        ("archive/w.warc", corrupt + valid, zipfile.ZIP_STORED),
    ]
    (tmp_path / "foreign.wacz").write_bytes(make_zip(members))
    index_df = web_archive.read_indexes(web_archive.list_packages(spark, str(tmp_path)))
    (record,) = web_archive.read_records(index_df.filter("url = 'good'")).collect()
    assert (record.url, record.payload, record.page_id) == (
        "https://good.example/",
        b"hello",
        None,
    )
    with pytest.raises(Exception, match="foreign.wacz at byte"):
        web_archive.read_records(index_df).collect()


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_matches_stdlib_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = [(f"dir/é{n}", bytes([n]) * 7 * n, zipfile.ZIP_STORED) for n in range(5)]
    with zipfile.ZipFile(io.BytesIO(make_zip(members))) as zip_file:
        expected = [
            (i.filename, i.file_size, i.header_offset) for i in zip_file.infolist()
        ]
    data = make_zip(members, comment=b"PK\x05\x06" + b"decoy" * 9)
    assert (b"PK\x06\x06" in data) == zip64

    file = pa.BufferReader(data)
    entries = list(read_directory(file))
    assert [(m.name, m.size, m.header_offset) for m in entries] == expected
    assert [file.read_at(m.size, m.data_offset(file)) for m in entries] == [
        m[1] for m in members
    ]


@pytest.mark.parametrize("kept", [slice(0), slice(-3), slice(9, None)], ids=str)
def test_truncated_zip_raises(kept):
    data = make_zip([("name", b"content", zipfile.ZIP_STORED)])
    with pytest.raises(ValueError, match="ZIP file"):
        list(read_directory(pa.BufferReader(data[kept])))


def test_payload_digest_mismatch_raises():
    digest = warc_records.payload_digest(b"original")
    with pytest.raises(ValueError, match="does not match"):
        warc_records.decode_record(
            warc_records.encode_record(1, None, b"altered", digest, DATE)
        )


def test_empty_input(table, tmp_path):
    assert (
        read_archive_records(
            web_archive.write_packages(table([], SCHEMA), str(tmp_path))
        )
        == []
    )
