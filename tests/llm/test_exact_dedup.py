import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from demandcast.llm import exact_dedup
from demandcast.llm.exact_dedup import ContentHashTable, find_exact_duplicates
from tests.llm.corpora import resolve_text_by_id, random_text

LONG_TEXT = "long " * 500_000


@pytest.mark.parametrize(
    "table_bytes", [exact_dedup.TABLE_BYTES, 700], ids=["fitting", "spilled"]
)
def test_groups_byte_identical_texts(table, table_bytes):
    rng = random.Random(0)
    texts = [random_text(rng, rng.randint(1, 2)) for _ in range(400)] + ["hot"] * 300
    texts += [
        None,
        "",
        None,
        " ",
        "Hot",
        "hot ",
        "\xe9",
        "é",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + "!",
    ]
    rows = [*enumerate(texts, -5), (None, "hot"), (3, "zz"), (3, "zz"), (4, None)]

    ids_by_digest = defaultdict(list)
    for doc_id, text in resolve_text_by_id(rows).items():
        ids_by_digest[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    assert sorted(find_exact_duplicates(table(rows), table_bytes).collect()) == sorted(
        expected
    )


def test_hash_collisions_do_not_merge_distinct_texts():
    hash_table = ContentHashTable(hash_of=lambda content: 7)
    contents = [str(n % 100).encode() for n in range(300)]
    assert [hash_table.number(content) for content in contents] == [
        n % 100 for n in range(300)
    ]


def test_oversized_buckets_spill_recursively_and_clean_up_files(tmp_path, monkeypatch):
    spill_depths = []
    original_spill = exact_dedup._spill

    def spill_spy(*args, seed):
        spill_depths.append(seed)
        return original_spill(*args, seed=seed)

    monkeypatch.setattr(exact_dedup, "_spill", spill_spy)
    texts = [str(n % 500).encode() for n in range(1000)]
    records = pa.record_batch(
        {"doc_id": range(1000), "copies": [2] * 1000, "text": texts}
    )
    batches = (records.slice(start, 50) for start in range(0, 1000, 50))
    result = pa.Table.from_batches(
        exact_dedup._grace_hash_aggregate(batches, 1500, str(tmp_path), depth=1)
    )
    rows = sorted(
        (row["doc_id"], row["keep_id"], row["group_size"]) for row in result.to_pylist()
    )
    assert rows == [(n, 500 + n % 500, 4) for n in range(1000)]
    assert max(spill_depths) >= 2 and not any(tmp_path.iterdir())


def test_local_dedup_emits_repeated_text_once_per_partition():
    batches = (
        pa.record_batch({"doc_id": range(start, start + 10), "text": [b"hot"] * 10})
        for start in range(0, 100, 10)
    )
    result = pa.Table.from_batches(
        exact_dedup._deduplicate_locally(batches, table_bytes=1000)
    )
    assert len(result) == 100 and result["text"].null_count == 99


def test_empty_input(table):
    assert find_exact_duplicates(table([])).collect() == []
