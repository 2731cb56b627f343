"""Tests for the corpus jobs and pipeline using the sample tables."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from demandcast.llm import queries
from demandcast.llm.statements import load_statements
from tests.compare import assert_same_rows, run_sql
from tests.files import data_files, read_parquet
from tests.llm.corpora import SYLLABLES, apply_random_edits, random_text
from tests.llm.test_packing import reference_encoder
from tests.llm.test_secret_scan import reference_secret_spans

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def read_rows_by_id(folder, table_name):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    }


def explode_doc_offsets(sequences_df):
    return sequences_df.selectExpr("inline(arrays_zip(doc_ids, starts))").toDF(
        "doc_id", "start"
    )


@pytest.mark.parametrize("name", sorted(load_statements()))
def test_query_matches_reference_sql(spark, medium_dir, name):
    result_df = getattr(queries, name)(spark, medium_dir)
    assert_same_rows(result_df, run_sql(load_statements()[name], medium_dir))


def test_language_accuracy_on_held_out_set(spark, medium_dir):
    docs = read_rows_by_id(medium_dir, "documents")
    predictions = queries.languages(spark, medium_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        n for n in docs if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert len(predictions) == len(docs) and sum(
        row.rejected for row in predictions
    ) <= 0.01 * len(docs)


def test_quality_accuracy_on_held_out_set(spark, medium_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    labels = pq.read_table(f"{medium_dir}/labels.parquet")
    pq.write_table(labels[::2], tmp_path / "labels.parquet")
    predictions = dict(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "kept").collect()
    )
    is_correct = [
        predictions[row["doc_id"]] == row["quality"] for row in labels[1::2].to_pylist()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_secret_spans_match_reference_with_few_false_positives(spark, medium_dir):
    docs = read_rows_by_id(medium_dir, "documents")
    result = queries.secret_spans(spark, medium_dir).collect()
    n_false_positives = 0
    for row in result:
        spans = reference_secret_spans(docs[row.doc_id]["text"], assign_group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(kind for kind, *_ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        n_false_positives += row.spans != serialized_spans
    assert len(result) == len(docs) and n_false_positives <= 0.005 * len(docs)


def test_assignment_span_starts_at_key_name(spark, table, tmp_path):
    # These are fake credentials for testing.
    expected = {
        "🙂 Password = 'madeup'": (1, 0, 0, "assign:2:20"),
        "password = 'short'": (0, 0, 0, ""),
        f"token={'a' * 24}": (1, 0, 1, "assign:0:30,hex:6:30"),
        f"AKIA{'MADEUP00' * 2}TOKEN:madeup": (1, 1, 0, "access:0:25,assign:20:32"),
        None: (0, 0, 0, ""),
    }
    table(enumerate(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    result = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [row[1:] for row in result] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected.values()
    ]


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    rng = random.Random(16)
    langs = [*SYLLABLES] * 30
    rows = [
        (n, random_text(rng, 150, lang), lang, "ab"[n < 20])
        for n, lang in enumerate(langs)
    ]
    rows += [
        (100, None, "ka", "a"),
        (101, "12 34", None, None),
        (102, *rows[1][1:]),
        rows[5],
    ]
    rows += [
        (103, apply_random_edits(rng, rows[2][1], 1), *rows[2][2:]),
        (None, *rows[6][1:]),
    ]
    docs_df = table(rows, DOCUMENTS_SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "out"
    pieces = explode_doc_offsets(
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    ).collect()

    stage_outputs = [
        read_parquet(output_dir / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == docs_df.columns for output in stage_outputs)
    after_language_id, after_exact_dedup, after_near_dedup, after_mixing = (
        Counter(output["doc_id"].to_pylist()) for output in stage_outputs
    )
    assert Counter(row[0] for row in rows) - after_language_id == {100: 1, 101: 1}
    assert after_language_id - after_exact_dedup == {1: 1, 5: 1, None: 1}
    assert after_exact_dedup - after_near_dedup == {103: 1}
    assert after_mixing[0] == 3 and set(after_mixing) < set(after_near_dedup)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == after_mixing

    files_before = data_files(output_dir)
    corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert data_files(output_dir) == files_before


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [3, 4, 5, 5, 6, None]),
        ("exact_dedup", [2, 4, 5, 6]),
        ("near_dedup", [1, 2, 3, 5, 6]),
        ("mixing", [1] * 3 + [2] * 3 + [3] * 3 + [4] * 3 + [5] * 3 + [6]),
        ("packing", [1, 2, 3, 4, 5, 5, 6, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, table, stage, kept):
    rows = [(1, None, None, None), (2, "", "ka", "a"), (3, "kaki", None, None)]
    rows += [(4, "kaki", "ka", "a"), (5, "tona", "ka", "a"), (5, "tona", "ka", "a")]
    rows += [(6, "mori " * 200_000, "ka", "b"), (None, "su", "ka", "a")]
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, table(rows, DOCUMENTS_SCHEMA), "unused"
    )
    docs_df = (
        explode_doc_offsets(result_df).filter("start = 0")
        if stage == "packing"
        else result_df
    )
    assert Counter(row.doc_id for row in docs_df.collect()) == Counter(kept)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_packing_stage_preserves_all_token_ids_in_padded_sequences(
    spark, table, configure, broadcast_bytes
):
    configure("spark.demandcast.broadcastBytes", broadcast_bytes)
    rng = random.Random(17)
    rows = [(n % 9 or None, random_text(rng, rng.randint(1, 1500))) for n in range(30)]
    rows += [(40, None), rows[1], rows[1]]
    actual, n_padded = Counter(), 0
    for sequence in corpus_pipeline.pack_sequences(
        spark, table(rows), "unused"
    ).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4"), sequence.n_tokens
        assert (
            len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 2048)
            and not ids[n_tokens:].any()
        )
        pieces = map(tuple, np.split(ids[:n_tokens], sequence.offsets[1:]))
        actual.update(zip(sequence.doc_ids, sequence.starts, pieces, strict=True))
        n_padded += len(ids) > n_tokens
    reference_encode = reference_encoder(queries.TOKENIZER)
    encoded = [(doc_id, (*reference_encode(text), 1)) for doc_id, text in rows]
    assert n_padded and actual == Counter(
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    )


def test_pipeline_handles_empty_input(spark, table, tmp_path):
    table([], DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
