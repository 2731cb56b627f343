"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the full output of the previous stage. All stages except the last return
documents, so any stage can be skipped or run independently. These stages process text without
truncation, preserve extra columns regardless of name, and return empty output for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.llm import queries
from demandcast.llm.exact_dedup import find_exact_duplicates
from demandcast.llm.language import fit_language_model
from demandcast.llm.mixing import resample_documents
from demandcast.llm.near_dedup import find_near_duplicates
from demandcast.llm.tables import deduplicate_by_id, remove_dropped_documents
from demandcast.session import create_session
from demandcast.sources.progress import ProgressTracker
from demandcast.sources.readers import read_table, table_path
from demandcast.sources.storage import fingerprint, resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents it cannot confidently identify.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` or ID
    are classified normally, and duplicate rows are kept or dropped together. If no rows are
    labeled, only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    return docs.filter(~model.identify(col("text"))["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ID. Null text is treated as empty.

    Rows with a null ID are dropped. For duplicate IDs, only the row whose text sorts last is used.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return remove_dropped_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each cluster.

    Documents are linked using a similarity threshold of 0.8 on five-word shingles. Null and blank
    texts never match and are kept. Null and duplicate IDs are handled as in ``drop_exact_copies``.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return remove_dropped_documents(docs, find_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their ID.

    A null source forms its own group. Null and blank texts count as zero words and are sampled
    normally. Sampling ties are broken by ID. Null and duplicate IDs in the input are handled as in
    ``drop_exact_copies``.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return resample_documents(docs, queries.mix_by_prose_score(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack them into padded 2048-token sequences.

    Null or empty text yields only the end token, long texts are split, and null document IDs are
    preserved. Chunks of equal length are ordered by document ID. Returns one row per sequence with
    its token ``ids`` and document positions. Other document columns are dropped.
    """
    return queries.build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output as Parquet.

    Rerunning with the same ``out_dir`` and input resumes after the last completed stage.
    """
    progress = ProgressTracker(spark, resolve_output_dir(spark, out_dir))
    source_path = table_path(sf_dir, "documents")
    source_metadata = {"source": source_path, **fingerprint(spark, source_path)}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = progress.table(
            name, partial(stage, spark, docs, sf_dir), **source_metadata
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument("data_dir", help="folder with the table documents.parquet")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.data_dir, arguments.out_dir)
