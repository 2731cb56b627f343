"""Job entry points that each apply one corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lower,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
)

from demandcast.llm import language, mixing, packing, secret_scan, tokens, web_archive
from demandcast.llm.embedding_dedup import find_similar_vectors
from demandcast.llm.exact_dedup import find_exact_duplicates
from demandcast.llm.line_dedup import remove_duplicate_lines
from demandcast.llm.near_dedup import find_near_duplicates
from demandcast.llm.quality import score_quality
from demandcast.llm.tables import build_salted_lookup
from demandcast.sources.readers import read_table
from demandcast.sources.storage import materialize, resolve_output_dir

SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
PAD_ID = 0


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    mix = mix_by_prose_score(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on the labelled subset."""
    return score_quality(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from every document."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in every document, with counts and a digest of rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.build_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    return secret_scan.scan_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of them out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "rejected"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archives back and return each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    packages = web_archive.write_packages(
        pages, f"{resolve_output_dir(spark, out_dir)}/archives"
    )
    records = materialize(
        web_archive.read_records(web_archive.read_indexes(packages)).select(
            "page_id",
            octet_length("payload").cast("long").alias("own_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )
    responses = records.filter(col("record_type") == "response").select(
        "page_id", "own_bytes"
    )
    payload_sizes = build_salted_lookup(
        responses.toDF("holder", "payload_bytes"), "holder"
    )
    keyed_records = records.withColumn("holder", coalesce("refers_to", "page_id"))
    resolved = payload_sizes.attach_to(keyed_records, spread=["page_id"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document among its exact duplicates."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences with little padding."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def mix_by_prose_score(docs: DataFrame) -> DataFrame:
    """Mix sources with round-robin weights of 1, 2 and 3, sampling by prose score within each."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, mixing.prose_score(col("text")))


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, pack and pad all documents, returning one row per sequence."""
    pieces = tokens.tokenize_into_pieces(
        docs, tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return packing.build_sequences(pieces, PAD_ID)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a CRC-32 checksum in place of its token ids."""
    pieces = tokens.tokenize_into_pieces(
        docs, tokens.resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )
