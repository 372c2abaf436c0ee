"""Queries that run each corpus operator on a full input table with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import is_true
from claimlake.llm.frames import read_table, encode_utf8
from claimlake.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from claimlake.llm.neighbours import nearest_neighbours
from claimlake.llm.packing import SequenceCapacity, pack_pieces
from claimlake.llm.quality_classifier import score_quality, train_quality_classifier
from claimlake.llm.quality_rules import score_quality_by_rules
from claimlake.llm.repeated_passages import find_repeated_passages
from claimlake.llm.rule_ensemble import RuleEnsemble
from claimlake.llm.sentence_pieces import decode_pieces, encode_pieces, load_piece_model
from claimlake.llm.sharding import (
    assign_shards,
    assign_slots,
    compute_placement,
    build_uniform_topology,
)
from claimlake.llm.simhash import find_near_duplicate_groups
from claimlake.llm.tokens import tokenize_and_chunk
from claimlake.llm.warc import archive_pages, build_record_index
from claimlake.llm.warc_files import read_archives
from claimlake.session import get_checkpoint_dir
from claimlake.settings import RUN_TIME
from claimlake.sources.files import UniqueDirectory

SHARDS = 8
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096)
END_OF_DOCUMENT = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50

# DuckDB reference query for the expected output of ``archived_pages``. It needs no WARC files.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload FROM pages
    ), ranked AS (
        SELECT *, first(page_id) OVER same AS holder,
            row_number() OVER same > 1 AND strlen(payload) >= 1000 AS is_revisit
        FROM payloads
        WINDOW same AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(is_revisit, 'revisit', 'response') AS record_type,
        if(is_revisit, holder, NULL) AS refers_to, true AS verified
    FROM ranked
"""


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return is_true(F.crc32(F.col("doc_id").cast("string")) % folds == fold)


def _is_language_holdout() -> Column:
    return _in_fold(2, folds=4)


def _is_quality_holdout() -> Column:
    return _in_fold(0, folds=5)


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on 75% of the documents, holding out the rest."""
    docs_df = read_table(spark, data_dir, "documents")
    return train_language_model(docs_df.filter(~_is_language_holdout()))


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on 80% of the labels, holding out the rest."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return train_quality_classifier(_read_texts(spark, data_dir), labels_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and of each of its spans."""
    predictions_df = identify_languages(
        _read_texts(spark, data_dir), language_model(spark, data_dir)
    )
    held_out = _is_language_holdout().alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by id, plus its shard after scaling to nine shards.

    The initial eight shards fill two regions, so the ninth starts a third region and rows only
    move to the new shard. Null text is treated as empty.
    """
    sized_df = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    sharded_df = assign_slots(
        assign_shards(sized_df, "doc_id", build_uniform_topology(SHARDS)),
        sized_df.columns,
    )
    rebalanced_shard = compute_placement("doc_id", build_uniform_topology(SHARDS + 1))[
        "shard"
    ].alias("grown_shard")
    strategy = F.lit("key").alias("law")
    return sharded_df.select(
        *sized_df.columns, strategy, "shard", "slot", rebalanced_shard, "region", "rack"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return decode_pieces(
        encode_pieces(_read_texts(spark, data_dir), model), model
    ).select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.crc32("decoded").alias("decoded_crc32"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good."""
    scored_df = score_quality(
        _read_texts(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized document chunks into 4096-token sequences and return their positions."""
    path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(
        _read_texts(spark, data_dir), path, SEQUENCE_CAPACITY.tokens, END_OF_DOCUMENT
    )
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(
        checksums_df, SEQUENCE_CAPACITY, ["doc_id", "piece", "ids_crc32"]
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared checkpoint directory and read back an index."""
    archive_dir = UniqueDirectory(spark, get_checkpoint_dir(spark), "archives-").path
    files = archive_pages(read_table(spark, data_dir, "pages"), archive_dir, RUN_TIME)
    return build_record_index(read_archives(files)).select(
        F.col("page_key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long"),
        "verified",
    )


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, per-rule votes and weighted quality result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = score_quality_by_rules(_read_texts(spark, data_dir))
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "votes"
    )


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a hash of the remaining bytes."""
    n_bytes = F.length(encode_utf8("text")).cast("long")
    return find_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0, NUM_NEIGHBOURS
    )
