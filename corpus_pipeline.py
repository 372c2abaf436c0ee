"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Both classifiers are trained on the labelled raw
documents in the data directory, because the labels apply to the unprocessed text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import queries
from claimlake.llm.frames import read_table, stores_result
from claimlake.llm.language import predict_language
from claimlake.llm.packing import pack_pieces
from claimlake.llm.quality_classifier import filter_by_quality
from claimlake.llm.repeated_passages import remove_repeated_passages
from claimlake.llm.simhash import drop_near_duplicates
from claimlake.llm.tokens import tokenize_and_chunk

# Low enough to accept a document split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language identification score, such as those without letters."""
    prediction = predict_language("text", queries.language_model(spark, sf_dir))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 200 bytes or more, and drop documents left empty."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path, queries.SEQUENCE_CAPACITY.tokens, queries.END_OF_DOCUMENT
    )
    checksummed_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))
    packed_df = pack_pieces(
        checksummed_df, queries.SEQUENCE_CAPACITY, ["doc_id", "piece", "ids_crc32"]
    )
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


@stores_result
def _run_stage(stage: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = (
        _run_stage(stage - 1, spark, sf_dir)
        if stage
        else read_table(spark, sf_dir, "documents")
    )
    _, transform = STAGES[stage]
    return transform(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as a Parquet table in the shared directory and deleted
    once the next stage has written its own. Only the final output is retained.
    """
    return _run_stage(len(STAGES) - 1, spark, sf_dir)
