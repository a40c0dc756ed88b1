"""Run each operator with its standard settings on the full tables at `<folder>/<table>.parquet`.

Texts and token ids are returned as digests. Tokenizer files are loaded from `tokenizer_dir`,
falling back to the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, get, lit, sha2, size, struct

from duewatch.llm.bpe import BytePairCodec
from duewatch.llm.columns import normalize_whitespace
from duewatch.llm.embeddings import find_near_duplicate_vectors
from duewatch.llm.language import (
    TextModel,
    extract_document_signals,
    identify_languages,
    extract_page_signals,
)
from duewatch.llm.minhash import find_near_duplicates
from duewatch.llm.mixing import build_mixing_schedule
from duewatch.llm.quality import score_quality
from duewatch.llm.shingles import SimilarityConfig
from duewatch.llm.spans import resolve_tokenizer_path
from duewatch.llm.substrings import remove_repeated_passages
from duewatch.llm.token_counts import UnigramVocabulary, token_count
from duewatch.llm.token_files import read_token_files, write_token_files
from duewatch.llm.toxicity import ToxicityModel, score_toxicity
from duewatch.storage.scratch import create_scratch_folder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SCORED_PIECES = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the 13-word sequences that appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to BPE token ids and decode them back to text."""
    codec = BytePairCodec(
        spark, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    )
    round_trip_df = read_table(spark, folder).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    ids = col("coded.ids")
    return round_trip_df.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, each document ending in id 0, and read them back."""
    output_dir = create_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    write_token_files(read_table(spark, folder), output_dir, tokenizer_path, end_id=0)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under the highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(SCORED_PIECES, tokenizer_dir)
    )
    return read_table(spark, folder).select(
        "doc_id",
        "source",
        "lang",
        token_count(spark, vocabulary, "text").alias("n_tokens"),
    )


def page_and_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each web page and document; a row has `doc_id` or `page_id`."""
    docs = read_table(spark, folder)
    pages = read_table(spark, folder, "pages")
    null_id = lit(None).cast("long")
    signals = extract_page_signals(
        pages, struct(null_id.alias("doc_id"), "page_id")
    ).union(extract_document_signals(docs, struct("doc_id", null_id.alias("page_id"))))
    return (
        identify_languages(signals, TextModel.fit(docs))
        .select("key.*", "*")
        .drop("key")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder)
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return docs.select(
        "doc_id", score_toxicity(spark, model, "text").alias("found")
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "found.score",
        (col("found.score") >= 0.5).cast("int").alias("predicted"),
        size("found.offences").alias("n_offending_sentences"),
        get("found.offences.sentence", 0).alias("first_offending_sentence"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, filter decision and probability of high quality."""
    return score_quality(read_table(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the vectors connected by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def temperature_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a document schedule that rebalances the sources by temperature sampling."""
    return build_mixing_schedule(read_table(spark, folder)).drop("key")


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the documents connected by at least 85% Jaccard similarity on 5-word shingles."""
    return find_near_duplicates(read_table(spark, folder), SimilarityConfig(percent=85))
