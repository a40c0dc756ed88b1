"""Convert raw documents to training token ids using five stages from `duewatch.llm`.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, including extra columns with any name.
Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from duewatch.llm.bpe import BytePairCodec
from duewatch.llm.language import TextModel, filter_by_language
from duewatch.llm.minhash import drop_near_duplicates
from duewatch.llm.mixing import mix_documents
from duewatch.llm.queries import BYTE_LEVEL_TOKENIZER, read_table
from duewatch.llm.spans import resolve_tokenizer_path
from duewatch.llm.substrings import remove_repeated_passages
from duewatch.session import build_session
from duewatch.storage.scratch import materialize_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in `lang`.

    Null and empty texts are dropped. Duplicate rows and a null `lang`, `source` or id are allowed.
    """
    return filter_by_language(docs, TextModel.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the oldest.

    One row is kept per id. Null or empty texts and rows with a null id are all retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans found in an older document, dropping documents that lose every word.

    `n_chars` is recomputed for modified texts. Null or short texts and rows with a null id are
    unchanged, and rows with the same id are not deduplicated against each other.
    """
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    deduped = remove_repeated_passages(docs.select("doc_id", "text", row_without_text))
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    retained_docs = deduped.where(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_docs.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and possibly oversampling small ones.

    Null sources form their own group, duplicates count once, and texts with no words are excluded.
    """
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and check that it round-trips, treating null text as empty.

    Duplicate rows, null ids and null sources are preserved. Extra columns are dropped.
    """
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    encoded = docs.select(
        "doc_id", "lang", "source", "text", codec.round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("coded.ids").cast("long").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("minhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
