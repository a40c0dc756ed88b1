"""Root cause analysis of rejected requests and payment load errors."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
)

from duewatch.functions.codes import is_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import safe_divide
from duewatch.functions.text import normalize_message_lines, normalize_message
from duewatch.operators.graphs import connected_components
from duewatch.operators.joins import lookup
from duewatch.operators.similarity import build_similarity_edges
from duewatch.storage.scratch import materialize, materialize_result

# Words that say nothing about the cause of a failure.
STOP_WORDS = """
    a after against an and are as at be been before by can cannot could for from has have in is it
    no not of off on or out that the this to too was were with
""".split()
_WORD_PATTERN = r"[\p{L}\p{M}]+"
_AFFIX_PATTERN = r"^un(?=\p{L}{4})|(?<=\p{L}{3})(ing|ed|es|e|s)$"
_FULL_WEIGHT = 1000


def get_failures(responses: DataFrame, errors: DataFrame) -> DataFrame:
    """Return `inv_id` and `error_message` for all rejects and load errors, tagged by `source`."""
    rejects = responses.where(is_code("result_type", "Reject"))
    return (
        rejects.select(lit("reject").alias("source"), "inv_id", "error_message")
        .unionByName(
            errors.select(lit("load").alias("source"), "inv_id", "error_message")
        )
        .where(all_not_null("inv_id"))
    )


def rank_failure_reasons(failed: DataFrame) -> DataFrame:
    """Rank `get_failures` messages per source by invoice count, ignoring numbers in the text."""
    reasons = failed.groupBy(
        "source", normalize_message("error_message").alias("reason")
    ).agg(count_distinct("inv_id").alias("invoice_count"))
    # Free-text reasons have unbounded cardinality, but n failures yield fewer than sqrt(2n)
    # distinct counts. Rank the counts instead of the reasons to keep the window small.
    source_window = Window.partitionBy("source")
    invoice_count = col("invoice_count")
    tie_count = col("count")
    rank_offset = (
        F.sum(tie_count).over(source_window.orderBy(invoice_count.desc())) - tie_count
    )
    ranks = (
        reasons.groupBy("source", invoice_count)
        .count()
        .select(
            "source",
            invoice_count,
            (rank_offset + 1).cast("int").alias("position"),
            safe_divide(
                invoice_count, F.sum(invoice_count * tie_count).over(source_window)
            ).alias("share"),
        )
    )
    return lookup(reasons, ranks, ["source", "invoice_count"], "inner")


def cluster_messages(failed: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Cluster `get_failures` messages by root cause, returning one row per source and `wording`.

    Clusters are connected components of messages whose weighted term similarity is at least
    `min_similarity`. `root_cause` is the cluster's most common message, `cause_wordings` is its
    row count, and `cause_failures` is its total `invoice_count`.
    """
    build = partial(_cluster_messages, failed, min_similarity)
    return materialize_result(failed.sparkSession, build, "causes")


def _cluster_messages(failed: DataFrame, min_similarity: float) -> DataFrame:
    normalized_message = array_join(normalize_message_lines("error_message"), "\n")
    message_counts = failed.groupBy("source", normalized_message.alias("wording")).agg(
        count_distinct("inv_id").alias("invoice_count")
    )
    messages = materialize(
        message_counts.withColumn("node", sha2("wording", 256)), "wordings"
    )
    terms = materialize(_extract_weighted_terms(messages), "words")
    edges = build_similarity_edges(terms, min_similarity).select(
        "node.wording", "neighbour.wording"
    )
    components = connected_components(edges.toDF("node", "neighbour"))
    members = messages.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    most_common = F.min(struct(-col("invoice_count"), "wording"))["wording"]
    summaries = members.groupBy("component").agg(
        most_common.alias("root_cause"),
        count("*").alias("cause_wordings"),
        F.sum("invoice_count").alias("cause_failures"),
    )
    return lookup(members, summaries, ["component"], "inner").select(
        "root_cause",
        "cause_wordings",
        "cause_failures",
        "source",
        "wording",
        "invoice_count",
    )


def _extract_weighted_terms(messages: DataFrame) -> DataFrame:
    """Extract word stems (`item`) and their `weight` for two variants (`node`) of each message.

    The first line has full weight. Each later line is weighted by the share of its failures that
    have this first line, which down-weights generic stack traces regardless of data volume.
    One variant includes every line. The other includes only lines that mostly occur with this
    first line, so a long stack trace cannot separate two otherwise similar messages.
    """
    line_array = split("wording", "\n")
    lines = messages.select(
        "node",
        "invoice_count",
        line_array[0].alias("headline"),
        explode(line_array).alias("line"),
    ).withColumn("trails", col("line") != col("headline"))
    line_keys = ["line", "trails"]
    line_totals = lines.groupBy(*line_keys).agg(F.sum("invoice_count").alias("in_all"))
    cooccurrences = lines.groupBy(*line_keys, "headline").agg(
        F.sum("invoice_count").alias("here")
    )
    share = col("here") / col("in_all")
    return (
        lookup(
            lines,
            lookup(cooccurrences, line_totals, line_keys),
            [*line_keys, "headline"],
        )
        .withColumn("is_whole", explode(lit([True, False])))
        .where(col("is_whole") | (share > 0.5))
        .withColumn("node", struct(col("node").alias("wording"), "is_whole"))
        .withColumn("word", explode(regexp_extract_all("line", lit(_WORD_PATTERN), 0)))
        .where(~col("word").isin(STOP_WORDS))
        .groupBy("node", regexp_replace("word", _AFFIX_PATTERN, "").alias("item"))
        .agg(F.max(ceil(_FULL_WEIGHT * share * share)).alias("weight"))
    )
