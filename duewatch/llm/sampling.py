"""Bounded samples of labelled texts, for fitting small models."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, pmod, xxhash64

from duewatch.operators.ranking import top_per_key
from duewatch.storage.scratch import materialize, scratch_scope


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int,
    docs_per_label: int,
    bytes_per_label: int,
) -> pa.Table:
    """Return the `label` and full `text` of a stratified random sample, in deterministic order.

    Only the `max_labels` most frequent labels are sampled, each within its document and byte
    limits. Null ids and labels, empty texts, and texts larger than the byte limit are excluded.

    Args:
        labels: DataFrame with `doc_id` and `label` columns.
    """
    labels = labels.select("doc_id", "label").dropna()
    top_labels = (
        labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(max_labels)
    )
    # Downsample each label to roughly the target size before the shuffle for the exact top-N.
    bucket = pmod(xxhash64("doc_id"), "count")
    candidates = (
        labels.join(broadcast(top_labels), "label")
        .where(bucket < docs_per_label)
        .distinct()
    )
    sampled = top_per_key(candidates, ["label"], [bucket, "doc_id"], docs_per_label)

    text_bytes = octet_length("text")
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    cumulative_window = Window.partitionBy("label").orderBy("position")
    with scratch_scope():
        return (
            materialize(
                texts.where(text_bytes.between(1, bytes_per_label)).distinct(), "sample"
            )
            .withColumn("bytes", F.sum(text_bytes).over(cumulative_window))
            .where(col("bytes") <= bytes_per_label)
            .select("label", "text")
            .toArrow()
            .sort_by([("label", "ascending"), ("text", "ascending")])
        )
