"""Look up account owner names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring


def get_owner_name(
    owners: DataFrame, key_prefix: str = "100", max_length: int = 20
) -> DataFrame:
    """Return exactly one row with the owner name for a key prefix, truncated to fit a heading.

    If several owners match, the maximum name is used to keep the result deterministic;
    `match_count` shows whether the match was ambiguous. The name is null if none match.
    """
    return owners.where(col("owner_key").startswith(key_prefix)).agg(
        lit(key_prefix).alias("key_prefix"),
        count("*").alias("match_count"),
        substring(F.max("owner_name"), 1, max_length).alias("owner_name"),
    )
