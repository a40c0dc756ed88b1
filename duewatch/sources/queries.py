"""Named queries that profile the source tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.sources.catalog import Sources
from duewatch.sources.profile import profile_columns, profile_links
from duewatch.sources.schemas import DAILY_TABLES


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the daily tables against their declared schemas and profile column completeness."""
    sources = Sources.from_folder(spark, folder)
    return profile_columns({table: sources[table] for table in DAILY_TABLES})


def dangling_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count dangling foreign keys in each source; a spike indicates a partially loaded table."""
    return profile_links(Sources.from_folder(spark, folder))
