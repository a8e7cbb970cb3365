"""Check whether the source tables have data yet."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from searchtide.sources.schemas import SOURCE_TABLES
from searchtide.sources.tables import Sources

READINESS_TABLE = "term_scores"
READY, NOT_READY = 0, -1

_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def has_rows(sources: Sources, name: str) -> bool:
    """Return whether a table exists and is non-empty. The scan stops at the first row."""
    try:
        return not sources[name].isEmpty()
    except AnalysisException as error:
        if error.getCondition() in _MISSING_TABLE_ERRORS:
            return False
        raise


def check_sources(sources: Sources, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Return one row per table with its return code and whether it gates the daily refresh."""
    checks = [
        struct(
            lit(name).alias("table_name"),
            lit(READY if has_rows(sources, name) else NOT_READY).alias("return_code"),
            lit(name == READINESS_TABLE).alias("is_gate"),
        )
        for name in tables
    ]
    return sources.spark.tvf.inline(array(*checks))


def source_readiness(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Report which source tables are ready for processing.

    Returns one row per table, with return code 0 if it has data or -1 if it is empty or missing.
    """
    return check_sources(Sources.from_folder(spark, data_dir), tables)
