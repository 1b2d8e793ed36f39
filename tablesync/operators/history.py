"""Row versions with the period in which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM, VALID_TO, IS_CURRENT = "valid_from", "valid_to", "is_current"


def with_periods(versions: DataFrame, key: str) -> DataFrame:
    """Add to distinct versions when each ended: the next later ``valid_from`` of its key.

    Versions of one key that begin together all stay and end together.  The next
    beginning is found among the distinct times of a key, so a key with very many
    versions sends each time once.
    """
    starts = versions.select(F.col(key).alias("__key"), F.col(VALID_FROM).alias("__from")).distinct()
    ends = starts.withColumn(VALID_TO, F.lead("__from").over(Window.partitionBy("__key").orderBy("__from")))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col(VALID_FROM) == F.col("__from"))
    return versions.join(ends, same).drop("__key", "__from").withColumn(IS_CURRENT, F.col(VALID_TO).isNull())


def add_versions(history: DataFrame, arriving: DataFrame, key: str) -> DataFrame:
    """The history with the arriving rows as further versions; rows it holds already change nothing.

    ``arriving`` has the history's columns but for the end of the period; rows
    without a ``valid_from`` are left out.
    """
    known = history.drop(VALID_TO, IS_CURRENT)
    return with_periods(known.unionByName(arriving.where(F.col(VALID_FROM).isNotNull())).distinct(), key).select(*history.columns)
