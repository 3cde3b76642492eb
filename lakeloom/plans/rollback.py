"""Going back to the tables of the last good run.

A layer is stored before it is checked, so a run that a gate stops leaves its
tables behind.  Every run records which version of each table was current when
it ended; going back makes those versions current again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans.records import table_versions
from lakeloom.sources.lake import Lake


class NoGoodRun(LookupError):
    """No run of the pipeline has ended well."""


def roll_back(spark: SparkSession, lake: Lake, pipeline: str) -> DataFrame:
    """Make the tables of the newest run that ended ``ok`` current again.

    Returns a row per table of that run: ``layer``, ``table_name``, ``rows`` stored
    now, and ``restored``, whether it had been replaced since.  Records of all runs
    stay.  A table that did not exist then is left as it is.  Going back twice
    changes nothing more.  Versions must not have been removed by a clean-up.
    """
    good = table_versions(spark, lake.root).where((F.col("pipeline") == pipeline) & (F.col("run_status") == "ok"))
    last = good.agg(F.max(F.struct("ended", "run_id")).alias("last")).first()["last"]
    if last is None:
        raise NoGoodRun(f"no run of {pipeline} has ended well")
    found = []
    for layer, table, version in good.where(F.col("run_id") == last["run_id"]).select("layer", "table_name", "version").collect():
        replaced = lake.current(layer, pipeline, table).name != version
        if replaced:
            lake.mark_current(layer, pipeline, table, version)
        found.append((layer, table, lake.read(layer, pipeline, table).count(), replaced))
    return spark.createDataFrame(found, "layer string, table_name string, rows long, restored boolean")
