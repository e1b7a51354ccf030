"""Ingest uploaded files into a table, loading each record exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.sources.store import Load, Table
from rubric_spark.sources.uploads import RECORD_KEY


def get_intake_table(spark: SparkSession, output: str) -> Table:
    """Return the table of all records ingested into ``output``, partitioned by status.

    The ``malformed`` and ``refused`` partitions are the quarantine, and hold each record's raw text and rejection
    reason. Loaded and quarantined records share one table, so they are committed atomically.
    """
    return Table(spark, f"{output}/records", ["status"])


def ingest(parsed_df: DataFrame, output: str, run_id: str | None = None) -> DataFrame:
    """Append the parsed upload records that are not yet stored, tagged with ``run_id``, and return the full table.

    A new ``run_id`` is generated by default. Reusing one for different records raises ``ValueError``.
    """
    table = get_intake_table(parsed_df.sparkSession, output)
    append_new_records(
        table,
        parsed_df,
        Load.of(run_id, parsed_df) if run_id else Load(runtime.new_run_id()),
    )
    return table.read()


def append_new_records(table: Table, parsed_df: DataFrame, load: Load) -> None:
    """Append the records not already in the table. The anti-join scans only the input's ``source_file`` range."""
    if table.exists():
        min_file, max_file = parsed_df.agg(
            F.min("source_file"), F.max("source_file")
        ).first()
        parsed_df = parsed_df.join(
            table.read().filter(F.col("source_file").between(min_file, max_file)),
            RECORD_KEY,
            "left_anti",
        )
    table.append(parsed_df.withColumn("run_id", F.lit(load.name)), load)
