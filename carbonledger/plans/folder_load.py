"""Loads a folder of delivered text files into a warehouse and accounts for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.plans.warehouse import FeedBatch, Warehouse, batch_outcomes, load
from carbonledger.sources.feeds import DELIVERIES, delivered_lines, sound_rows
from carbonledger.sources.tables import Inputs


def load_folder(lookups: Inputs, warehouse: Warehouse, root: str, prefix: str = "") -> DataFrame:
    """Load all deliveries below ``root``; returns how many lines of each feed had which outcome.

    Outcomes are those of a daily load, and 'corrupt' for lines that do not split into the feed's
    columns.  These are kept in the table ``corrupt_lines``.  ``total_ges`` sums the emissions of
    loaded trips and items.  Roster lines are loaded, corrupt or duplicate (the employee has
    another line in that office).  ``lookups`` gives the fixed tables.  Loading the folder again changes no table.
    ``prefix`` is that of the folders' names, if they have one.
    """
    spark, counts = lookups.spark, []
    # Read and parsed once: the load goes through the lines several times.
    lines = {feed: delivered_lines(spark, root, feed, prefix).checkpoint() for feed in DELIVERIES}
    inputs = lookups.with_frames(**{d.table: sound_rows(lines[feed], feed) for feed, d in DELIVERIES.items()})

    def keep_corrupt(feed: str) -> None:
        corrupt = lines[feed].filter("corrupt_line IS NOT NULL").select(
            "source_file", "site_code", "corrupt_line", F.lit("corrupt").alias("reason"), F.lit(feed).alias("feed"), "file_date")
        warehouse.replace_partitions("corrupt_lines", corrupt, "feed", "file_date")
        counts.append((feed, "corrupt", corrupt.count(), None))

    def account(batch: FeedBatch) -> None:
        keep_corrupt(batch.feed)
        counts.extend(tuple(r) for r in batch_outcomes(batch).collect())

    try:
        load(inputs, warehouse, None, None, inspect=account)
    finally:
        keep_corrupt("roster")
    listed, loaded = inputs.roster.count(), warehouse.read("staff_dimension").count()
    counts += [("roster", "loaded", loaded, None), ("roster", "duplicate", listed - loaded, None)]
    return spark.createDataFrame([c for c in counts if c[2]], "feed string, outcome string, row_count bigint, total_ges double")
