"""Loads delivered trip and purchase text files into the warehouse as they arrive.

A file stream hands over the new files of the delivery folder in micro-batches.  Each batch goes through the
same load as any other delivery, which appends only what is missing, so a batch that is replayed after a
failure changes nothing.  What happened to the lines of each delivery day is kept in the table
``delivery_outcomes``.

All files of a delivery day must land before the stream looks for new ones, so that a day is never
split across batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonledger.plans.warehouse import FeedBatch, Warehouse, load
from carbonledger.sources.feeds import DELIVERIES, TEXT_OPTIONS, parsed_lines, sound_rows
from carbonledger.sources.tables import Inputs

FEEDS = ("trip", "purchase")
OUTCOMES = "delivery_outcomes"


def day_outcomes(batch: FeedBatch, corrupt: DataFrame) -> DataFrame:
    """(file_date, feed, outcome, row_count, total_ges) of a feed's lines in a batch.

    Outcomes are corrupt, rejected (bad time), duplicate (valid, but its id came with another line), unscored (fact
    only) and loaded, which alone has emissions.
    """
    def lines(rows: DataFrame, outcome, n: int = 1, ges=None) -> DataFrame:
        return rows.select("file_date", outcome.alias("outcome"), F.lit(n).alias("n"), (F.lit(None) if ges is None else ges).cast("double").alias("ges"))

    duplicate = F.lit("duplicate")
    parts = [lines(corrupt, F.lit("corrupt")),
             lines(batch.read.parsed, F.when(F.col("reason").isNotNull(), "rejected").otherwise(duplicate)),
             lines(batch.rows, duplicate, -1),  # all valid lines but those that were kept
             lines(batch.rows, F.when(F.col("reject_reason").isNotNull(), "unscored").otherwise("loaded"), ges=F.col("ges"))]
    counted = reduce(DataFrame.unionByName, parts).groupBy("file_date", "outcome").agg(F.sum("n").alias("row_count"), F.sum("ges").alias("total_ges"))
    return counted.filter("row_count > 0").select("file_date", F.lit(batch.feed).alias("feed"), "outcome", "row_count",
                                                  F.when(F.col("outcome") == "loaded", F.col("total_ges")).alias("total_ges"))


def load_batch(text: DataFrame, lookups: Inputs, store: Warehouse, root: str, prefix: str = "") -> None:
    """Load the lines (value, file_path) of one micro-batch; safe to replay."""
    lines = {feed: parsed_lines(text, "file_path", root, feed, prefix).checkpoint() for feed in FEEDS}

    def account(batch: FeedBatch) -> None:
        corrupt = lines[batch.feed].filter("corrupt_line IS NOT NULL")
        store.replace_partitions("corrupt_lines", corrupt.select(
            "source_file", "site_code", "corrupt_line", F.lit("corrupt").alias("reason"), F.lit(batch.feed).alias("feed"), "file_date"), "feed", "file_date")
        counted = day_outcomes(batch, corrupt).withColumn("day", F.coalesce(F.col("file_date").cast("string"), F.lit("")))
        store.append_new(OUTCOMES, counted.coalesce(1), ["feed", "day"])

    frames = {DELIVERIES[feed].table: sound_rows(rows, feed) for feed, rows in lines.items()}
    load(lookups.with_frames(**frames), store, None, None, inspect=account, feeds=FEEDS)


def start_file_stream(lookups: Inputs, store: Warehouse, root: str, checkpoint: str, prefix: str = "",
                      available_now: bool = True) -> StreamingQuery:
    """Start loading the text files below ``root``; ``checkpoint`` keeps the progress between runs.

    With ``available_now`` the stream loads what is there and ends; otherwise it looks for new files every minute.
    """
    names = ",".join(DELIVERIES[feed].names for feed in FEEDS)
    source = lookups.spark.readStream.options(pathGlobFilter=f"{{{names}}}", **TEXT_OPTIONS).text(root)
    writer = source.select("value", "_metadata.file_path").writeStream.foreachBatch(
        lambda batch, _: load_batch(batch, lookups, store, root, prefix)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def outcomes(store: Warehouse) -> DataFrame:
    """What happened to the lines of each delivery day so far."""
    return store.read(OUTCOMES).select("file_date", "feed", "outcome", "row_count", "total_ges")
