"""Daily trip emissions as a stream, accepting deliveries up to a fixed lateness.

Reads the scores a trip scoring stream emits (see ``scoring``) as a second
stream.  A scored trip counts in the window of its Paris day when it was
delivered at most ``allowed_days`` after that day; later ones go to a late
side table and never change a window.  Because deliveries arrive in date
order, a day's window is final once a delivery dated more than
``allowed_days`` after it has been seen; final windows are appended once to
the results table.

State lives in tables: each micro-batch writes its per-day partial counts to
a partition named by the batch id, which a replay rewrites whole, so the
windows are exactly-once whatever the failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carbonledger.plans.warehouse import Warehouse

ALLOWED_DAYS = 8

SCORE_SCHEMA = T.StructType([
    T.StructField("id_mission", T.StringType()),
    T.StructField("id_personnel", T.StringType()),
    T.StructField("paris_date", T.DateType()),
    T.StructField("transport", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("ges", T.DoubleType()),
    T.StructField("file_date", T.DateType()),
])

PARTIALS = "daily_window_partials"
LATE = "daily_window_late"
FINAL = "daily_window_results"


def process_window_batch(batch: DataFrame, batch_id: int, store: Warehouse,
                         allowed_days: int = ALLOWED_DAYS) -> None:
    on_time = F.col("file_date") <= F.date_add(F.col("paris_date"), allowed_days)
    partial = (batch.filter(on_time).groupBy("paris_date")
               .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("ges").alias("total_ges"))
               .unionByName(batch.agg(F.max("file_date").alias("paris_date"))
                            .select(F.lit(None).cast("date").alias("paris_date"),
                                    F.lit(0).cast("long").alias("n_trips"),
                                    F.lit(0.0).alias("total_ges"),
                                    F.col("paris_date").alias("latest_delivery")),
                            allowMissingColumns=True)
               .withColumn("batch_id", F.lit(batch_id)))
    store.replace_partitions(PARTIALS, partial, "batch_id")
    late = batch.filter(~on_time).withColumn("batch_id", F.lit(batch_id))
    store.replace_partitions(LATE, late, "batch_id")
    partials = store.read(PARTIALS)
    latest = partials.agg(F.max("latest_delivery")).scalar()
    totals = (partials.filter(F.col("paris_date").isNotNull()).groupBy("paris_date")
              .agg(F.sum("n_trips").alias("n_trips"), F.sum("total_ges").alias("total_ges")))
    final = totals.filter(F.date_add(F.col("paris_date"), allowed_days) < latest)
    store.append_new(FINAL, final)


def start_window_stream(spark: SparkSession, scores_path: str, store: Warehouse, checkpoint: str,
                        allowed_days: int = ALLOWED_DAYS, available_now: bool = True) -> StreamingQuery:
    source = spark.readStream.schema(SCORE_SCHEMA).parquet(scores_path)
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: process_window_batch(df, bid, store, allowed_days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def window_totals(store: Warehouse) -> DataFrame:
    """Per Paris day: trips counted and their emissions, final and still-open windows alike."""
    partials = store.read(PARTIALS)
    return (partials.filter(F.col("paris_date").isNotNull()).groupBy("paris_date")
            .agg(F.sum("n_trips").alias("n_trips"), F.sum("total_ges").alias("total_ges")))
