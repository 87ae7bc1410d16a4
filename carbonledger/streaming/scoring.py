"""Continuous scoring of trip and purchase deliveries with Structured Streaming.

Delivery files land in a folder as they arrive; a file stream picks them up
and each micro-batch is cleaned, scored and appended to the warehouse in a
``foreachBatch`` sink:

* versions of an id inside the batch are chosen by the cleaning rules
  (file date first), and ids that an earlier batch brought are skipped, so a
  version delivered on a later day never replaces one already emitted.  The
  batch of each id is recorded before anything else is written, so a replay
  works on the same rows again, rejected ones included;
* the dimension, the emitted-scores table and the facts are appended
  insert-only (anti-join on the id), so a batch replayed after a failure
  writes nothing twice: together with the stream's checkpoint this gives
  exactly-once output;
* rejected rows go to a side table partitioned by batch id, which a replay
  rewrites whole.

Files of one delivery day must land together, so that a day is never split
across micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonledger.operators import star
from carbonledger.plans.model import Footprint
from carbonledger.plans.warehouse import Warehouse, with_holders
from carbonledger.schemas import PURCHASE_FEED, TRIP_FEED
from carbonledger.session import temporary_tables
from carbonledger.sources.tables import Inputs

TRIP_STREAM_COLUMNS = ["id_mission", "id_personnel", "paris_date", "transport", "distance_km", "ges"]
PURCHASE_STREAM_COLUMNS = ["id_materielinfo", "id_personnel", "paris_date", "impact_kg", "ges"]


@dataclass(frozen=True)
class StreamSpec:
    feed: str
    table: str           # input table name in Inputs
    key: str
    dimension: str
    facts: str
    sink: str            # emitted scored rows
    rejects: str
    columns: tuple[str, ...]

    @property
    def taken(self) -> str:
        """Table of the micro-batch that first brought each id."""
        return f"{self.feed}_stream_ids"


TRIP_STREAM = StreamSpec("trip", "trip_feed", "id_mission", "trip_dimension", "trip_facts",
                         "trip_stream_scores", "trip_stream_rejects", tuple(TRIP_STREAM_COLUMNS))
PURCHASE_STREAM = StreamSpec("purchase", "purchase_feed", "id_materielinfo", "equipment_dimension",
                             "purchase_facts", "purchase_stream_scores", "purchase_stream_rejects",
                             tuple(PURCHASE_STREAM_COLUMNS))


def process_batch(batch: DataFrame, batch_id: int, inputs: Inputs, store: Warehouse,
                  spec: StreamSpec) -> None:
    """Clean, score and append one micro-batch; safe to replay."""
    fp = Footprint(inputs.with_frames(**{spec.table: batch}))
    if spec.feed == "trip":
        read, scoring = fp.trips_read, fp.trip_scoring
        dimension = star.trip_dimension
        facts = star.trip_facts
    else:
        read, scoring = fp.purchases_read, fp.purchase_scoring
        dimension = star.equipment_dimension
        facts = star.purchase_facts
    tables = (spec.taken, spec.dimension, spec.sink, spec.facts)
    with temporary_tables(store.spark) as keep:
        rows = keep(scoring.rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        rows = with_holders(store, rows, spec.key, tables, "batch_id")
        if any(store.exists(name) for name in tables):
            rows = keep(rows)
        rows = rows.filter(~F.col(f"in_{spec.taken}") | (F.col("known_batch_id") == batch_id))

        def new(name: str) -> DataFrame:
            return rows.filter(~F.col(f"in_{name}"))

        scored = F.col("reject_reason").isNull()
        store.append(spec.taken, new(spec.taken).select(spec.key, "batch_id"))
        time_rejects = read.rejects.select("source_file", "record_id", "reason", "file_date")
        score_rejects = rows.filter(~scored).select(
            "source_file", F.col(spec.key).alias("record_id"), F.col("reject_reason").alias("reason"),
            "file_date")
        rejects = time_rejects.unionByName(score_rejects).withColumn("batch_id", F.lit(batch_id))
        store.replace_partitions(spec.rejects, rejects, "batch_id")
        store.append(spec.dimension, dimension(new(spec.dimension).filter(scored)))
        store.append(spec.sink, new(spec.sink).filter(scored).select(*spec.columns, "file_date"))
        store.append(spec.facts, facts(new(spec.facts)))


def start_scoring_stream(spark: SparkSession, inputs: Inputs, landing: str, store: Warehouse,
                         checkpoint: str, spec: StreamSpec = TRIP_STREAM,
                         available_now: bool = True) -> StreamingQuery:
    """Start scoring the delivery files under ``landing`` (parquet, one folder per day)."""
    schema = TRIP_FEED if spec.feed == "trip" else PURCHASE_FEED
    source = spark.readStream.schema(schema).parquet(f"{landing.rstrip('/')}/*")
    writer = (source.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, inputs, store, spec))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emitted_scores(store: Warehouse, spec: StreamSpec = TRIP_STREAM) -> DataFrame:
    """The rows a scoring stream has emitted so far."""
    return store.read(spec.sink).select(*spec.columns)
