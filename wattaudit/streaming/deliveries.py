"""Deliveries of the usage feed: readings of a retailer that arrive without a long break.

Time is cut into slots as long as the break that ends a delivery, so no slot holds
an end within it. Readings are summed per retailer and slot, and only these sums
are put in order to find the deliveries: their number grows with time, not with
the feed. As sums can be added and taken out, each micro-batch changes those of
the bills it touches, however late it comes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattaudit.operators.master import resolved_master
from wattaudit.plans.incremental import receive_usage
from wattaudit.plans.keyed_state import KeyedState, content_name
from wattaudit.plans.workspace import join_path, write_table
from wattaudit.sources.tables import MONTHLY_CONSUMPTION

DELIVERY_GAP = dt.timedelta(hours=6)
SLOT_SUMS = T.StructType(
    [
        T.StructField("retailer_id", T.StringType()),
        T.StructField("slot", T.LongType()),
        # The slot of the same bill's reading before, null for its first one.
        T.StructField("slot_before", T.LongType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("readings", T.LongType()),
        T.StructField("corrections", T.LongType()),
        T.StructField("kwh", T.DecimalType(28, 3)),
    ]
)


def slot_sums(readings: DataFrame, icp_master: DataFrame, gap: dt.timedelta = DELIVERY_GAP) -> DataFrame:
    """Readings, corrections and usage per retailer and slot; ``readings`` holds whole bills, repeats count once."""
    distinct = readings.groupBy("consumption_id", "received_at").agg(F.max(F.struct("icp_id", "total_kwh")).alias("r")).select("consumption_id", "received_at", "r.*")
    known = distinct.join(resolved_master(icp_master).select("icp_id", "retailer_id"), "icp_id", "left")
    slot = F.expr(f"unix_micros(received_at) div {gap // dt.timedelta(microseconds=1)}")
    bill = Window.partitionBy("consumption_id")
    placed = known.withColumn("slot", slot).withColumns(
        {
            "slot_before": F.lag("slot").over(Window.partitionBy("consumption_id", "retailer_id").orderBy("received_at")),
            "corrects": (F.col("received_at") > F.min("received_at").over(bill)).cast("long"),
        }
    )
    sums = placed.groupBy("retailer_id", "slot", "slot_before").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("corrects").alias("corrections"),
        F.sum("total_kwh").alias("kwh"),
    )
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in SLOT_SUMS])


def deliveries(sums: DataFrame, gap: dt.timedelta = DELIVERY_GAP) -> DataFrame:
    """One row per retailer and delivery, from slot sums that may come in several parts."""
    slots = sums.groupBy("retailer_id", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    order = Window.partitionBy("retailer_id").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    opens = F.coalesce(pause > F.lit(gap // dt.timedelta(microseconds=1)), F.lit(True)).cast("int")
    numbered = slots.withColumn("opens", opens).withColumn("delivery", F.sum("opens").over(order))
    placed = sums.alias("s").join(numbered.alias("n"), F.expr("s.retailer_id <=> n.retailer_id AND s.slot = n.slot")).select("s.*", "n.delivery")
    before = numbered.select(F.col("retailer_id").alias("r"), F.col("slot").alias("b"), F.col("delivery").alias("delivery_before"))
    placed = placed.join(before, F.expr("retailer_id <=> r AND slot_before = b"), "left")
    # A bill counts at its first reading in the delivery.
    first_of_bill = F.when(F.col("delivery_before").eqNullSafe(F.col("delivery")), 0).otherwise(F.col("readings"))
    return placed.groupBy("retailer_id", "delivery").agg(
        F.min("first_at").alias("delivery_start"),
        F.max("last_at").alias("delivery_end"),
        F.sum("readings").alias("readings"),
        F.sum(first_of_bill).alias("bills"),
        F.sum("corrections").alias("correcting_readings"),
        F.sum("kwh").cast("decimal(22,3)").alias("total_kwh"),
    ).drop("delivery")


def stream_delivery_sessions(
    spark: SparkSession, source: str, icp_master: DataFrame, state_dir: str, gap: dt.timedelta = DELIVERY_GAP, max_files_per_batch: int | None = None
) -> DataFrame:
    """The deliveries of the streamed feed once drained, written to ``deliveries`` in the state folder."""
    from wattaudit.streaming.feeds import drain, feed

    state = KeyedState(spark, join_path(state_dir, "slots"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch_id = content_name(batch)
        if state.holds(batch_id):
            return
        touched = batch.select("consumption_id").distinct()
        before = slot_sums(state.received("receipts", MONTHLY_CONSUMPTION, touched=touched), icp_master, gap)
        after = slot_sums(receive_usage(state, batch, batch_id, touched), icp_master, gap)
        taken_out = before.withColumns({c: (-F.col(c)).cast(SLOT_SUMS[c].dataType) for c in ("readings", "corrections", "kwh")})
        state.write("sums", after.unionByName(taken_out), "retailer_id", batch_id)
        state.commit(batch_id)

    drain(feed(spark, source, MONTHLY_CONSUMPTION, max_files_per_batch), handle, join_path(state_dir, "_checkpoint"))
    path = join_path(state_dir, "deliveries")
    write_table(deliveries(state.received("sums", SLOT_SUMS, key="retailer_id"), gap), path)
    return spark.read.parquet(path)
