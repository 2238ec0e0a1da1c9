"""Alerts for cities that stop bringing new hours, from the stream of archive answers.

Each city has a clock. It starts at the city's first answer and anew whenever a valid document brings an hour later than all
before. The time that has passed on it is measured against the latest answer of any city, so an
alert does not wait for the silent city itself.

The clocks are a small table, one row for each city, replaced with each micro-batch in the step that also
marks the batch as done. A batch that is repeated after a stop is then left out or gives the same alerts again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.functions import ntz_literal, parse_document_time
from stratus.operators.documents import with_validation
from stratus.schemas import RESPONSE_SCHEMA
from stratus.sources.versions import current_version, publish_version

SILENCE_DDL = ("city_code string, silent_since timestamp_ntz, last_hour timestamp_ntz, resumed_at timestamp_ntz, "
               "alerted boolean, overdue boolean")


def silences(clocks: DataFrame, answers: DataFrame, now: dt.datetime, limit: dt.timedelta) -> DataFrame:
    """The time between each city's news and its next, in the columns of ``SILENCE_DDL``.

    ``clocks`` holds the silences still open before ``answers``; of each city one, without ``resumed_at``, is open
    after them. ``alerted`` tells that its alert was given before, ``overdue`` that it has lasted longer than ``limit``.
    An answer that comes late counts at the start of the city's clock and never sets it back.
    """
    checked = with_validation(answers.select("city_code", "fetched_at", "response_id", "status", "payload"))
    heard = checked.select(
        "city_code", F.col("fetched_at").alias("at"), "response_id",
        parse_document_time(F.when(F.col("reason").isNull(), F.array_max("_found.time"))).alias("hour"), F.lit(False).alias("alerted"),
    )
    held = clocks.select("city_code", F.col("silent_since").alias("at"), F.lit(None).cast("bigint").alias("response_id"),
                         F.col("last_hour").alias("hour"), "alerted")
    city = Window.partitionBy("city_code")
    since = F.max(F.when(F.col("_held"), F.col("at"))).over(city)
    events = held.withColumn("_held", F.lit(True)).unionByName(heard.withColumn("_held", F.lit(False)))
    events = events.withColumn("at", F.greatest("at", since))
    in_order = city.orderBy(F.desc("_held"), "at", "response_id")
    earlier = F.max("hour").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    ranked = events.withColumn("_earlier", earlier).withColumn("_place", F.row_number().over(in_order))
    is_news = F.col("hour").isNotNull() & (F.col("_earlier").isNull() | (F.col("hour") > F.col("_earlier")))
    starts = ranked.where(is_news | (F.col("_place") == 1))
    resumed = F.lead("at").over(Window.partitionBy("city_code").orderBy("_place"))
    spans = starts.select("city_code", F.col("at").alias("silent_since"), F.col("hour").alias("last_hour"), resumed.alias("resumed_at"), "alerted")
    return spans.withColumn("overdue", F.coalesce("resumed_at", ntz_literal(now)) > F.col("silent_since") + F.lit(limit))


def silent_cities(spark: SparkSession, answers_dir: str, out_dir: str, checkpoint_dir: str, limit: dt.timedelta = dt.timedelta(hours=48),
                  available_now: bool = True, interval: str = "1 hour") -> StreamingQuery:
    """Give one alert for each silence longer than ``limit``, as soon as any answer shows that it has passed.

    The alerts of a micro-batch are written to ``out_dir/alerts/batch=<id>``; a silence that ends after its alert
    is written there once more, with its end. :func:`read_alerts` puts both together. Answers must arrive in the order they were fetched in.
    """
    source = spark.readStream.schema(RESPONSE_SCHEMA).parquet(answers_dir)

    def watch(batch: DataFrame, batch_id: int) -> None:
        done = current_version(spark, out_dir)
        if done and int(done["batch"]) >= batch_id:
            return
        newest = batch.agg(F.max("fetched_at")).first()[0]
        now = max(filter(None, [newest, done and dt.datetime.fromisoformat(done["now"])]), default=None)
        if now is None:
            return
        clocks = spark.createDataFrame([], SILENCE_DDL)
        if done:
            clocks = _silences_in(spark, f"{out_dir}/{done['folder']}").where("resumed_at IS NULL")
            clocks = clocks.withColumn("alerted", F.col("alerted") | F.col("overdue"))
        folder = f"clocks/batch={batch_id}-{uuid.uuid4().hex}"
        silences(clocks, batch, now, limit).write.parquet(f"{out_dir}/{folder}")
        fresh = _silences_in(spark, f"{out_dir}/{folder}").where("overdue AND (NOT alerted OR resumed_at IS NOT NULL)")
        alerts = fresh.select("city_code", "silent_since", (F.col("silent_since") + F.lit(limit)).alias("alert_at"), "last_hour", "resumed_at")
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        publish_version(spark, out_dir, {"batch": str(batch_id), "now": now.isoformat(), "folder": folder})

    writer = source.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return writer.trigger(**trigger).start()


def _silences_in(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILENCE_DDL).parquet(path)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each alert given by :func:`silent_cities`; ``resumed_at`` is NULL while the silence lasts."""
    given = spark.read.parquet(f"{out_dir}/alerts").drop("batch")
    return given.groupBy("city_code", "silent_since", "alert_at", "last_hour").agg(F.max("resumed_at").alias("resumed_at"))
