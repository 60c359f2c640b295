"""Alerts for instruments that fall silent in a live feed.

Every micro-batch settles the silences that the feed has outlived by then, so
an alert never waits for the silent instrument itself.  What a batch hands on
is one row per instrument: when it was last heard, and whether that silence
has had its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.times import epoch_micros
from tickbars.functions.trading_hours import after_open_time
from tickbars.storage import delete_own, exists
from tickbars.streaming.bars import run_batches

_HEARD = "symbol string, heard bigint, alerted boolean"


def settle(batch: DataFrame, heard: DataFrame, seconds: float, time: str, instrument: str) -> DataFrame:
    """Stretches of quotes as (symbol, last, due, alert, newest) after one batch.

    ``alert`` marks a silence after ``last`` that became ``due`` now, ``newest``
    the stretch to hand on.  Quotes from before their instrument was last
    heard change nothing.
    """
    quotes = batch.select(F.col(instrument).alias("symbol"), epoch_micros(time).alias("us")).where("symbol is not null and us is not null")
    new = quotes.join(heard.select("symbol", "heard"), "symbol", "left").where("heard is null or us > heard")
    # no silence fits between two quotes of one bucket, so only its ends matter, however busy it is
    bucket = F.floor(F.col("us") / round(seconds * 1_000_000))
    ends = new.groupBy("symbol", bucket.alias("bucket")).agg(F.min("us").alias("first"), F.max("us").alias("last"))
    stretches = ends.select("symbol", "first", "last", F.lit(False).alias("alerted")).unionAll(
        heard.select("symbol", F.col("heard").alias("first"), F.col("heard").alias("last"), "alerted")
    )
    now = stretches.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("last"))
    due = after_open_time(F.col("last"), seconds)
    return stretches.withColumns({"next": following, "due": due}).select(
        "symbol",
        "last",
        "due",
        (~F.col("alerted") & (F.coalesce("next", F.lit(now)) > F.col("due"))).alias("alert"),
        "alerted",
        F.col("next").isNull().alias("newest"),
    )


def silence_alerts(
    spark: SparkSession,
    quotes: DataFrame,
    alerts: str,
    state: str,
    checkpoint: str,
    seconds: float = 600,
    *,
    time: str = "received_at",
    instrument: str = "symbol",
    continuous: bool = False,
) -> None:
    """Write an alert under ``alerts`` for every instrument not heard for ``seconds`` of trading time.

    Alerts hold symbol, last_received_at and alert_at.  Each batch writes its
    own folder of alerts and of state and reads the state of the batch before
    it, so a repeated batch replaces what it wrote.  The stream must arrive
    roughly in the order of ``time``; quotes without an instrument are ignored.
    """
    made: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = f"{state.rstrip('/')}/batch={batch_id - 1}"
        heard = spark.read.schema(_HEARD).parquet(before) if exists(spark, before) else spark.createDataFrame([], _HEARD)
        settled = settle(batch, heard, seconds, time, instrument).persist()
        at = lambda c: F.timestamp_micros(c)
        found = settled.where("alert").select("symbol", at("last").alias("last_received_at"), at("due").alias("alert_at"))
        found.write.mode("overwrite").parquet(f"{alerts.rstrip('/')}/batch={batch_id}")
        after = f"{state.rstrip('/')}/batch={batch_id}"
        settled.where("newest").select("symbol", F.col("last").alias("heard"), (F.col("alerted") | F.col("alert")).alias("alerted")).write.mode(
            "overwrite"
        ).parquet(after)
        settled.unpersist()
        made.append(after)
        if len(made) > 2:  # the last two cover a repeated batch
            delete_own(spark, made.pop(0))

    run_batches(quotes, handle, checkpoint, continuous)
