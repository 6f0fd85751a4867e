"""Listening sessions, kept right while plays arrive late, again, or with another time.

Three stored tables follow the play stream: the play fact (latest row per play),
the same plays by listener, and each listener's sessions. A micro-batch takes the
replaced versions of its plays from their listeners and adds the new ones; then
only the buckets of these listeners are cut into sessions anew. So a late play
can join two sessions and a moved one can split one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.streaming.buckets import BucketedTable
from strata.streaming.gold import CdcTarget, stage_upsert

SESSION_GAP = "30 minutes"
# Plays that one task cuts into sessions, whatever the session's number of shuffle partitions.
PLAYS_PER_TASK = 250_000
LISTENER = "user_id"
TIME = "stream_timestamp"


def sessions_of(plays: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of every listener: a play more than ``gap`` after the one before opens a new one."""
    in_time = Window.partitionBy(LISTENER).orderBy(TIME)
    before = F.lag(TIME).over(in_time)
    opens = before.isNull() | (F.col(TIME) > before + F.expr(f"INTERVAL {gap}"))
    numbered = (plays.withColumn("opens", opens.cast("int"))
                .withColumn("session", F.sum("opens").over(in_time)))
    return (numbered.groupBy(LISTENER, "session")
            .agg(F.min(TIME).alias("session_start"), F.max(TIME).alias("session_end"), F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("track_id").alias("distinct_tracks"),
                 F.sum("listen_duration").cast("long").alias("listen_duration"))
            .drop("session"))


@dataclass
class SessionState:
    """Stored tables of the session stream."""

    plays: CdcTarget          # type 1 play fact
    by_listener: BucketedTable
    sessions: BucketedTable


def apply_plays(spark: SparkSession, state: SessionState, batch: DataFrame, batch_id: int) -> None:
    """One plays micro-batch. The fact comes last: its batch number marks the batch as done."""
    fact, by_listener, sessions = state.plays.store(spark), state.by_listener, state.sessions
    if batch_id <= fact.last_batch():
        return
    upsert = stage_upsert(spark, state.plays, batch)
    known = F.col(LISTENER).isNotNull()
    new, old = upsert.new.where(known), upsert.old.where(known)
    listeners = new.select(LISTENER).unionByName(old.select(LISTENER))
    touched = by_listener.touched(listeners)
    if batch_id > by_listener.last_batch():
        stored = by_listener.read_stored(touched)
        if stored is not None:
            new = stored.join(old, [LISTENER, *state.plays.keys], "left_anti").unionByName(new)
        by_listener.replace(new, touched, batch_id)
    if batch_id > sessions.last_batch():
        plays = by_listener.read_stored(touched)
        tasks = plays.count() // PLAYS_PER_TASK + 1
        sessions.replace(sessions_of(plays.repartition(tasks, LISTENER)), touched, batch_id, gathered=True)
    upsert.publish(batch_id)


def start(spark: SparkSession, plays: DataFrame, checkpoint: str, state: SessionState) -> StreamingQuery:
    return (plays.writeStream.foreachBatch(lambda batch, number: apply_plays(spark, state, batch, number))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
