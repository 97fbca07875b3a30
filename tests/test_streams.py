"""Streams: a restart resumes without loss or double counting, and replays of
a batch id leave the stored tables unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from edulake.jobs.common import Inputs
from edulake.plans import activity as A
from edulake.sinks.topics import PUBLISHED, publish_lines
from edulake.streaming import jobs as S


def test_registration_stream_restarts_from_checkpoint(spark, sf001, scratch):
    msgs = Inputs(spark, sf001).raw("topic_messages")
    cut = msgs.agg(F.expr("percentile_approx(arrival_ts, 0.5)")).first()[0]
    topic = f"{scratch}/restart/topic"
    msgs.where(F.col("arrival_ts") < F.lit(cut)).write.parquet(f"{topic}/part=0")
    out, ckpt = f"{scratch}/restart/out", f"{scratch}/restart/ckpt"
    first = {r.platform: r.num for r in S.registration_stream(spark, topic, msgs.schema, out, ckpt).collect()}
    msgs.where(F.col("arrival_ts") >= F.lit(cut)).write.parquet(f"{topic}/part=1")
    second = {r.platform: r.num for r in S.registration_stream(spark, topic, msgs.schema, out, ckpt).collect()}
    again = {r.platform: r.num for r in S.registration_stream(spark, topic, msgs.schema, out, ckpt).collect()}
    whole = {r.platform: r.num for r in A.registration_totals(
        A.registrations(A.unique_messages(msgs, "register_topic"))).collect()}
    assert sum(first.values()) < sum(second.values())
    assert second == whole == again


def test_video_stream_equals_batch_form(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    log = i.raw("learn_play_log")
    src = f"{scratch}/video/topic"
    log.write.parquet(src)
    out = S.video_learning_stream(spark, src, log.schema, f"{scratch}/video/out", f"{scratch}/video/ckpt")
    stream = {tuple(r[:3]): tuple(r[3:]) for r in out["video_learn_detail"].collect()}
    batch = {tuple(r[:3]): tuple(r[3:]) for r in A.video_watch_time(A.plays(log)).collect()}
    assert stream == batch
    ivs = {tuple(r[:3]): [tuple(x) for x in r[3]] for r in out["video_interval"].collect()}
    bivs = {tuple(r[:3]): [tuple(x) for x in r[3]] for r in A.watched_intervals(A.plays(log)).collect()}
    assert ivs == bivs


def test_capped_micro_batches_count_each_message_once(spark, sf001, scratch):
    msgs = Inputs(spark, sf001).raw("topic_messages").where(F.col("topic") == "register_topic")
    topic = f"{scratch}/capped/topic"
    # Each file holds every message once, so the second file repeats all of the first:
    # only de-duplication across micro-batches keeps the counts right.
    msgs.dropDuplicates(A.MESSAGE_ID).coalesce(1).write.parquet(f"{topic}/part=0")
    msgs.coalesce(1).write.parquet(f"{topic}/part=1")
    got = {r.platform: r.num for r in S.registration_stream(
        spark, topic, msgs.schema, f"{scratch}/capped/out", f"{scratch}/capped/ckpt", max_per_trigger=1).collect()}
    whole = {r.platform: r.num for r in A.registration_totals(
        A.registrations(A.unique_messages(msgs, "register_topic"))).collect()}
    assert got == whole


def test_messages_count_however_late_they_arrive(spark, scratch):
    # Made-up registrations: the second file holds messages five days older than the first.
    schema = "topic string, kafka_partition int, kafka_offset long, value string, arrival_ts timestamp"
    topic = f"{scratch}/late/topic"

    def deliver(part: int, day: str, offsets: range) -> None:
        rows = spark.createDataFrame([("register_topic", 0, o, f"{o}\t1\t{day} 10:00:00") for o in offsets],
                                     "topic string, kafka_partition int, kafka_offset long, value string")
        rows.withColumn("arrival_ts", F.lit(f"{day} 10:00:00").cast("timestamp")).write.parquet(f"{topic}/part={part}")

    def total(run: str) -> int:
        kind = spark.createDataFrame([], schema).schema
        return sum(r.num for r in S.registration_stream(spark, topic, kind, f"{scratch}/late/{run}/out", f"{scratch}/late/{run}/ckpt").collect())

    deliver(0, "2024-03-10", range(5))
    assert total("first") == 5
    deliver(1, "2024-03-05", range(5, 8))
    assert total("first") == 8
    assert total("anew") == 8


def test_published_lines_can_be_streamed(spark, scratch):
    lines = spark.createDataFrame([("1\t1\t2024-03-10 10:00:00",), ("2\t1\t2024-03-10 10:00:01",)], "line string")
    folder = f"{scratch}/published"
    publish_lines(lines, "register_topic", folder)
    publish_lines(lines, "register_topic", folder)
    publish_lines(lines.limit(1), "other_topic", folder)
    got = S.registration_stream(spark, folder, PUBLISHED, f"{scratch}/published-out", f"{scratch}/published-ckpt").collect()
    assert [r.num for r in got] == [4]


def test_watch_time_does_not_depend_on_the_batches(spark, scratch):
    schema = "uid long, cwareid long, videoid long, chapterid long, edutypeid long, subjectid long, sourceType string, ts long, te long, ps long, pe long"
    # made-up plays: the second file holds the one that starts earlier in the video
    plays = [(1, 2, 3, 0, 0, 0, "pc", 20_000, 30_000, 5, 25), (1, 2, 3, 0, 0, 0, "pc", 0, 10_000, 0, 10), (1, 2, 4, 0, 0, 0, "pc", 0, 10_000, 7, 7)]
    topic = f"{scratch}/cut/topic"
    for k in range(2):
        spark.createDataFrame(plays[k:k + 1] + plays[2:] * k, schema).coalesce(1).write.parquet(f"{topic}/part={k}")
    kind = spark.createDataFrame([], schema).schema
    out = S.video_learning_stream(spark, topic, kind, f"{scratch}/cut/out", f"{scratch}/cut/ckpt", max_per_trigger=1)
    assert {tuple(r) for r in out["video_learn_detail"].select(*A.VIDEO_KEY, "totaltime", "effecttime", "completetime").collect()} == {(1, 2, 3, 20, 17, 25), (1, 2, 4, 10, 0, 0)}
    assert {r.videoid: [tuple(x) for x in r.play_interval] for r in out["video_interval"].collect()} == {3: [(0, 25)], 4: []}
