"""Structured Streaming jobs: registrations, quiz mastery, page funnel, video
watch time and the raw-message archive.

Every job reads a file-based topic (a folder or glob of the topic tables' Parquet
files, or of the text files that `publish_lines` leaves) from the earliest file, keeps its
state in the checkpoint, and writes serving tables through replay-safe sinks
in `foreachBatch`. A restarted job resumes from its checkpoint; a replayed
batch rewrites its own batch folder and so changes nothing.

`run` uses `availableNow`: process everything present, then stop. A
long-running deployment passes `trigger={"processingTime": "3 seconds"}`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.functions import columns as C
from edulake.plans import activity as A
from edulake.sinks.serving import BatchSnapshots, KeyedUpserts
from edulake.sinks.topics import PUBLISHED

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_topic(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """A stream of topic messages (topic, kafka_partition, kafka_offset, value,
    arrival_ts), oldest first.

    `path` is a folder or glob of Parquet files with those columns, a folder of
    published lines if `schema` is `PUBLISHED`, or
    `kafka://host:port/topic1,topic2` to subscribe from the earliest offsets
    (the Kafka connector must be on the classpath); `max_files_per_trigger`
    then caps the records per micro-batch instead.
    """
    if path.startswith("kafka://"):
        servers, topics = path.removeprefix("kafka://").split("/", 1)
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topics).option("startingOffsets", "earliest"))
        if max_files_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_files_per_trigger)
        return reader.load().select(
            "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrival_ts"))
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if schema == PUBLISHED:
        lines = reader.option("lineSep", "\n").text(path)
        return lines.select("topic", F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("bigint").alias("kafka_offset"),
                            "value", F.col("_metadata.file_modification_time").alias("arrival_ts"))
    return reader.parquet(path)


def topic_messages(spark: SparkSession, source: str, schema: T.StructType, topic: str | None = None,
                   max_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic (all topics without one), each (topic, partition, offset) once.

    Messages count however late they arrive, so there is no watermark: the ids
    seen in files stay in the state store. A Kafka source reads every offset
    once, and published text files every line, so they need no such state.
    """
    stream = read_topic(spark, source, schema, max_per_trigger)
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    return stream if source.startswith("kafka://") or schema == PUBLISHED else stream.dropDuplicates(A.MESSAGE_ID)


def run(df: DataFrame, name: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None] | None = None,
        output_mode: str = "update", trigger: dict | None = None, sink: Callable | None = None) -> None:
    """Run a streaming query to completion of the available input."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if sink is not None:
        writer = sink(writer)
    else:
        writer = writer.foreachBatch(on_batch)
    query = writer.start()
    if "availableNow" in (trigger or {"availableNow": True}):
        query.awaitTermination()


# -- registrations -------------------------------------------------------------------------------

def registration_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                        max_per_trigger: int | None = None) -> DataFrame:
    """Running registrations per platform; the whole (small) table each batch."""
    regs = A.registrations(topic_messages(spark, source, schema, "register_topic", max_per_trigger))
    snap = BatchSnapshots(spark, out)
    run(A.registration_totals(regs), "registration_totals", checkpoint, lambda df, b: snap.write(df, b),
        output_mode="complete")
    return snap.read()


def registration_window_counts(spark: SparkSession, source: str, schema: T.StructType, out: str,
                               checkpoint: str, time_col: str = "arrival_ts",
                               max_per_trigger: int | None = None) -> DataFrame:
    """Registrations per platform in 60 s windows sliding by 6 s, kept complete."""
    regs = A.registrations(topic_messages(spark, source, schema, "register_topic", max_per_trigger))
    snap = BatchSnapshots(spark, out)
    run(A.registration_windows(regs, time_col), "registration_windows", checkpoint,
        lambda df, b: snap.write(df, b), output_mode="complete")
    return snap.read()


# -- quiz mastery ---------------------------------------------------------------------------------

def point_mastery_stream(spark: SparkSession, source: str, schema: T.StructType, detail_path: str,
                         history_path: str, checkpoint: str, max_per_trigger: int | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """Mastery per learner, course and point, upserted into `qz_point_detail`,
    and the attempted-question sets upserted into `qz_point_history`.

    The running aggregate lives in the state store; each batch emits the full
    current values of the keys it touched, so the upserts write absolute values.
    """
    answers = A.quiz_answers(topic_messages(spark, source, schema, "qz_log", max_per_trigger))
    state = A.point_state(answers)
    detail = KeyedUpserts(spark, detail_path, A.POINT_KEY)
    history = KeyedUpserts(spark, history_path, A.POINT_KEY)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        detail.write(A.mastery_from_state(df), batch_id)
        history.write(df.select(*A.POINT_KEY, "questionids", "createtime", "updatetime"), batch_id)
        df.unpersist()

    run(state, "point_mastery", checkpoint, on_batch)
    return detail.read(), history.read()


# -- page views ------------------------------------------------------------------------------------

def page_funnel_stream(spark: SparkSession, source: str, schema: T.StructType, bins: DataFrame, root: str,
                       checkpoint: str, max_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Two queries over one page-view stream.

    Pages: running views and neighbours per page (state store, update mode),
    upserted into `page_totals`; after each batch the funnel is recomputed from
    the current totals (one row per page) and `page_jump_rate` replaced.
    Provinces: a stream-static broadcast join to the IP ranges, running views
    per province (complete mode) into `tmp_city_num_detail`, and its top three
    into `top_city_num`.
    """
    views = A.page_views_clean(read_topic(spark, source, schema, max_per_trigger))
    totals = KeyedUpserts(spark, f"{root}/page_totals", ["page_id"])
    jump = BatchSnapshots(spark, f"{root}/page_jump_rate")

    def pages_batch(df: DataFrame, batch_id: int) -> None:
        totals.write(df, batch_id)
        jump.write(A.page_funnel(totals.read()), batch_id)

    run(A.page_totals(views), "page_totals", f"{checkpoint}/pages", pages_batch)

    cities = BatchSnapshots(spark, f"{root}/tmp_city_num_detail")
    top = BatchSnapshots(spark, f"{root}/top_city_num")

    def provinces_batch(df: DataFrame, batch_id: int) -> None:
        cities.write(df, batch_id)
        top.write(A.top_provinces(cities.read()), batch_id)

    run(A.province_totals(A.with_province(views, bins)), "province_totals", f"{checkpoint}/provinces",
        provinces_batch, output_mode="complete")
    return {"page_jump_rate": jump.read(), "tmp_city_num_detail": cities.read(), "top_city_num": top.read()}


def page_transitions(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                     max_per_trigger: int | None = None) -> DataFrame:
    """Running views per (previous, current, next) page, upserted batch by batch."""
    views = A.page_views_clean(read_topic(spark, source, schema, max_per_trigger))
    counts = A.page_transitions(views)
    table = KeyedUpserts(spark, out, ["last_page_id", "page_id", "next_page_id"])
    run(counts, "page_transitions", checkpoint, table.write)
    return table.read().select(counts.columns)


# -- video plays ------------------------------------------------------------------------------------

ROLLUP_TABLES = {
    "chapterid": "chapter_learn_detail", "cwareid": "cwareid_learn_detail", "edutypeid": "edutype_learn_detail",
    "sourceType": "sourcetype_learn_detail", "subjectid": "subject_learn_detail",
}


def video_learning_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, checkpoint: str,
                          max_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Watch time per learner, courseware and video (`video_learn_detail`) and
    merged ranges (`video_interval`).

    The state store keeps the different plays of every key. Ranges must be merged
    play by play in order, so a batch computes the keys it touched anew from all
    their plays: the result does not depend on how plays are cut into batches.
    """
    p = A.plays(read_topic(spark, source, schema, max_per_trigger))
    detail = KeyedUpserts(spark, f"{root}/video_learn_detail", A.VIDEO_KEY)
    interval = KeyedUpserts(spark, f"{root}/video_interval", A.VIDEO_KEY)

    def video_batch(df: DataFrame, batch_id: int) -> None:
        df = A.watched_from_plays(df).persist()
        detail.write(df.select(*A.VIDEO_KEY, "totaltime", "effecttime", "completetime"), batch_id)
        interval.write(df.select(*A.VIDEO_KEY, "play_interval"), batch_id)
        df.unpersist()

    run(A.watched_plays(p), "video_watch_time", f"{checkpoint}/video", video_batch)
    return {"video_learn_detail": detail.read(), "video_interval": interval.read()}


def watch_time_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, checkpoint: str,
                      max_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Running wall seconds per chapter, courseware, education type, device and
    subject: five serving tables of one streaming sum over (dimension, value) pairs."""
    p = A.plays(read_topic(spark, source, schema, max_per_trigger))
    tables = {d: KeyedUpserts(spark, f"{root}/{t}", [d]) for d, t in ROLLUP_TABLES.items()}
    types = dict(p.dtypes)

    def rollup_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        for d, table in tables.items():
            rows = df.where(F.col("dimension") == d).select(
                F.col("key_value").cast(types[d]).alias(d), "totaltime")
            table.write(rows, batch_id)
        df.unpersist()

    run(A.watch_time_rollups(p), "watch_time_rollups", f"{checkpoint}/rollups", rollup_batch)
    return {t: tables[d].read() for d, t in ROLLUP_TABLES.items()}


# -- raw archive -------------------------------------------------------------------------------------

def raw_log_archive(spark: SparkSession, source: str, schema: T.StructType, archive: str, checkpoint: str,
                    max_per_trigger: int | None = None) -> DataFrame:
    """Append every message value as gzip text under topic= and dt= (UTC day of arrival).

    The file sink commits each batch's files in its metadata log, so a
    restarted job neither loses nor doubles a line and never rewrites a file.
    """
    msgs = topic_messages(spark, source, schema, max_per_trigger=max_per_trigger)
    lines = msgs.select("topic", C.utc_day("arrival_ts").alias("dt"), "value")
    run(lines, "raw_log_archive", checkpoint, output_mode="append",
        sink=lambda w: w.format("text").option("path", archive).option("compression", "gzip")
        .partitionBy("topic", "dt"))
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    prev = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return spark.read.text(archive).select("topic", "dt", "value")
    finally:
        spark.conf.set(key, prev)
