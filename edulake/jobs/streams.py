"""Runners of the streaming jobs over a data folder's topic and event tables.

Each runner starts (or resumes) its job with checkpoints in the shared
checkpoint folder, processes what is available, and returns the serving table
it maintains. Running a job again over the same inputs resumes from the
checkpoint: nothing is counted twice. `source` reads another folder, glob or
`kafka://host:port/topic` instead of the table's files; `max_per_trigger`
caps the files (or Kafka records) per micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.jobs.common import Inputs, context
from edulake.operators.joins import checked_broadcast
from edulake.plans import activity as A
from edulake.sources.tables import stream_path
from edulake.streaming import jobs as S


def _source(inputs: Inputs, name: str, source: str | None = None):
    """Where the stream reads: the table's own files unless `source` names a
    folder, glob or `kafka://host:port/topic` to read instead."""
    return source or stream_path(inputs.data_dir, name), inputs.raw(name).schema


def registration_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                        max_per_trigger: int | None = None) -> DataFrame:
    """Running registrations per platform from the registration topic."""
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "topic_messages", source)
    return S.registration_stream(spark, src, schema, wh.serving("register_platform_totals"),
                                 wh.checkpoint("registration_totals"), max_per_trigger).select("platform", "num")


def registration_window_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                               max_per_trigger: int | None = None, time_col: str = "arrival_ts") -> DataFrame:
    """Registrations per platform in sliding one-minute windows, by arrival time
    (or by another timestamp column of the messages, `time_col`)."""
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "topic_messages", source)
    suffix = "" if time_col == "arrival_ts" else f"_{time_col}"
    return S.registration_window_counts(spark, src, schema, wh.serving(f"register_window_counts{suffix}"),
                                        wh.checkpoint(f"registration_windows{suffix}"), time_col=time_col,
                                        max_per_trigger=max_per_trigger).select(
        "window_start", "window_end", "platform", "num")


def _mastery(spark: SparkSession, data_dir: str, source: str | None = None, max_per_trigger: int | None = None):
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "topic_messages", source)
    return S.point_mastery_stream(spark, src, schema, wh.serving("qz_point_detail"), wh.serving("qz_point_history"),
                                  wh.checkpoint("point_mastery"), max_per_trigger)


def point_mastery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mastery per learner, course and point, kept up to date from the quiz topic."""
    return _mastery(spark, data_dir)[0].select(*A.MASTERY_COLUMNS)


def attempted_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attempted questions per learner, course and point (serving table)."""
    return _mastery(spark, data_dir)[1].select(*A.POINT_KEY, "questionids", "createtime", "updatetime")


def _pages(spark: SparkSession, data_dir: str, source: str | None = None,
           max_per_trigger: int | None = None) -> dict[str, DataFrame]:
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "page_view_log", source)
    bins, _ = checked_broadcast(A.range_bins(inputs.raw("ip_ranges")))
    return S.page_funnel_stream(spark, src, schema, bins, wh.serving("pages"), wh.checkpoint("pages"), max_per_trigger)


def page_funnel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per page with the funnel jump rate (also keeps provinces)."""
    return _pages(spark, data_dir)["page_jump_rate"].select(
        "page_id", "last_page_id", "next_page_id", "num", "jump_rate")


def page_transitions(spark: SparkSession, data_dir: str, source: str | None = None,
                     max_per_trigger: int | None = None) -> DataFrame:
    """Running views per (previous, current, next) page."""
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "page_view_log", source)
    return S.page_transitions(spark, src, schema, wh.serving("page_transitions"), wh.checkpoint("page_transitions"),
                              max_per_trigger)


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running page views per province."""
    return _pages(spark, data_dir)["tmp_city_num_detail"].select("province", "num")


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three provinces with most page views so far."""
    return _pages(spark, data_dir)["top_city_num"].select("rank", "province", "num")


def _video(spark: SparkSession, data_dir: str, source: str | None = None,
           max_per_trigger: int | None = None) -> dict[str, DataFrame]:
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "learn_play_log", source)
    # folders of their own: a checkpoint of merged ranges, which "video" may hold, cannot be resumed with plays
    return S.video_learning_stream(spark, src, schema, wh.serving("video_plays"), wh.checkpoint("video_plays"), max_per_trigger)


def video_learning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch, effective and covered seconds per learner, courseware and video.

    One run also brings the merged ranges and the watch time per chapter,
    courseware, education type, device and subject up to date.
    """
    _watch_time(spark, data_dir)
    return _video(spark, data_dir)["video_learn_detail"].select(
        *A.VIDEO_KEY, "totaltime", "effecttime", "completetime")


def watched_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged watched ranges per learner, courseware and video."""
    return _video(spark, data_dir)["video_interval"].select(*A.VIDEO_KEY, "play_interval")


def _watch_time(spark: SparkSession, data_dir: str, source: str | None = None,
                max_per_trigger: int | None = None) -> dict[str, DataFrame]:
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "learn_play_log", source)
    return S.watch_time_stream(spark, src, schema, wh.serving("video"), wh.checkpoint("video"), max_per_trigger)


def _rollup(dimension: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return _watch_time(spark, data_dir)[S.ROLLUP_TABLES[dimension]].select(dimension, "totaltime")
    run.__name__ = f"watch_time_by_{dimension}"
    run.__doc__ = f"Running wall-clock watch seconds per {dimension}."
    return run


watch_time_by_chapter = _rollup("chapterid")
watch_time_by_courseware = _rollup("cwareid")
watch_time_by_edutype = _rollup("edutypeid")
watch_time_by_source = _rollup("sourceType")
watch_time_by_subject = _rollup("subjectid")


def watch_time_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five running watch-time tables as one long result."""
    tables = _watch_time(spark, data_dir)
    parts = [tables[t].select(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key_value"), "totaltime")
             for d, t in S.ROLLUP_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def raw_log_archive(spark: SparkSession, data_dir: str, source: str | None = None,
                    max_per_trigger: int | None = None) -> DataFrame:
    """Archive every topic message as gzip text under topic and arrival day."""
    inputs, wh = context(spark, data_dir)
    src, schema = _source(inputs, "topic_messages", source)
    return S.raw_log_archive(spark, src, schema, wh.serving("raw_archive"), wh.checkpoint("raw_archive"),
                             max_per_trigger)
