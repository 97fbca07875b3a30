"""Activity subject: registrations, quiz answers, page views and video plays.

Each function is a DataFrame transform that works on a bounded DataFrame and,
where Spark allows it, on a streaming one too (the streaming jobs reuse them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edulake.functions import columns as C

MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]


# -- topic messages -------------------------------------------------------------------

def unique_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages of one topic, a repeated delivery (same topic, partition, offset) once.

    The copies of a message are equal in every column, arrival time included,
    so keeping `arrival_ts` in the key is exact and lets a stream with a
    watermark on arrival time drop its de-duplication state.
    """
    df = messages if topic is None else messages.where(F.col("topic") == topic)
    return df.dropDuplicates(MESSAGE_ID + ["arrival_ts"])


def tab_fields(value: str | Column = "value") -> Column:
    """Tab-separated fields after trailing tabs are removed (empty inner fields count)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.split(F.regexp_replace(v, r"\t+$", ""), "\t", -1)


def registrations(messages: DataFrame) -> DataFrame:
    """Registration messages with exactly three fields, platform decoded."""
    f = tab_fields()
    return (messages.select("arrival_ts", "kafka_partition", "kafka_offset", f.alias("f"))
            .where(F.size("f") == 3)
            .select("arrival_ts", "kafka_partition", "kafka_offset",
                    C.platform_name(F.get(F.col("f"), 1)).alias("platform")))


def registration_totals(regs: DataFrame) -> DataFrame:
    return regs.groupBy("platform").agg(F.count(F.lit(1)).alias("num"))


def registration_windows(regs: DataFrame, time_col: str = "arrival_ts", size: str = "60 seconds",
                         slide: str = "6 seconds") -> DataFrame:
    """Counts per platform in sliding windows; each message falls in size/slide windows."""
    return (regs.groupBy(F.window(time_col, size, slide).alias("w"), "platform")
            .agg(F.count(F.lit(1)).alias("num"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "platform", "num"))


_INT_TEXT = r"^-?[0-9]+$"


def quiz_answers(messages: DataFrame) -> DataFrame:
    """Quiz messages with exactly six fields whose first three are integers."""
    f = tab_fields()
    parts = messages.select("kafka_partition", "kafka_offset", "arrival_ts", f.alias("f")).where(F.size("f") == 6)
    ok = F.lit(True)
    for i in range(3):
        ok = ok & F.get(F.col("f"), i).rlike(_INT_TEXT) & F.get(F.col("f"), i).try_cast("bigint").isNotNull()
    return parts.where(ok).select(
        "kafka_partition", "kafka_offset", "arrival_ts",
        F.get(F.col("f"), 0).try_cast("bigint").alias("userid"),
        F.get(F.col("f"), 1).try_cast("bigint").alias("courseid"),
        F.get(F.col("f"), 2).try_cast("bigint").alias("pointid"),
        F.get(F.col("f"), 3).alias("questionid"),
        F.get(F.col("f"), 4).alias("istrue"),
        F.get(F.col("f"), 5).alias("createtime"),
    )


POINT_KEY = ["userid", "courseid", "pointid"]
MASTERY_COLUMNS = POINT_KEY + ["qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate",
                               "createtime", "updatetime"]


def point_state(answers: DataFrame) -> DataFrame:
    """Per (userid, courseid, pointid): attempts, right answers, distinct question
    ids and first/last answer time - the mergeable state behind mastery."""
    return answers.groupBy(*POINT_KEY).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.sort_array(F.collect_set("questionid")).alias("questionids"),
        F.min("createtime").alias("createtime"),
        F.max("createtime").alias("updatetime"),
    )


def mastery_from_state(state: DataFrame, questions_per_point: int = 30) -> DataFrame:
    """Rates from the state: correct = right / attempts; mastery = distinct / 30 * correct."""
    correct = F.col("qz_istrue").cast("double") / F.col("qz_sum").cast("double")
    return state.select(
        *POINT_KEY, "qz_sum",
        F.size("questionids").cast("bigint").alias("qz_count"),
        "qz_istrue",
        correct.alias("correct_rate"),
        (F.size("questionids").cast("double") / F.lit(float(questions_per_point)) * correct).alias("mastery_rate"),
        "createtime", "updatetime",
    )


def merge_point_state(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: new keys inserted; on existing keys counts add, question sets unite,
    first time takes the smaller and last time the larger."""
    s = stored.alias("s")
    b = batch.alias("b")
    j = s.join(b, POINT_KEY, "full")

    def add(c):
        return (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).cast("bigint")

    ids = F.sort_array(F.array_union(F.coalesce(F.col("s.questionids"), F.array().cast("array<string>")),
                                     F.coalesce(F.col("b.questionids"), F.array().cast("array<string>"))))
    return j.select(
        *POINT_KEY, add("qz_sum").alias("qz_sum"), add("qz_istrue").alias("qz_istrue"), ids.alias("questionids"),
        F.least(F.col("s.createtime"), F.col("b.createtime")).alias("createtime"),
        F.greatest(F.col("s.updatetime"), F.col("b.updatetime")).alias("updatetime"),
    )


# -- page views -----------------------------------------------------------------------

PAGE_FIELDS = ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"]


def page_views_clean(views: DataFrame) -> DataFrame:
    """Absent fields become '', then views missing any of the three page ids drop."""
    filled = views.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in PAGE_FIELDS])
    return filled.where((F.col("last_page_id") != "") & (F.col("page_id") != "") & (F.col("next_page_id") != ""))


def _page_int(c: str) -> Column:
    return F.col(c).try_cast("int")


def page_transitions(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(_page_int("last_page_id").alias("last_page_id"), _page_int("page_id").alias("page_id"),
                          _page_int("next_page_id").alias("next_page_id"))
            .agg(F.count(F.lit(1)).alias("num")))


def page_totals(clean: DataFrame) -> DataFrame:
    """Views per page and the smallest (last, next) neighbour pair, as integers."""
    pair = F.struct(_page_int("last_page_id").alias("l"), _page_int("next_page_id").alias("n"))
    return (clean.groupBy(_page_int("page_id").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("num"), F.min(pair).alias("p"))
            .select("page_id", F.col("p.l").alias("last_page_id"), F.col("p.n").alias("next_page_id"), "num"))


def page_views_per_page(clean: DataFrame) -> DataFrame:
    return clean.groupBy(_page_int("page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("num"))


def merge_totals(stored: DataFrame, batch: DataFrame, key: list[str], value: str = "num") -> DataFrame:
    """Full outer merge of two count tables; a missing side counts as zero."""
    j = stored.alias("s").join(batch.alias("b"), key, "full")
    return j.select(*key, (F.coalesce(F.col(f"s.{value}"), F.lit(0)) + F.coalesce(F.col(f"b.{value}"), F.lit(0)))
                    .cast("bigint").alias(value))


FUNNEL = (1, 2, 3)


def page_funnel(totals: DataFrame, steps: tuple[int, ...] = FUNNEL) -> DataFrame:
    """Jump rate along the funnel: the first step '100%', each later step its views
    over the previous step's, as whole percent text; '0%' when the previous
    step has no views; NULL off the funnel. A page without views has no row."""
    prev_of = F.create_map(*[x for a, b in zip(steps[1:], steps[:-1]) for x in (F.lit(a), F.lit(b))])
    t = totals.withColumn("_prev", prev_of[F.col("page_id")])
    prev = totals.select(F.col("page_id").alias("_prev"), F.col("num").alias("_prev_num"))
    j = t.join(prev, "_prev", "left")
    rate = (F.when(F.col("page_id") == steps[0], F.lit("100%"))
            .when(F.col("_prev").isNotNull(), C.percent_text("num", F.coalesce(F.col("_prev_num"), F.lit(0)))))
    return j.select("page_id", "last_page_id", "next_page_id", "num", rate.alias("jump_rate"))


# -- IP to province -------------------------------------------------------------------------

BIN_BITS = 16


def range_bins(ranges: DataFrame) -> DataFrame:
    """Each IPv4 range copied once per /16 block it touches, with its province.

    The copies are bounded by the number of ranges plus 65,536 blocks, whatever
    the traffic, so the table is a safe broadcast side.
    """
    return ranges.select(
        "ip_start", "ip_end",
        F.coalesce(F.split_part(F.col("region"), F.lit("|"), F.lit(3)), F.lit("")).alias("province"),
        F.explode(F.sequence(F.shiftright("ip_start", BIN_BITS), F.shiftright("ip_end", BIN_BITS))).alias("bin"),
    )


def with_province(views: DataFrame, bins: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Attach the province of each row's dotted IPv4 address; 'unknown' when the
    text is not an address or no range holds it. An equi-join on the /16 block
    plus a range check, never a nested loop; the bins are broadcast if the
    caller's size check says so."""
    v = views.withColumn("_ip", C.ipv4_to_long(F.col(ip_col))).withColumn("_bin", F.shiftright("_ip", BIN_BITS))
    b = bins.select(F.col("bin").alias("_b"), F.col("ip_start").alias("_s"), F.col("ip_end").alias("_e"),
                    F.col("province").alias("_province"))
    j = v.join(b, (v["_bin"] == b["_b"]) & (v["_ip"] >= b["_s"]) & (v["_ip"] <= b["_e"]), "left")
    return j.withColumn("province", F.coalesce(F.col("_province"), F.lit("unknown"))) \
        .drop("_ip", "_bin", "_b", "_s", "_e", "_province")


def province_totals(views_with_province: DataFrame) -> DataFrame:
    return views_with_province.groupBy("province").agg(F.count(F.lit(1)).alias("num"))


def top_provinces(totals: DataFrame, k: int = 3) -> DataFrame:
    """The k provinces with most views, ties by province (binary order).

    Order-by-limit runs as a top-k in every task; only the k survivors are
    numbered, so no window ever sees all provinces in one partition.
    """
    order = [F.col("num").desc(), F.col("province").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", "province", "num")


# -- video plays -------------------------------------------------------------------------------

VIDEO_KEY = ["userid", "cwareid", "videoid"]


def plays(log: DataFrame) -> DataFrame:
    """Play events that count: NULL ts or te ignored, NULL positions as 0, wall seconds."""
    return log.where(F.col("ts").isNotNull() & F.col("te").isNotNull()).select(
        F.col("uid").alias("userid"), "cwareid", "videoid", "chapterid", "edutypeid", "subjectid", "sourceType",
        "ts", "te",
        F.coalesce(F.col("ps"), F.lit(0)).cast("bigint").alias("ps"),
        F.coalesce(F.col("pe"), F.lit(0)).cast("bigint").alias("pe"),
        C.wall_seconds("ts", "te").alias("wall"),
    )


ROLLUP_DIMENSIONS = ["chapterid", "cwareid", "edutypeid", "sourceType", "subjectid"]


def watch_time_by(p: DataFrame, dimension: str) -> DataFrame:
    return p.groupBy(dimension).agg(F.sum("wall").cast("bigint").alias("totaltime"))


def watch_time_rollups(p: DataFrame, dimensions: list[str] = ROLLUP_DIMENSIONS) -> DataFrame:
    """Watch seconds per value of five dimensions in one aggregate (one shuffle)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key_value")) for d in dimensions
    ])).alias("p")
    return (p.select("wall", pairs).groupBy("p.dimension", "p.key_value")
            .agg(F.sum("wall").cast("bigint").alias("totaltime")))


def _position_pairs(p: DataFrame) -> DataFrame:
    """Plays with pe > ps reduced to one row per (key, ps, pe): the first play by
    (ts, te) is the only one that can cover new seconds, so only its wall time
    matters. A partial aggregate, so a hot video shrinks before any shuffle."""
    return (p.where(F.col("pe") > F.col("ps"))
            .groupBy(*VIDEO_KEY, "ps", "pe")
            .agg(F.min(F.struct("ts", "te")).alias("first")))


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Each position pair with the largest `pe` of the pairs before it (by ps, pe)."""
    w = Window.partitionBy(*VIDEO_KEY).orderBy("ps", "pe").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("pe").over(w)
    new = F.greatest(F.lit(0), F.col("pe") - F.greatest(F.col("ps"), F.coalesce(prev, F.col("ps"))))
    return pairs.select(*VIDEO_KEY, "ps", "pe", "first", prev.alias("prev_pe"), new.alias("new"))


def watched_intervals(p: DataFrame) -> DataFrame:
    """Per key, the union of played [ps, pe] ranges as disjoint sorted ranges.

    A new range starts where ps exceeds every earlier pe, so touching ranges
    merge. Keys whose plays all have pe <= ps get an empty list.
    """
    o = _ordered_pairs(_position_pairs(p))
    w = Window.partitionBy(*VIDEO_KEY).orderBy("ps", "pe").rowsBetween(Window.unboundedPreceding, 0)
    island = F.sum(F.when(F.col("prev_pe").isNull() | (F.col("ps") > F.col("prev_pe")), 1).otherwise(0)).over(w)
    merged = (o.withColumn("island", island).groupBy(*VIDEO_KEY, "island")
              .agg(F.min("ps").alias("ps"), F.max("pe").alias("pe")))
    lists = merged.groupBy(*VIDEO_KEY).agg(F.sort_array(F.collect_list(F.struct("ps", "pe"))).alias("play_interval"))
    keys = p.select(*VIDEO_KEY).distinct()
    empty = F.array().cast("array<struct<ps:bigint,pe:bigint>>")
    return keys.join(lists, VIDEO_KEY, "left").select(
        *VIDEO_KEY, F.coalesce(F.col("play_interval"), empty).alias("play_interval"))


def video_watch_time(p: DataFrame) -> DataFrame:
    """Per key: total wall seconds; seconds of video newly covered; and effective
    time, each play's wall time scaled by the share of its range that was new."""
    o = _ordered_pairs(_position_pairs(p))
    first_wall = C.wall_seconds(F.col("first.ts"), F.col("first.te"))
    effect = C.int_div(first_wall * F.col("new"), F.col("pe") - F.col("ps"))
    cover = o.groupBy(*VIDEO_KEY).agg(F.sum(effect).alias("effecttime"), F.sum("new").alias("completetime"))
    total = p.groupBy(*VIDEO_KEY).agg(F.sum("wall").alias("totaltime"))
    return total.join(cover, VIDEO_KEY, "left").select(
        *VIDEO_KEY, F.col("totaltime").cast("bigint"),
        F.coalesce(F.col("effecttime"), F.lit(0)).cast("bigint").alias("effecttime"),
        F.coalesce(F.col("completetime"), F.lit(0)).cast("bigint").alias("completetime"))


def watched_plays(p: DataFrame) -> DataFrame:
    """Per key: total wall seconds and its different plays with pe > ps, as a running aggregate."""
    play = F.when(F.col("pe") > F.col("ps"), F.struct("ps", "pe", "ts", "te"))
    return p.groupBy(*VIDEO_KEY).agg(F.sum("wall").cast("bigint").alias("totaltime"), F.collect_set(play).alias("plays"))


def watched_from_plays(state: DataFrame) -> DataFrame:
    """`video_watch_time` and `watched_intervals` of every key in one row, from its plays.

    The plays of a key are taken in (ps, pe, ts, te) order. An equal play covers
    nothing new, so a set of them is enough. A range is added to the list once
    the next play starts beyond it.
    """
    zero = F.lit(0).cast("bigint")
    no_ranges = F.array().cast("array<struct<ps:bigint,pe:bigint>>")
    start = F.struct(no_ranges.alias("ranges"), F.lit(None).cast("bigint").alias("ps"), F.lit(None).cast("bigint").alias("pe"),
                     zero.alias("effecttime"), zero.alias("completetime"))

    def closed(seen: Column) -> Column:
        return F.when(seen["ps"].isNull(), seen["ranges"]).otherwise(F.concat(seen["ranges"], F.array(F.struct(seen["ps"].alias("ps"), seen["pe"].alias("pe")))))

    def add(seen: Column, play: Column) -> Column:
        apart = seen["ps"].isNull() | (play["ps"] > seen["pe"])
        new = F.greatest(F.lit(0), play["pe"] - F.greatest(play["ps"], seen["pe"]))
        effect = C.int_div(C.wall_seconds(play["ts"], play["te"]) * new, play["pe"] - play["ps"])
        return F.struct(
            F.when(apart, closed(seen)).otherwise(seen["ranges"]).alias("ranges"), F.when(apart, play["ps"]).otherwise(seen["ps"]).alias("ps"),
            F.greatest(play["pe"], seen["pe"]).alias("pe"), (seen["effecttime"] + effect).alias("effecttime"), (seen["completetime"] + new).alias("completetime"))

    seen = F.aggregate(F.sort_array("plays"), start, add, lambda s: F.struct(closed(s).alias("play_interval"), s["effecttime"].alias("effecttime"), s["completetime"].alias("completetime")))
    return state.select(*VIDEO_KEY, "totaltime", seen.alias("seen")).select(*VIDEO_KEY, "totaltime", "seen.effecttime", "seen.completetime", "seen.play_interval")


VIDEO = ["cwareid", "videoid"]


def audience_curve(log: DataFrame) -> DataFrame:
    """Learners and plays of every stretch of a video over which neither changes.

    Rows equal in every column count once. A play covers [ps, pe); those without
    a position or with pe <= ps cover nothing, and stretches nobody watched have
    no row. Every play adds one at its start and takes one at its end, and so
    does every merged range of a learner. These changes are summed per second of
    a video before anything is ordered, so a task orders at most as many rows as
    a video has seconds, however often it was played.
    """
    p = log.dropDuplicates().where(F.col("pe") > F.col("ps")).select("uid", *VIDEO, F.col("ps").cast("bigint"), F.col("pe").cast("bigint"))
    before = Window.partitionBy("uid", *VIDEO).orderBy("ps", "pe").rowsBetween(Window.unboundedPreceding, -1)
    reached = p.distinct().withColumn("reached", F.max("pe").over(before))
    # what a play adds to its learner's earlier ones is one range, or nothing
    ranges = reached.select(*VIDEO, F.greatest("ps", "reached").alias("ps"), "pe").where("pe > ps")

    def changes(ranges: DataFrame, learners: int, plays: int) -> DataFrame:
        ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(k * learners).alias("learners"), F.lit(k * plays).alias("plays")) for c, k in (("ps", 1), ("pe", -1))])
        return ranges.select(*VIDEO, F.inline(ends))

    every = changes(ranges, 1, 0).unionAll(changes(p, 0, 1)).groupBy(*VIDEO, "at").agg(F.sum("learners").alias("learners"), F.sum("plays").alias("plays"))
    order = Window.partitionBy(*VIDEO).orderBy("at")
    curve = every.where("learners != 0 or plays != 0").select(
        *VIDEO, F.col("at").alias("from_second"), F.lead("at").over(order).alias("to_second"),
        F.sum("learners").over(order).alias("learners"), F.sum("plays").over(order).alias("plays"))
    return curve.where("plays > 0")


SESSION_GAP_MS = 30 * 60 * 1000


def _once_by_half_hour(log: DataFrame, uid: str, start: Column) -> DataFrame:
    """Rows of a log that have a start, equal ones once, with the half hour they begin in.

    All rows of a learner's half hour lie in one task afterwards, so adding them
    up needs no further shuffle. Repeats are dropped in sorted order, because
    `dropDuplicates` would hold the task's rows in two hash tables.
    """
    timed = log.withColumn("half", F.floor(start / SESSION_GAP_MS)).where("half IS NOT NULL").repartition(uid, "half")
    copies = Window.partitionBy(uid, "half", *[c for c in log.columns if c != uid]).orderBy(F.lit(0))
    return timed.withColumn("copy", F.row_number().over(copies)).where("copy = 1")


def study_sessions(plays: DataFrame, answers: DataFrame) -> DataFrame:
    """A learner's plays and answers, cut where nothing runs for more than 30 minutes.

    Rows equal in every column count once. A play runs from ts to te, or only at
    ts if te is missing or earlier. Answers without a readable time are left
    out. Activities that begin in one half hour always share a session, so each
    half hour of a learner is one row before anything is ordered.
    """
    answered = F.unix_millis(F.try_to_timestamp(F.concat("lasttime", F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    every = _once_by_half_hour(plays, "uid", F.col("ts")).select(
        "uid", "half", F.col("ts").alias("start"), F.greatest("ts", "te").alias("end"), F.struct("cwareid", "videoid").alias("video"))
    every = every.unionByName(_once_by_half_hour(answers, "userid", answered).select(
        F.col("userid").alias("uid"), "half", answered.alias("start"), answered.alias("end")), allowMissingColumns=True)
    halves = every.groupBy("uid", "half").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("video").alias("plays"),
        F.count_if(F.col("video").isNull()).alias("answers"), F.collect_set("video").alias("videos"))
    order = Window.partitionBy("uid").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = halves.withColumn("fresh", (F.col("start") - reached > SESSION_GAP_MS).cast("int")).withColumn("session", F.sum("fresh").over(order))
    return numbered.groupBy("uid", F.coalesce("session", F.lit(0)).alias("session")).agg(
        F.timestamp_millis(F.min("start")).alias("session_start"), F.timestamp_millis(F.max("end")).alias("session_end"),
        F.sum("plays").alias("plays"), F.sum("answers").alias("answers"),
        F.size(F.array_distinct(F.flatten(F.collect_list("videos")))).cast("bigint").alias("videos")).drop("session")


def shared_accounts(log: DataFrame) -> DataFrame:
    """Accounts whose plays run on two or more devices at once, and for how long.

    A play runs from ts up to te; those without a device or a later te are left
    out. Per device only what a play adds to earlier ones is kept. Each such
    range starts and ends one running device, and one ordered pass over an
    account's starts and ends finds the shared time up to each of them. A device
    took part if shared time passed between its starts and ends.
    """
    plays = log.where("te > ts").select("uid", F.upper(F.trim("sourceType")).alias("device"), "ts", "te").where("device != ''").distinct()
    earlier = Window.partitionBy("uid", "device").orderBy("ts", "te").rowsBetween(Window.unboundedPreceding, -1)
    ranges = plays.withColumn("reached", F.max("te").over(earlier)).select("uid", "device", F.greatest("ts", "reached").alias("ts"), "te").where("te > ts")
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(k).alias("change")) for c, k in (("ts", 1), ("te", -1))])
    order = Window.partitionBy("uid").orderBy("at")
    before = order.rangeBetween(Window.unboundedPreceding, -1)
    running = ranges.select("uid", "device", F.inline(ends)).select(
        "uid", "device", "at", "change", F.lead("at").over(order).alias("next"),
        F.sum("change").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("now"), F.coalesce(F.sum("change").over(before), F.lit(0)).alias("earlier"))
    # of several changes at one moment, the last one in order has the time until the next moment
    shared = (F.col("now") > 1) & (F.col("next") > F.col("at"))
    timed = running.withColumns({"shared": shared, "ms": F.when(shared, F.col("next") - F.col("at")).otherwise(0)}).withColumn("passed", F.coalesce(F.sum("ms").over(before), F.lit(0)))
    per_device = timed.groupBy("uid", "device").agg(
        F.sum("ms").alias("ms"), F.count_if(F.col("shared") & (F.col("earlier") < 2)).alias("episodes"), F.min(F.when(F.col("shared"), F.col("at"))).alias("first_ts"),
        F.max(F.when(F.col("shared"), F.col("next"))).alias("last_ts"), F.sum(-F.col("change") * F.col("passed")).alias("together"))
    return per_device.groupBy("uid").agg(
        F.sum("ms").alias("shared_ms"), F.sum("episodes").alias("episodes"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sort_array(F.collect_set(F.when(F.col("together") > 0, F.col("device")))).alias("devices")).where("shared_ms > 0")
