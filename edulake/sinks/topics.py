"""Publishing table rows as topic messages, to Kafka or to a watched folder.

A watched folder holds text files, one message a line, in a sub-folder per
topic and publish. A file stream over the folder with the schema `PUBLISHED`
(see `edulake.streaming`) replays it. Publishing never rewrites earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.sinks.warehouse import list_children

#: What a stream reads from a watched folder: the lines, and what their folders are named for.
PUBLISHED = T.StructType([T.StructField("value", T.StringType()), T.StructField("topic", T.StringType()), T.StructField("publish", T.IntegerType())])


def publish_lines(lines: DataFrame, topic: str, target: str, value_col: str = "line") -> DataFrame:
    """Publish each row of `lines` as one unkeyed message; returns (topic, value)
    of the messages published.

    `target` is either `kafka://host:port[,host:port]` (the Kafka connector must
    be on the classpath) or a folder path. Lines for a folder hold no line feed.
    """
    values = lines.select(F.col(value_col).cast("string").alias("value"))
    spark = lines.sparkSession
    if target.startswith("kafka://"):
        servers = target.removeprefix("kafka://")
        values.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return values.select(F.lit(topic).alias("topic"), "value")
    folder = f"{target.rstrip('/')}/topic={topic}"
    taken = [int(n.split("=")[1]) for n in list_children(spark, folder) if n.startswith("publish=")]
    batch = f"{folder}/publish={max(taken, default=-1) + 1:06d}"
    values.write.mode("errorifexists").text(batch)
    return spark.read.text(batch, lineSep="\n").select(F.lit(topic).alias("topic"), "value")
