"""Document lengths of flat token files that have no index.

A flat file is a row of 16-bit token ids, least byte first; a separator id ends
each document. Files are cut into blocks that are searched on their own. The
first document of a block began after the last separator of the blocks before
it, which a running maximum over the file's blocks finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def token_blocks(files: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """`path`, `start` and `tokens` of each block of files from Spark's `binaryFile` source.

    A last single byte is no token and is left out.
    """
    size = 2 * block_tokens
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.length("content") - 2, F.lit(0)).cast("long"), F.lit(size).cast("long"))
    cut = files.select("path", "content", F.explode(starts).alias("byte"))
    return cut.select("path", (F.col("byte") / 2).cast("long").alias("start"), F.substring("content", F.col("byte").cast("int") + 1, F.lit(size)).alias("tokens"))


def document_lengths(blocks: DataFrame, separator: int) -> DataFrame:
    """`path`, `document` (its number in the file, from 0) and `n_tokens` without the separator.

    Tokens behind the last separator are a document too. Two separators in a
    row enclose an empty document; a file without tokens has none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for start, tokens in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                ids = np.frombuffer(tokens.as_buffer(), "<u2", len(tokens.as_buffer()) // 2)
                found.append(start + np.flatnonzero(ids == separator))
                sizes.append(start + len(ids))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)), pa.array(np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), lists], ["path", "start", "stop", "ends"])

    searched = blocks.mapInArrow(search, "path string, start long, stop long, ends array<long>")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = searched.select(
        "path", "ends", "stop",
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        (F.lead("start").over(Window.partitionBy("path").orderBy("start")).isNull()).alias("final"),
    )
    # the end of the file ends a document if tokens follow the last separator
    open_end = F.col("final") & (F.col("stop") - 1 > F.coalesce(F.array_max("ends"), F.col("last")))
    ends = F.when(open_end, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    each = stitched.withColumn("ends", ends).select("path", "documents", "last", "ends", F.posexplode("ends").alias("k", "end"))
    previous = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1))
    return each.select("path", (F.col("documents") + F.col("k")).alias("document"), (F.col("end") - previous - 1).alias("n_tokens"))
