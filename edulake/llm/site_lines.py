"""Boilerplate lines: lines that a large share of one site's pages repeat."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.native_text import WHITE, split_lines, split_words
from edulake.llm.storage import read_corpus, written

MOST = 0.05
LEAST_PAGES = 5
#: Pages with a smaller share of text of their own are copies.
OWN = 0.1
LONG_LINE = 10


def _key(line: Column) -> Column:
    return F.unhex(F.md5(F.trim(line, F.lit(WHITE))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sketch(line: Column) -> Column:
    """Hashes of which a line of ten words and more keeps at least one if one of its words changes.

    A changed word replaces two pairs of neighbouring words, so of the three
    pairs with the least hashes one stays among them.
    """
    pairs = lambda words: F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    least = lambda words: F.when(F.size(words) >= LONG_LINE, F.slice(F.array_sort(F.filter(pairs(words), lambda h: h.isNotNull())), 1, 3))
    return F.coalesce(_once(split_words(line), least), F.array(F.xxhash64(F.trim(line, F.lit(WHITE)))))


def _body(lines: Column, versions: Column, shared: Column) -> Column:
    """Stands for a page's longest line of its own, or for its longest shared one if its own are hardly any text."""
    hashed = F.transform(lines, lambda x: F.struct(F.length(x).alias("n"), _sketch(x).alias("sketch"), F.array_contains(shared, _key(x)).alias("shared")))
    letters = lambda side: F.aggregate(side, F.lit(0), lambda n, x: n + x["n"])
    longest = lambda every: _once(
        F.filter(every, lambda x: ~F.arrays_overlap(versions, x["sketch"])),
        lambda own: F.array_max(F.when(letters(own) >= OWN * letters(every), own).otherwise(F.filter(every, lambda x: x["shared"])))["sketch"][0])
    return _once(hashed, longest)


def _keyed(pages: DataFrame, keys: Column) -> DataFrame:
    """A row for each line of each text; the null key stands for the page itself."""
    every = F.concat(F.coalesce(keys, F.array().cast("array<binary>")), F.array(F.lit(None).cast("binary")))
    return pages.withColumn("key", F.explode(every)).drop("lines", "shared").distinct()


def _frequent(counts: DataFrame, most: float, least_pages: int, label: str) -> DataFrame:
    """`site` and `shared`, the keys counted often enough, from `site`, `key` and `n`."""
    counts = written(counts.where(F.col("key").isNull() | (F.col("n") >= least_pages)), label)
    totals = counts.where("key is null").select("site", F.col("n").alias("pages"))
    often = counts.where("key is not null").join(totals, "site").where(F.col("n") > most * F.col("pages"))
    return often.groupBy("site").agg(F.sort_array(F.collect_list("key")).alias("shared"))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", most: float = MOST, least_pages: int = LEAST_PAGES) -> DataFrame:
    """`site` and `boilerplate`, the digests of its lines on more than `most` of its pages.

    A line counts once a page, without white space around it. It must be on at
    least `least_pages` pages, so that a site of a few pages keeps its text. A
    site has at most (mean lines a page) / `most` such lines.

    Copies count as one page, or an article published many times would pass for
    boilerplate. Equal texts are counted once. Lines that are still frequent are
    counted again, with pages as one whose longest line of their own is the same;
    a shared line with a changed word is not a line of their own. Pages without
    text of their own are one if they have their longest shared line in common,
    so near copies of an article count as a few pages, however many there are.
    """
    pages = docs.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), split_lines(F.col(text)).alias("lines"))
    counts = _keyed(pages, F.array_distinct(F.transform("lines", _key))).groupBy("site", "key").agg(F.count("*").alias("n"))
    shared = written(_frequent(counts, most, least_pages, "line-counts"), "shared-lines")
    suspects = pages.join(shared, "site")
    common = F.filter("lines", lambda x: F.array_contains("shared", _key(x)))
    versions = suspects.select("site", F.explode(F.array_distinct(F.flatten(F.transform(common, _sketch)))).alias("hash")).groupBy("site").agg(F.collect_set("hash").alias("versions"))
    bodies = suspects.join(written(versions, "line-versions"), "site").select("site", "page", "lines", "shared", _body(F.col("lines"), F.col("versions"), F.col("shared")).alias("body"))
    groups = _keyed(bodies.drop("page"), F.array_intersect(F.transform("lines", _key), "shared"))
    return _frequent(groups.groupBy("site", "key").agg(F.count("*").alias("n")), most, least_pages, "page-counts").withColumnRenamed("shared", "boilerplate")


def without_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", most: float = MOST, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The rows as they came, their texts without boilerplate lines, plus `n_dropped_lines`.

    The other lines stay byte for byte and in order. A text of boilerplate
    alone becomes empty; null texts and rows without a site stay as they are. A
    column `n_dropped_lines` of the rows is replaced.
    """
    lines = written(boilerplate_lines(docs, site, text, most, least_pages), "boilerplate")
    joined = docs.join(lines.withColumnsRenamed({"site": "__site", "boilerplate": "__drop"}), F.col(site) == F.col("__site"), "left")
    kept = F.when(F.col("__drop").isNotNull(), F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("__drop", _key(x))))
    joined = joined.withColumn("__kept", kept)
    dropped = F.coalesce(F.size(F.split(text, "\n")) - F.size("__kept"), F.lit(0))
    return joined.select(
        *[F.when(F.col("__kept").isNull(), F.col(text)).otherwise(F.array_join("__kept", "\n")).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "n_dropped_lines"],
        dropped.alias("n_dropped_lines"),
    )


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return without_boilerplate(read_corpus(spark, data_dir, "documents"))
