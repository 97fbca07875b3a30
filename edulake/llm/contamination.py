"""Benchmark passages in documents, found by spaced seeds.

A seed looks at ten words in a row and ignores some positions, so it still hits
where an ignored word was replaced. Each hit is verified on the words around
it: of twenty aligned words (all, if the item has fewer) four fifths must agree.
Items shorter than a seed must be in the document word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.native_text import PUNCTUATION, split_words, without
from edulake.llm.storage import read_corpus, written

#: 1: the word counts, 0: it is ignored.
SEEDS = ("1101101011", "1110100111", "1011110101")
SPAN = 10
AROUND, AGREE = 20, 0.8
BROADCAST_ROWS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: between white space, lower case, without punctuation."""
    return F.transform(split_words(without(F.lower(text), PUNCTUATION)), lambda w: F.xxhash64(w))


def _spans(df: DataFrame, words: str) -> DataFrame:
    """A row for each place (`at`) and seed, with the hash of the words that count."""
    places = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN))
    placed = df.withColumn("at", F.explode(places))
    counts = lambda seed: [F.get(words, F.col("at") + k) for k, c in enumerate(seed) if c == "1"]
    return placed.withColumn("seed", F.explode(F.array(*[F.xxhash64(F.lit(k), *counts(seed)) for k, seed in enumerate(SEEDS)])))


def _whole_items(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Every place where a text holds all words of an item, for items of the given lengths."""
    sized = texts.withColumn("compared", F.explode(F.array(*map(F.lit, lengths)))).where(F.size("words") >= F.col("compared"))
    placed = sized.withColumn("position", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("compared"))))
    placed = placed.select("doc_id", "position", "compared", F.slice("words", F.col("position") + 1, F.col("compared")).alias("item"))
    side = F.broadcast(items) if items.count() <= BROADCAST_ROWS else items
    return placed.join(side, "item").select("doc_id", "item_id", "position", "compared", F.col("compared").alias("agreeing"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """`doc_id` and `item_id` of every document that holds a passage of an item.

    `position` is the word of the document where the item begins (below 0 if its
    beginning is missing), `agreeing` of `compared` words are equal there. Items
    of fewer than ten words match only as a whole; null ones and those without
    words match nothing. Repeated rows give one row. The seeds of
    the items, of at most twenty words each, are broadcast if they are at most a
    million rows, otherwise both sides are shuffled.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), word_hashes(F.col(item_text)).alias("item"))
    size = F.least(F.size("item"), F.lit(AROUND))
    first = F.least(F.greatest(F.floor((F.col("at") - (AROUND - SPAN) // 2) / 5) * 5, F.lit(0)), F.size("item") - size).cast("int")
    # a seed takes along only the words around it, however long its item is
    seeds = _spans(items, "item").withColumns({"compared": size, "first": first}).select(
        "item_id", F.col("at").alias("item_at"), "seed", "compared", "first", F.slice("item", F.col("first") + 1, F.col("compared")).alias("item"))
    seeds = written(seeds.dropDuplicates(["item_id", "item_at", "seed"]), "benchmark-seeds")
    side = F.broadcast(seeds) if seeds.count() <= BROADCAST_ROWS else seeds
    texts = docs.select(F.col(doc_id).alias("doc_id"), word_hashes(F.col(text)).alias("words"))
    places = _spans(texts, "words")
    hits = places.join(side, "seed").withColumn("position", F.col("at") - F.col("item_at"))
    missing = F.greatest(-(F.col("position") + F.col("first")), F.lit(0))
    part = lambda words, start: F.slice(words, start + missing + 1, F.col("compared") - missing)
    # a hit takes along only the words to compare; comparing after the aggregate keeps the join's code short and fast
    hits = hits.select(
        "doc_id", "item_id", "position", "compared", "first",
        part("words", F.col("position") + F.col("first")).alias("words"), part("item", F.lit(0)).alias("item"),
    ).dropDuplicates(["doc_id", "item_id", "position", "first"])
    agreeing = F.size(F.filter(F.zip_with("words", "item", lambda a, b: a == b), lambda same: same))
    found = hits.withColumn("agreeing", agreeing).where(F.col("agreeing") >= AGREE * F.col("compared")).select("doc_id", "item_id", "position", "compared", "agreeing")
    short = items.where(F.size("item").between(1, SPAN - 1)).distinct()
    lengths = sorted(r.n for r in short.select(F.size("item").alias("n")).distinct().collect())
    if lengths:
        found = found.union(_whole_items(texts, short, lengths))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("agreeing", (-F.col("position")).alias("place"), "compared")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.place")).alias("position"), "best.agreeing", "best.compared")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds a passage."""
    return benchmark_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
