"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is cut into windows of ten words, and a window into shingles
of five. A text that contains a window contains all of its shingles, so it is
enough to look for one of them. Shingles are ordered by how rare they are in
the corpus, and the first in that order, the prefix, is joined. Its position
tells where the window would lie. If that is within the text, the whole
window is compared there.

The documents are read once. A bit table of the benchmark's shingles, of
bounded size, sorts out nearly all of a text before anything is joined; the
join compares the words themselves, so the table only saves work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commonground.llm.text import ascii_lower, bit_table, let, marked, read_documents
from commonground.session import run_folder
from commonground.sources.tables import table_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
TEXT_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # runs of lower-case letters, digits and characters beyond ASCII
BITS_PER_SHINGLE = 1024
MAX_LONGS = 2**20  # of the bit table, 8 MB; a larger benchmark fills it more, and more is joined


def text_words(text: Column) -> Column:
    """The words of ``text`` in order, with A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(TEXT_WORD), F.lit(0))


def shingle(tokens: Column, at: Column, size: int | Column) -> Column:
    """The ``size`` words from the zero-based position ``at`` as one string."""
    return F.array_join(F.slice(tokens, at + 1, size), " ")


def item_windows(items: DataFrame, item_id: str, text: str, width: int) -> DataFrame:
    """(item_id, window, length, size, shingles) of each window of each item.

    A shorter item is one window, a wordless one has none. ``length`` counts the
    words of the window and ``size`` those of each shingle.
    """
    words = items.select(F.col(item_id).alias("item_id"), text_words(F.col(text)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(width))
    cut = words.select("item_id", "w", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("first"))
    size = F.least(F.col("length"), F.lit(SHINGLE_WORDS))
    shingles = F.transform(F.sequence(F.col("first"), F.col("first") + F.col("length") - size), lambda i: shingle(F.col("w"), i, size))
    return cut.select("item_id", shingle(F.col("w"), F.col("first"), F.col("length")).alias("window"), "length", size.alias("size"), shingles.alias("shingles"))


def shingle_hash(hashes: Column, at: Column, size: int) -> Column:
    """A number for the ``size`` words from ``at``, given the hashes of all words."""
    return F.xxhash64(*(F.get(hashes, at + k) for k in range(size)))


def shingle_hashes(windows: DataFrame) -> DataFrame:
    """``h``, the hash of every distinct shingle of ``windows``."""
    hashes = F.transform(F.split("shingle", " "), lambda w: F.xxhash64(w))
    by_size = [F.when(F.col("size") == n, shingle_hash(hashes, F.lit(0), n)) for n in range(1, SHINGLE_WORDS + 1)]
    return windows.select("size", F.explode("shingles").alias("shingle")).distinct().select(F.coalesce(*by_size).alias("h"))


def places_of_shingles(tokens: Column, hashes: Column, table: Column, size: int) -> Column:
    """Where ``tokens`` has a shingle of ``size`` words that the bit table marks, with its text."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size)).otherwise(F.array().cast("array<int>"))
    found = F.filter(starts, lambda at: let(shingle_hash(hashes, at, size), lambda h: marked(h, table)))
    return F.transform(found, lambda at: F.struct(at.alias("place"), shingle(tokens, at, size).alias("shingle")))


def benchmark_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """One row per document: how much of it are passages of benchmark items, and of which.

    A passage is any ``width`` consecutive words of an item, or all of a
    shorter item. Columns: doc_id, n_words, n_hit (words inside passages),
    n_items, items_sha256 (of the sorted, comma-joined ids of those items),
    contaminated. Null texts have no words. Rows that repeat an id are judged
    separately; items that share an id count as one, and an item without an id
    marks words but is not among the items. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "benchmark-passages")
    item_windows(items, item_id, item_text, width).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    sizes = [r.size for r in windows.select("size").distinct().collect()]  # 1 to SHINGLE_WORDS
    table = bit_table(shingle_hashes(windows), BITS_PER_SHINGLE, MAX_LONGS)
    words = docs.select(F.col(doc_id).alias("doc_id"), text_words(F.col(text)).alias("w"))
    hashed = words.select("doc_id", "w", F.transform("w", lambda w: F.xxhash64(w)).alias("h"))
    places = F.concat(*(places_of_shingles(F.col("w"), F.col("h"), table, n) for n in sorted(sizes) or [SHINGLE_WORDS]))
    hashed.select("doc_id", F.size("w").cast("bigint").alias("n_words"), places.alias("places")).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    read = spark.read.parquet(f"{folder}/documents")

    verified_windows(read, windows, width).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    reach = F.max("end").over(Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("row", "begin", "end").distinct().withColumn("reach", F.coalesce(reach, F.lit(0)))
    hits = spans.groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.greatest("begin", "reach"), F.lit(0))).alias("n_hit"))
    named = found.select("row", "window").distinct().join(windows.select("window", F.col("item_id").cast("string").alias("item")), "window")
    names = named.select("row", "item").distinct().groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    none = F.array().cast("array<string>")
    return (
        read.select("row", "doc_id", "n_words")
        .join(hits.join(names, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def verified_windows(read: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """(row, window, begin, end) of each occurrence of a window in ``read``, whose ``places`` list the marked shingles."""
    most = max(width - SHINGLE_WORDS, 0)  # shingles of a window before or after any one of them
    around = lambda i: F.slice("places", F.greatest(i - most, F.lit(0)) + 1, 2 * most + 1)
    marked = F.transform("places", lambda p, i: F.struct(p["place"].alias("place"), p["shingle"].alias("shingle"), around(i).alias("around"), F.least(i, F.lit(most)).alias("own")))
    seen = read.where(F.size("places") > 0)
    often = seen.select(F.explode("places.shingle").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))

    distinct = windows.drop("item_id").distinct()
    ranked = distinct.select("window", F.posexplode("shingles").alias("offset", "shingle")).join(often, "shingle")
    rarest = ranked.groupBy("window").agg(F.min(F.struct("often", "shingle", "offset")).alias("rarest"), F.count(F.lit(1)).alias("present"))
    prefixes = distinct.join(rarest, "window").where(F.col("present") == F.size("shingles"))
    prefixes = prefixes.select("window", "length", "shingles", "rarest.shingle", "rarest.offset")

    begin = F.col("place") - F.col("offset")
    candidates = (
        seen.select("row", "n_words", F.explode(marked).alias("p"))
        .select("row", "n_words", "p.*")
        .join(prefixes, "shingle")
        .where((begin >= 0) & (begin + F.col("length") <= F.col("n_words")) & (F.col("own") >= F.col("offset")))
        .withColumn("there", F.slice("around", F.col("own") - F.col("offset") + 1, F.size("shingles")))
    )
    whole = (F.col("there.shingle") == F.col("shingles")) & (F.get("there", F.lit(0))["place"] == begin) & (F.element_at("there", -1)["place"] == begin + F.size("shingles") - 1)
    return candidates.where(whole).select("row", "window", begin.alias("begin"), (begin + F.col("length")).alias("end"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole corpus, one row per document."""
    return benchmark_passages(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
