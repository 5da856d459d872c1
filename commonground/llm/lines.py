"""Line de-duplication against levelled runs of line hashes.

The store keeps every line seen so far as a 128-bit hash in immutable runs.
A new batch of documents is merge-joined with the runs once: lines already
there are repeats, lines not there become a new run sorted by hash. When a
level holds ``fanout`` runs they are merged into one run of the next level,
so each hash is rewritten only once per level and a batch meets a number of
runs that grows with the logarithm of the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonground.llm.text import WHITE_SPACE, ascii_lower, let, packed, read_documents, stored, unpacked
from commonground.session import run_folder

MIN_CHARS = 10
BATCHES = 4
FANOUT = 3


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and the case of A-Z do not count."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


class LineRuns:
    """Levelled, sorted runs of line hashes under ``folder``.

    Runs are only ever added or merged into new ones, so a failed task is
    simply repeated. The driver holds the list of run paths, nothing else.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def read(self) -> DataFrame | None:
        """Every hash seen so far, or None before the first batch."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, hashes: DataFrame) -> None:
        """Adds hashes that no run holds yet as a new run, then compacts full levels."""
        self._put(0, hashes)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in self.levels[level]])
            self.levels[level] = []
            level += 1
            self._put(level, merged)

    def _put(self, level: int, hashes: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = f"{self.folder}/level={level}-run={self._written}"
        self._written += 1
        hashes.select("h1", "h2").repartitionByRange("h1").sortWithinPartitions("h1", "h2").write.parquet(path)
        self.levels[level].append(path)


def repeated_lines(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """(doc_id, pos) of the lines of one batch that an earlier document holds.

    ``lines`` has doc_id, pos, h1, h2. Earlier means in an earlier batch, or in
    this one with a smaller id. Adds the batch's new lines to ``runs``.
    """
    lines = stored(lines)
    keys = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    seen = runs.read()
    if seen is None:
        keys = keys.withColumn("seen", F.lit(None).cast("boolean"))
    else:
        keys = keys.join(seen.withColumn("seen", F.lit(True)), ["h1", "h2"], "left")
    keys = stored(keys)
    runs.add(keys.where(F.col("seen").isNull()))
    repeated = keys.where(F.col("seen").isNotNull() | (F.col("first_doc") < F.col("last_doc")))
    return lines.join(repeated, ["h1", "h2"]).where(F.col("seen").isNotNull() | (F.col("doc_id") > F.col("first_doc"))).select("doc_id", "pos")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = BATCHES, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` reduced to its first-seen lines, plus n_lines and n_dropped.

    A line of at least ``min_chars`` characters (without white space at its
    ends) that occurs in several documents stays only in the one with the
    smallest id, there as often as it occurs. Shorter lines always stay. A
    null text counts as one empty line and comes back empty. Rows without an
    id take no part and keep their text; rows that share an id are one
    document. Existing columns named n_lines or n_dropped are replaced.

    Documents are added in id order, ``batches`` ranges of about equal size.
    """
    spark = docs.sparkSession
    bounds = _bounds(docs, doc_id, batches)
    runs = LineRuns(spark, run_folder(spark, "line-runs"))
    found = []
    for low, high in bounds:
        own = docs.where(F.col(doc_id).between(low, high))
        lines = (
            own.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("pos", "line"))
            .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"))
        )
        found.append(repeated_lines(lines, runs))
    split = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    counted = docs.drop("n_lines", "n_dropped")
    if not found:
        return counted.withColumns({text: F.coalesce(F.col(text), F.lit("")), "n_lines": F.size(split).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")})
    dropped = reduce(DataFrame.unionByName, found).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("pos").alias("_drop"))

    def rest(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_drop"))
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")

    none = F.col("_drop").isNull()
    split = F.split(F.coalesce(F.col("row")[text], F.lit("")), "\n")
    left = F.when(none, F.coalesce(F.col("row")[text], F.lit(""))).otherwise(let(split, rest))
    return packed(counted).join(dropped, F.col("row")[doc_id] == F.col("_id"), "left").select(
        *unpacked(counted.columns, {text: left}), F.size(split).cast("bigint").alias("n_lines"), F.when(none, 0).otherwise(F.size("_drop")).cast("bigint").alias("n_dropped")
    )


def _bounds(docs: DataFrame, doc_id: str, batches: int) -> list[tuple[int, int]]:
    """Closed id ranges that split the documents into about equal batches; none for a table without ids."""
    cuts = [i / batches for i in range(1, batches)]
    row = docs.agg(F.min(doc_id), F.max(doc_id), F.percentile_approx(doc_id, cuts or [0.5], 10_000)).first()
    if row[0] is None:
        return []
    edges = sorted({row[0] - 1, row[1], *(row[2] if cuts else [])})
    return [(a + 1, b) for a, b in zip(edges, edges[1:], strict=False)]


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line de-duplication leaves of every document: line counts and a digest of the rest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same result by comparing whole lines.
LINE_DEDUP_SQL = """
WITH l AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), k AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM l
), j AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM k
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM j GROUP BY doc_id
"""
