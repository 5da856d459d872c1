"""Ingest jobs over the raw dump lines (dump_file, line_number, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commonground.operators import overlap as O
from commonground.schema import COMMENT_SCHEMA, INGEST_COLUMNS, OVERLAP_COLUMNS
from commonground.session import run_folder
from commonground.sources import jsonlines as J
from commonground.sources.dumpfiles import read_dump_files, write_dump_files
from commonground.sources.folders import replace_folder
from commonground.sources.sinks import read_parquet, save_parquet, write_parquet
from commonground.sources.tables import read_comment_lines

INGEST_SCHEMA = T.StructType(
    list(COMMENT_SCHEMA.fields)
    + [
        T.StructField("dump_month", T.StringType(), True),
        T.StructField("dump_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("dump_month", T.StringType(), True),
    ]
)

# DuckDB text of "trimmed of spaces and tabs, exactly one JSON object".
_DUCK_VALID = "(json_valid(trim(line, ' \t')) AND starts_with(trim(line, ' \t'), '{'))"


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permissive read of the dump lines: key columns, or the raw text as corrupt_record."""
    return J.scan_key_columns(read_comment_lines(spark, data_dir))


JSON_SCAN_SQL = f"""
SELECT dump_file, line_number,
  CASE WHEN {_DUCK_VALID} AND json_type(trim(line, ' \t'), '$.author') = 'VARCHAR'
       THEN json_extract_string(trim(line, ' \t'), '$.author') END AS author,
  CASE WHEN {_DUCK_VALID} AND json_type(trim(line, ' \t'), '$.subreddit') = 'VARCHAR'
       THEN json_extract_string(trim(line, ' \t'), '$.subreddit') END AS subreddit,
  CASE WHEN {_DUCK_VALID} AND json_type(trim(line, ' \t'), '$.subreddit_id') = 'VARCHAR'
       THEN json_extract_string(trim(line, ' \t'), '$.subreddit_id') END AS subreddit_id,
  CASE WHEN NOT {_DUCK_VALID} THEN line END AS corrupt_record
FROM comment_lines WHERE length(line) > 0
"""


def dump_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that cannot be ingested, with reason 'empty' or 'malformed'."""
    return J.quarantined_lines(read_comment_lines(spark, data_dir))


DUMP_LINE_QUARANTINE_SQL = f"""
SELECT dump_file, line_number, line,
       CASE WHEN trim(line, ' \t') = '' THEN 'empty' ELSE 'malformed' END AS reason
FROM comment_lines WHERE NOT {_DUCK_VALID}
"""


def dump_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema drift: per dump month, which keys valid lines carry and with which JSON types."""
    return J.key_inventory(spark, read_comment_lines(spark, data_dir))


DUMP_KEY_INVENTORY_SQL = f"""
WITH v AS (
  SELECT regexp_extract(dump_file, '(\\d{{4}}-\\d{{2}})', 1) AS dump_month, trim(line, ' \t') AS j
  FROM comment_lines WHERE {_DUCK_VALID}),
k AS (SELECT dump_month, j, unnest(json_keys(j)) AS key_name FROM v),
t AS (
  SELECT dump_month, key_name,
    CASE json_type(j, '$."' || key_name || '"')
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS jt
  FROM k)
SELECT dump_month, key_name, count(*) AS lines, list_sort(list(DISTINCT jt)) AS json_types
FROM t GROUP BY dump_month, key_name
"""


def late_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments found in a later month's dump than the month they were posted."""
    return J.late_lines(read_comment_lines(spark, data_dir))


LATE_DUMP_LINES_SQL = f"""
WITH v AS (
  SELECT dump_file, line_number, trim(line, ' \t') AS j,
         regexp_extract(dump_file, '(\\d{{4}}-\\d{{2}})', 1) AS dump_month
  FROM comment_lines WHERE {_DUCK_VALID}),
c AS (
  SELECT dump_file, line_number, dump_month,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.created_utc') AS BIGINT)
         WHEN json_type(j, '$.created_utc') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.created_utc'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(j, '$.created_utc') AS BIGINT) END AS created_utc
  FROM v)
SELECT dump_file, line_number, id, strftime(epoch_ms(created_utc * 1000), '%Y-%m') AS created_month, dump_month
FROM c WHERE id IS NOT NULL AND created_utc IS NOT NULL
  AND dump_month > strftime(epoch_ms(created_utc * 1000), '%Y-%m')
"""


def _replace_months(rows: DataFrame, path: str, months: list[str]) -> None:
    """Writes ``rows`` by dump month and empties those of ``months`` that have none."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dump_month").parquet(path)
    filled = {r[0] for r in rows.select("dump_month").distinct().collect()}
    for month in set(months) - filled:
        rows.drop("dump_month").limit(0).write.mode("overwrite").parquet(f"{path}/dump_month={month}")


def ingest_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Writes typed comments and quarantined lines, both partitioned by dump month.

    Rerunning a month replaces only that month's folders, also where the month
    has no such rows any more, and a rerun after a stop rewrites the same
    content. Lines are read and parsed once, into a staging table split by
    month and validity: each of the two tables reads its own part of it, and
    looking months up reads no rows. Returns the stored table.
    """
    parsed = J.parsed_lines(lines).withColumn("valid", F.col("comment").isNotNull())
    staging = run_folder(spark, "parsed_lines")
    write_parquet(parsed, staging, partition_by=("valid", "dump_month"))
    staged = read_parquet(spark, staging, parsed.schema)
    months = [r[0] for r in staged.select("dump_month").distinct().collect() if r[0]]  # one per monthly dump
    good = staged.where("valid").select("comment.*", "dump_month", "dump_file", "line_number").select(*INGEST_COLUMNS)
    bad = staged.where("NOT valid").select("dump_file", "line_number", "line", "reason", "dump_month")
    for rows, path in ((good, table), (bad, quarantine)):
        replace_folder(spark, path, lambda to, rows=rows: _replace_months(rows, to, months))
    return read_parquet(spark, table, INGEST_SCHEMA).select(*INGEST_COLUMNS)


def archive_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Turns the raw dump lines into the typed comment table (plus a quarantine folder)."""
    root = out or run_folder(spark, "archive_ingest")
    return ingest_lines(spark, read_comment_lines(spark, data_dir), f"{root}/comments.parquet", f"{root}/quarantine.parquet")


def _duck_string(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END AS {name}"


def _duck_bigint(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{name}') AS BIGINT) "
        f"WHEN json_type(j, '$.{name}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{name}'), '[0-9]+') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS BIGINT) END AS {name}"
    )


def _duck_boolean(name: str) -> str:
    numeric = (
        f" WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN true" if name in J.NUMERIC_TRUE_FIELDS else ""
    )
    return f"CASE WHEN json_type(j, '$.{name}') = 'BOOLEAN' THEN CAST(json_extract(j, '$.{name}') AS BOOLEAN){numeric} END AS {name}"


def _duck_typed(name: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.StringType):
        return _duck_string(name)
    if isinstance(data_type, T.LongType):
        return _duck_bigint(name)
    return _duck_boolean(name)


ARCHIVE_INGEST_SQL = (
    "WITH v AS (SELECT dump_file, line_number, trim(line, ' \t') AS j FROM comment_lines WHERE "
    + _DUCK_VALID
    + ")\nSELECT "
    + ",\n       ".join(_duck_typed(f.name, f.dataType) for f in COMMENT_SCHEMA.fields)
    + ",\n       regexp_extract(dump_file, '(\\d{4}-\\d{2})', 1) AS dump_month, dump_file, line_number FROM v"
)


def overlap_run(
    spark: SparkSession,
    data_dir: str,
    month: str = "2010-04",
    threshold: int = 3,
    fraction: float = 1.0,
    out: str | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """One month's dump lines to a stored overlap: parse, compute, write, report.

    Malformed lines yield nothing and never stop the run. The pair rows are
    written as a Parquet folder that a rerun replaces; the returned row
    counts what was written. ``lines`` takes the place of the stored dump lines.
    """
    lines = (read_comment_lines(spark, data_dir) if lines is None else lines).where(F.col("dump_file").startswith(f"comments_{month}_"))
    parsed = J.with_parsed(lines).where(F.col("_valid"))
    rows = parsed.select(
        J.string_value("id").alias("id"),
        J.string_value("author").alias("author"),
        J.string_value("subreddit").alias("subreddit"),
    )
    path = out or run_folder(spark, f"overlap_run/{month}")
    write_parquet(O.community_overlap(rows, threshold, fraction), path)
    stored = read_parquet(spark, path).select(*OVERLAP_COLUMNS)
    return stored.agg(F.count(F.lit(1)).alias("result_rows")).select(
        F.lit(month).alias("month"), F.lit(threshold).cast("int").alias("threshold"), "result_rows"
    )


OVERLAP_RUN_SQL = f"""
WITH v AS (SELECT trim(line, ' \t') AS j FROM comment_lines
           WHERE starts_with(dump_file, 'comments_2010-04_') AND {_DUCK_VALID}),
kept AS (
  SELECT CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END AS author,
         CASE WHEN json_type(j, '$.subreddit') = 'VARCHAR' THEN json_extract_string(j, '$.subreddit') END AS subreddit
  FROM v),
k2 AS (SELECT * FROM kept WHERE subreddit IS NOT NULL),
active AS (SELECT author FROM k2 WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3),
member AS (SELECT DISTINCT author, subreddit FROM k2 WHERE author IN (SELECT author FROM active)),
pairs AS (SELECT a.subreddit, b.subreddit FROM member a JOIN member b ON a.author = b.author AND a.subreddit < b.subreddit
          GROUP BY a.subreddit, b.subreddit)
SELECT '2010-04' AS month, CAST(3 AS INTEGER) AS threshold, count(*) AS result_rows FROM pairs
"""


def dump_files_overlap(spark: SparkSession, data_dir: str, threshold: int = 3, out: str | None = None) -> DataFrame:
    """From dump files to the overlap in one run.

    The stored dump lines are laid out as the monthly .zst files they came in.
    Those files are read, their comments stored as a typed table, and the
    overlap computed from that table is stored beside it. Given the same ``out``, a rerun replaces all three.
    """
    root = out or run_folder(spark, "dump_files_overlap")
    write_dump_files(read_comment_lines(spark, data_dir), f"{root}/dumps")
    return files_overlap(spark, f"{root}/dumps/*.zst", root, threshold)


def files_overlap(spark: SparkSession, files: str, out: str, threshold: int = 3) -> DataFrame:
    """Reads the dump files that match ``files``; stores their comments and the overlap under ``out`` and returns the latter."""
    comments = ingest_lines(spark, read_dump_files(spark, files), f"{out}/comments.parquet", f"{out}/quarantine.parquet")
    return save_parquet(spark, O.community_overlap(comments, threshold), f"{out}/overlap.parquet").select(*OVERLAP_COLUMNS)


DUMP_FILES_OVERLAP_SQL = f"""
WITH v AS (SELECT trim(line, ' \t') AS j FROM comment_lines WHERE {_DUCK_VALID}),
kept AS (
  SELECT CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END AS author,
         json_extract_string(j, '$.subreddit') AS subreddit
  FROM v WHERE json_type(j, '$.subreddit') = 'VARCHAR'),
sizes AS (SELECT subreddit, count(*) AS n FROM kept GROUP BY subreddit),
active AS (SELECT author FROM kept WHERE author IS NOT NULL GROUP BY author HAVING count(*) > 3),
member AS (SELECT DISTINCT author, subreddit FROM kept WHERE author IN (SELECT author FROM active)),
pairs AS (
  SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared_authors
  FROM member a JOIN member b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY a.subreddit, b.subreddit)
SELECT p.*, sa.n AS comments_a, sb.n AS comments_b
FROM pairs p JOIN sizes sa ON sa.subreddit = community_a JOIN sizes sb ON sb.subreddit = community_b
"""
