"""Parsing raw dump lines into typed comments, JVM-side.

A line is *valid* when its text, trimmed of spaces and tabs, is exactly one
JSON object. Spark's ``try_parse_json`` reads the first JSON value of a text
and ignores whatever follows it, so validity adds a structural check: with
string literals removed, the text must end in ``}`` and its brackets must
close for the first time at the very end. Both checks are regular
expressions plus, only for nested objects, a small fold over the bracket
characters; no line ever goes through Python.

Values are typed from the parsed variant, so a JSON string "12" and a JSON
number 12 stay distinguishable:

* string columns take JSON strings, else null;
* bigint columns take JSON integers or strings of decimal digits, else null;
* boolean columns take true/false; ``edited`` given as a number means true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commonground.functions.columns import month_of
from commonground.schema import COMMENT_FIELDS, INGEST_COLUMNS

_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NOT_BRACKET = r"[^\[\]{}]"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_MONTH_IN_FILE = r"(\d{4}-\d{2})"
# A struct of variants takes the last value of a repeated key, where a variant of the whole object refuses the line.
_KNOWN_KEYS = ", ".join(f"{name} variant" for name, _ in COMMENT_FIELDS)
_STRICT = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Booleans that may arrive as an epoch number; a number then means true.
NUMERIC_TRUE_FIELDS = ("edited",)


def trimmed_text(line: str | Column = "line") -> Column:
    """The line trimmed of spaces and tabs at both ends."""
    col = F.col(line) if isinstance(line, str) else line
    return F.btrim(col, F.lit(" \t"))


def _brackets_close_once(brackets: Column) -> Column:
    depth = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["z"] + F.when(acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1) == 0, 1).otherwise(0)).alias("z"),
        ),
    )
    return (depth["d"] == 0) & (depth["z"] == 1)


def _object_with_repeated_keys(text: Column) -> Column:
    """Variant of an object that repeats keys, with the last value of each comment key; null if ``text`` is not JSON."""
    found = F.from_json(text, f"{_KNOWN_KEYS}, _corrupt string", _STRICT)
    return F.when(found["_corrupt"].isNull(), F.try_parse_json(F.to_json(found)))


def with_parsed(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``_text`` (trimmed), ``_v`` (variant of the object) and ``_valid``.

    Of a repeated key the last value counts; ``_v`` then has the keys of a
    comment only.
    """
    text = trimmed_text(line)
    parsed = lines.withColumn("_text", text).withColumn("_v", F.coalesce(F.try_parse_json("_text"), _object_with_repeated_keys(F.col("_text"))))
    shape = F.regexp_replace(F.col("_text"), _STRING_LITERAL, "")
    brackets = F.regexp_replace(shape, _NOT_BRACKET, "")
    valid = (
        F.col("_v").isNotNull()
        & F.col("_text").startswith("{")
        & F.rtrim(shape).endswith("}")
        & F.when(brackets == "{}", F.lit(True)).otherwise(_brackets_close_once(brackets))
    )
    return parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))


def _field(name: str) -> Column:
    return F.variant_get(F.col("_v"), f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string."""
    s = F.schema_of_variant(value)
    return (
        F.when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def string_value(name: str) -> Column:
    v = _field(name)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def bigint_value(name: str) -> Column:
    v = _field(name)
    kind = F.schema_of_variant(v)
    text = F.variant_get(v, "$", "string")
    return F.when(kind == "BIGINT", F.variant_get(v, "$", "bigint")).when(
        (kind == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")
    )


def boolean_value(name: str) -> Column:
    v = _field(name)
    kind = F.schema_of_variant(v)
    out = F.when(kind == "BOOLEAN", F.variant_get(v, "$", "boolean"))
    if name in NUMERIC_TRUE_FIELDS:
        out = out.when(kind.rlike(_NUMBER_TYPES), F.lit(True))
    return out


def typed_value(name: str, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return string_value(name)
    if isinstance(data_type, T.LongType):
        return bigint_value(name)
    if isinstance(data_type, T.BooleanType):
        return boolean_value(name)
    raise TypeError(f"no JSON rule for {data_type}")


def dump_month(dump_file: str | Column = "dump_file") -> Column:
    """The YYYY-MM month in a dump file name such as comments_2010-04_s000.jsonl."""
    col = F.col(dump_file) if isinstance(dump_file, str) else dump_file
    return F.nullif(F.regexp_extract(col, _MONTH_IN_FILE, 1), F.lit(""))


def _typed_columns() -> list[Column]:
    return [typed_value(n, t).alias(n) for n, t in COMMENT_FIELDS]


def _reason() -> Column:
    return F.when(F.col("_text") == "", "empty").otherwise("malformed")


def typed_comments(lines: DataFrame) -> DataFrame:
    """Valid lines as typed comment rows with dump_month, dump_file, line_number."""
    parsed = with_parsed(lines).where(F.col("_valid"))
    return parsed.select(*_typed_columns(), dump_month().alias("dump_month"), "dump_file", "line_number").select(*INGEST_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, with reason 'empty' or 'malformed'."""
    parsed = with_parsed(lines).where(~F.col("_valid"))
    return parsed.select("dump_file", "line_number", "line", _reason().alias("reason"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line once: ``comment`` if it is valid, else ``reason`` and the ``line`` itself, with its place."""
    ok = F.col("_valid")
    return with_parsed(lines).select(
        dump_month().alias("dump_month"),
        "dump_file",
        "line_number",
        F.when(ok, F.struct(*_typed_columns())).alias("comment"),
        F.when(~ok, F.col("line")).alias("line"),
        F.when(~ok, _reason()).alias("reason"),
    )


def scan_key_columns(lines: DataFrame) -> DataFrame:
    """Permissive read: key columns per non-empty line, bad lines kept as corrupt_record."""
    parsed = with_parsed(lines.where(F.length("line") > 0))
    ok = F.col("_valid")
    return parsed.select(
        "dump_file",
        "line_number",
        F.when(ok, string_value("author")).alias("author"),
        F.when(ok, string_value("subreddit")).alias("subreddit"),
        F.when(ok, string_value("subreddit_id")).alias("subreddit_id"),
        F.when(~ok, F.col("line")).alias("corrupt_record"),
    )


def key_inventory(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per dump month and top-level key: valid lines having it and its JSON types."""
    parsed = with_parsed(lines).where(F.col("_valid")).select(
        dump_month().alias("dump_month"), "dump_file", "line_number", "_v"
    )
    keys = parsed.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    return (
        keys.select("dump_month", F.col("key").alias("key_name"), json_type(F.col("value")).alias("json_type"))
        .groupBy("dump_month", "key_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_set("json_type")).alias("json_types"))
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Valid lines whose dump month is later than the UTC month they were posted in."""
    parsed = with_parsed(lines).where(F.col("_valid"))
    rows = parsed.select(
        "dump_file",
        "line_number",
        string_value("id").alias("id"),
        bigint_value("created_utc").alias("created_utc"),
        dump_month().alias("dump_month"),
    ).where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
    rows = rows.withColumn("created_month", month_of("created_utc"))
    return rows.where(F.col("dump_month") > F.col("created_month")).select(
        "dump_file", "line_number", "id", "created_month", "dump_month"
    )
