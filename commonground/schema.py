"""Declared schemas of the comment archive, so no job ever infers one."""

from pyspark.sql import types as T

# The 20 keys of a comment record, in archive column order.
COMMENT_FIELDS = [
    ("id", T.StringType()),
    ("author", T.StringType()),
    ("author_flair_css_class", T.StringType()),
    ("author_flair_text", T.StringType()),
    ("body", T.StringType()),
    ("can_gild", T.BooleanType()),
    ("controversiality", T.LongType()),
    ("created_utc", T.LongType()),
    ("distinguished", T.StringType()),
    ("edited", T.BooleanType()),
    ("gilded", T.LongType()),
    ("is_submitter", T.BooleanType()),
    ("link_id", T.StringType()),
    ("parent_id", T.StringType()),
    ("permalink", T.StringType()),
    ("retrieved_on", T.LongType()),
    ("score", T.LongType()),
    ("stickied", T.BooleanType()),
    ("subreddit", T.StringType()),
    ("subreddit_id", T.StringType()),
]

COMMENT_COLUMNS = [name for name, _ in COMMENT_FIELDS]

COMMENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in COMMENT_FIELDS])

UPDATE_SCHEMA = T.StructType(
    [T.StructField("update_seq", T.LongType(), True)] + list(COMMENT_SCHEMA.fields)
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("subreddit_id", T.StringType(), True),
        T.StructField("subreddit", T.StringType(), True),
        T.StructField("created_utc", T.LongType(), True),
        T.StructField("over18", T.BooleanType(), True),
        T.StructField("subscribers", T.LongType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

# Columns of an ingested comment table: the record plus where it came from.
INGEST_COLUMNS = COMMENT_COLUMNS + ["dump_month", "dump_file", "line_number"]

OVERLAP_COLUMNS = ["community_a", "community_b", "shared_authors", "comments_a", "comments_b"]
