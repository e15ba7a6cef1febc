"""Declared schemas of the social-network tables.

Schemas are never inferred: every reader passes one of these, so a file with a
bad value in a used column fails instead of silently changing type.
"""

from pyspark.sql import types as T

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("hobby", T.StringType()),
    ]
)

FRIENDSHIPS_SCHEMA = T.StructType(
    [
        T.StructField("rel_id", T.LongType()),
        T.StructField("person_a", T.LongType()),
        T.StructField("person_b", T.LongType()),
        # yymmdd without century; kept as text because a two-digit year
        # cannot be parsed without a pivot rule (see functions.dates).
        T.StructField("since", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# The five delimited columns of an access record, in file order.
ACCESS_LOG_CSV_SCHEMA = T.StructType(
    [
        T.StructField("access_id", T.LongType()),
        T.StructField("by_who", T.LongType()),
        T.StructField("what_page", T.LongType()),
        T.StructField("access_type", T.StringType()),
        T.StructField("access_time", T.LongType()),
    ]
)

# The stored log also carries the arrival moment of each record.
ACCESS_LOG_SCHEMA = T.StructType(
    ACCESS_LOG_CSV_SCHEMA.fields
    + [T.StructField("received_at", T.TimestampNTZType())]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

NATIONALITY_LIST_SCHEMA = T.StructType([T.StructField("nationality", T.StringType())])

HOBBY_LIST_SCHEMA = T.StructType(
    [
        T.StructField("hobby_name", T.StringType()),
        T.StructField("hobby_type", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "profiles": PROFILES_SCHEMA,
    "friendships": FRIENDSHIPS_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "nationality_list": NATIONALITY_LIST_SCHEMA,
    "hobby_list": HOBBY_LIST_SCHEMA,
}

# Delimited-file layout of each base table (no received_at in CSV uploads).
CSV_SCHEMAS = {
    "profiles": PROFILES_SCHEMA,
    "friendships": FRIENDSHIPS_SCHEMA,
    "access_log": ACCESS_LOG_CSV_SCHEMA,
}
