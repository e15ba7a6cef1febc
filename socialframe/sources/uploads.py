"""Parsing raw uploaded CSV lines against a base table's schema.

Uploads arrive as one row per raw line (file name, line number, text). Each
line is cleaned, split into fields with CSV quoting, checked against its
target table, and either typed into the table's columns or given the first
reason it fails. Everything runs as column expressions (regex split, typed
``try_cast``), so parsing is vectorised JVM work spread over the line
partitions; nothing is parsed row-at-a-time in Python.

Rules, in the order they are applied:

1. Drop one leading byte-order mark and one trailing carriage return. A line
   that is then empty is skipped (neither a row nor a failure).
2. Split on commas. A field wholly inside double quotes loses them, may hold
   commas, and a doubled quote inside it stands for one quote. Any other
   field is kept exactly, spaces included.
3. ``field_count``: the line must have exactly the table's five fields.
4. ``missing_value``: a required integer field is empty.
5. ``bad_number``: an integer field that is present is not an optional minus
   followed by digits, or does not fit its type (64 or 32 bits).

Empty fields become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialframe.schemas import CSV_SCHEMAS

# Integer fields per table: (column, required, Spark type).
INTEGER_FIELDS = {
    "profiles": [("id", True, "bigint"), ("country_code", False, "int")],
    "friendships": [
        ("rel_id", True, "bigint"),
        ("person_a", True, "bigint"),
        ("person_b", True, "bigint"),
    ],
    "access_log": [
        ("access_id", True, "bigint"),
        ("by_who", True, "bigint"),
        ("what_page", False, "bigint"),
        ("access_time", False, "bigint"),
    ],
}

# One field after a separating comma: a fully quoted value (doubled quotes
# allowed) that ends at a comma or the end of the line, else plain text.
# Possessive repeats keep long quoted fields from exhausting the stack.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_QUOTED = r'(?s)^"(.*)"\z'
_INTEGER = r"^-?[0-9]+\z"


def target_table(file_name: Column) -> Column:
    """The table an uploaded file is for: its name before the first ``-``."""
    return F.substring_index(file_name, "-", 1)


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^﻿", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """CSV fields of a cleaned line as an array of strings, quotes removed."""
    # A leading comma makes every field start with a consumed separator, so
    # no match is empty and an empty first field is not skipped.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def parse_upload_lines(upload_lines: DataFrame, table: str, select_by: str = "prefix") -> DataFrame:
    """Parse the uploaded lines of one target table.

    Returns one row per non-blank line of the table's files with the typed
    table columns (null where the line fails), ``line_id``, ``file_name``,
    ``line_no`` and ``reason`` (null for a valid line, else the first failing
    rule). ``select_by`` picks the files: ``"prefix"`` takes names whose part
    before the first ``-`` is the table, ``"startswith"`` names starting with it.
    """
    schema = CSV_SCHEMAS[table]
    if select_by == "prefix":
        chosen = target_table(F.col("file_name")) == F.lit(table)
    elif select_by == "startswith":
        chosen = F.col("file_name").startswith(table)
    else:
        raise ValueError(select_by)
    lines = (
        upload_lines.where(chosen)
        .select("line_id", "file_name", "line_no", clean_line(F.col("line")).alias("text"))
        .where(F.col("text") != F.lit(""))
        .select("line_id", "file_name", "line_no", split_fields(F.col("text")).alias("fields"))
    )
    names = [f.name for f in schema.fields]
    raw = {name: F.nullif(F.get(F.col("fields"), i), F.lit("")) for i, name in enumerate(names)}

    missing = F.lit(False)
    bad = F.lit(False)
    for name, required, _type in INTEGER_FIELDS[table]:
        if required:
            missing = missing | raw[name].isNull()
        value_ok = raw[name].rlike(_INTEGER) & raw[name].try_cast(_type).isNotNull()
        bad = bad | (raw[name].isNotNull() & ~value_ok)
    reason = (
        F.when(F.size("fields") != len(names), F.lit("field_count"))
        .when(missing, F.lit("missing_value"))
        .when(bad, F.lit("bad_number"))
    )
    typed = []
    for field in schema.fields:
        c = raw[field.name]
        if field.dataType.typeName() != "string":
            c = c.try_cast(field.dataType)
        typed.append(F.when(reason.isNull(), c).alias(field.name))
    return lines.select(*typed, "line_id", "file_name", "line_no", reason.alias("reason"))


def load_upload(
    upload_lines: DataFrame, table: str, target_path: str, quarantine_path: str,
    staging_path: str, select_by: str = "prefix",
) -> DataFrame:
    """Parse one table's uploads, append valid rows and quarantine bad lines.

    The lines are parsed once into ``staging_path``; valid rows are then
    appended to the table at ``target_path`` and failures (file, line number,
    reason and the raw line id) to the quarantine table. Returns the valid
    rows with their ``file_name`` and ``line_no``. ``select_by`` picks the files as
    in ``parse_upload_lines``.
    """
    parsed = parse_upload_lines(upload_lines, table, select_by)
    parsed.write.mode("errorifexists").parquet(staging_path)
    staged = upload_lines.sparkSession.read.parquet(staging_path)
    names = [f.name for f in CSV_SCHEMAS[table].fields]
    valid = staged.where(F.col("reason").isNull())
    valid.select(*names).write.mode("append").parquet(target_path)
    (
        staged.where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "reason")
        .write.mode("append")
        .parquet(quarantine_path)
    )
    return valid.select(*names, "file_name", "line_no")
