"""socialframe: social-network analytics on Spark DataFrames.

The library works over three tables of a small social network -- member
profiles, undirected friendship records and a log of page accesses -- plus the
raw CSV lines they are uploaded as and two lookup lists. Every function takes
DataFrames (or a SparkSession and paths) and returns a lazy DataFrame, so the
whole job is planned by Catalyst and runs distributed; only writers trigger
actions.

Subpackages:

* ``functions``  -- column expressions (event time, normalisation, formats)
* ``operators``  -- reusable relational, sketch and graph operators
* ``sources``    -- table loading, delimited-file readers/writers, upload parsing
* ``plans``      -- the reports and analytic jobs built from the operators
* ``streaming``  -- Structured Streaming jobs over the access log
"""

from socialframe.schemas import (
    ACCESS_LOG_SCHEMA,
    FRIENDSHIPS_SCHEMA,
    PROFILES_SCHEMA,
    TABLE_SCHEMAS,
)
from socialframe.session import configure, scratch_dir
from socialframe.tables import load_table, load_tables

__all__ = [
    "ACCESS_LOG_SCHEMA",
    "FRIENDSHIPS_SCHEMA",
    "PROFILES_SCHEMA",
    "TABLE_SCHEMAS",
    "configure",
    "scratch_dir",
    "load_table",
    "load_tables",
]
