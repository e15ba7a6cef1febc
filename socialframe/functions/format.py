"""Text layouts of report fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def access_summary_line(total="total_accesses", distinct="distinct_pages") -> Column:
    """``Total: <t> , Distinct: <d>`` -- note the space before the comma."""
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(distinct) if isinstance(distinct, str) else distinct
    return F.format_string("Total: %d , Distinct: %d", t, d)
