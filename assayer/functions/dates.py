"""Sale-date parsing.

A delivered date counts only when, after trimming white space, it reads 'YYYY-MM-DD' and
names a real calendar day; anything else (NULL, empty, another layout, '2017-02-30')
is treated as no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_date(c: Column | str) -> Column:
    """The sale date as DATE, or NULL when the text is not a real 'YYYY-MM-DD' day."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )


def date_sort_key(c: Column | str) -> Column:
    """Days since the epoch of a valid date, NULL otherwise (an orderable, fixed-width key)."""
    return F.unix_date(valid_date(c))
