"""Regular-expression helpers over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regexp_instr(source: Column, pattern: str, position: int = 1, occurrence: int = 1,
                 flags: str = "") -> Column:
    """1-based position where the ``occurrence``-th match starts, 0 when none.

    The search starts at ``position``.  ``flags`` are inline Java regex flags
    such as ``'i'``.  A later occurrence is located by the length of the text
    that precedes it once the earlier matches are consumed.
    """
    if position < 1 or occurrence < 1:
        raise ValueError("position and occurrence are 1-based")
    tail = F.substring(source, position, 2_147_483_647) if position > 1 else source
    inline = f"(?{flags})" if flags else ""
    if occurrence == 1:
        found = F.regexp_instr(tail, F.lit(inline + pattern))
    else:
        # Text before the n-th match: n-1 matches consumed lazily, then the shortest gap.
        skip = f"(?:.*?(?:{pattern})){{{occurrence - 1}}}"
        before = F.regexp_extract(tail, f"(?s){inline}^({skip}.*?)(?:{pattern})", 1)
        exists = tail.rlike(f"(?s){inline}^(?:.*?(?:{pattern})){{{occurrence}}}")
        found = F.when(exists, F.length(before) + 1).otherwise(F.lit(0))
    return F.when(found > 0, found + F.lit(position - 1)).otherwise(F.when(source.isNotNull(), F.lit(0)))
