"""Airport-code normalisation.

Some rows spell an airport by its city-group code. Jobs map those to the main
airport before grouping, so that searches for the same trip land in one group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# City-group code -> main airport code, matched exactly (case and spaces count).
CITY_ALIASES = {"SHS_C": "SHA", "BJS_C": "PEK", "CQS_C": "CKG"}


def normalize_code(col: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Replace a city-group code by its airport; other values, nulls included, pass through.

    The mapping is a CASE expression, so it stays inside whole-stage codegen.
    Applying it twice equals applying it once, because no target is itself an alias.
    """
    c = F.col(col) if isinstance(col, str) else col
    mapping = CITY_ALIASES if aliases is None else aliases
    if not mapping:
        return c
    items = list(mapping.items())
    first = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    expr = reduce(lambda acc, kv: acc.when(c == F.lit(kv[0]), F.lit(kv[1])), items[1:], first)
    return expr.otherwise(c)
