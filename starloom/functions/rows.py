"""Row-level expressions over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, struct, to_json


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def row_hash(cols: Sequence[str], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the columns. ``xxhash64`` alone skips nulls."""
    null_hash_expr = " ^ ".join(
        f"IF(`{name}` IS NULL, xxhash64({index}), 0L)"
        for index, name in enumerate(cols)
    )
    return expr(f"xxhash64({seed}, {null_hash_expr}, `{'`, `'.join(cols)}`)")


def fingerprint(cols: Sequence[str], into: tuple[str, str]) -> dict[str, Column]:
    """Compute a 128-bit fingerprint of the columns, so they can be compared without shuffling text.

    The probability of any collision among a trillion distinct values is about one in 10^15. The fingerprint is
    returned as two integer columns, named by ``into``, because Spark sorts those much faster than a struct.
    """
    return {name: row_hash(cols, seed) for seed, name in enumerate(into)}


def row_json(cols: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object, with ISO 8601 timestamps at microsecond precision."""
    return to_json(
        struct(*cols), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
