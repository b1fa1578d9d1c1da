"""Case-insensitive left outer equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import upper_key


def left_join_ignore_case(left: DataFrame, right: DataFrame,
                          keys: list[tuple[str, str]], right_columns: list[str]) -> DataFrame:
    """Left outer join on upper-cased text keys; NULL never matches.

    Every matching right row gives one output row; unmatched left rows keep NULL right
    columns. The right side is pruned to its keys and ``right_columns`` before the shuffle,
    and its part of each task is hashed. The left rows stream past it unsorted, so a popular
    song takes no memory for its plays, and adaptive execution splits skewed left partitions.
    """
    lkeys = [f"_lk{i}" for i in range(len(keys))]
    rkeys = [f"_rk{i}" for i in range(len(keys))]
    lhs = left.select("*", *[upper_key(a).alias(k) for (a, _), k in zip(keys, lkeys)])
    rhs = right.select(*[upper_key(b).alias(k) for (_, b), k in zip(keys, rkeys)],
                       *[F.col(c).alias(c) for c in right_columns])
    for k in rkeys:
        rhs = rhs.where(F.col(k).isNotNull())
    cond = [lhs[a] == rhs[b] for a, b in zip(lkeys, rkeys)]
    joined = lhs.join(rhs.hint("shuffle_hash"), cond, "left")
    return joined.select(*[lhs[c] for c in left.columns], *[rhs[c] for c in right_columns])
