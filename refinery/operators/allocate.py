"""Running totals and the capped allocation of a group limit in key order.

The reference shape of this computation is a window over (group, flag) ordered by client
number. One client group can hold a large share of all rows, and a window partition runs
in one task, so that form does not scale. Here the same numbers come from bounded steps:

1. rows are pre-aggregated per tie, i.e. per (partition keys, order key): a hash aggregate
   with map-side combine, so a hot group's rows are summed before they are shuffled;
2. ties are cut into blocks of ``2**block_bits`` consecutive integer order keys, so a block
   holds at most that many ties whatever the data; a window inside each block gives the
   running sum before each tie within its block;
3. block totals get their own running sum per partition; with a 32-bit order key there
   are at most ``2**(32 - block_bits)`` blocks per partition, again a hard bound;
4. the two offsets are added and joined back to the rows on their tie key.

Every window therefore sees a bounded number of rows, and the joins are ordinary
shuffle joins that adaptive execution can split when a single tie is hot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery import CAP

BLOCK_BITS = 16
# What amounts are summed as, so that a total of exactly the cap stays there in any row order. Amounts from
# HUGE on, where doubles no longer hold cents, are summed beside them as doubles.
EXACT = "decimal(38,10)"
HUGE = 1e15


def tie_sums(df: DataFrame, by: Sequence[str], order: str, value: str, also: Sequence[Column] = ()) -> DataFrame:
    """Per tie (``by`` + ``order``): ``_tie_sum`` and ``_tie_huge``, the exact sum of ordinary values and the sum of
    huge ones (0 for none), ``_tie_cnt``, the count of non-NULL values, and the aggregates ``also``."""
    huge = F.abs(value) >= HUGE
    exact = F.sum(F.when(~huge, F.col(value)).cast(EXACT))
    beyond = F.sum(F.when(huge, F.col(value)).otherwise(F.lit(0.0)))
    return df.groupBy(*by, order).agg(exact.alias("_tie_sum"), beyond.alias("_tie_huge"), F.count(value).alias("_tie_cnt"), *also)


def _total(exact: Column, huge: Column) -> Column:
    """A sum as a double, from its two parts."""
    return F.coalesce(exact, F.lit(0)).cast("double") + F.coalesce(huge, F.lit(0.0))


def running_ties(ties: DataFrame, by: Sequence[str], order: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``_before`` and ``_total`` to the result of :func:`tie_sums`: the sum over the earlier ties
    of the partition, without and with the tie, each NULL when it holds no non-NULL value.

    NULL keys are values, and a NULL ``order``, which must be an integral column, comes first. The
    ties are read twice.
    """
    by, carried = list(by), [c for c in ties.columns if c not in ("_tie_sum", "_tie_huge")]
    ties = ties.withColumn("_block", F.shiftright(F.col(order).cast("bigint"), block_bits))
    earlier = Window.unboundedPreceding, -1
    in_block = Window.partitionBy(*by, "_block").orderBy(F.asc_nulls_first(order)).rowsBetween(*earlier)
    parts = ("sum", "huge", "cnt")
    local = ties.withColumns({f"_local_{p}": F.sum(f"_tie_{p}").over(in_block) for p in parts})

    renamed = [F.col(c).alias(f"_b{i}") for i, c in enumerate([*by, "_block"])]
    bkeys = [f"_b{i}" for i in range(len(by) + 1)]
    # Ties are never without a first row, but reading it lets both uses of the ties share one shuffle.
    counted = F.when(F.col("_first_rk").isNotNull() | (F.col("_tie_cnt") > 0), F.col("_tie_cnt")) if "_first_rk" in ties.columns else F.col("_tie_cnt")
    blocks = ties.withColumn("_tie_cnt", counted).groupBy(*renamed).agg(*[F.sum(f"_tie_{p}").alias(f"_blk_{p}") for p in parts])
    across = Window.partitionBy(*bkeys[:-1]).orderBy(F.asc_nulls_first(bkeys[-1])).rowsBetween(*earlier)
    blocks = blocks.select(*bkeys, *[F.sum(f"_blk_{p}").over(across).alias(f"_pre_{p}") for p in parts])

    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(b)) for c, b in zip([*by, "_block"], bkeys)])
    j = local.join(blocks, cond, "inner")
    none = {"sum": F.lit(0).cast(EXACT), "huge": F.lit(0.0), "cnt": F.lit(0)}
    before = {p: F.coalesce(F.col(f"_pre_{p}"), none[p]) + F.coalesce(F.col(f"_local_{p}"), none[p]) for p in parts}
    # The parts are put together last: an exact total and a huge one that cancels out leave the exact one.
    with_tie = [before[p] + F.coalesce(F.col(f"_tie_{p}"), none[p]) for p in ("sum", "huge")]
    sums = {
        "_tie_sum": F.when(F.col("_tie_cnt") > 0, _total(F.col("_tie_sum"), F.col("_tie_huge"))),
        "_before": F.when(before["cnt"] > 0, _total(before["sum"], before["huge"])),
        "_total": F.when(before["cnt"] + F.col("_tie_cnt") > 0, _total(*with_tie)),
    }
    return j.select(*carried, *[x.alias(n) for n, x in sums.items()])


def tie_prefix(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    rank_key: str | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """The running sums of each tie of ``df``, see :func:`running_ties`; with ``rank_key`` also
    ``_first_rk``, the smallest ``rank_key`` of the tie, which names the tie's first row."""
    also = [F.min(rank_key).alias("_first_rk")] if rank_key is not None else []
    return running_ties(tie_sums(df, by, order, value, also), by, order, block_bits)


def client_sums(rows: DataFrame) -> DataFrame:
    """Per client group and client number of enriched rows: ``rows``, ``secured_rows``, ``eur_total``,
    ``has_negative`` (among secured amounts) and the exact sum of secured amounts."""
    secured = F.col("ClientSecuredIND") == F.lit(True)
    marked = rows.select("ClientGroup", "ClientNumber", "AmountEUR", secured.alias("_on"), F.when(secured, F.col("AmountEUR")).alias("_secured"))
    also = [
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_on"), F.lit(1))).alias("secured_rows"),
        F.sum("AmountEUR").alias("eur_total"),
        F.coalesce(F.max(F.col("_secured") < 0), F.lit(False)).alias("has_negative"),
    ]
    return tie_sums(marked, ["ClientGroup"], "ClientNumber", "_secured", also)


def merged_sums(sums: DataFrame) -> DataFrame:
    """Results of :func:`client_sums` put together, where a client may have several rows."""
    added = [F.sum(c).alias(c) for c in ("_tie_sum", "_tie_huge", "_tie_cnt", "rows", "secured_rows", "eur_total")]
    return sums.groupBy("ClientGroup", "ClientNumber").agg(*added, F.max("has_negative").alias("has_negative"))


def client_shares(sums: DataFrame, cap: float = CAP) -> DataFrame:
    """What :func:`capped_allocation` gives each client of a group in total, as ``secured_amount``.

    That total follows from the sums of the client and of those before it, so no single row is
    needed. ``secured_eur`` is the client's secured amount. The sums are stored first, as they are
    read twice.
    """
    ties = running_ties(sums.checkpoint(), ["ClientGroup"], "ClientNumber")
    left = F.greatest(F.lit(cap) - F.coalesce(F.col("_before"), F.lit(0.0)), F.lit(0.0))
    share = F.when(F.col("_total").isNull(), F.lit(0.0)).when(F.col("_total") <= F.lit(cap), F.col("_tie_sum")).otherwise(left)
    # Rows that aren't secured get 0, so a client that has one never has a NULL total.
    given = F.when(F.col("secured_rows") == 0, F.lit(0.0)).when(F.col("rows") > F.col("secured_rows"), F.coalesce(share, F.lit(0.0))).otherwise(share)
    columns = ["ClientGroup", "ClientNumber", "rows", "secured_rows", "eur_total", "has_negative"]
    return ties.select(*columns, F.col("_tie_sum").alias("secured_eur"), given.alias("secured_amount"))


def attach_ties(df: DataFrame, ties: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join to each row the columns of its tie whose names start with ``_``; NULL keys are values."""
    t = ties.select(*[F.col(k).alias(f"_t_{k}") for k in keys], *[c for c in ties.columns if c.startswith("_") and c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys])
    return df.join(t, cond, "left").drop(*[f"_t_{k}" for k in keys])


def row_share(amount: str, rank_key: str, cap: float = CAP) -> Column:
    """What :func:`capped_allocation` gives a row flagged true, from the running sums of its tie."""
    return (
        F.when(F.col("_total").isNull(), F.lit(0.0))
        .when(F.col("_total") <= F.lit(cap), F.col(amount))
        .when(F.col(rank_key) == F.col("_first_rk"), F.greatest(F.lit(cap) - F.coalesce(F.col("_before"), F.lit(0.0)), F.lit(0.0)))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def running_total(
    df: DataFrame,
    group: str = "ClientGroup",
    flag: str = "ClientSecuredIND",
    order: str = "ClientNumber",
    amount: str = "AmountEUR",
    rank_key: str | None = "_rowkey",
    cap: float = CAP,
) -> DataFrame:
    """Add ``running_total``, ``headroom`` and ``previous_headroom`` per (group, flag) partition.

    ``running_total`` sums the non-NULL amounts of all rows whose order key is at most this
    row's (rows sharing a key share it); ``headroom`` is ``cap - running_total`` for rows
    flagged true. ``previous_headroom`` is the headroom of the preceding row: the first row
    of a tie (smallest ``rank_key``) gets the headroom left before the tie, the others the
    tie's own headroom.
    """
    ties = tie_prefix(df, [group, flag], order, amount, rank_key=rank_key)
    j = attach_ties(df, ties, [group, flag, order])
    is_true = F.col(flag) == F.lit(True)
    headroom = F.when(is_true, F.lit(cap) - F.col("_total"))
    out = j.withColumn("running_total", F.col("_total")).withColumn("headroom", headroom)
    if rank_key is not None:
        first = F.col(rank_key) == F.col("_first_rk")
        prev = F.when(first, F.when(is_true, F.lit(cap) - F.col("_before"))).otherwise(F.col("headroom"))
        out = out.withColumn("previous_headroom", prev)
    return out.drop("_tie_sum", "_tie_cnt", "_before", "_total", "_first_rk")


def capped_allocation(
    df: DataFrame,
    cap: float = CAP,
    group: str = "ClientGroup",
    flag: str = "ClientSecuredIND",
    order: str = "ClientNumber",
    amount: str = "AmountEUR",
    rank_key: str = "_rowkey",
    out: str = "SecuredAmount",
    among: DataFrame | None = None,
) -> DataFrame:
    """Share ``cap`` per group among rows flagged true, in ascending order key (NULL first).

    Per tie of equal order keys, with ``total`` the running sum including the tie and
    ``before`` the running sum of earlier ties: a row not flagged true gets 0; a NULL total
    gives 0; a total within the cap gives the row's own amount (even NULL or negative);
    otherwise the tie's first row (smallest ``rank_key``) gets ``max(cap - before, 0)`` and the
    tie's other rows 0. Snapshots and feeds share one cap, as neither is a partition key.
    Column order of ``df`` is kept and ``out`` is appended. If ``df`` holds only some of the rows that share
    the caps, ``among`` has all rows of their groups.
    """
    cols = df.columns
    is_true = F.col(flag) == F.lit(True)
    eligible = df.where(is_true)
    others = df.where(~is_true | F.col(flag).isNull())
    ties = tie_prefix(eligible if among is None else among.where(is_true), [group], order, amount, rank_key=rank_key)
    j = attach_ties(eligible, ties, [group, order])
    allocated = j.select(*cols, row_share(amount, rank_key, cap).alias(out))
    rest = others.select(*cols, F.lit(0.0).alias(out))
    return allocated.unionByName(rest)
