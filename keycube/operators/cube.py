"""Mask-defined grouping sets, per day and for all time.

A *mask* has one digit per dimension of a metric family: ``1`` keeps the
dimension and ``0`` rolls it up to NULL. A list of masks is a GROUPING SETS
clause; every mask of the shipped families keeps ``platform``, so there is no
grand total. Each cell also exists twice in time: per UTC ``event_date`` and
for all time (``event_date`` NULL). All-time distinct counts are computed from
the rows, never by adding daily counts.

``expand_cells`` sends each row to one cell per mask and period with a single
``explode`` over a literal array (no Python), so several metric families can
share one pass: each row picks the array of its own metric. The array only says
what a cell keeps, so that it is a constant and not built again for every row. Aggregations on
the expanded rows combine map-side before their shuffle, and a cell that
holds a large share of all rows is spread over many tasks in the first
(cell, item) aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Family:
    """Dimensions of a metric family, in mask-digit order, and its masks."""
    dims: tuple[str, ...]
    masks: tuple[str, ...]

    def __post_init__(self):
        # A repeated mask would emit its cells twice and double sums.
        object.__setattr__(self, "masks", tuple(dict.fromkeys(self.masks)))
        for m in self.masks:
            if len(m) != len(self.dims) or set(m) - {"0", "1"}:
                raise ValueError(f"mask {m!r} does not fit dimensions {self.dims}")


# Account metrics (sign-in, registration): hierarchy platform > product >
# channel > nick > client.
ACCOUNT_FAMILY = Family(("platform", "product", "channel", "nick", "client_id"),
                        ("10000", "11000", "11100", "11110", "11111"))
# Game metric: the hierarchy with game after product, plus platform x game.
GAME_FAMILY = Family(("platform", "product", "game", "channel", "nick", "client_id"),
                     ("100000", "110000", "111000", "111100", "111110", "111111", "101000"))
# Payment metrics: each account mask crossed with the four masks of
# (prod_id, pay_type): 20 grouping sets.
PAYMENT_FAMILY = Family(
    ("platform", "product", "channel", "nick", "client_id", "prod_id", "pay_type"),
    tuple(a + b for a in ACCOUNT_FAMILY.masks for b in ("00", "01", "10", "11")))
# Coin leaderboards: by platform, and by platform and game.
COIN_FAMILY = Family(("platform", "game"), ("10", "11"))

PERIODS = ("daily", "all_time")


def cell_array(family: Family, out_dims: list[str], periods=PERIODS) -> Column:
    """What a row's cells keep of it: a constant, the same for all rows."""
    keeps = lambda mask: {d for d, bit in zip(family.dims, mask) if bit == "1"}
    return F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(p == "daily").alias("event_date"),
                              *[F.lit(d in keeps(m)).alias(d) for d in out_dims])
                     for m in family.masks for p in periods])


def expand_cells(rows: DataFrame, families: dict[str, Family] | Family, out_dims: list[str],
                 carry: list[str], metric_col: str = "metric",
                 periods=PERIODS) -> DataFrame:
    """One row per input row, mask and period.

    ``families`` maps each value of ``metric_col`` to its family (or is one
    family for all rows). Output: ``carry`` columns, ``mask``, ``event_date``
    and ``out_dims`` (dimensions outside a row's family are NULL).
    """
    if isinstance(families, Family):
        arr = cell_array(families, out_dims, periods)
    else:
        arr = None
        for metric, family in families.items():
            cond = F.col(metric_col) == metric
            a = cell_array(family, out_dims, periods)
            arr = F.when(cond, a) if arr is None else arr.when(cond, a)
    carry = [c for c in carry if c not in ("mask", "event_date", *out_dims)]
    # Cells of all families may name dimensions that the rows lack.
    held = [c for c in ("event_date", *out_dims) if c in rows.columns]
    kept = lambda c: F.when(F.col(f"_cell.{c}"), F.col(c)) if c in held else F.lit(None).cast("string")
    return (rows.select(*carry, *held, F.explode(arr).alias("_cell"))
            .select(*carry, "_cell.mask", *[kept(c).alias(c) for c in ("event_date", *out_dims)]))


def distinct_members(expanded: DataFrame, cell: list[str], item: str) -> DataFrame:
    """One row per distinct (cell, item)."""
    return expanded.select(*cell, item).distinct()


def count_members(members: DataFrame, cell: list[str], item: str, name: str) -> DataFrame:
    """Number of distinct items per cell, from distinct membership rows."""
    return members.groupBy(*cell).agg(F.count(item).alias(name))
