"""The game-analytics metrics as DataFrame operators.

Live user metrics (sign-in, registration, game entry) count exact distinct
users over the account and game families after client enrichment. Payment
metrics (paying users, distinct orders, revenue) and coin leaderboards
(latest balance, gains, spends) use dimensions as logged, with no client
join, and skip test products (ids of 10000 and above, or not integers).

Distinct counts and latest-value picks ignore copies of a bus record, so
their inputs skip the de-duplicating shuffle; sums de-duplicate by bus
position first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycube.functions.text import int_below
from keycube.operators.cube import (ACCOUNT_FAMILY, COIN_FAMILY, GAME_FAMILY, PAYMENT_FAMILY,
                                    Family, count_members, distinct_members, expand_cells)
from keycube.operators.enrich import (GAME_CODES, LOGGED_COLUMNS, REGISTRATION_CODES,
                                      SIGNIN_CODES, enrich, live_metric_records)
from keycube.operators.parse import ACCOUNT, COIN, GAME, MONEY, PAYMENT, parse_log
from keycube.sources.bus import BUS_POSITION

USER_METRICS: dict[str, Family] = {
    "signin": ACCOUNT_FAMILY,
    "registration": ACCOUNT_FAMILY,
    "game": GAME_FAMILY,
}
USER_DIMS = ["platform", "product", "game", "channel", "nick", "client_id"]
USER_CELL = ["metric", "event_date", "mask", *USER_DIMS]
ACCOUNT_DIMS = list(ACCOUNT_FAMILY.dims)

PAYMENT_DIMS = list(PAYMENT_FAMILY.dims)
PAYMENT_CELL = ["event_date", "mask", *PAYMENT_DIMS]
COIN_DIMS = list(COIN_FAMILY.dims)
COIN_CELL = ["event_date", "mask", *COIN_DIMS]

PAYMENT_CODE = "12006"
# Coin event codes that are not gameplay and stay out of the leaderboards.
COIN_EXCLUDED_CODES = ["10029", "10030", "10032", "10045"]
TEST_PRODUCT_FLOOR = 10000

# Store codes that prefix cell names in the legacy key layout.
LEGACY_CODES = {
    "signin": "6:", "registration": "1:", "game": "2:",
    "paying_users": "12:", "payment_count": "37:", "payment_sum": "11:",
    "coin_balance_board": "50:", "coin_gain_board": "39:", "coin_spend_board": "40:",
}
# Legacy all-time database and the daily cell lifetime after its last write.
ALL_TIME_DB = 40
DAILY_CELL_TTL_SECONDS = 172_800


def user_metric_name() -> Column:
    code = F.col("event_code")
    return (F.when((F.col("rec_type") == ACCOUNT) & code.isin(*SIGNIN_CODES), F.lit("signin"))
             .when((F.col("rec_type") == ACCOUNT) & code.isin(*REGISTRATION_CODES),
                   F.lit("registration"))
             .when((F.col("rec_type") == GAME) & code.isin(*GAME_CODES), F.lit("game")))


def live_records(bus: DataFrame, clients: DataFrame, dedupe: bool = False,
                 extra: list[str] | None = None) -> DataFrame:
    """Enriched live-metric records, tagged with their metric."""
    cols = list(dict.fromkeys([*LOGGED_COLUMNS, *(extra or [])]))
    if not dedupe:
        cols = [c for c in cols if c not in BUS_POSITION]
    records = parse_log(bus, columns=cols, where=live_metric_records(), dedupe=dedupe)
    return enrich(records, clients).withColumn("metric", user_metric_name())


def live_records_of(records: DataFrame, clients: DataFrame) -> DataFrame:
    """The same from already parsed records."""
    rows = records.where(live_metric_records()).select(*LOGGED_COLUMNS)
    return enrich(rows, clients).withColumn("metric", user_metric_name())


def user_cells(enriched: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Enriched records expanded into their daily and all-time cells."""
    return expand_cells(enriched, USER_METRICS, USER_DIMS,
                        carry=["metric", "user_id", *(carry or [])])


def user_cell_members(enriched: DataFrame) -> DataFrame:
    """Distinct users of every cell of the three live metrics. Records are
    first reduced to one per day, dimensions and user, since each row becomes
    10 to 14 cell rows."""
    seen = enriched.select("metric", "event_date", *USER_DIMS, "user_id").distinct()
    return distinct_members(user_cells(seen), USER_CELL, "user_id")


def user_cell_counts(members: DataFrame) -> DataFrame:
    """Exact distinct users per cell, from membership rows."""
    return count_members(members, USER_CELL, "user_id", "users")


def single_user_metric(counts: DataFrame, metric: str) -> DataFrame:
    dims = list(USER_METRICS[metric].dims)
    return (counts.where(F.col("metric") == metric)
            .select("event_date", "mask", *dims, "users"))


# --- payments -----------------------------------------------------------------

def payment_filter() -> Column:
    return ((F.col("rec_type") == PAYMENT) & (F.col("event_code") == PAYMENT_CODE)
            & int_below("product", TEST_PRODUCT_FLOOR))


def payment_records(bus: DataFrame, dedupe: bool, extra: list[str] | None = None) -> DataFrame:
    cols = ["rec_type", "event_code", "event_date", "user_id", "order_id", "amount",
            *PAYMENT_DIMS, *(extra or [])]
    return parse_log(bus, columns=list(dict.fromkeys(cols)), where=payment_filter(),
                     dedupe=dedupe)


# Each payment becomes 40 cell rows, so payments are first reduced to one row
# per day, dimensions and item.

def paying_users_of(payments: DataFrame) -> DataFrame:
    seen = payments.select("event_date", *PAYMENT_DIMS, "user_id").distinct()
    cells = expand_cells(seen, PAYMENT_FAMILY, PAYMENT_DIMS, carry=["user_id"])
    return count_members(distinct_members(cells, PAYMENT_CELL, "user_id"),
                         PAYMENT_CELL, "user_id", "users")


def payment_count_of(payments: DataFrame) -> DataFrame:
    seen = payments.select("event_date", *PAYMENT_DIMS, "order_id").distinct()
    cells = expand_cells(seen, PAYMENT_FAMILY, PAYMENT_DIMS, carry=["order_id"])
    return count_members(distinct_members(cells, PAYMENT_CELL, "order_id"),
                         PAYMENT_CELL, "order_id", "orders")


def payment_sum_of(payments: DataFrame) -> DataFrame:
    """Revenue per cell; ``payments`` must hold each bus record once."""
    summed = payments.groupBy("event_date", *PAYMENT_DIMS).agg(F.sum("amount").alias("amount"))
    cells = expand_cells(summed, PAYMENT_FAMILY, PAYMENT_DIMS, carry=["amount"])
    return cells.groupBy(*PAYMENT_CELL).agg(F.sum("amount").alias("revenue"))


def paying_users(bus: DataFrame) -> DataFrame:
    return paying_users_of(payment_records(bus, dedupe=False))


def payment_count(bus: DataFrame) -> DataFrame:
    return payment_count_of(payment_records(bus, dedupe=False))


def payment_sum(bus: DataFrame) -> DataFrame:
    return payment_sum_of(payment_records(bus, dedupe=True))


# --- coins --------------------------------------------------------------------

def coin_filter() -> Column:
    return ((F.col("rec_type") == COIN) & (F.col("chip_type") != "1")
            & ~F.col("event_code").isin(*COIN_EXCLUDED_CODES)
            & int_below("product", TEST_PRODUCT_FLOOR))


def coin_records(bus: DataFrame, dedupe: bool, extra: list[str] | None = None) -> DataFrame:
    cols = ["rec_type", "event_code", "chip_type", "product", "event_date", "user_id",
            "delta", "balance", *COIN_DIMS, *(extra or [])]
    return parse_log(bus, columns=list(dict.fromkeys(cols)), where=coin_filter(),
                     dedupe=dedupe)


def latest_order() -> Column:
    """Which record of a user is the latest: event time, then receipt time,
    then bus position."""
    return F.struct("ts", "received_at", *BUS_POSITION)


def coin_balance_board_of(coins: DataFrame) -> DataFrame:
    cells = expand_cells(coins, COIN_FAMILY, COIN_DIMS,
                         carry=["user_id", "balance", "ts", "received_at", *BUS_POSITION])
    return (cells.groupBy(*COIN_CELL, "user_id")
            .agg(F.max_by("balance", latest_order()).alias("balance")))


def coin_sum_of(coins: DataFrame, positive: bool, name: str) -> DataFrame:
    """Gains (positive deltas) or spends (negative deltas) per user and cell;
    ``coins`` must hold each bus record once."""
    recs = coins.where(F.col("delta") > 0 if positive else F.col("delta") < 0)
    recs = recs.groupBy("event_date", *COIN_DIMS, "user_id").agg(F.sum("delta").alias("delta"))
    cells = expand_cells(recs, COIN_FAMILY, COIN_DIMS, carry=["user_id", "delta"])
    return cells.groupBy(*COIN_CELL, "user_id").agg(F.sum("delta").alias(name))


def coin_balance_board(bus: DataFrame) -> DataFrame:
    return coin_balance_board_of(coin_records(bus, dedupe=False,
                                              extra=["ts", "received_at", *BUS_POSITION]))


def coin_gain_board(bus: DataFrame) -> DataFrame:
    return coin_sum_of(coin_records(bus, dedupe=True), True, "gain")


def coin_spend_board(bus: DataFrame) -> DataFrame:
    return coin_sum_of(coin_records(bus, dedupe=True), False, "spend")


def top_k_per_cell(board: DataFrame, cell: list[str], score: str, k: int,
                   member: str = "user_id") -> DataFrame:
    """The first ``k`` members of every cell by ``score`` descending, ties by
    member descending; ``rank`` is 0-based. The filter on the bare
    ``row_number`` lets Spark keep only k rows per cell in each task before
    the shuffle (WindowGroupLimit), so a huge cell costs little."""
    w = Window.partitionBy(*cell).orderBy(F.col(score).desc(), F.col(member).desc())
    ranked = board.withColumn("_rn", F.row_number().over(w))
    return (ranked.where(F.col("_rn") <= k)
            .select(*cell, (F.col("_rn") - 1).cast("int").alias("rank"), member, score))
