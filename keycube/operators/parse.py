"""Raw bus lines to typed log records, with a rejects side output.

A line is cleaned (NULs removed, trailing empty fields dropped) and split on
tab with no quoting and no trimming. Field 2 names the record kind; each kind
has a fixed layout. Records of a known kind that cannot be parsed go to the
rejects output with the first failing reason instead of failing the job.

Parsing is a pure per-row projection, so it runs in the scan stage. Copies of
a bus record are identical rows and classify identically, which lets every
consumer drop copies *after* filtering and projecting: the de-duplicating
shuffle then moves parsed fields of the kept kinds only, not the raw lines
(which can carry multi-kilobyte blobs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycube.functions.text import (epoch_date, field, is_digits, is_plain_decimal,
                                    split_fields, strip_nul)
from keycube.sources.bus import BUS_POSITION

# Record kinds by the text of field 2: coin, account, payment, game.
COIN, ACCOUNT, PAYMENT, GAME = "1", "2", "3", "4"

# Fields each kind needs, and 0-based positions of its named fields.
LAYOUTS: dict[str, tuple[int, dict[str, int]]] = {
    COIN: (22, {"user_id": 6, "delta": 7, "balance": 9, "event_code": 10,
                "platform": 11, "product": 13, "game": 18, "chip_type": 21}),
    ACCOUNT: (17, {"event_code": 6, "user_id": 7, "platform": 10, "client_attr": 11,
                   "product": 12, "channel": 13, "version": 14, "nick": 15,
                   "client_id": 16}),
    PAYMENT: (27, {"event_code": 6, "user_id": 7, "platform": 10, "product": 12,
                   "channel": 13, "nick": 15, "client_id": 16, "order_id": 17,
                   "prod_id": 20, "amount": 24, "pay_type": 26}),
    GAME: (16, {"event_code": 6, "user_id": 7, "game": 8, "platform": 9,
                "client_attr": 10, "product": 11, "channel": 12, "version": 13,
                "nick": 14, "client_id": 15}),
}

TEXT_FIELDS = ["event_code", "user_id", "platform", "product", "channel", "version",
               "nick", "client_id", "client_attr", "game", "order_id", "prod_id"]
MONEY = "decimal(18,2)"

RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "received_at", "rec_type",
                  "ts", "event_date", "event_code", "user_id", "platform", "product",
                  "channel", "version", "nick", "client_id", "client_attr", "game",
                  "order_id", "prod_id", "amount", "pay_type", "delta", "balance",
                  "chip_type"]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "rec_type", "reason", "line"]

# Largest epoch second that still fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _by_kind(name: str) -> Column:
    """Field ``name`` taken from the position of the record's own kind."""
    expr = None
    for kind, (_, positions) in LAYOUTS.items():
        if name in positions:
            value = field("f", positions[name])
            cond = F.col("rec_type") == kind
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def _needed() -> Column:
    expr = None
    for kind, (need, _) in LAYOUTS.items():
        cond = F.col("rec_type") == kind
        expr = F.when(cond, F.lit(need)) if expr is None else expr.when(cond, F.lit(need))
    return expr


def classify(bus: DataFrame) -> DataFrame:
    """Every bus row with its parsed fields, ``status`` (``ok``, ``reject`` or
    ``other``) and the reject ``reason``. Copies are not removed here."""
    # The split array comes out of a one-element explode: filters on fields
    # of a generator's output stay above it, so each line is split once
    # instead of once per field reference of a pushed-down predicate.
    split = bus.select(*BUS_POSITION, "received_at", "line",
                       F.explode(F.array(split_fields(strip_nul("line")))).alias("f"))
    n = F.size("f")
    base = split.select(
        "*",
        F.when(n >= 3, field("f", 2)).alias("rec_type"),
        n.alias("n_fields"),
    )
    known = F.col("rec_type").isin(*LAYOUTS)
    secs_text = field("f", 3)
    money_ok = (
        F.when(F.col("rec_type") == PAYMENT, is_plain_decimal(field("f", 24)))
         .when(F.col("rec_type") == COIN,
               is_plain_decimal(field("f", 7)) & is_plain_decimal(field("f", 9)))
         .otherwise(F.lit(True)))
    reason = (
        F.when(F.col("n_fields") < 3, F.lit("short"))
         .when(~known, F.lit(None).cast("string"))
         .when(F.col("n_fields") < _needed(), F.lit("short"))
         .when(~is_digits(secs_text), F.lit("bad_time"))
         .when(~money_ok, F.lit("bad_number")))
    classified = base.select(
        "*",
        reason.alias("reason"),
    ).withColumn(
        "status",
        F.when(F.col("reason").isNotNull(), F.lit("reject"))
         .when(known, F.lit("ok"))
         .otherwise(F.lit("other")))
    secs = secs_text.try_cast("long")
    parsed = [
        F.when(secs <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(secs)).alias("ts"),
        epoch_date(secs).alias("event_date"),
        *[_by_kind(name).alias(name) for name in TEXT_FIELDS],
        _by_kind("amount").try_cast(MONEY).alias("amount"),
        _by_kind("pay_type").alias("pay_type"),
        _by_kind("delta").try_cast(MONEY).alias("delta"),
        _by_kind("balance").try_cast(MONEY).alias("balance"),
        _by_kind("chip_type").alias("chip_type"),
    ]
    return classified.select("*", *parsed)


def parse_log(bus: DataFrame, columns: list[str] | None = None,
              where: Column | None = None, dedupe: bool = True) -> DataFrame:
    """Typed records, one per bus position.

    ``columns`` prunes the output and ``where`` filters it; both apply before
    the de-duplicating shuffle. Consumers whose result ignores copies (distinct
    counts, latest-value picks) pass ``dedupe=False`` and skip that shuffle.
    """
    rows = classify(bus).where(F.col("status") == "ok")
    if where is not None:
        rows = rows.where(where)
    cols = columns or RECORD_COLUMNS
    keep = list(dict.fromkeys([*BUS_POSITION, *cols])) if dedupe else cols
    rows = rows.select(*keep)
    if dedupe:
        # Copies of a bus record are identical rows, so a distinct over the
        # projected row is a de-duplication by position; it plans as a hash
        # aggregate (no sort) that combines map-side.
        rows = rows.distinct().select(*cols)
    return rows


def log_rejects(bus: DataFrame) -> DataFrame:
    """Records of a known kind (or with fewer than three fields) that cannot
    be parsed, with the first failing reason and the stored line unchanged."""
    return (classify(bus).where(F.col("status") == "reject")
            .select(*REJECT_COLUMNS)
            .distinct())
