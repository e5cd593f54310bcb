"""Enrich metric-relevant account and game records from the client file.

The join is an exact inner equi-join on ``client_id`` (case, spaces and a
trailing ``\\r`` count). A record whose client is absent drops; a client id
on k lines gives k rows. Five logged client fields are always replaced by
the client row's values, while platform and game stay as logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycube.operators.parse import ACCOUNT, GAME

# Event codes of the live metrics: sign-in, registration and game entry.
SIGNIN_CODES = ["11000", "11001", "11002", "11003"]
REGISTRATION_CODES = ["11008", "11009", "11010", "11014"]
GAME_CODES = ["14001"]

OVERWRITTEN = ["product", "channel", "version", "nick", "client_attr"]
ENRICHED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "line_no", "rec_type", "ts",
                    "event_date", "event_code", "user_id", "platform", "game", "client_id",
                    "product", "channel", "version", "nick", "client_attr"]
LOGGED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "received_at", "rec_type", "ts",
                  "event_date", "event_code", "user_id", "platform", "game", "client_id"]


def live_metric_records() -> Column:
    """Account records with a sign-in or registration code, game records
    with the game-entry code."""
    return (((F.col("rec_type") == ACCOUNT)
             & F.col("event_code").isin(*SIGNIN_CODES, *REGISTRATION_CODES))
            | ((F.col("rec_type") == GAME) & F.col("event_code").isin(*GAME_CODES)))


def enrich(records: DataFrame, clients: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Join records to client rows and overwrite the five client fields.
    Adaptive execution broadcasts the clients if their bytes allow it, and
    splits skewed clients otherwise.

    ``records`` need the logged columns; extra columns are carried along.
    ``clients`` has ``client_id``, ``line_no`` and the overwritten fields
    (plus any extra columns, e.g. ``client_version``). ``on`` adds join
    keys, e.g. the client file version.
    """
    on = on or ["client_id"]
    kept = [c for c in records.columns if c not in OVERWRITTEN]
    dim_cols = list(dict.fromkeys([*on, "line_no", *OVERWRITTEN]))
    return records.select(*kept).join(clients.select(*dim_cols), on)
