"""Hand-worked cases for parsing and the metric cells, on rows built here,
plus the retention report and the approximate counts on the test tables.

The log lines and client rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keycube.operators import metrics as M
from keycube.operators.parse import classify, log_rejects, parse_log
from keycube.plans import live_metrics as L
from keycube.sources.bus import BUS_SCHEMA
from keycube.sources.clients import parse_client_lines
from oracle import assert_same_rows, duck

UTC = dt.timezone.utc


def account_line(secs, code, user, client, platform="1"):
    fields = ["s1", "x", "2", str(secs), "x", "-", code, user, "x", "x", platform, "stale",
              "stale", "stale", "stale", "stale", client]
    return "\t".join(fields)


def bus_rows(lines):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return [("gamelog.account", 0, i, None, line, t + dt.timedelta(minutes=i))
            for i, line in enumerate(lines)]


CLIENT_LINES = ["c1\t7\tlabel\ta\tch1\tv1\tn1", "c2\t7\tlabel\ta\tch2\tv1\tn2"]

EVENTS = [
    (1704067200, "11000", "u1", "c1"),
    (1704067260, "11001", "u1", "c1"),
    (1704067320, "11000", "u1", "c2"),
    (1704153599, "11003", "u2", "c2"),
    (1704153600, "11000", "u1", "c1"),
    (1704067400, "11008", "u3", "c1"),
    (1704067500, "11000", "u4", "c9"),
    (1704067600, "11004", "u5", "c1"),
]


@pytest.fixture()
def cells(spark):
    bus = spark.createDataFrame(bus_rows([account_line(*e) for e in EVENTS]), BUS_SCHEMA)
    clients = parse_client_lines(spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(CLIENT_LINES)], "line_no int, line string"))
    members = M.user_cell_members(M.live_records(bus, clients))
    rows = members.select("metric", "event_date", "mask", "platform", "product", "channel",
                          "nick", "client_id", "user_id").collect()
    out = {}
    for r in rows:
        dims = [r.platform, r.product, r.channel, r.nick, r.client_id]
        name = {"signin": "6:", "registration": "1:"}[r.metric] + r.mask + "".join(
            "_" + (d if d is not None else "-1") for d in dims)
        out.setdefault((str(r.event_date) if r.event_date else None, name), set()).add(r.user_id)
    return out


def test_signin_cells_of_first_day(cells):
    day = {k[1]: v for k, v in cells.items() if k[0] == "2024-01-01" and k[1].startswith("6:")}
    assert day == {
        "6:10000_1_-1_-1_-1_-1": {"u1", "u2"},
        "6:11000_1_7_-1_-1_-1": {"u1", "u2"},
        "6:11100_1_7_ch1_-1_-1": {"u1"},
        "6:11100_1_7_ch2_-1_-1": {"u1", "u2"},
        "6:11110_1_7_ch1_n1_-1": {"u1"},
        "6:11110_1_7_ch2_n2_-1": {"u1", "u2"},
        "6:11111_1_7_ch1_n1_c1": {"u1"},
        "6:11111_1_7_ch2_n2_c2": {"u1", "u2"},
    }
    all_time = {k[1]: v for k, v in cells.items() if k[0] is None and k[1].startswith("6:")}
    assert all_time == day


def test_second_day_and_registration(cells):
    second = {k[1]: v for k, v in cells.items() if k[0] == "2024-01-02"}
    assert second == {"6:10000_1_-1_-1_-1_-1": {"u1"}, "6:11000_1_7_-1_-1_-1": {"u1"},
                      "6:11100_1_7_ch1_-1_-1": {"u1"}, "6:11110_1_7_ch1_n1_-1": {"u1"},
                      "6:11111_1_7_ch1_n1_c1": {"u1"}}
    reg = {k[1]: v for k, v in cells.items() if k[0] == "2024-01-01" and k[1].startswith("1:")}
    assert set(reg) == {"1:10000_1_-1_-1_-1_-1", "1:11000_1_7_-1_-1_-1",
                        "1:11100_1_7_ch1_-1_-1", "1:11110_1_7_ch1_n1_-1",
                        "1:11111_1_7_ch1_n1_c1"}
    assert all(v == {"u3"} for v in reg.values())


def test_two_client_rows_count_once_per_cell(spark):
    bus = spark.createDataFrame(bus_rows([account_line(1704067200, "11000", "u1", "c1")]),
                                BUS_SCHEMA)
    clients = parse_client_lines(spark.createDataFrame(
        [(1, "c1\t7\tl\ta\tch1\tv1\tn1"), (2, "c1\t7\tl\ta\tch2\tv1\tn1")],
        "line_no int, line string"))
    counts = M.user_cell_counts(M.user_cell_members(M.live_records(bus, clients)))
    rows = counts.where(F.col("event_date").isNotNull()).collect()
    assert {(r.mask, r.channel): r.users for r in rows} == {
        ("10000", None): 1, ("11000", None): 1, ("11100", "ch1"): 1, ("11100", "ch2"): 1,
        ("11110", "ch1"): 1, ("11110", "ch2"): 1, ("11111", "ch1"): 1, ("11111", "ch2"): 1}


def test_parsing_edge_cases(spark):
    good = account_line(1704067200, "110\u000000", "u1", "c1")
    short = "a\tb\t2\t1"
    empty_client = account_line(1704067200, "11000", "u1", "")
    bad_time = account_line(1704067200, "11000", "u1", "c1").replace("1704067200", "17040x")
    trailing = account_line(1704067200, "11000", "u1", "c1") + "\t\t\r"
    bus = spark.createDataFrame(bus_rows([good, short, empty_client, bad_time, trailing]),
                                BUS_SCHEMA)
    kept = {r.kafka_offset: r for r in parse_log(bus).collect()}
    assert kept[0].event_code == "11000" and kept[0].client_id == "c1"
    assert kept[4].client_id == "c1"
    reasons = {r.kafka_offset: r.reason for r in log_rejects(bus).collect()}
    assert reasons == {1: "short", 2: "short", 3: "bad_time"}
    assert set(kept) == {0, 4}
    statuses = {r.kafka_offset: r.status for r in classify(bus).collect()}
    assert statuses == {0: "ok", 1: "reject", 2: "reject", 3: "reject", 4: "ok"}


def test_coin_sums(spark):
    def coin(i, delta, balance):
        f = ["s", "x", "1", str(1704067200 + i), "x", "-", "u1", delta, "x", balance, "10040",
             "1", "x", "5", "x", "x", "x", "x", "g1", "x", "x", "0"]
        return "\t".join(f)
    lines = [coin(0, "5", "5"), coin(1, "-3", "2"), coin(2, "0", "2"), coin(3, "-4", "-2")]
    rows = [("gamelog.coin", 0, i, None, line, dt.datetime(2024, 1, 1, 0, i, tzinfo=UTC))
            for i, line in enumerate(lines)]
    bus = spark.createDataFrame(rows, BUS_SCHEMA)
    gain = M.coin_gain_board(bus).where("mask = '11' AND event_date IS NULL").first()
    spend = M.coin_spend_board(bus).where("mask = '11' AND event_date IS NULL").first()
    bal = M.coin_balance_board(bus).where("mask = '11' AND event_date IS NULL").first()
    assert (float(gain.gain), float(spend.spend), float(bal.balance)) == (5.0, -7.0, -2.0)


def test_retention_matches_reference(spark, sf_mid):
    assert_same_rows(L.daily_cell_retention(spark, sf_mid), duck(sf_mid),
                     L.DAILY_CELL_RETENTION_SQL)


def test_approx_within_bound(spark, sf_mid):
    exact = {tuple(r[:-1]): r.users for r in L.signin_users(spark, sf_mid).collect()}
    approx = {tuple(r[:-1]): r.users for r in L.approx_signin_users(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.10 * n), k
