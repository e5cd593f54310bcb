"""The live user metrics against reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from keycube.plans import live_metrics as L
from oracle import assert_same_rows, duck

CASES = [
    ("parse", L.parse_log_lines, L.PARSED_RECORDS_SQL),
    ("rejects", L.log_rejects, L.LOG_REJECTS_SQL),
    ("clients", L.read_client_file, L.CLIENT_ROWS_SQL),
    ("enrich", L.enrich_clients, L.ENRICHED_RECORDS_SQL),
    ("signin", L.signin_users, L.SIGNIN_USERS_SQL),
    ("registration", L.registered_users, L.REGISTERED_USERS_SQL),
    ("game", L.new_game_users, L.NEW_GAME_USERS_SQL),
    ("members", L.cell_members, L.CELL_MEMBERS_SQL),
    ("live", L.live_user_metrics, L.LIVE_USER_METRICS_SQL),
    ("legacy", L.legacy_cell_export, L.LEGACY_CELL_EXPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_odd_tables(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
