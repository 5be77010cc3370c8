"""Each query against its independently written DuckDB SQL, on the dirty sample and on sf0.01."""

import os

import duckdb
import pytest

from accountpulse import jobs
from accountpulse.operators import outcomes, rollups, serving
from tests.helpers import norm_rows

def _filtered(query):
    return lambda health: query(serving.filter_accounts(health, **jobs.DASHBOARD_FILTER))


#: Queries over the account health table.
HEALTH_CASES = {
    "exec_kpis": (rollups.exec_kpis, rollups.EXEC_KPIS_SQL),
    "risk_segments": (rollups.risk_segments, rollups.RISK_SEGMENTS_SQL),
    "band_profile": (rollups.band_profile, rollups.BAND_PROFILE_SQL),
    "csm_portfolio": (rollups.csm_portfolio, rollups.CSM_PORTFOLIO_SQL),
    "renewal_risk_calendar": (lambda health: rollups.renewal_risk_calendar(health, jobs.AS_OF), rollups.RENEWAL_RISK_CALENDAR_SQL),
    "reason_breakdown": (rollups.reason_breakdown, rollups.REASON_BREAKDOWN_SQL),
    "arr_at_risk_by_segment": (rollups.arr_at_risk_by_segment, rollups.ARR_AT_RISK_BY_SEGMENT_SQL),
    "arr_at_risk_by_plan": (rollups.arr_at_risk_by_plan, rollups.ARR_AT_RISK_BY_PLAN_SQL),
    "arr_at_risk_by_plan_band": (rollups.arr_at_risk_by_plan_band, rollups.ARR_AT_RISK_BY_PLAN_BAND_SQL),
    "risk_by_segment": (rollups.risk_by_segment, rollups.RISK_BY_SEGMENT_SQL),
    "accounts_worst_first": (serving.accounts_worst_first, serving.ACCOUNTS_WORST_FIRST_SQL),
    "filter_accounts": (_filtered(lambda rows: rows), serving.FILTER_ACCOUNTS_SQL),
    "filter_options": (serving.filter_options, serving.FILTER_OPTIONS_SQL),
    "filtered_kpis": (_filtered(serving.filtered_kpis), serving.FILTERED_KPIS_SQL),
    "exec_summary": (_filtered(lambda rows: serving.exec_summary(rows).drop("_score10")), serving.EXEC_SUMMARY_SQL),
    "dashboard_figures": (serving.dashboard_figures, serving.DASHBOARD_FIGURES_SQL),
    "risk_badge": (serving.risk_badge, serving.RISK_BADGE_SQL),
    "score_vs_arr": (serving.score_vs_arr, serving.SCORE_VS_ARR_SQL),
    "top_high_risk_accounts": (serving.top_high_risk_accounts, serving.TOP_HIGH_RISK_ACCOUNTS_SQL),
}

ORDERED = {
    "band_profile", "csm_portfolio", "reason_breakdown", "arr_at_risk_by_segment", "arr_at_risk_by_plan",
    "arr_at_risk_by_plan_band", "risk_by_segment", "accounts_worst_first", "top_high_risk_accounts",
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def health(request, spark, data_root):
    rows = jobs.account_health(spark, os.path.join(data_root, request.param)).toArrow()
    con = duckdb.connect()
    con.register("health", rows)
    return spark.createDataFrame(rows).coalesce(1).persist(), con


@pytest.mark.parametrize("name", sorted(HEALTH_CASES))
def test_health_query_matches_duckdb_sql(health, name):
    table, con = health
    query, sql = HEALTH_CASES[name]
    got, want = query(table).collect(), con.execute(sql).fetchall()
    assert norm_rows(got) == norm_rows(want)
    if name in ORDERED:
        assert [norm_rows([r]) for r in got] == [norm_rows([r]) for r in want]
