"""Check that fact repair finds merged order versions without shuffling the bucketed history."""

import re

from orderlake.jobs.queries import fact_repair
from orderlake.plans import lookback
from orderlake.sources.scratch import materialize
from orderlake.statements import statement
from tests.support import assert_matches_sql, get_query_plan


def test_previous_version_lookup_uses_bucketed_scan_without_shuffle(
    spark, odd_dir, no_broadcast, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(get_query_plan(df, "simple"))
        return materialize(df)

    monkeypatch.setattr(lookback, "materialize", capture_plan)
    repaired_df = fact_repair(spark, odd_dir)
    history_subplan = re.search(r"LeftSemi.*?FileScan[^\n]*", plans[0], re.S)[0]
    assert "Bucketed: true" in history_subplan
    assert "Exchange" not in history_subplan
    assert_matches_sql(repaired_df, statement("fact_repair"), odd_dir)
