"""The lookback report against a replay of the feed day by day; the rows are made up."""

import datetime as dt
import random

import pytest

from ledgerloom.plans.lookback import lookback_coverage

from .helpers import table

DAY = dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)


def replay(rows, lookback):
    days, read, again = sorted({landed.date() for _, _, landed in rows}), set(), 0
    for day in days:
        earlier = [created for _, created, landed in rows if landed.date() < day]
        for i, (_, created, landed) in enumerate(rows):
            if landed.date() <= day and (not earlier or created >= max(earlier) - lookback * DAY):
                read.add(i)
                again += landed.date() < day
    clean = [(i, tran_id.strip(" ").upper()) for i, (tran_id, _, _) in enumerate(rows) if tran_id and tran_id.strip(" ")]
    return len({t for _, t in clean} - {t for i, t in clean if i in read}), again


@pytest.mark.parametrize("seed", range(3))
def test_report_equals_a_daily_replay(spark, seed):
    rng, start = random.Random(seed), dt.datetime(2025, 1, 1)
    rows = []
    for i in range(150):
        created = start + rng.randrange(60) * DAY + rng.choice([0, 0, 1, 86_399_999_999]) * TICK
        landed = created + rng.choice([0, 0, 0, 1, 3, 7, 8, 30]) * DAY
        rows.append((rng.choice([f"T{i}", f" t{i // 2} ", None, " "]), created, landed))
    raw = table(spark, "bronze_hist_transactional", [{"tran_id": t, "created_date": c, "ingested_at": l} for t, c, l in rows])
    got = {r.lookback_days: (r.missed_transactions, r.rows_reread) for r in lookback_coverage(raw, (0, 1, 3, 7, 30)).collect()}
    assert got == {n: replay(rows, n) for n in (0, 1, 3, 7, 30)}


def test_report_of_one_landing_day_and_of_none(spark):
    row = {"tran_id": "T1", "created_date": dt.datetime(2025, 1, 1), "ingested_at": dt.datetime(2025, 1, 9)}
    for rows in ([row, row], []):
        report = lookback_coverage(table(spark, "bronze_hist_transactional", rows), (0, 3)).collect()
        assert sorted(map(tuple, report)) == [(0, 0, 0), (3, 0, 0)]
