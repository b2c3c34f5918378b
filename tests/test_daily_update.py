"""The stored result that moves on a day at a time."""

import datetime as dt
from collections import Counter
from pathlib import Path

from searchcredit import jobs
from searchcredit.plans.attribution import keyword_attribution
from searchcredit.plans.daily_update import daily_update, stored_result


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_two_nights_equal_full_runs_and_a_stopped_night_can_be_repeated(spark, sf0001, tmp_path):
    path, day = str(tmp_path / "state"), dt.timedelta(days=1)
    search, events = jobs.search(spark, sf0001), jobs.events(spark, sf0001)
    first = jobs.SITE.replace(end_date=jobs.SITE.end_date + day)
    second = first.replace(end_date=first.end_date + day)

    changes = _rows(daily_update(search, events, first, path))
    files = {p: p.stat().st_mtime_ns for p in Path(path).rglob("rows/*/*.parquet")}
    # Stopped before the night's pages were listed: the rows written so far do not count.
    listed = Path(path) / "pages" / f"end_date={first.end_date}"
    listed.rename(tmp_path / "unlisted")
    assert _rows(stored_result(spark, path, first.end_date)) == _rows(stored_result(spark, path, jobs.SITE.end_date))
    assert _rows(daily_update(search, events, first, path)) == changes

    daily_update(search, events, second, path)
    for cfg in (jobs.SITE, first, second):
        assert _rows(stored_result(spark, path, cfg.end_date)) == _rows(keyword_attribution(search, events, cfg))
    base = [p for p in files if f"end_date={jobs.SITE.end_date}" in str(p)]
    assert base and all(p.stat().st_mtime_ns == files[p] for p in base)
