"""Jobs with parameters: report menu, lookups, seeds, URL bases, thresholds."""

from __future__ import annotations

import pytest

from draftlens import jobs


def keyed(df, key):
    return [tuple(r[k] for k in key) for r in df.collect()]


@pytest.mark.parametrize("report,n", [("champion_picks", 10), ("item_wins", 20), ("item_class_synergy", 7),
                                      ("suggested_items", 100)])
def test_report_limit_orders_by_key(spark, sf001, report, n):
    _, key = jobs.REPORTS[report]
    full = jobs.REPORTS[report][0](spark, sf001).collect()
    got = jobs.report_limit(spark, sf001, report=report, n=n).collect()

    def sort_key(row):
        return tuple((row[k] is not None, row[k] if not isinstance(row[k], str) else row[k].encode()) for k in key)

    assert [tuple(r) for r in got] == [tuple(r) for r in sorted(full, key=sort_key)[:n]]


def test_report_limit_rejects_non_positive(spark, sf001):
    with pytest.raises(ValueError):
        jobs.report_limit(spark, sf001, n=0)


def test_champion_lookup(spark, sf001):
    champs = jobs.champion_stats(spark, sf001).collect()
    named = next(r for r in champs if r.name is not None)
    by_name = jobs.champion_lookup(spark, sf001, name=named.name).collect()
    assert by_name and all(r.name == named.name for r in by_name)
    by_ids = jobs.champion_lookup(spark, sf001, ids=[named.id, 0]).collect()
    assert sorted(map(tuple, by_ids), key=repr) == sorted(
        (tuple(r) for r in champs if r.id in (named.id, 0)), key=repr)
    padded = named.name + " "
    assert jobs.champion_lookup(spark, sf001, name=padded).count() == sum(r.name == padded for r in champs)
    assert jobs.champion_lookup(spark, sf001).count() == 0


def test_fetch_order_is_a_permutation_per_seed(spark, sf001):
    a = dict(keyed(jobs.fetch_order(spark, sf001, seed="42"), ["match_id", "position"]))
    b = dict(keyed(jobs.fetch_order(spark, sf001, seed="43"), ["match_id", "position"]))
    assert set(a) == set(b)
    assert sorted(a.values()) == list(range(1, len(a) + 1)) == sorted(b.values())
    assert a != b


def test_request_urls_use_the_given_base(spark, sf001):
    rows = jobs.request_urls(spark, sf001, base="api.test.invalid/v1", platform="NA1", region="europe").collect()
    assert rows
    for r in rows:
        prefix = {"names": "https://na1.api.test.invalid/v1/summoner/v4/summoners/by-name/",
                  "puuid": "https://europe.api.test.invalid/v1/match/v5/matches/by-puuid/",
                  "match": "https://europe.api.test.invalid/v1/match/v5/matches/"}[r.stage]
        assert r.url.startswith(prefix + r.key)


def test_late_arrivals_threshold(spark, sf001):
    strict = jobs.late_arrivals(spark, sf001, days=30).collect()
    loose = jobs.late_arrivals(spark, sf001, days=120).collect()
    assert all(r.days_late > 120 for r in loose)
    assert {(r.file_name, r.line_no) for r in loose} <= {(r.file_name, r.line_no) for r in strict}
