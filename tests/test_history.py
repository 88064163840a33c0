"""Release history reports against plain Python over whole releases."""

from __future__ import annotations

from collections import Counter, defaultdict

from termsmith import jobs


def _sets(spark, folder):
    sets = defaultdict(lambda: defaultdict(dict))
    for r in spark.read.parquet(f"{folder}/release_history.parquet").collect():
        key = (r.subject_label, r.subject_category, r.object_label, r.object_id)
        sets[r.mapping_set][r.published_at][key] = (r.author_label, r.mapping_date)
    return sets


def test_counts_and_periods(spark, sf0001):
    days, periods = defaultdict(Counter), set()
    for name, releases in _sets(spark, sf0001).items():
        times, before, since = sorted(releases), {}, {}
        for time in times:
            now = releases[time]
            day = days[name, time.date()]
            day["releases"] += 1
            day["added"] += len(now.keys() - before.keys())
            day["removed"] += len(before.keys() - now.keys())
            day["changed"] += sum(before[k] != now[k] for k in now.keys() & before.keys())
            day["mappings"] = len(now)
            for key in before:
                if now.get(key) != before[key]:
                    periods.add((name, *key, *before[key], since.pop(key), time))
            for key in now:
                since.setdefault(key, time)
            before = now
        periods |= {(name, *key, *before[key], since[key], None) for key in before}
    counts = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.publish_mapping_history(spark, sf0001).collect()}
    assert counts == {k: tuple(v[n] for n in ("releases", "added", "removed", "changed", "mappings")) for k, v in days.items()}
    rows = [tuple(r) for r in jobs.mapping_validity_periods(spark, sf0001).collect()]
    assert len(rows) == len(periods) and set(rows) == periods
