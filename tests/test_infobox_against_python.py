"""The infobox jobs over whole tables against a row-at-a-time Python version of the rules."""

import math
from collections import Counter

import pytest

import infobox_python as ref
from kiln.plans import infobox

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return spark, folder, ref.load_records(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


def test_film_filter(case):
    spark, folder, records = case
    got = sorted(r[0] for r in rows(infobox.infobox_film_filter(spark, folder)))
    assert got == sorted(rid for rid, rec in records if ref.is_film(rec))


def test_imdb_ids(case):
    spark, folder, records = case
    got = sorted(rows(infobox.infobox_imdb_ids(spark, folder)), key=lambda r: r[0])
    assert got == sorted((rid, ref.imdb_id(rec)) for rid, rec in ref.films(records))


def test_dedup(case):
    spark, folder, records = case
    got = sorted(rows(infobox.infobox_dedup(spark, folder)))
    assert got == [(rid, ref.imdb_id(rec)) for rid, rec in ref.survivors(records)]


def test_alt_titles(case):
    spark, folder, records = case
    got = {r[0]: r[1] for r in rows(infobox.infobox_alt_titles(spark, folder))}
    assert got == {rid: ref.alt_titles(rec) for rid, rec in ref.films(records)}


def test_field_merge(case):
    spark, folder, records = case
    got = Counter(rows(infobox.infobox_field_merge(spark, folder)))
    want = Counter(
        (rid, field, ref.compact(value)) for rid, rec in ref.films(records) for field, value in ref.merged_fields(rec).items()
    )
    assert got == want


def test_box_office_and_budget_dollars(case):
    spark, folder, records = case
    surv = ref.survivors(records)
    for query, key, budget in ((infobox.box_office_dollars, "Box office", False), (infobox.budget_dollars, "Budget", True)):
        got = dict(rows(query(spark, folder)))
        want = {rid: ref.dollars(ref.flatten(rec[key]), budget) for rid, rec in surv if rec.get(key) is not None}
        assert got.keys() == want.keys()
        bad = [(rid, got[rid], want[rid]) for rid in want if not close(got[rid], want[rid])]
        assert not bad, bad[:5]


def test_release_dates_and_running_minutes(case):
    spark, folder, records = case
    surv = ref.survivors(records)
    merged = {rid: ref.merged_fields(rec) for rid, rec in surv}
    got = dict(rows(infobox.release_dates(spark, folder)))
    want = {rid: ref.release_date(ref.flatten(m["Release date"])) for rid, m in merged.items() if m.get("Release date") is not None}
    assert got == want
    got = dict(rows(infobox.running_minutes(spark, folder)))
    want = {rid: ref.running_minutes(ref.flatten(m["Running time"])) for rid, m in merged.items() if m.get("Running time") is not None}
    assert got == want


def test_box_office_list_values(case):
    spark, folder, records = case
    got = sorted(rows(infobox.box_office_list_values(spark, folder)))
    want = sorted(
        (rid, ref.compact(rec["Box office"]))
        for rid, rec in ref.survivors(records)
        if rec.get("Box office") is not None and not isinstance(rec["Box office"], str)
    )
    assert got == want


def test_sparse_keys(case):
    spark, folder, records = case
    surv = ref.survivors(records)
    counts: Counter = Counter()
    present = set()
    for rid, rec in surv:
        fields = ref.merged_record(rec)
        fields["imdb_id"] = ref.imdb_id(rec)
        alt = ref.alt_titles(rec)
        if alt is not None:
            fields["alt_titles"] = alt
        for k, v in fields.items():
            present.add(k)
            counts[k] += v is not None
    n = len(surv)
    want = {k: (counts[k], (n - counts[k]) < 0.9 * n) for k in present}
    got = {r[0]: (r[1], r[2]) for r in rows(infobox.infobox_sparse_keys(spark, folder))}
    assert got == want


def test_funnel_counts(case):
    spark, folder, records = case
    got = dict(rows(infobox.infobox_funnel_counts(spark, folder)))
    assert got == {"raw": len(records), "films": len(ref.films(records)), "unique": len(ref.survivors(records))}


def test_money_date_duration_profiles(case):
    import re

    spark, folder, records = case
    surv = ref.survivors(records)
    money = [(rid, key, ref.flatten(rec[key])) for rid, rec in surv for key in ("Box office", "Budget") if rec.get(key) is not None]
    one = lambda s: re.search(ref.FORM_ONE, s, flags=re.I) is not None
    two = lambda s: re.search(ref.FORM_TWO, s, flags=re.I) is not None
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(infobox.money_format_coverage(spark, folder))}
    for key in ("Box office", "Budget"):
        vals = [v for _, k, v in money if k == key]
        assert got[(key, "form_one")] == (sum(map(one, vals)), len(vals))
        assert got[(key, "form_two")] == (sum(map(two, vals)), len(vals))
    got = sorted(rows(infobox.money_unmatched(spark, folder)))
    assert got == sorted((rid, k, v) for rid, k, v in money if not one(v) and not two(v))

    merged = {rid: ref.merged_fields(rec) for rid, rec in surv}
    dates = [(rid, ref.flatten(m["Release date"])) for rid, m in merged.items() if m.get("Release date") is not None]
    forms = [lambda s, p=p: re.search(p, s, flags=re.I) is not None for p in ref.DATE_FORMS]
    got = {r[0]: (r[1], r[2]) for r in rows(infobox.date_format_coverage(spark, folder))}
    assert got == {f"form_{i + 1}": (sum(f(v) for _, v in dates), len(dates)) for i, f in enumerate(forms)}
    got = sorted(rows(infobox.date_unmatched(spark, folder)))
    assert got == sorted((rid, v) for rid, v in dates if not any(f(v) for f in forms))

    runs = [(rid, ref.flatten(m["Running time"])) for rid, m in merged.items() if m.get("Running time") is not None]
    only = lambda s: re.search(r"^\d*\s*minutes$", s, flags=re.I) is not None
    starts = lambda s: re.search(r"^\d*\s*m", s, flags=re.I) is not None
    got = {r[0]: (r[1], r[2]) for r in rows(infobox.duration_format_coverage(spark, folder))}
    assert got == {"minutes_only": (sum(map(only, [v for _, v in runs])), len(runs)),
                   "starts_minutes": (sum(map(starts, [v for _, v in runs])), len(runs))}
    got = sorted(rows(infobox.duration_unmatched(spark, folder)))
    assert got == sorted((rid, v) for rid, v in runs if not starts(v))


def test_widen_has_a_column_per_key(case):
    spark, folder, records = case
    df = infobox.widen_records(spark, folder)
    keys = {k for _, rec in records for k in rec}
    names = [c.split("#")[0] for c in df.columns[1:]]
    assert sorted(names) == sorted(keys)
    assert df.count() == len(records)
