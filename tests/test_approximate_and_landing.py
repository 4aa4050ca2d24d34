"""Approximate, sampled and landing-file jobs against exact brute-force answers.

The approximate jobs are checked against exact counts from DuckDB within their stated
error bounds; the landing reports against each other and against a plain Python JSON
reading of the same lines.
"""

from __future__ import annotations

import json
import math

import pytest

from conftest import duck
from starload import jobs
from starload.schemas import PATIENT_COLUMNS, TEST_COLUMNS

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_patient_estimates_are_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {lab: (n, d) for lab, n, d in duck(folder).execute("""
        SELECT lab_id, count(*), count(DISTINCT patient_id) FROM test_feed
        WHERE lab_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY lab_id""").fetchall()}
    got = {r.lab_id: (r.n_tests, r.approx_patients)
           for r in jobs.approx_distinct_patients_per_lab(spark, folder).collect()}
    assert set(got) == set(exact)
    for lab, (n, approx) in got.items():
        n_exact, distinct = exact[lab]
        assert n == n_exact
        assert approx <= n
        assert abs(approx - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", SCALES)
def test_pressure_quantiles_respect_their_rank_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duck(folder)
    con.execute("""CREATE TABLE v AS SELECT lab_id, ap_hi FROM test_feed
                   WHERE lab_id IS NOT NULL AND ap_hi IS NOT NULL""")
    got = jobs.approx_pressure_quantiles(spark, folder).collect()
    assert len(got) == con.execute("SELECT count(DISTINCT lab_id) FROM v").fetchone()[0]
    for r in got:
        n = con.execute("SELECT count(*) FROM v WHERE lab_id = ?", [r.lab_id]).fetchone()[0]
        assert r.n_values == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, at_or_below = con.execute(
                "SELECT count(*) FILTER (WHERE ap_hi < ?), count(*) FILTER (WHERE ap_hi <= ?) "
                "FROM v WHERE lab_id = ?", [value, value, r.lab_id]).fetchone()
            assert below <= (q + 0.01) * n
            assert at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_patients_are_found_within_the_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM test_feed WHERE patient_id IS NOT NULL").fetchone()[0]
    counts = dict(con.execute("""SELECT patient_id, count(*) FROM test_feed
                                 WHERE patient_id IS NOT NULL GROUP BY patient_id""").fetchall())
    got = {r.patient_id: r.approx_tests for r in jobs.approx_heavy_patients(spark, folder).collect()}
    must = {p for p, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for p, approx in got.items():
        assert counts[p] >= (0.01 - 0.001) * n
        assert abs(approx - counts[p]) <= 0.001 * n


@pytest.mark.parametrize("scale", SCALES)
def test_sample_is_a_repeatable_sub_multiset_with_equal_rates(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    fraction = 0.05
    first = jobs.stratified_sample_tests(spark, folder, fraction=fraction, seed=3)
    rows = [tuple(r) for r in first.collect()]
    again = [tuple(r) for r in jobs.stratified_sample_tests(spark, folder, fraction=fraction, seed=3).collect()]
    assert sorted(rows, key=str) == sorted(again, key=str)
    con = duck(folder)
    cols = ", ".join(TEST_COLUMNS + ["src_file"])
    feed = {}
    for row in con.execute(f"SELECT {cols}, count(*) FROM test_feed GROUP BY ALL").fetchall():
        feed[row[:-1]] = row[-1]
    kept: dict[tuple, int] = {}
    for row in rows:
        kept[row] = kept.get(row, 0) + 1
    assert all(feed.get(row, 0) >= c for row, c in kept.items())
    strata = dict(con.execute("SELECT lab_id, count(*) FROM test_feed GROUP BY lab_id").fetchall())
    lab_at = (TEST_COLUMNS + ["src_file"]).index("lab_id")
    for lab, n in strata.items():
        k = sum(1 for row in rows if row[lab_at] == lab)
        slack = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        assert abs(k - n * fraction) <= slack


@pytest.mark.parametrize("scale", SCALES)
def test_file_verdicts_agree_with_bad_lines(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    bad = [tuple(r) for r in jobs.landing_bad_lines(spark, folder).select("file_name", "line_no").collect()]
    lines = dict(duck(folder).execute(
        "SELECT file_name, count(*) FROM landing_lines GROUP BY file_name").fetchall())
    verdicts = {r.file_name: r for r in jobs.landing_file_verdicts(spark, folder).collect()}
    assert set(verdicts) == set(lines)
    for name, v in verdicts.items():
        mine = sorted(no for f, no in bad if f == name)
        assert v.n_lines == lines[name]
        assert v.n_records == v.n_lines - v.n_blank
        assert v.n_bad == len(mine)
        assert v.accepted == (len(mine) == 0)
        assert v.first_bad_line == (mine[0] if mine else None)
        assert v.feed == name.split("/")[0]


FEED_COLUMNS = {"bloodtests": set(TEST_COLUMNS), "patients": set(PATIENT_COLUMNS)}


def _single_object(line: str):
    text = line.lstrip("\ufeff")
    if text.endswith("\r"):
        text = text[:-1]
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_drift_keys_match_a_plain_json_reading(spark, data_root):
    folder = f"{data_root}/sf0.01"
    expected: dict[tuple[str, str], int] = {}
    for name, line in duck(folder).execute("SELECT file_name, line FROM landing_lines").fetchall():
        columns = FEED_COLUMNS.get(name.split("/")[0])
        obj = _single_object(line)
        if columns is None or obj is None:
            continue
        for key in set(obj) - columns:
            expected[(name, key)] = expected.get((name, key), 0) + 1
    got = {(r.file_name, r.key_name): r for r in jobs.schema_drift_keys(spark, folder).collect()}
    assert {k: r.n_lines for k, r in got.items()} == expected
    for (name, key), r in got.items():
        lowered = {c.lower() for c in FEED_COLUMNS[name.split("/")[0]]}
        assert r.matches_column_ignoring_case == (key.lower() in lowered)
