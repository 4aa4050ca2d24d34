"""Entity groups against a union-find over the same rows; the models on real feeds."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from starload import jobs
from starload.operators.entities import entity_groups, fuzzy_match_keys, fuzzy_matches

PATIENT_SCHEMA = "id long, first_name string, last_name string, address string"


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    out = re.sub(r"\s+", " ", v).strip().lower()
    return out or None


def brute_force_groups(rows) -> dict[int, tuple[int, int]]:
    """id -> (smallest id of its group, group size), by union-find over shared keys."""
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, int] = {}
    for pid, first, last, address in rows:
        if pid is None or pd.isna(pid):
            continue
        pid = int(pid)
        parent.setdefault(pid, pid)
        keys = []
        f, la, a = _norm(first), _norm(last), _norm(address)
        if f and la:
            keys.append(("n", f, la))
        if a:
            keys.append(("a", a))
        for k in keys:
            if k in owner:
                ra, rb = find(owner[k]), find(pid)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[k] = pid
    groups: dict[int, list[int]] = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    return {pid: (min(m), len(m)) for m in groups.values() for pid in m}


def test_entity_groups_on_built_rows(spark):
    rows = [
        (1, "Ann", "Lee", "1 Road"),
        (2, " ann ", "LEE", "9 Lane"),       # same person by name, other address
        (3, "Bob", "Ray", "9  lane"),        # shares the address of 2: joins the group
        (4, "Ann", None, "5 Hill"),          # half a name never links
        (5, "", "Lee", "5 hill "),           # empty first name; address links to 4
        (6, None, None, None),
        (None, "Ann", "Lee", "1 Road"),      # no id: not reported
        (7, "Cy", "Doe", ""),
        (7, "Cy", "Doe", None),              # repeated id
    ]
    got = {r.id: (r.group_id, r.group_size)
           for r in entity_groups(spark.createDataFrame(rows, PATIENT_SCHEMA)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1)}
    assert got == brute_force_groups(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_entity_groups_match_union_find(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    feed = pd.read_parquet(f"{folder}/patient_feed.parquet",
                           columns=["id", "first_name", "last_name", "address"])
    expected = brute_force_groups(feed.astype(object).where(feed.notna(), None).itertuples(index=False))
    got = {r.id: (r.group_id, r.group_size) for r in jobs.patient_entity_groups(spark, folder).collect()}
    assert got == expected


def test_fuzzy_matches_link_spelling_variants(spark):
    # made-up patients for the test
    rows = [
        (1, "John", "Smith", "12 Oak Street"),
        (2, "Jon", "Smyth", "12 Oak St."),        # same person, other spelling
        (3, "Smith", "John", "Oak street 7"),     # names swapped, same street
        (4, "John", "Smith", "99 Pine Road"),     # same name, other address
        (5, "Mary", "Jones", "12 Oak Street"),    # same address, other name
        (6, None, "Smith", "12 Oak Street"),      # half a name never links
        (None, "John", "Smith", "12 Oak Street"),
    ]
    got = {r.id: (r.match_group, r.group_size)
           for r in fuzzy_matches(spark.createDataFrame(rows, PATIENT_SCHEMA)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_fuzzy_matches_are_components_of_their_keys(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/patient_feed.parquet")
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner: dict[str, int] = {}
    for pid in (r.id for r in feed.where("id IS NOT NULL").select("id").distinct().collect()):
        parent[pid] = pid
    for r in fuzzy_match_keys(feed).collect():
        if r.key in owner:
            ra, rb = find(owner[r.key]), find(r.id)
            parent[max(ra, rb)] = min(ra, rb)
        else:
            owner[r.key] = r.id
    members: dict[int, list[int]] = {}
    for pid in parent:
        members.setdefault(find(pid), []).append(pid)
    expected = {pid: (min(m), len(m)) for m in members.values() for pid in m}
    got = {r.id: (r.match_group, r.group_size) for r in fuzzy_matches(feed).collect()}
    assert got == expected


def test_cardio_model_ranks_held_out_patients(spark, data_root):
    scored = jobs.cardio_risk_model(spark, f"{data_root}/sf0.01").cache()
    assert scored.where("patient_id % 5 != 0").count() == 0
    assert scored.where("probability < 0 OR probability > 1 OR probability IS NULL").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.selectExpr("probability", "CAST(cardio AS DOUBLE) AS label")
    )
    assert auc >= 0.65


def test_vitals_clusters_cover_every_tested_patient_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clusters = jobs.patient_vitals_clusters(spark, folder, k=4)
    feed = pd.read_parquet(f"{folder}/test_feed.parquet", columns=["patient_id"])
    ids = [r.patient_id for r in clusters.collect()]
    assert sorted(ids) == sorted(int(x) for x in feed["patient_id"].dropna().unique())
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(4))
