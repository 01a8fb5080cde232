"""Low-oxygen spells, unit occupancy and ward contacts against plain loops."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.frames import tables
from wardscope.plans.monitoring import low_oxygen_episodes
from wardscope.plans.wards import unit_occupancy, ward_contacts

START = datetime(2130, 1, 1)


def test_a_spell_goes_on_over_days_and_ends_at_the_next_measured_time(spark):
    t = tables(spark, chartevents="""
row_id,hadm_id,itemid,charttime,valuenum
1,1,220277,2130-01-01 23:00:00,95
2,1,220277,2130-01-01 23:30:00,89
3,1,220277,2130-01-02 12:00:00,85
4,1,220277,2130-01-02 12:00:00,97
5,1,220277,2130-01-04 00:00:00,88
5,1,220277,2130-01-04 00:00:00,88
6,1,220277,2130-01-04 01:00:00,0
7,1,220277,2130-01-04 02:30:00,90
8,1,220277,2130-01-04 03:30:00,70
9,1,220045,2130-01-04 04:00:00,99
10,2,220277,2130-01-01,101""")
    rows = sorted(tuple(r) for r in low_oxygen_episodes(t).collect())
    assert rows == [
        (1, datetime(2130, 1, 1, 23, 30), datetime(2130, 1, 4, 2, 30), 51.0, 3, 85.0),
        (1, datetime(2130, 1, 4, 3, 30), None, None, 1, 70.0)]


def test_spells_match_a_plain_loop(spark):
    rng = random.Random(5)
    points = {}
    for hadm in range(6):
        for _ in range(120):
            points[hadm, START + timedelta(hours=rng.randrange(24 * (1 + 9 * (hadm % 2))))] = float(rng.choice([80, 88, 90, 97]))
    df = spark.createDataFrame([(h, 220277, at, v) for (h, at), v in points.items()],
                               "hadm_id long, itemid int, charttime timestamp_ntz, valuenum double")
    want = []
    for hadm in range(6):
        run, times = [], sorted(at for h, at in points if h == hadm)
        for at in [*times, None]:
            if at and points[hadm, at] < 90:
                run.append(at)
            elif run:
                want.append((hadm, run[0], at, len(run), min(points[hadm, x] for x in run)))
                run = []
    got = low_oxygen_episodes(type(tables(spark)).from_frames(spark, chartevents=df)).drop("hours")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def _moves(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(80):
        start = START + timedelta(minutes=rng.randrange(60 * 96))
        rows.append((i, rng.randrange(8), rng.choice(["MICU", "CCU", "NWARD", None]), rng.choice([1, 2, None]), start,
                     start + timedelta(minutes=rng.choice([-10, 0, 20, 60, 600, 3000]))))
    return rows + rows[:20]


def _transfers(spark, rows):
    df = spark.createDataFrame(rows, "row_id long, subject_id long, curr_careunit string, curr_wardid int, "
                                     "intime timestamp_ntz, outtime timestamp_ntz")
    return type(tables(spark)).from_frames(spark, transfers=df)


def test_occupancy_matches_a_plain_count(spark):
    rows, want = _moves(1), {}
    for hour in range(24 * 8):
        at = START + timedelta(hours=hour)
        for unit in ("MICU", "CCU"):
            there = {s for _, s, u, _, a, b in rows if u == unit and a <= at < b}
            if there:
                want[unit, at] = len(there)
    got = unit_occupancy(_transfers(spark, rows)).collect()
    assert {(r["curr_careunit"], r["hour"]): r["n_patients"] for r in got} == want and len(got) == len(want)


def test_contacts_match_a_count_of_minutes(spark):
    rows, minutes = _moves(2), {}
    for _, subject, _, ward, a, b in rows:
        if ward is not None:
            for m in range(int((b - a).total_seconds() // 60)):
                minutes.setdefault((ward, a + timedelta(minutes=m)), set()).add(subject)
    want = {}
    for (ward, at), there in sorted(minutes.items()):
        for one in there:
            for two in there - {one}:
                first, n = want.get((one, two, ward), (at, 0))
                want[one, two, ward] = (first, n + 1)
    got = {(r[0], r[1], r[2]): (r[3], round(r[4] * 60, 6)) for r in ward_contacts(_transfers(spark, rows)).collect()}
    assert got == want


def test_leaving_as_another_arrives_is_no_contact(spark):
    t = tables(spark, transfers="""
row_id,subject_id,curr_wardid,intime,outtime
1,1,5,2130-01-01,2130-01-02
2,2,5,2130-01-02,2130-01-03
3,3,5,2130-01-02,""")
    assert ward_contacts(t).count() == 0


def test_a_wards_patients_are_compared_within_a_day(spark):
    plan = ward_contacts(tables(spark, transfers="row_id,subject_id\n1,1")).select(F.lit(1))._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
