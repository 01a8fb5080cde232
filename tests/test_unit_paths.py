"""Care-unit paths on small made-up ward movements, against hand-written paths."""

from tests.frames import tables
from wardscope.plans import units


def test_paths_merge_consecutive_units_and_keep_returns(spark):
    t = tables(spark, transfers="""row_id,subject_id,hadm_id,intime,curr_careunit
1,9,100,2150-01-01 00:00:00,MICU
2,9,100,2150-01-01 05:00:00,MICU
2,9,100,2150-01-01 05:00:00,MICU
3,9,100,2150-01-02 00:00:00,
4,9,100,2150-01-03 00:00:00,SICU
5,9,100,2150-01-09 00:00:00,MICU
7,9,101,2150-02-01 00:00:00,CCU
6,9,101,2150-02-01 00:00:00,CSRU
8,9,102,2150-03-01 00:00:00,
9,9,103,2150-04-01 00:00:00,MICU
10,9,103,2150-04-03 00:00:00,SICU
11,9,103,2150-04-04 00:00:00,MICU""")
    per_admission = {r.hadm_id: (r.unit_path, r.n_units)
                     for r in units.admission_unit_paths(t).collect()}
    # Admission 101: equal times, so row 6 comes before row 7.  Admission 102 has
    # no unit at all and no path.
    assert per_admission == {100: ("MICU > SICU > MICU", 3), 101: ("CSRU > CCU", 2),
                             103: ("MICU > SICU > MICU", 3)}
    counts = {(r.unit_path, r.n_units): r.n_admissions
              for r in units.unit_transfer_paths(t).collect()}
    assert counts == {("MICU > SICU > MICU", 3): 2, ("CSRU > CCU", 2): 1}
