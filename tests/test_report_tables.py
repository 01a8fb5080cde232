"""The report tables, their headings and their choices from the command line."""

import csv
import glob

import pytest

from wardscope import __main__ as command
from wardscope.plans import reports
from wardscope.sources.tables import ClinicalTables


def _written(folder: str) -> list[list[str]]:
    rows = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, newline="") as f:
            part = list(csv.reader(f))
        rows += part if not rows else part[1:]
    return rows


def test_each_table_is_written_under_its_headings(spark, data_root, scratch):
    counts = reports.write_report_tables(ClinicalTables.from_folder(spark, f"{data_root}/sf0.01"), scratch).collect()
    assert len(counts) == 31
    for name, headings in reports.REPORT_HEADINGS.items():
        own = sorted((r for r in counts if r["report_table"] == name), key=lambda r: r["position"])
        assert [r["heading"] for r in own] == list(headings)
        table = _written(f"{scratch}/{name}")
        assert not table or table[0] == list(headings)
        assert {r["n_rows"] for r in own} == {max(0, len(table) - 1)}
        for i, r in enumerate(own):
            assert r["n_filled"] == sum(row[i] != "NULL" for row in table[1:])


@pytest.mark.parametrize("options, want", [
    ([], reports.ReportChoices()),
    (["--subject-id", "7", "--drug", "Aspirin", "--age-range", "70", "75", "--code-prefix", "428"],
     reports.ReportChoices(7, "Aspirin", (70, 75), "428"))])
def test_choices_come_from_the_command_line(spark, data_root, scratch, monkeypatch, options, want):
    seen = []
    monkeypatch.setattr(command.jobs, "report_tables", lambda s, folder, choices: seen.append(choices) or s.range(1))
    monkeypatch.setattr(command, "job_names", lambda: ["report_tables"])
    assert command.main(["report_tables", f"{data_root}/sf0.001", "--out", f"{scratch}/out", *options]) == 0
    assert seen == [want]


def test_choices_reach_every_source(spark, data_root):
    t = ClinicalTables.from_folder(spark, f"{data_root}/sf0.01")
    order = t.prescriptions.where("drug LIKE '%Aspirin%'").first()
    data = reports.report_table_data(t, reports.ReportChoices(order["subject_id"], "Aspirin", (18, 90), "4"))
    assert data["patient_lists"].count() == 1 and "Aspirin" in data["patient_lists"].first()["all_drugs"]
    default = reports.report_table_data(t, reports.ReportChoices())
    assert data["icu_deaths"].count() > default["icu_deaths"].count()
    assert data["icu_stays"].count() >= default["icu_stays"].count() and data["hospital_stays"].count() == data["icu_stays"].count()
