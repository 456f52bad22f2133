"""Import of CSV files by a map of columns to template paths. All results are made up for the tests."""

import csv

import pytest
from pyspark.sql import functions as F

from vitalake.plans.exchange import import_csv
from vitalake.sources.landing import read_table

DATA = "/content[openEHR-EHR-OBSERVATION.lab_panel.v1]/data[at0007]"
TREE = f"{DATA}/events[at0002]/data[at0006]"
ANALYTE = f"{TREE}/items[openEHR-EHR-CLUSTER.lab_analyte.v1]"
PANEL_COLUMNS = [
    ("taken", "/context/start_time/value"), ("taken", f"{DATA}/origin/value"), ("taken", f"{DATA}/events[at0002]/time/value"),
    ("conclusion", f"{TREE}/items[at0057]/value/value"), ("panel", f"{TREE}/items[at0005]/value/value"),
    ("value", f"{ANALYTE}/items[at0001]/value/magnitude"), ("unit", f"{ANALYTE}/items[at0001]/value/units"),
    ("name", f"{ANALYTE}/items[at0024]/value/value"), ("code", f"{ANALYTE}/items[at0024]/value/defining_code/code_string"),
]
CULTURE = "/content[openEHR-EHR-OBSERVATION.lab_culture.v1]/data[at0007]/events[at0002]/data[at0006]"


@pytest.fixture
def landing(spark, sf001):
    status = read_table(spark, sf001, "ehr_status_feed")
    known = [r[0] for r in status.where("status_json like '%}'").select("ehr_id").distinct().orderBy("ehr_id").limit(2).collect()]
    return read_table(spark, sf001, "panel_templates"), status, known


def write(path, rows):
    with open(path, "w", newline="") as f:
        out = csv.DictWriter(f, list(rows[0]), quoting=csv.QUOTE_ALL, lineterminator="\n")
        out.writeheader()
        out.writerows(rows)
    return str(path)


def test_every_cell_comes_back_and_a_rerun_adds_nothing(spark, landing, tmp_path):
    templates, status, (one, two) = landing
    texts = ["a, b", 'say "so"', "two\nlines", "  outer spaces  ", "Größe µ 日本", "carriage\rreturn", "", "0012"]
    rows = [{"id": "r1", "ehr_id": one, "taken": "2024-05-01T08:00:00Z", "panel": "Salts", "conclusion": "fine", "name": t, "code": f"C{k}", "value": str(k + 0.1), "unit": "mmol/L", "note": f"n{k}"} for k, t in enumerate(texts)]
    rows += [
        {**rows[0], "id": "r2", "ehr_id": two, "name": "Urea", "value": "high", "conclusion": ""},
        {**rows[0], "id": "r2", "ehr_id": two, "name": "", "code": "", "value": "", "unit": "", "conclusion": ""},
        {**rows[0], "id": "r3", "ehr_id": "nobody"},
    ]
    path, target = write(tmp_path / "lab.csv", rows), str(tmp_path / "store")
    for _ in range(2):
        got = import_csv(path, "lab.result_panel.v1", PANEL_COLUMNS, ANALYTE, "id", "taken", templates, status, target)
        expected = [{k: v or None for k, v in r.items()} | ({"value": None} if r["value"] == "high" else {}) for r in rows if r["ehr_id"] != "nobody"]
        assert sorted((r.asDict() for r in got.collect()), key=repr) == sorted(({c: r[c] for c in got.columns} for r in expected), key=repr)
        assert spark.read.parquet(f"{target}/compositions").count() == 2
        assert [tuple(r) for r in spark.read.parquet(f"{target}/refused_cells").collect()] == [("r2", "value: high")]
    order = [r["archetype_node_id"] for r in spark.read.parquet(f"{target}/compositions").where(F.col("ehr_id") == two).select(
        F.explode(F.from_json(F.get_json_object("body", "$.content[0].data.events[0].data.items"), "array<struct<archetype_node_id:string>>")).alias("x")).select("x.*").collect()]
    assert order == ["at0005", "openEHR-EHR-CLUSTER.lab_analyte.v1", "openEHR-EHR-CLUSTER.lab_analyte.v1"]


def test_another_template_needs_only_another_map(spark, landing, tmp_path):
    templates, status, (one, _) = landing
    rows = [{"sample": "s1", "ehr_id": one, "at": "2024-05-01T08:00:00Z", "organism": o, "growth": "Light growth", "growth_code": "at0022"} for o in ("E. coli", "K. oxytoca")]
    columns = [("at", "/context/start_time/value"), ("organism", f"{CULTURE}/items[at0010]/value/value"),
               ("growth", f"{CULTURE}/items[at0020]/value/value"), ("growth_code", f"{CULTURE}/items[at0020]/value/defining_code/code_string")]
    target = str(tmp_path / "store")
    got = import_csv(write(tmp_path / "c.csv", rows), "lab.culture_report.v1", columns, f"{CULTURE}/items[at0010]", "sample", "at", templates, status, target)
    assert sorted(r["organism"] for r in got.collect()) == ["E. coli", "K. oxytoca"]
    assert [tuple(r) for r in spark.read.parquet(f"{target}/verdicts").select("template_id", "valid").collect()] == [("lab.culture_report.v1", True)]
    with pytest.raises(ValueError, match="no node"):
        import_csv(str(tmp_path / "c.csv"), "lab.culture_report.v1", [("organism", f"{CULTURE}/items[at9999]/value/value")], CULTURE, "sample", "at", templates, status, target)
