"""CSV export and import of raw panels: nothing in a text field splits or shifts a row."""

from collections import Counter
from pathlib import Path

import pytest

from panelguard import ANALYTES
from panelguard.operators.clean import clean_panel
from panelguard.plans import panel
from panelguard.schema import PANEL_RESULTS
from panelguard.session import scratch_dir
from panelguard.sources import tables
from panelguard.sources.tables import csv_panel_scan, write_panel_csv

COLUMNS = ["sample_id", *ANALYTES, "label"]


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_import_equals_direct_cleaning(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = panel.import_panel_csv(spark, folder)
    assert got.columns == COLUMNS
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, panel.clean_panels(spark, folder).collect()))


def test_awkward_text(spark):
    # Made-up comments and calls for the test.
    comments = ['a,b', 'say "so"', 'ends in "', '"', '\\', 'back\\"slash', 'two\nlines', 'old\rmac', 'dos\r\nline', ' spaces ', '', None, 'NA', '=1+1', 'ü 日本 \U0001f9ea', '\n', ',', "#x"]
    calls = ["NO", " NO", "NO ", "no", None, "YES", "N,O", '"NO"', "NO\n"]
    rows = []
    for i, comment in enumerate(comments * 9):
        values = {f.name: None for f in PANEL_RESULTS.fields} | dict.fromkeys(ANALYTES, 0.1 + i / 7)
        rows.append(tuple((values | {"sample_id": i, "accession": comment, "cont": calls[i // len(comments)], "comment": comment}).values()))
    panels = spark.createDataFrame(rows, PANEL_RESULTS)
    path = scratch_dir(spark, "awkward")
    write_panel_csv(panels, path)
    read = csv_panel_scan(spark, path)
    assert Counter(map(tuple, clean_panel(read).collect())) == Counter(map(tuple, clean_panel(panels).collect()))
    # Line ends of other systems may come back as line feeds, but stay within their field.
    text = {r.sample_id: r.comment for r in read.select("sample_id", "comment").collect()}
    assert len(text) == len(rows) and text[6] == "two\nlines" and text[1] == 'say "so"' and text[9] == " spaces "


def test_columns_are_found_by_name(spark, tmp_path):
    # Made-up panel values for the test.
    (tmp_path / "panel.csv").write_text('CONT,NA.,other,K,GLU,CRET,CO2,CL,CA,BUN,sample_id\n"NO",140,"x\n,y",4,NaN,1,24,100,9,12,1\n NO,141,,4.5,90,1,24,100,-1,12,2\n')
    got = clean_panel(csv_panel_scan(spark, str(tmp_path / "panel.csv"))).collect()
    assert [tuple(r) for r in got] == [(2, 12.0, 0.0, 100.0, 24.0, 1.0, 90.0, 4.5, 141.0, 1)]


def test_export_is_split_into_files(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 500)
    got = panel.import_panel_csv(spark, sf0001, str(tmp_path))
    assert len(list(Path(tmp_path, "csv").glob("*.csv"))) >= panel.raw_panels(spark, sf0001).count() / 500
    clean = panel.clean_panels(spark, sf0001)
    assert got.exceptAll(clean).count() == clean.exceptAll(got).count() == 0
