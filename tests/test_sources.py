"""Readers: a headed panel CSV with the dotted sodium column and missing tokens."""

import tempfile
from pathlib import Path

from panelguard import ANALYTES
from panelguard.operators.clean import clean_panel
from panelguard.sources.tables import csv_panel_scan


def test_csv_panel_scan(spark):
    # Made-up panel values for the test.
    text = (
        "sample_id,BUN,CA,CL,CO2,CRET,GLU,K,NA.,CONT,OTHER\n"
        "1,12,9.1,101,24,0.9,95,4.1,139,NO,x\n"
        "2,30,-1,99,20,1.4,NA,5.0,135,YES,y\n"
        "3,14,,104,26,1.0,88,3.9,141,NO,\n"
        "4,18,9.4,100,25,1.1,NaN,4.4,140,,z\n"
        "5,20,-0.2,102,23,1.2,120,4.8,138,no,w\n"
    )
    folder = Path(tempfile.mkdtemp(prefix="panel-csv-"))
    (folder / "panel.csv").write_text(text)
    df = csv_panel_scan(spark, str(folder / "panel.csv"))
    assert set(ANALYTES) <= set(df.columns) and "cont" in df.columns and "other" in df.columns
    rows = {r["sample_id"]: r for r in df.collect()}
    assert rows[2]["glu"] is None and rows[3]["ca"] is None and rows[4]["glu"] is None
    assert rows[1]["na"] == 139.0
    clean = {r["sample_id"]: (r["ca"], r["label"]) for r in clean_panel(df).collect()}
    assert clean == {1: (9.1, 0), 5: (0.0, 1)}
