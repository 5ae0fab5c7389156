"""Read the project's tables with declared schemas.

Each reader takes the folder that holds the tables; a table ``name`` lives in
``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import ANALYTES
from ..schema import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, pruned scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def panel_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw panel export reduced to the key, eight analytes and the call.

    NaN analytes become NULL so that later steps see one kind of missing
    value; negative values, the call's case and spacing are left alone.
    """
    raw = read_table(spark, folder, "panel_results")
    return raw.select(
        "sample_id",
        *[F.nanvl(F.col(a), F.lit(None).cast("double")).alias(a) for a in ANALYTES],
        "cont",
    )


#: Column names of exported panels that differ from the table's own in more than case.
CSV_NAMES = {"na": "NA."}
#: Quotes are doubled inside quoted fields, which may hold line breaks; spaces belong to the text.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


#: Rows of one exported file. One task reads a whole file, because quoted fields may hold line breaks.
ROWS_PER_FILE = 250_000


def write_panel_csv(panels: DataFrame, path: str) -> None:
    """Write panels as a CSV export with a header, analytes and call in capitals and empty fields for NULL.

    The export is a folder of files of at most ``ROWS_PER_FILE`` rows.
    """
    names = {a: CSV_NAMES.get(a, a.upper()) for a in [*ANALYTES, "cont"]}
    panels.withColumnsRenamed(names).write.mode("overwrite").options(**_CSV, nullValue="", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def csv_panel_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed panel CSV as exported by laboratory systems.

    Columns are found by their names in the header, in any order and case and with or
    without a trailing dot (``NA.`` is ``na``). The sample number is a bigint, analytes
    are doubles, and everything else is text, with its case and spaces. Empty, ``NA``
    and ``NaN`` cells are NULL, as are analytes that are no number. Quoted fields may
    hold commas, quotes and line breaks.
    """
    header = spark.read.options(**_CSV, multiLine=True, inferSchema=False).csv(path).columns
    names = [c.strip().rstrip(".").lower() for c in header]
    raw = spark.read.options(**_CSV, multiLine=True).schema(
        StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])).csv(path)
    kinds = {"sample_id": "bigint"} | dict.fromkeys(ANALYTES, "double")

    def cell(i: int, name: str) -> Column:
        text = F.col(f"c{i}")
        known = F.when(~F.trim(text).isin("", "NA", "NaN"), text)
        return (known.try_cast(kinds[name]) if name in kinds else known).alias(name)

    return raw.select(*[cell(i, name) for i, name in enumerate(names)])
