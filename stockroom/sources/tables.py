"""Reading the input tables and publishing new table versions."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Column order of the ERP extracts and history tables (every column is text).
MOVEMENT_LINE_COLUMNS = (
    "MBLNR MJAHR ZEILE LINE_ID PARENT_ID LINE_DEPTH BWART MATNR WERKS LGORT CHARG SHKZG WAERS "
    "DMBTR MENGE MEINS ERFMG ERFME EBELN KOKRS GJAHR BUKRS BELNR KZSTR PRCTR SAKTO EXBWR VFDAT "
    "MATBF URZEI HSDAT KUNNR SJAHR SMBLN SMBLP LFBNR XAUTO").split()
MOVEMENT_HEADER_COLUMNS = "MBLNR MJAHR VGART BLART BLAUM BLDAT BUDAT CPUDT CPUTM USNAM XBLNR BKTXT".split()
VALUATION_COLUMNS = ("MATNR BWKEY BWTAR LFGJA LFMON LBKUM SALK3 VPRSV VERPR STPRS PEINH BKLAS "
                     "SALKV VKSAL").split()
POSTING_COLUMNS = "MATNR BWKEY BWTAR BELNR GJAHR BUZEI BUZID SHKZG DMBTR MENGE MEINS BUDAT BLDAT BLART".split()
MATERIAL_COLUMNS = (
    "MATNR ERSDA ERNAM LAEDA PSTAT MTART MBRSH MATKL BISMT MEINS BRGEW NTGEW GEWEI VOLUM RAUBE "
    "SPART LAENG BREIT HOEHE MSTDE MSTDV TAKLV MHDRZ MHDHB MHDLP INHAL VPREH INHBR COMPL IPRKZ "
    "WHSTC WHMATGR /BEV1/LULEINH /BEV1/LULDEGRP VOLEH AENAM MFRPN MFRNR GROES LVORM AESZN FERTH "
    "EXTWG PRDHA").split()

# How each history table is reloaded from a batch: by key columns, or by the
# date range of one ERP date column.
RELOAD_RULES = {
    "materials": ("range", "ERSDA"),
    "billing_headers": ("range", "FKDAT"),
    "billing_items": ("range", "PRSDT"),
    "movement_headers": ("key", ("MBLNR", "MJAHR", "BUDAT", "BLDAT")),
    "movements": ("key", ("MATNR", "WERKS", "MBLNR")),
    "postings": ("key", ("MATNR", "BWKEY", "BUDAT", "BLDAT")),
    "valuations": ("key", ("MATNR", "BWKEY", "LFGJA", "LFMON")),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).pos_lines``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def write_version(df: DataFrame, table_root: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a new version folder under ``table_root`` and return its path.

    A reload's plan reads the current version, so the result always goes to a
    fresh folder; readers switch to it once the write has committed.
    """
    path = os.path.join(table_root, f"version={uuid.uuid4().hex}")
    df.write.mode(mode).parquet(path)
    return path


def empty_like(df: DataFrame) -> DataFrame:
    """An empty DataFrame with ``df``'s schema (a cleared staging table)."""
    return df.sparkSession.createDataFrame([], df.schema)
