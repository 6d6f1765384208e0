"""Streaming jobs over small made-up streams that arrive in waves, with a
restart (same checkpoint) between waves."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from stockroom.streaming.alerts import late_sales_alerts

from .test_hand_cases import POS_SCHEMA


def _waves(spark, workdir, schema, waves, start):
    """Write each wave as files in the source folder, then run the stream once."""
    source = os.path.join(workdir, "source")
    ck, out = os.path.join(workdir, "ck"), os.path.join(workdir, "out")
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(source, f"wave{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
        for q in start(stream, ck, out):
            q.awaitTermination()
    return out


def test_late_sales_alerts(spark, workdir):
    waves = [[(110, "A", "1001", 20240305, 1, Decimal("1"), 31, Decimal("1"), None)],
             [(110, "A", "1001", 20240312, 2, Decimal("1"), 31, Decimal("1"), None)],
             [(110, "A", "1001", 20240306, 3, Decimal("1"), 31, Decimal("1"), None),
              (110, "A", "1001", 20240313, 4, Decimal("1"), 31, Decimal("1"), None)]]
    out = _waves(spark, workdir, POS_SCHEMA, waves, lambda s, ck, o: [late_sales_alerts(s, ck, o)])
    alerts = spark.read.parquet(out + "/alerts").collect()
    assert [(r["InvoiceNumber"], r["Week"], r["SeenUntil"]) for r in alerts] == [
        (3, dt.date(2024, 3, 4), dt.date(2024, 3, 12))]
