"""The state of streams that remember every key is kept in RocksDB, not in the executors' memory."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from deskcrm.sources.schemas import schema_of
from deskcrm.streaming import desk as streams


@pytest.mark.parametrize("start", [streams.change_event_stream, streams.activity_hourly_stream])
def test_state_is_on_disk(spark, tmp_path, start):
    at = dt.datetime(2026, 1, 5, 10, 30)
    rows = [(i, 7, at, 5, "web", [(i, "Change", "status", "open", "new")], at, i) for i in (1, 2, 2)]
    settings = {key: spark.conf.get(key, None) for key in streams.STATE_CONF}
    for _ in range(2):  # a restart finds the keys that it has seen
        spark.createDataFrame(rows, schema_of("ticket_audits")).write.mode("append").parquet(f"{tmp_path}/landing")
        audits = streams.read_landing(spark, "ticket_audits", f"{tmp_path}/landing")
        start(audits, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/out")
    assert found.count() == 2 if "audit_id" in found.columns else found.first()["audits"] == 2
    assert list(Path(tmp_path, "checkpoint", "state").rglob("*.changelog"))
    assert {key: spark.conf.get(key, None) for key in streams.STATE_CONF} == settings
