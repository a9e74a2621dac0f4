"""Jobs run again over a folder that has got new rows."""

from __future__ import annotations

import os

from parley.plans import intake


def test_messages_that_arrive_later_are_read(spark, sf001, tmp_path):
    inbox = spark.read.parquet(os.path.join(sf001, "lead_inbox.parquet"))
    early = inbox.where("message_id % 2 = 0")
    target = str(tmp_path / "lead_inbox.parquet")
    early.write.parquet(target)
    first = intake.lead_inbox_ingest(spark, str(tmp_path))
    assert first.select("message_id").distinct().count() == early.select("message_id").distinct().count()
    inbox.where("message_id % 2 = 1").write.mode("append").parquet(target)
    again = intake.lead_inbox_ingest(spark, str(tmp_path))
    assert again.count() == again.select("message_id").distinct().count() == inbox.select("message_id").distinct().count()
