"""Overdue files over several runs of a stream of made-up arrivals."""

import datetime as dt
import tempfile

from cardledger.streaming.overdue import announced_files, overdue_files, watch_files

START = dt.datetime(2024, 3, 1, 8)
ARRIVALS = "file_id string, record_no bigint, arrived_at timestamp"


def test_files_are_reported_once_and_when_due(spark):
    root = tempfile.mkdtemp(prefix="overdue-")
    names = ("whole", "exact", "slow", "silent", "nothing")
    files = spark.createDataFrame([(n, START, "s-" + n) for n in names], "file_id string, received_at timestamp, sender string")
    announced = announced_files(files, spark.createDataFrame([(n, 3) for n in names], "file_id string, record_count bigint"))

    def run(rows, hours):
        """Records as (file, number, hours after the start), then the files reported so far."""
        arrived = [(f, n, START + dt.timedelta(hours=h)) for f, n, h in rows]
        spark.createDataFrame(arrived, ARRIVALS).coalesce(1).write.mode("append").parquet(f"{root}/arrivals")
        stream = spark.readStream.schema(ARRIVALS).parquet(f"{root}/arrivals")
        watch_files(stream, announced, f"{root}/found", f"{root}/checkpoint", START + dt.timedelta(hours=hours))
        found = overdue_files(spark, f"{root}/found").collect()
        assert len({r.file_id for r in found}) == len(found) and all(r.due_at == START + dt.timedelta(days=1) and r.sender == "s-" + r.file_id for r in found)
        return {r.file_id: r.missing for r in found}

    first = [("whole", n, 1) for n in range(3)] + [("exact", 0, 0), ("exact", 1, 2), ("slow", 0, 3), ("slow", 0, 4), ("silent", 0, 1), ("silent", 1, 1)]
    assert run(first + [(None, 1, 1), ("whole", None, 1), ("unknown", 0, 1)], 10) == {}
    # One file gets its last record just in time, another one too late while the clock still stands before the due time.
    assert run([("exact", 2, 24), ("slow", 1, 25)], 24) == {"slow": 2}
    assert run([("slow", 2, 26)], 26) == {"slow": 2, "silent": 1, "nothing": 3}
    # What comes after a report changes nothing.
    assert run([("silent", 2, 30), ("nothing", 0, 30)], 40) == {"slow": 2, "silent": 1, "nothing": 3}
