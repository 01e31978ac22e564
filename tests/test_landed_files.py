"""Landed files: very many small ones are read and written by few, evenly loaded tasks and micro-batches."""

from __future__ import annotations

import gzip
import json
import os
from kiosklake.streaming import streams


def land(folder, texts: dict[str, str]) -> None:
    folder.mkdir(parents=True)
    for name, text in texts.items():
        (folder / name).write_text(text)


def events(tmp_path, files: int = 150) -> str:
    rows = {f"part-{i}.json": json.dumps({"id": str(i), "module": "kiosk", "token": "t", "location": "l", "category": "session", "type": "started", "instant": "2025-01-31T17:00:00Z", "_ts": i}) for i in range(files)}
    land(tmp_path / "events/raw/2025/01/31/17", rows)
    return str(tmp_path)


def batches(checkpoint) -> int:
    return sum(name.isdigit() for name in os.listdir(checkpoint / "commits"))


def test_counting_small_files_takes_one_micro_batch(spark, tmp_path):
    streams.count_landed_files(spark, events(tmp_path), str(tmp_path / "cp"), str(tmp_path / "sink"))
    assert streams.file_counts(spark, str(tmp_path / "sink")).filter("rows = 1").count() == 150
    assert batches(tmp_path / "cp") == 1


def test_merging_small_files_takes_one_micro_batch(spark, tmp_path):
    streams.merge_milestones_stream(spark, f"{events(tmp_path)}/events/raw/*/*/*/*", str(tmp_path / "cp"), str(tmp_path / "table"))
    assert streams.stored_milestones(spark, str(tmp_path / "table")).count() == 1
    assert batches(tmp_path / "cp") == 1


def test_listing_a_micro_batch_takes_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    with streams.few_listing_tasks(spark):
        assert int(spark.conf.get(key)) == 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(key) == before
