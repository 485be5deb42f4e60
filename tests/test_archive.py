"""The window archive: what each run writes, what is left after a failure, and which files stay untouched."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.functions.fields import floor_time
from adtrail.plans import archive
from adtrail.sources import messages as M
from adtrail.streaming.sinks import read_window_folders
from conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_match_reference_sql(spark, folder):
    rows = archive.window_archive_job(spark, sf_dir(folder))
    only_spark, only_sql, n, _ = oracle.diff(rows, oracle.duck(sf_dir(folder)), archive.WINDOW_ARCHIVE_SQL)
    assert n and not only_spark and not only_sql, (only_spark, only_sql)


def files(folder) -> dict[str, int]:
    """Text files that readers of the archive see, with the time of their last change."""
    shown = [d for d in os.listdir(folder) if d.startswith("label=")]
    return {f"{d}/{f}": os.stat(folder / d / f).st_mtime_ns for d in shown for f in os.listdir(folder / d) if f.endswith(".txt")}


def test_archive_is_whole_after_a_failure_at_any_point(spark, tmp_path, monkeypatch):
    msgs = M.read_messages(spark, f"{sf_dir('sf0.001')}/delayed_messages.parquet")
    records = D.keyed_records(D.decode(M.message_lines(msgs, keep=("received_ts",))), keep=("arrival_ts", "ord", "received_ts")).persist()
    late = F.col("received_ts") >= F.timestamp_seconds(F.lit(1762163400))  # 09:50
    kept = archive.WindowArchive(spark, str(tmp_path))
    kept.add(1, records.where(~late))
    before = files(tmp_path)

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(archive.WindowArchive, "_put_in_place", lambda self, batch: fail() if batch == 2 else None)
        with pytest.raises(OSError):
            kept.add(2, records.where(late))
    assert files(tmp_path) == before
    moves = []
    with monkeypatch.context() as m:
        move = archive.Folders.move
        m.setattr(archive.Folders, "move", lambda self, a, b: fail() if len(moves) == 5 else (moves.append(a), move(self, a, b)))
        with pytest.raises(OSError):
            archive.WindowArchive(spark, str(tmp_path)).add(2, records.where(late))
    archive.WindowArchive(spark, str(tmp_path)).add(2, records.where(late))

    whole = A.attribute(records.withColumn("w", floor_time("arrival_ts", 100)), A.SLOT_KEY, group_extra=["w"])
    assert sorted(r.line for r in read_window_folders(spark, str(tmp_path)).collect()) == sorted(r.detail for r in whole.collect())
    folders = [f.split("/")[0] for f in files(tmp_path)]
    assert len({f.rsplit("_", 1)[0] for f in folders}) == len(set(folders)) == whole.select("w").distinct().count()
    replaced = {f"label={r.replaces}" for r in kept.runs().where("batch = 2 AND replaces IS NOT NULL").collect()}
    now = files(tmp_path)
    assert replaced and all(now[f] == t for f, t in before.items() if f.split("/")[0] not in replaced)
    assert {f.split("/")[0] for f in before} - replaced  # some windows had no late line


def test_a_run_without_records_writes_nothing(spark, tmp_path):
    kept = archive.WindowArchive(spark, str(tmp_path))
    msgs = M.read_messages(spark, f"{sf_dir('sf0.001')}/delayed_messages.parquet").where("false")
    kept.add(1, D.keyed_records(D.decode(M.message_lines(msgs)), keep=("arrival_ts", "ord")))
    assert not files(tmp_path) and kept.runs().count() == 0
