"""The command line runs a named report into a new folder."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from chatpulse.__main__ import main
from chatpulse.plans.catalog import BATCH_QUERIES, WRITING_JOBS
from tests.conftest import data_dir


def test_catalog_names_are_functions():
    assert set(BATCH_QUERIES).isdisjoint(WRITING_JOBS)
    assert all(callable(f) for f in [*BATCH_QUERIES.values(), *WRITING_JOBS.values()])
    assert BATCH_QUERIES["top_channel"].__name__ == "top_channel"


def test_cli_writes_a_report(spark, tmp_path):
    out = tmp_path / "top"
    assert main(["top_channel", data_dir("sf0.001"), str(out)]) == 0
    table = pq.read_table(str(out))
    assert table.column_names == ["window_end", "channel", "hits"]
    assert table.num_rows > 0


def test_cli_runs_the_live_jobs_one_by_one(spark, tmp_path):
    data = data_dir("sf0.001")
    spark.read.parquet(f"{data}/chat_lines.parquet").write.parquet(f"{tmp_path}/chat")
    topics, records, commands = (f"--{n}={tmp_path}/{n}" for n in ("topics", "records", "commands"))
    for job in (["ingest", f"--chat={tmp_path}/chat", f"--data={data}", topics],
                ["analytics", f"--data={data}", topics, records, "--delay=1 minute"],
                ["promotion", records, commands, "--home=#lobby"]):
        assert main([*job, f"--checkpoint={tmp_path}/{job[0]}", "--once"]) == 0
    rows = pq.read_table(f"{tmp_path}/commands").to_pylist()
    assert rows and all(r["target"] == "#lobby" and r["command"].startswith(".host ") for r in rows)
    assert len({r["window_end"] for r in rows}) == len(rows)


def test_cli_asks_for_the_folders_between_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["analytics", "--data=x", "--checkpoint=y"])
    assert "--topics and --records" in capsys.readouterr().err
