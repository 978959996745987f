"""Tests for the command-line interface."""

import threading

import pytest

from peerscope import cli
from peerscope.streaming.cpu import deliver_anomalies
from tests.helpers import collect_tuples, write_rows


def make_cpu_message(seq: int, percent: int) -> dict:
    return {
        "seq": seq,
        "topic": "telemetry-cpu",
        "broker_ts": 0,
        "payload": f'{{"cpu_percent": {percent}}}',
    }


@pytest.mark.parametrize("job", cli.STREAMING_JOBS + cli.BATCH_JOBS)
def test_job_help_includes_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_parameter_types():
    options = cli.build_parser().parse_args(
        "replay-topic --source s --report - --partitions 2 4 --limit 9".split()
    )
    assert (
        options.source,
        options.partitions,
        options.limit,
        options.start_offset,
    ) == ("s", [2, 4], 9, 0)


def test_streaming_job_runs_to_completion(spark, tmp_path):
    write_rows(
        tmp_path / "source" / "a.parquet",
        "topic_messages",
        [make_cpu_message(1, 49), make_cpu_message(2, 50)],
    )
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("source", "topic", "table", "checkpoint")
    ]
    cli.main(["deliver-anomalies", *path_args, "--threshold", "50"])
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "table")).select("seq", "reason")
    ) == [(2, "cpu>=50")]


def test_pending_rows_are_delivered_on_shutdown(spark, tmp_path):
    write_rows(
        tmp_path / "source" / "a.parquet", "topic_messages", [make_cpu_message(1, 99)]
    )

    class ShutdownAfterNewRows(threading.Event):
        def wait(self, timeout=None) -> bool:
            for query in spark.streams.active:
                query.processAllAvailable()
            write_rows(
                tmp_path / "b.parquet", "topic_messages", [make_cpu_message(2, 99)]
            )
            (tmp_path / "b.parquet").rename(tmp_path / "source" / "b.parquet")
            self.set()
            return True

    options = {
        name: str(tmp_path / name)
        for name in ("source", "topic", "table", "checkpoint")
    }
    cli.run_job(
        spark, deliver_anomalies, {**options, "follow": True}, ShutdownAfterNewRows()
    )
    assert sorted(
        collect_tuples(spark.read.parquet(options["table"]).select("seq"))
    ) == [(1,), (2,)]
    assert not spark.streams.active
