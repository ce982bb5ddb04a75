import os

import pytest

from samplewatch.cli import main
from samplewatch.jobs.curation import CuratedHistory
from samplewatch.plans.catalog import all_queries
from samplewatch.schema import VALUE
from tests import golden
from tests.builders import (
    make_csv_body,
    day,
    fields,
    to_poll_timestamp,
    collect_sorted_rows,
)


@pytest.fixture
def places(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1.csv").write_text(golden.FIRST_SNAPSHOT)
    (landing_dir / "2.csv").write_text(golden.SECOND_SNAPSHOT)
    return [
        "--history",
        str(tmp_path / "history"),
        "--source",
        str(landing_dir),
        "--outbox",
        str(tmp_path / "outbox"),
    ]


def test_run_then_compact_report_and_export(places, tmp_path, capsys):
    history_args = places[:2]
    main(["run", *places])
    main(["compact", *history_args])
    main(
        [
            "report",
            *history_args,
            "--counties",
            "Spokane",
            "--pathogens",
            "RSV",
            "--header",
            "News",
        ]
    )
    assert (
        capsys.readouterr().out
        == "News\n**Spokane County - RSV**: 5 (None) on 2024-09-06\n"
    )
    main(["export", *history_args, "--output", str(tmp_path / "csv")])
    assert (
        sum(
            len(file.read_text().splitlines()) - 1
            for file in (tmp_path / "csv").glob("*.csv")
        )
        == 12
    )


def test_report_fails_when_history_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no history"):
        main(["report", "--history", str(tmp_path / "typo")])


def test_query_writes_its_result(spark, data_dir, tmp_path):
    main(
        [
            "query",
            "latest_change_report",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 8


def test_queries_lists_every_query_with_one_line_description(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_follow_rejects_file_name_that_could_be_republished(places, tmp_path):
    (tmp_path / "landing" / "latest.csv").write_text(golden.FIRST_SNAPSHOT)
    with pytest.raises(ValueError, match="latest.csv"):
        main(["follow", *places, "--state", str(tmp_path / "state")])


def test_run_file_then_retract_and_curate(spark, history, tmp_path):
    source_file = tmp_path / "landing" / "latest.csv"
    poll = to_poll_timestamp(day(9))
    source_file.parent.mkdir()
    history_args = ["--history", history.path]
    for run_id, value in ((poll, "5000"), (poll + 1, "5")):
        source_file.write_text(make_csv_body([fields(0, value)]))
        os.utime(source_file, (run_id, run_id))
        main(
            [
                "run-file",
                *history_args,
                "--source",
                str(source_file),
                "--outbox",
                str(tmp_path / "outbox"),
            ]
        )
    main(
        [
            "retract",
            *history_args,
            "--source",
            str(source_file.parent),
            "--poll",
            str(poll),
        ]
    )
    main(["curate", *history_args, "--output", str(tmp_path / "curated")])
    assert collect_sorted_rows(
        CuratedHistory(spark, str(tmp_path / "curated")).samples(), VALUE
    ) == [(5.0,)]
