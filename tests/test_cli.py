"""End-to-end CLI tests, from CSV input to reports."""

from __future__ import annotations

import pytest

from adtally.cli import main
from adtally.plans import audits, intake
from adtally.plans.loader import REPORT_TABLE
from adtally.sources.dataset import Dataset
from tests.builders import MAY_1, row, write_allow_list, write_delivery_file


def test_staged_feed_audits_match_import_report(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    allow_list = write_allow_list(tmp_path / "list.csv")
    write_delivery_file(
        input_dir / "d_2016-05-01.csv",
        [row(1, n // 2, n, date="May 1, 2016") for n in range(3)],
    )
    (input_dir / "d_2016-05-01.csv").write_text(
        f"\ufeff{(input_dir / 'd_2016-05-01.csv').read_text()}End of report\n"
    )

    for options, header_ok in (([], False), (["--skip-bom"], True)):
        target_dir = str(tmp_path / str(header_ok))
        for command in ("import", "stage-feed"):
            main(
                [
                    command,
                    str(input_dir),
                    allow_list,
                    target_dir,
                    "--date-format=MMM d, yyyy",
                    "--zone=+02:00",
                    *options,
                ]
            )

        assert Dataset(spark, target_dir)[REPORT_TABLE].first().status == (
            "OK" if header_ok else "BAD_HEADER"
        )
        assert {
            file.header_ok
            for file in intake.check_file_headers(spark, target_dir).collect()
        } == {header_ok}
    assert intake.quarantine_bad_values(spark, target_dir).isEmpty()
    assert (
        intake.quarantine_ragged_records(spark, target_dir).first().line_text
        == "End of report"
    )
    assert (
        audits.audit_file_dates(spark, target_dir).first().first_log_date
        == MAY_1 - 2 * 3600
    )


def test_import_fails_when_allow_list_is_missing(spark, tmp_path):
    assert (
        main(
            [
                "import",
                str(tmp_path),
                str(tmp_path / "list.csv"),
                str(tmp_path / "warehouse"),
            ]
        )
        == 1
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])

    assert "campaign_view_funnel" in capsys.readouterr().out
