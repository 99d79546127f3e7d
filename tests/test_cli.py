"""Tests for the command-line interface."""

import datetime as dt
import re

import pytest

from clickloom.cli import build_parser, main
from clickloom.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(f"  {name}\n" in help_text for name in JOBS)


def test_option_types_match_job_parameter_types():
    def parse(command):
        return build_parser().parse_args(f"{command} --output-dir out".split())

    assert parse("refresh_all_reports in").run_date == dt.date.today()
    assert parse("refresh_all_reports in --force").force is True
    assert parse("sample_users in --fraction 0.5").fraction == 0.5
    assert parse("stream_daily_kpis in --files-per-batch 3").files_per_batch == 3
    assert parse(
        "backfill_product_page_funnel in --redo-months 202501"
    ).redo_months == ["202501"]


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["all_users_daily_kpis", "in"])
    assert "--output-dir" in capsys.readouterr().err
