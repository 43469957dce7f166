"""Tests for the command-line interface."""

import re
from datetime import date
from pathlib import Path

import pytest
from tillsight import cli


def parse_command(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


@pytest.mark.parametrize("arguments", [[], *([job] for job in cli.JOBS)], ids=" ".join)
def test_help_is_available(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: tillsight" in capsys.readouterr().out


def test_docs_list_all_jobs():
    docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^### `(\w+)`", docs, re.MULTILINE)) == sorted(cli.JOBS)


def test_option_types_match_job_signatures():
    options = parse_command("rating_parameter_sweep --ranks 5 8 --regularizations 0.5")
    assert (options["ranks"], options["regularizations"], options["data_dir"]) == (
        [5, 8],
        [0.5],
        None,
    )
    assert parse_command("daily_order_counts --last-day 2015-03-01")[
        "last_day"
    ] == date(2015, 3, 1)
    assert parse_command("recommend_one_member --member-id 7")["member_id"] == 7
    assert parse_command("recommend_all_members --single-file")["single_file"] is True
    assert (
        parse_command("member_key_range_scan --data-dir x --qualifier=")["qualifier"]
        is None
    )
