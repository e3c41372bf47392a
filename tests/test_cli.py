"""The command line prints the statistics and refuses an unconfirmed reset."""

from __future__ import annotations

import pytest

from adstar import cli
from adstar.plans import admin
from fixture_tables import write_tables


def test_stats_prints_summary_and_campaigns(spark, tmp_path, capsys):
    folder = write_tables(spark, str(tmp_path / "src"))
    assert cli.main(["stats", folder]) == 0
    out = capsys.readouterr().out
    assert "advertisers" in out and "Campaign_1_1" in out and "Advertiser A" in out


def test_reset_without_confirmation_fails_and_keeps_rows(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "src"))
    with pytest.raises(admin.ConfirmationRequired):
        cli.main(["reset", folder])
    assert spark.read.parquet(f"{folder}/ad_impressions.parquet").count() == 14


def test_load_and_refresh_commands(spark, tmp_path, capsys):
    folder = write_tables(spark, str(tmp_path / "src"))
    assert cli.main(["load", folder, str(tmp_path / "wh")]) == 0
    assert cli.main(["refresh", folder, str(tmp_path / "wh2")]) == 0
    out = capsys.readouterr().out
    assert "fact_impressions" in out and "rewritten months" in out
