"""The command line runs the publishing jobs end to end."""

from __future__ import annotations

from bonusguard.__main__ import main
from bonusguard.plans import publish


def test_weekly_report_then_refresh_from_the_command_line(spark, sf001, tmp_path, capsys):
    target = str(tmp_path / "reports")
    assert main(["weekly-report", "--source", sf001, "--target", target]) == 0
    assert "summary rows written" in capsys.readouterr().out
    written = publish.summary_table(spark, f"{target}/summary").read().count()
    assert written > 0
    assert main(["refresh", "--source", sf001, "--target", target]) == 0
    assert publish.summary_table(spark, f"{target}/summary").read().count() == written
