"""Session sizing and the spark-submit command line."""

from __future__ import annotations

from pathlib import Path

from downfield.__main__ import main
from downfield.session import scaled_conf


def test_scaled_conf_grows_with_input():
    small = scaled_conf(10 * 1024**2, cores=8)
    large = scaled_conf(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 3 * 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_command_line_refresh_and_reports(spark, sf0001, tmp_path, capsys):
    out = tmp_path / "run"
    main(["refresh", "--tables", sf0001, "--out", str(out)])
    assert "team-game rows" in capsys.readouterr().out
    main(["reports", "--stats", str(out / "stats"), "--out", str(tmp_path / "reports"), "--season", "2022"])
    written = sorted(p.name for p in (tmp_path / "reports").iterdir())
    assert written == sorted(
        ["team_season_offense", "season_trends", "top_games", "third_down_by_team", "home_away_split", "big_play_leaders"]
    )
    seasons = {r["season"] for r in spark.read.parquet(str(Path(tmp_path / "reports" / "season_trends"))).collect()}
    assert seasons <= {2022}
