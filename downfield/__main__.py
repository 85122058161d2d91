"""Command line for the batch jobs over a folder of landed tables.

    spark-submit --py-files downfield.zip downfield/__main__.py refresh --tables /data/landed --out /data/run-1
    spark-submit --py-files downfield.zip downfield/__main__.py reports --stats /data/run-1/stats --out /data/reports
    python -m downfield convert --tables /data/landed --out /data/run-1      (local session)
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from downfield.plans import jobs
from downfield.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="downfield")
    sub = parser.add_subparsers(dest="command", required=True)
    convert = sub.add_parser("convert", help="raw feed to the partitioned plays table")
    convert.add_argument("--tables", required=True)
    convert.add_argument("--out", required=True)
    refresh = sub.add_parser("refresh", help="convert, then build the team-game stats table")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--out", required=True)
    rep = sub.add_parser("reports", help="the six standard reports over a stats table")
    rep.add_argument("--stats", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--team")
    rep.add_argument("--season", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"downfield-{args.command}").getOrCreate()
    if args.command == "convert":
        feed = read_table(spark, args.tables, "play_feed")
        res = jobs.convert_raw_plays(feed, f"{args.out}/plays", f"{args.out}/quarantine")
        print(f"plays written: {res.rows_written}; quarantined: {res.quarantined}")
    elif args.command == "refresh":
        res = jobs.refresh_stats(spark, read_table(spark, args.tables, "play_feed"), args.out)
        print(f"plays written: {res.plays_written}; team-game rows: {res.team_game_rows}")
    else:
        for name, df in jobs.run_reports(spark, args.stats, team=args.team, season=args.season).items():
            df.write.mode("overwrite").parquet(f"{args.out}/{name}")
            print(f"wrote {name}")


if __name__ == "__main__":
    main()
