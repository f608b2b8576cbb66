"""Command line: run the ledger jobs on a snapshot folder.

Typical use on a cluster::

    spark-submit --conf spark.checkpoint.dir=<shared folder> hourbank/cli.py profile \\
        --data <snapshot> --out <folder> --end 2020-07-01 --kpi-series <series folder>

or ``python -m hourbank --master local[8] profile ...`` on one machine.

Every path is an argument.  Intermediate tables of a run go below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from hourbank.params import DEFAULT_ACTIVE_SINCE, DEFAULT_AGE_REF, DEFAULT_START, RunWindow, as_date
from hourbank.session import build_session, new_work_dir


def _date(value: str) -> dt.date:
    return as_date(value)


def _yesterday() -> dt.date:
    return dt.date.today() - dt.timedelta(days=1)


def _profile(spark, args) -> None:
    from hourbank.operators.kpi import KpiSeries, kpi_long
    from hourbank.plans.profiling import bank_profiling_run
    from hourbank.sources.sinks import write_tsv
    from hourbank.sources.tables import Ledger

    window = RunWindow(start=args.start, end=args.end or _yesterday(), age_ref=args.age_ref)
    rows = bank_profiling_run(Ledger(spark, args.data), window, new_work_dir(spark, "profile"))
    path = f"{args.out}/organizations_profiles"
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    write_tsv(rows, f"{args.out}/organizations_profiles_tsv")
    if args.kpi_series:
        KpiSeries(spark, args.kpi_series).append_run(kpi_long(rows), window.run_timestamp)


def _graph(spark, args) -> None:
    from hourbank.plans.graph import graph_profiling_run
    from hourbank.sources.tables import Ledger

    graph_profiling_run(Ledger(spark, args.data), args.ref, export_dir=args.out,
                        work_dir=new_work_dir(spark, "graph"))


def _cluster(spark, args) -> None:
    from hourbank.plans.clustering import bank_clustering_run

    profile_rows = spark.read.parquet(args.profile)
    bank_clustering_run(profile_rows, k=args.k, work_dir=new_work_dir(spark, "clustering"),
                        output_path=args.out)


def _cohorts(spark, args) -> None:
    from hourbank.plans.clustering import cohort_analysis_run

    rows = cohort_analysis_run(spark.read.parquet(args.profile), args.out, new_work_dir(spark, "cohorts"))
    rows.write.mode("overwrite").parquet(f"{args.out}/clusters")


def _active_users(spark, args) -> None:
    from hourbank.operators.members import active_users
    from hourbank.sources.tables import Ledger

    d = Ledger(spark, args.data)
    rows = active_users(d.legs, d.accounts, d.members, args.start, args.end or _yesterday(),
                        args.active_since, args.bank)
    rows.write.mode("overwrite").parquet(args.out)


def _backfill(spark, args) -> None:
    from hourbank.operators.kpi import KpiSeries
    from hourbank.plans.backfill import monthly_backfill
    from hourbank.sources.tables import Ledger

    work = new_work_dir(spark, "backfill")
    monthly_backfill(Ledger(spark, args.data), KpiSeries(spark, args.kpi_series), args.progress,
                     args.first, args.last, args.start, work_dir=work)


def _snapshot(spark, args) -> None:
    from hourbank.sources.jdbc import snapshot_tables

    props = {"user": args.user} if args.user else {}
    if args.password_env:
        props["password"] = os.environ[args.password_env]
    if args.driver:
        props["driver"] = args.driver
    snapshot_tables(spark, args.jdbc_url, args.out, props, args.partitions)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hourbank", description="Time-bank ledger analytics on Spark.")
    p.add_argument("--master", default=None, help="Spark master (default: as spark-submit sets it)")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("profile", help="wide per-bank profile at a calculation date, optional KPI append")
    s.add_argument("--data", required=True, help="snapshot folder with <table>.parquet")
    s.add_argument("--out", required=True)
    s.add_argument("--start", type=_date, default=DEFAULT_START)
    s.add_argument("--end", type=_date, default=None, help="calculation date (default: yesterday)")
    s.add_argument("--age-ref", type=_date, default=DEFAULT_AGE_REF)
    s.add_argument("--kpi-series", default=None, help="KPI series table to append this run to")
    s.set_defaults(run=_profile)

    s = sub.add_parser("graph", help="whole-history network and demography per bank, with exports")
    s.add_argument("--data", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--ref", type=_date, default=None, help="reference day of ages (default: today)")
    s.set_defaults(run=_graph)

    s = sub.add_parser("cluster", help="PCA and k-means groups of functional banks")
    s.add_argument("--profile", required=True, help="wide profile written by 'profile'")
    s.add_argument("--out", required=True)
    s.add_argument("--k", type=int, default=3)
    s.set_defaults(run=_cluster)

    s = sub.add_parser("cohorts", help="three and four groups of functional banks, with their profiles and typical banks")
    s.add_argument("--profile", required=True, help="wide profile written by 'profile'")
    s.add_argument("--out", required=True)
    s.set_defaults(run=_cohorts)

    s = sub.add_parser("active-users", help="members with a ledger leg inside a window")
    s.add_argument("--data", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--start", type=_date, default=DEFAULT_START)
    s.add_argument("--end", type=_date, default=None)
    s.add_argument("--active-since", type=_date, default=DEFAULT_ACTIVE_SINCE)
    s.add_argument("--bank", type=int, default=None)
    s.set_defaults(run=_active_users)

    s = sub.add_parser("backfill", help="KPI runs for every month end in a range, resumable")
    s.add_argument("--data", required=True)
    s.add_argument("--kpi-series", required=True)
    s.add_argument("--progress", required=True, help="table of finished month ends")
    s.add_argument("--first", type=_date, required=True)
    s.add_argument("--last", type=_date, required=True)
    s.add_argument("--start", type=_date, default=DEFAULT_START)
    s.set_defaults(run=_backfill)

    s = sub.add_parser("snapshot", help="copy the platform tables from the database into Parquet")
    s.add_argument("--jdbc-url", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--user", default=None)
    s.add_argument("--password-env", default=None, help="name of the variable holding the password")
    s.add_argument("--driver", default=None, help="JDBC driver class")
    s.add_argument("--partitions", type=int, default=64)
    s.set_defaults(run=_snapshot)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"hourbank-{args.command}")
    args.run(spark, args)


if __name__ == "__main__":
    main()
