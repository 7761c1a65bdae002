"""Command line: run one job over a folder of tables and show or store its result.

    python -m reelhouse list
    python -m reelhouse category_affinity /data/site --show 20
    python -m reelhouse scd2_apply_batches /data/site --out /data/out/dim_users

Under spark-submit pass ``--master ''`` so the cluster's master is used.
"""

from __future__ import annotations

import argparse
import sys

from reelhouse.plans import (activity, analytics, deliveries, events, history, late_events,
                             likes_by_country, model, recommendations, users, videos, warehouse)
from reelhouse.session import build_session

MODULES = [analytics, activity, recommendations, likes_by_country, late_events, users, videos, events,
           history, warehouse, deliveries, model]


def jobs() -> dict:
    """Every ``run_<name>`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]", help="Spark master ('' to inherit)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(available))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see 'list'")
    spark = build_session(args.master or None)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
