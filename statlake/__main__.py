"""Run one job over a folder of landed tables and save its result as Parquet.

    python -m statlake best_year /data/landed /data/results/best_year
    python -m statlake --list

The job names are the functions of ``statlake.plans`` that take
``(spark, tables_dir)``.  The session comes from ``statlake.session.get_session``,
so ``spark-submit`` settings (master, checkpoint folder) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from statlake.plans import file_reports, listing, mirror, population, reports, series

MODULES = (series, population, listing, mirror, reports)


def jobs() -> dict:
    """Every job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m statlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of landed Parquet tables")
    parser.add_argument("output_dir", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder")
    from statlake.session import get_session

    spark = get_session(f"statlake-{args.job}")
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
