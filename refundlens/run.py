"""Run one audit query and write its result.

    spark-submit --py-files refundlens.zip refundlens/run.py QUERY TABLES_DIR OUT_DIR [--format parquet|csv]

QUERY is the name of any function in :mod:`refundlens.jobs` or :mod:`refundlens.audit_jobs`
that takes (spark, tables_dir).  The result is written to OUT_DIR and never collected to
the driver.
"""
import argparse

from refundlens import audit_jobs, jobs
from refundlens.session import build_session


def find_query(name: str):
    for module in (jobs, audit_jobs):
        f = getattr(module, name, None)
        if callable(f) and not name.startswith("_") and getattr(f, "__module__", "") == module.__name__:
            return f
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--mode", default="errorifexists", choices=("errorifexists", "overwrite"))
    args = parser.parse_args(argv)
    query = find_query(args.query)
    spark = build_session()
    writer = query(spark, args.tables_dir).write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)


if __name__ == "__main__":
    main()
