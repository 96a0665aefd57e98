"""Command-line runner: ``python -m newsbeat <job> <data_dir> [--out PATH] [--show N]``.

Runs one job of ``newsbeat.plans`` (or a stream of ``newsbeat.streaming``) on a
data folder and writes the result as Parquet, or prints its first rows.
"""

from __future__ import annotations

import argparse
import inspect

from newsbeat.plans import counts, market, news, quotes, sentiment, terms
from newsbeat.session import build_session
from newsbeat.streaming import news_stream, quote_stream

MODULES = (counts, market, sentiment, terms, news, quotes, news_stream, quote_stream)


def jobs() -> dict:
    """Every public function taking ``(spark, data_dir, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m newsbeat", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
