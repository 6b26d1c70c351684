"""Run one job from the command line.

    python -m pulse --list
    python -m pulse social.repost_ratio /data/posts --show 20
    python -m pulse corpus.corpus_word_counts /data/corpus --out /data/out/word_counts

A job is a function of ``pulse.plans.<module>`` taking ``(spark, root)``. Its result is
shown, or written as Parquet to ``--out`` (replacing that folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import pulse.plans
from pulse.session import build_session


def jobs() -> dict[str, object]:
    """Every job of the plans modules, by '<module>.<function>'."""
    found = {}
    for info in pkgutil.iter_modules(pulse.plans.__path__):
        module = importlib.import_module(f"pulse.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="<module>.<job>, see --list")
    parser.add_argument("root", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default="local[*]", help="Spark master for a new session")
    args = parser.parse_args(argv)
    found = jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if args.job not in found or not args.root:
        parser.error("give a job from --list and a data folder")
    spark = build_session(args.master)
    result = found[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
