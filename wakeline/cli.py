"""Run one job and publish its result as a snapshot table.

    spark-submit --py-files wakeline.zip -m wakeline JOB TABLES_DIR OUTPUT [--param KEY=VALUE ...]
    python -m wakeline JOB TABLES_DIR OUTPUT [--param KEY=VALUE ...]

``--param`` values are read as JSON when they parse (numbers, lists, quoted
text) and as plain text otherwise, e.g. ``--param mmsi=259990417``,
``--param mmsis=[259990417,233000016]``, ``--param text=norv``. The printed
line is the published snapshot's path. Tables in another format than Parquet
are named by ``--format``, with reader options such as ``--option sep=;``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from wakeline.plans.registry import jobs
from wakeline.sources import snapshots
from wakeline.sources.readers import Source


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> str:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="wakeline", description="Run one vessel-message job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder with ais_messages, mid_flags, watch_lists, search_areas")
    parser.add_argument("output", help="table folder; each run publishes a new snapshot there")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--format", default="parquet", help="format of the tables, and the ending of their names")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option for reading them")
    args = parser.parse_args(argv)

    def pairs(items: list[str], name: str) -> dict[str, str]:
        for item in items:
            if "=" not in item:
                parser.error(f"{name} needs KEY=VALUE, got {item!r}")
        return dict(item.split("=", 1) for item in items)

    params = {key: _value(value) for key, value in pairs(args.param, "--param").items()}
    source = Source(args.tables_dir, args.format, pairs(args.option, "--option"))
    spark = SparkSession.builder.appName(f"wakeline {args.job}").getOrCreate()
    result = registry[args.job](spark, source, **params)
    path = snapshots.write_table(result, args.output)
    print(path)
    return path
