"""Start the production stream from a configuration file.

    spark-submit --py-files fleetlens.zip fleetlens/streaming/__main__.py CONFIG.json

The file holds one JSON object: ``source`` with the broker's settings and the other arguments of
``start_pipeline``. The command runs until a query stops.
"""

from __future__ import annotations

import argparse
import json

from fleetlens.session import build_session
from fleetlens.streaming.job import await_pipeline, start_from_config


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fleetlens.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("config")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    parser.add_argument("--until-all", action="store_true", help="wait for both queries to end")
    args = parser.parse_args(argv)
    with open(args.config) as file:
        config = json.load(file)
    await_pipeline(start_from_config(build_session(args.master), config), until_all=args.until_all)


if __name__ == "__main__":
    main()
