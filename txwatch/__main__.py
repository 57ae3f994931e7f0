"""Start the continuous detector: ``python -m txwatch --help``, or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from txwatch import schemas as S
from txwatch.operators import thresholds as TH
from txwatch.session import build_session
from txwatch.streaming import jobs as SJ


def main(argv: Sequence[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="txwatch", description="Watch message streams for anomalous transactions.")
    for chain in (S.ETHEREUM, S.BITCOIN):
        p.add_argument(f"--{chain}-source", required=True, help="where messages arrive: a folder or glob of Parquet files, or kafka://host:port/topic")
        p.add_argument(f"--{chain}-history", required=True, help="table from which thresholds are learned")
    p.add_argument("--destination", required=True, help="where alert texts go: a folder of this detector's own, or kafka://host:port/topic")
    p.add_argument("--out", required=True, help="folder for audit lines, rejects, thresholds and the checkpoint; an earlier run's is resumed")
    p.add_argument("--k", type=int, default=TH.DEFAULT_K, help="history transactions at or above a threshold")
    p.add_argument("--period-in-days", type=int, default=TH.DEFAULT_P, help="days of history to learn from")
    p.add_argument("--max-files", type=int, default=100, help="files of each source in one batch")
    p.add_argument("--every", default="1 minute", help="time between batches")
    p.add_argument("--once", action="store_true", help="stop when all present messages are read")
    args = p.parse_args(argv)
    query = SJ.run_detector(
        build_session(),
        args.ethereum_source,
        args.bitcoin_source,
        args.destination,
        {S.ETHEREUM: args.ethereum_history, S.BITCOIN: args.bitcoin_history},
        args.out,
        k=args.k,
        period_in_days=args.period_in_days,
        trigger={"availableNow": True} if args.once else {"processingTime": args.every},
        max_files_per_trigger=args.max_files,
        name="txwatch",
    )
    SJ.run_to_end(query)


if __name__ == "__main__":
    main()
