"""Start the live processor or the producer from the command line.

    python -m ticklake.streaming process kafka://broker:9092/market.ticks s3://bucket/processor
    python -m ticklake.streaming process /data/topic /data/processor --window-seconds 5
    python -m ticklake.streaming produce /data/topic /data/producer --tickers AAPL,MSFT --rate 10000

A topic is an address ``kafka://host:port/name`` or a folder of landed records. The second
argument is the job's own folder, for its tables and its checkpoint: a job that is started
again with it goes on where it stopped. Both run until interrupted.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ticklake.session import configure
from ticklake.sources.jdbc import jdbc_sink
from ticklake.sources.topic import open_topic
from ticklake.streaming.live import LiveProcessor
from ticklake.streaming.processor import JobPaths, start_producer


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ticklake.streaming", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    process = jobs.add_parser("process", help="5-second VWAP per ticker, as the ticks arrive")
    process.add_argument("--window-seconds", type=int, default=5)
    process.add_argument("--from-start", action="store_true", help="read a Kafka topic from its first record, not from now on")
    process.add_argument("--lines", help="folder for the result lines; without it they are printed")
    process.add_argument("--jdbc-url", help="also append the results to this database")
    process.add_argument("--jdbc-table", default="vwap_metrics")
    process.add_argument("--jdbc-properties", default="", help="user=...,password=...,driver=...")
    produce = jobs.add_parser("produce", help="random ticks at a fixed rate")
    produce.add_argument("--tickers", required=True, help="comma-separated symbols")
    produce.add_argument("--rate", type=int, default=10_000, help="messages a second")
    for job in (process, produce):
        job.add_argument("topic")
        job.add_argument("folder")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = configure(SparkSession.builder.appName(f"ticklake-{args.job}").getOrCreate())
    paths = JobPaths(args.folder.rstrip("/"))
    if args.job == "process":
        properties = dict(p.split("=", 1) for p in args.jdbc_properties.split(",") if p)
        sinks = [jdbc_sink(args.jdbc_url, args.jdbc_table, properties)] if args.jdbc_url else []
        topic = open_topic(spark, args.topic, "earliest" if args.from_start else "latest")
        query = LiveProcessor(spark, topic, paths, args.window_seconds, args.lines, sinks).start()
    else:
        symbols = [t.strip().upper() for t in args.tickers.split(",") if t.strip()]
        (query,) = start_producer(spark, symbols, paths, args.rate, topic=args.topic)
    query.awaitTermination()


if __name__ == "__main__":
    main()
