"""Command-line interface to run, refresh or stream the enrichment job, or run a built-in query."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgeclime import schemas
from lodgeclime.functions.geohash import DEFAULT_LENGTH
from lodgeclime.geocoding.geocoders import Geocoder, LoggedGeocoder, StrictGeocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.geocoding.service import GeocodingService, make_env_key_reader
from lodgeclime.geocoding.web import WebGeocoder
from lodgeclime.plans import acceptance, refresh
from lodgeclime.plans.stages import STAGES, StagedEnrichment
from lodgeclime.registry import discover_queries
from lodgeclime.session import build_session
from lodgeclime.sources.day_folders import read_weather
from lodgeclime.sources.hotel_csv import read_hotels
from lodgeclime.sources.scratch import materialize
from lodgeclime.streaming.enrichment import EnrichmentStream
from lodgeclime.streaming.runtime import read_parquet_stream


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodgeclime", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, *parents):
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    enrich_parser = add_command("enrich", _cmd_enrich, _build_hotel_options_parser())
    enrich_parser.add_argument(
        "--weather", required=True, help="folder of Parquet weather"
    )
    enrich_parser.add_argument(
        "--output", required=True, help="folder to fill; its content is replaced"
    )
    enrich_parser.add_argument("--geohash-length", type=int, default=DEFAULT_LENGTH)
    enrich_parser.add_argument(
        "--keep-other-days",
        action="store_true",
        help="replace only the days that the weather has",
    )

    stages_parser = add_command("stages", _cmd_stages, _build_hotel_options_parser())
    stages_parser.add_argument(
        "--weather", required=True, help="folder of Parquet weather"
    )
    stages_parser.add_argument(
        "--folder", required=True, help="holds each stage's files and the output"
    )
    stages_parser.add_argument("--until", choices=STAGES, default=STAGES[-1])

    refresh_parser = add_command("refresh", _cmd_refresh, _build_hotel_options_parser())
    refresh_parser.add_argument(
        "--feed", required=True, help="Parquet messages to take in"
    )
    refresh_parser.add_argument(
        "--output", required=True, help="saved by enrich or stages"
    )

    stream_parser = add_command("stream", _cmd_stream, _build_hotel_options_parser())
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet weather arrives"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="holds the checkpoint and the output"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )

    for command_parser in (enrich_parser, stream_parser):
        command_parser.add_argument(
            "--broadcast-bytes", type=int, help="broadcast hotels up to this size"
        )

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument(
        "query",
        choices=discover_queries(),
        metavar="query",
        help="see the list command",
    )
    run_parser.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, some rows are shown"
    )

    add_command("list", _cmd_list)
    return parser


def _build_hotel_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    hotel_group = parser.add_argument_group("hotels")
    hotel_group.add_argument(
        "--hotels", required=True, help="pattern of the hotel CSV files"
    )
    hotel_group.add_argument(
        "--replies", required=True, help="Parquet log of geocoder replies"
    )
    hotel_group.add_argument(
        "--check-header", action="store_true", help="fail on other columns"
    )
    hotel_group.add_argument(
        "--fail-on-miss", action="store_true", help="fail on an unknown address"
    )
    service_group = parser.add_argument_group(
        "to ask a web service for addresses that the log lacks"
    )
    service_group.add_argument(
        "--endpoint", help="URL of the service; its replies are added to the log"
    )
    service_group.add_argument(
        "--key-variable", default="GEOCODER_KEY", help="set on the executors"
    )
    service_group.add_argument("--calls-per-second", type=float, default=1.0)
    service_group.add_argument(
        "--allow-unanswered",
        action="store_true",
        help="go on without addresses that it refused",
    )
    return parser


def _cmd_enrich(options: argparse.Namespace) -> None:
    """Join weather to hotels, write the result partitioned by day, and print validation counts."""
    spark = build_session("enrich")
    report = acceptance.run_with_checks(
        materialize(read_hotels(spark, options.hotels, options.check_header)),
        read_weather(spark, options.weather),
        _geocoder(spark, options),
        options.output,
        length=options.geohash_length,
        keep_other_days=options.keep_other_days,
        broadcast_bytes=options.broadcast_bytes,
    )
    print(json.dumps(report.first().asDict()))


def _cmd_stages(options: argparse.Namespace) -> None:
    """Run the enrichment in stages, writing intermediate files and skipping completed stages."""
    spark = build_session("stages")
    hotels = read_hotels(spark, options.hotels, options.check_header)
    weather = read_weather(spark, options.weather)
    job = StagedEnrichment(spark, options.folder)
    print(
        "stages run:",
        *job.run(hotels, weather, _geocoder(spark, options), options.until),
    )


def _cmd_refresh(options: argparse.Namespace) -> None:
    """Upsert readings into an existing output, rewriting only the day partitions that change."""
    spark = build_session("refresh")
    feed = spark.read.schema(schemas.WEATHER_FEED).parquet(options.feed)
    refresh.apply_feed(feed, _load_geocoded_hotels(spark, options), options.output)


def _cmd_stream(options: argparse.Namespace) -> None:
    """Enrich weather files as they arrive, resuming from the last checkpoint."""
    spark = build_session("stream")
    weather_stream = read_parquet_stream(spark, options.inbox, schemas.WEATHER)
    job = EnrichmentStream(spark, options.folder, options.interval)
    job.start(weather_stream, _load_geocoded_hotels(spark, options)).awaitTermination()


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    result = discover_queries()[options.query](
        build_session(options.query), options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _cmd_list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _load_geocoded_hotels(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    hotels = read_hotels(spark, options.hotels, options.check_header)
    return geocode_and_fill(hotels, _geocoder(spark, options))


def _geocoder(spark: SparkSession, options: argparse.Namespace) -> Geocoder:
    if options.endpoint is None:
        replies = spark.read.schema(schemas.GEOCODER_REPLIES).parquet(options.replies)
        geocoder = LoggedGeocoder(replies)
    else:
        service = GeocodingService(
            options.endpoint, make_env_key_reader(options.key_variable)
        )
        geocoder = WebGeocoder(
            service,
            options.replies,
            options.calls_per_second,
            allow_unanswered=options.allow_unanswered,
        )
    return StrictGeocoder(geocoder) if options.fail_on_miss else geocoder
