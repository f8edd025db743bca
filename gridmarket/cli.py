"""Run a job on electricity market data. Without arguments, extract the default period and regions to CSV."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from gridmarket import defaults
from gridmarket.analytics.energy import (
    GROUPINGS,
    INTERVAL_STEPS,
    aggregate_energy_by_interval,
)
from gridmarket.functions.clock import parse_moment
from gridmarket.operators.selection import filter_values
from gridmarket.plans import (
    backfill,
    dashboard,
    extraction,
    fetch,
    forecasting,
    refresh,
    schedule,
)
from gridmarket.quality.queries import validate_dispatch_rows
from gridmarket.registry import discover_queries
from gridmarket.session import build_session
from gridmarket.sources.catalog import FORECAST_LOG, get_time_series_table
from gridmarket.sources.csv_files import CsvExport, write_csv
from gridmarket.sources.folders import scratch_space, write_table
from gridmarket.sources.market import MarketData
from gridmarket.sources.monthly import save_table
from gridmarket.streaming import ingest

Job = Callable[[MarketData, argparse.Namespace], str]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments, run the selected job and print its summary."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridmarket").setLevel(
        logging.INFO if arguments.verbose else logging.WARNING
    )
    market = MarketData(spark or build_session(), arguments.data)
    with scratch_space(market.spark):
        print(_JOBS[arguments.job](market, arguments))


def _run_extract(market: MarketData, arguments: argparse.Namespace) -> str:
    """Export price and demand for a period as sorted CSV; with --landing, read directly from raw reports."""
    start = arguments.start or defaults.PERIOD_START
    end = arguments.end or defaults.PERIOD_END
    scope = extraction.ExtractionScope(start, end, arguments.regions)
    if arguments.landing:
        return _format_export_summary(
            extraction.extract_from_reports(
                market.spark, arguments.landing, arguments.output, scope
            )
        )
    return _format_export_summary(
        extraction.extract(market.spark, market.data_dir, arguments.output, scope)
    )


def _run_backfill(market: MarketData, arguments: argparse.Namespace) -> str:
    """Export the full price and demand history as monthly CSV directories; resumes if interrupted."""
    rows_by_month = backfill.backfill(
        market.spark, market.data_dir, f"{arguments.output}/backfill"
    )
    return "\n".join(
        f"{month}: {n_rows} rows" for month, n_rows in rows_by_month.items()
    )


def _run_refresh(market: MarketData, arguments: argparse.Namespace) -> str:
    """Refresh the stored price and demand table."""
    days = refresh.refresh(market, f"{arguments.output}/current")
    return f"Wrote {len(days)} days to {arguments.output}/current"


def _run_ingest(market: MarketData, arguments: argparse.Namespace) -> str:
    """Ingest the reports added to the --landing directory since the last run."""
    ingest.ingest(
        market.spark,
        arguments.landing or defaults.LANDING_DIR,
        f"{arguments.output}/ingested",
    )
    return f"Loaded new reports into {arguments.output}/ingested"


def _run_fetch(market: MarketData, arguments: argparse.Namespace) -> str:
    """Ingest new reports, then export --table as CSV for the selected period, --columns and --regions."""
    directories = (
        arguments.landing or defaults.LANDING_DIR,
        f"{arguments.output}/ingested",
    )
    period = (
        arguments.start or defaults.PERIOD_START,
        arguments.end or defaults.PERIOD_END,
    )
    region_filter = {"regionid": arguments.regions}
    df = fetch.fetch_table(
        market.spark,
        *directories,
        arguments.table,
        *period,
        arguments.columns,
        region_filter,
    )
    return _format_export_summary(
        write_csv(
            df, f"{arguments.output}/{arguments.table.lower()}", upper_case_header=True
        )
    )


def _store(market: MarketData, arguments: argparse.Namespace) -> str:
    """Save the dispatch tables by month as input for other jobs, overwriting the months present in the source."""
    lines = []
    for name in ("DISPATCHPRICE", "DISPATCHREGIONSUM"):
        report = save_table(
            market.table(get_time_series_table(name)), f"{arguments.output}/store", name
        )
        lines.append(
            f"{name}: saved {len(report.rows_by_month)} months, refused {report.n_refused} rows"
        )
    return "\n".join(lines)


def _run_validate(market: MarketData, arguments: argparse.Namespace) -> str:
    """Split the dispatch tables into clean and quarantined rows."""
    counts = validate_dispatch_rows(
        market.spark, market.data_dir, f"{arguments.output}/validated"
    )
    return "\n".join(
        f"{row.table_name} {row.verdict}: {row.n_rows} rows" for row in counts.collect()
    )


def _run_energy(market: MarketData, arguments: argparse.Namespace) -> str:
    """Export energy in MWh per --interval and --grouping as CSV, for all networks or one --network."""
    networks = (
        market.networks()
        if arguments.network or arguments.grouping == "network"
        else None
    )
    if arguments.network:
        networks = filter_values(networks, {"network": [arguments.network]})
    start = arguments.start or defaults.ENERGY_START
    end = arguments.end or defaults.ENERGY_END
    demand = market.around(start, end).demand()
    energy = aggregate_energy_by_interval(
        demand, arguments.interval, start, end, arguments.grouping, networks
    )
    return _format_export_summary(
        write_csv(energy.orderBy(energy.columns[:2]), f"{arguments.output}/energy")
    )


def _run_forecast(market: MarketData, arguments: argparse.Namespace) -> str:
    """Run the forecasting pipeline with --forecasters trained up to --cutoff; resumes if interrupted."""
    output_dir = f"{arguments.output}/forecasting"
    options = arguments.cutoff, arguments.forecasters
    metrics = forecasting.run_forecasting(
        market.spark, market.data_dir, output_dir, *options
    )
    return f"Forecast and scored {metrics.count()} series in {output_dir}"


def _run_nightly(market: MarketData, arguments: argparse.Namespace) -> str:
    """Refit and forecast for each midnight from --start to --end (default: today), skipping completed runs."""
    start = arguments.start or datetime.min
    end = arguments.end or datetime.now()
    days = schedule.run_nightly(
        market, f"{arguments.output}/nightly", start.date(), end.date()
    )
    return f"Added {len(days)} runs to {arguments.output}/nightly"


def _run_dashboard(market: MarketData, arguments: argparse.Namespace) -> str:
    """Export actuals and their latest forecasts as CSV."""
    forecast_log = market.table(FORECAST_LOG)
    return _format_export_summary(
        dashboard.export_dashboard(
            market.readings(), forecast_log, market.networks(), arguments.output
        )
    )


def _run_query(market: MarketData, arguments: argparse.Namespace) -> str:
    """Write the result of the predefined query --name as Parquet; without --name, list the queries."""
    queries = discover_queries()
    if not arguments.name:
        return "\n".join(
            f"{name:30} {inspect.getdoc(query)}" for name, query in queries.items()
        )
    path = f"{arguments.output}/queries/{arguments.name}"
    return f"Wrote {write_table(queries[arguments.name](market.spark, market.data_dir), path).count()} rows to {path}"


def _run_stream(market: MarketData, arguments: argparse.Namespace) -> str:
    """Run the streaming query --name on the files added to its source tables since its last run."""
    if not (arguments.name or "").startswith("stream_"):
        raise SystemExit("--name must be one of the queries that start with stream_")
    store_dir = f"{arguments.output}/streams/{arguments.name}"
    table = discover_queries()[arguments.name](market.spark, market.data_dir, store_dir)
    return f"{store_dir} now stands at {table.count()} rows"


_JOBS: dict[str, Job] = {
    "extract": _run_extract,
    "backfill": _run_backfill,
    "refresh": _run_refresh,
    "ingest": _run_ingest,
    "fetch": _run_fetch,
    "store": _store,
    "validate": _run_validate,
    "energy": _run_energy,
    "forecast": _run_forecast,
    "nightly": _run_nightly,
    "dashboard": _run_dashboard,
    "query": _run_query,
    "stream": _run_stream,
}


def _format_export_summary(export: CsvExport) -> str:
    return f"Wrote {export.n_rows} rows to {export.path}"


def _parse_timestamp_arg(text: str) -> datetime:
    try:
        return parse_moment(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridmarket",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name:10} {job.__doc__}" for name, job in _JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", nargs="?", default="extract", choices=_JOBS, metavar="job"
    )
    parser.add_argument(
        "--data",
        default=defaults.DATA_DIR,
        help="folder of the input tables (%(default)s)",
    )
    parser.add_argument(
        "--output",
        default=defaults.OUTPUT_DIR,
        help="folder for the results (%(default)s)",
    )
    parser.add_argument("--landing", help="folder of raw reports")
    parser.add_argument(
        "--start", type=_parse_timestamp_arg, help="the period starts after this time"
    )
    parser.add_argument(
        "--end", type=_parse_timestamp_arg, help="the period ends with this time"
    )
    parser.add_argument(
        "--regions", nargs="+", default=defaults.REGIONS, help="regions to extract"
    )
    parser.add_argument(
        "--table", default="DISPATCHPRICE", help="table to fetch (%(default)s)"
    )
    parser.add_argument("--columns", nargs="+", help="columns to fetch")
    parser.add_argument("--network", help="network to report energy for")
    parser.add_argument(
        "--interval", choices=INTERVAL_STEPS, default=defaults.ENERGY_INTERVAL
    )
    parser.add_argument(
        "--grouping", choices=GROUPINGS, default=defaults.ENERGY_GROUPING
    )
    parser.add_argument(
        "--cutoff",
        type=_parse_timestamp_arg,
        default=defaults.TRAINING_CUTOFF,
        help="last time to train on",
    )
    parser.add_argument(
        "--forecasters",
        nargs="+",
        choices=forecasting.FORECASTERS,
        default=[forecasting.LINEAR],
    )
    parser.add_argument(
        "--name",
        choices=discover_queries(),
        metavar="NAME",
        help="ready-made query to run",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the progress of the job"
    )
    return parser
