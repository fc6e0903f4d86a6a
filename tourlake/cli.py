"""Command-line interface for scheduled lakehouse jobs. Each command prints its report as JSON lines."""

import argparse
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import SparkSession

from tourlake.operators.quality import Thresholds
from tourlake.plans.admission import Gate
from tourlake.plans.audit import audit_deliveries
from tourlake.plans.compaction import compact_silver
from tourlake.plans.feeds import FEEDS
from tourlake.plans.gold import build_gold, read_fact, refresh_gold, withdraw_deliveries
from tourlake.plans.runner import run_delivery, run_landing
from tourlake.sources.lake import Lake
from tourlake.sources.landing import Encodings
from tourlake.sources.scratch import scratch_scope
from tourlake.streaming.landing import process_new_deliveries

_LAYERS = ("landing", "bronze", "silver", "gold")


def _get_encodings(options: argparse.Namespace) -> Encodings:
    return options.encoding or dict(options.feed_encoding)


def _build_quality_gate(options: argparse.Namespace) -> Gate | None:
    """Build the quality gate from the CLI options. Setting any gate option enables it."""
    thresholds = {"hold": options.hold_above, "reject": options.reject_above}
    overrides = {
        name: threshold
        for name, threshold in thresholds.items()
        if threshold is not None
    }
    critical_fields = {dataset: names.split(",") for dataset, names in options.critical}
    return (
        Gate(Thresholds(**overrides), critical_fields)
        if options.validate or overrides or critical_fields
        else None
    )


def _run(
    spark: SparkSession, lake: Lake, options: argparse.Namespace
) -> Iterable[dict]:
    """Process one delivery through the bronze, silver and gold layers."""
    delivery_args = options.dataset, options.ingestion_date, _get_encodings(options)
    result = run_delivery(
        spark,
        lake,
        *delivery_args,
        overwrite=not options.append,
        gate=_build_quality_gate(options),
    )
    return [asdict(result)] if result else []


def _run_all(
    spark: SparkSession, lake: Lake, options: argparse.Namespace
) -> Iterable[dict]:
    """Process every delivery in the landing folder."""
    return map(
        asdict,
        run_landing(
            spark, lake, _get_encodings(options), gate=_build_quality_gate(options)
        ),
    )


def _audit(
    spark: SparkSession, lake: Lake, options: argparse.Namespace
) -> Iterable[dict]:
    """Validate the type, name, content and encoding of every landed file without loading it."""
    return (
        row.asDict()
        for row in audit_deliveries(
            spark, lake.landing, _get_encodings(options)
        ).collect()
    )


def _run_incremental(
    spark: SparkSession, lake: Lake, options: argparse.Namespace
) -> Iterable[dict]:
    """Process the deliveries that have landed since the last incremental run."""
    return map(
        asdict,
        process_new_deliveries(
            spark,
            lake,
            options.progress,
            _get_encodings(options),
            _build_quality_gate(options),
        ),
    )


def _refresh_gold(
    spark: SparkSession, lake: Lake, options: argparse.Namespace
) -> Iterable[dict]:
    """Refresh the month-over-month fact table from silver."""
    update_gold = refresh_gold if options.changed_only else build_gold
    update_gold(spark, lake)
    return [{"gold_rows": read_fact(spark, lake).count()}]


def _withdraw(
    spark: SparkSession, lake: Lake, options: argparse.Namespace
) -> Iterable[dict]:
    """Remove sales-channel deliveries from silver and the fact table."""
    withdraw_deliveries(spark, lake, options.ingestion_date)
    return [{"gold_rows": read_fact(spark, lake).count()}]


def _compact(
    spark: SparkSession, lake: Lake, options: argparse.Namespace
) -> Iterable[dict]:
    """Compact the fragmented date partitions of a silver table into fewer files."""
    return (
        row.asDict()
        for row in compact_silver(spark, lake, FEEDS[options.dataset]).collect()
    )


def _parse_dataset_setting(setting: str) -> tuple[str, str]:
    dataset, value = setting.split("=", 1)
    return dataset, value


def _build_quality_gate_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--validate", action="store_true", help="load only files that pass all checks"
    )
    for outcome, threshold in Thresholds()._asdict().items():
        help_text = f"{outcome} a file with a greater share of malformed records (default: {threshold})"
        parser.add_argument(
            f"--{outcome}-above", type=float, metavar="SHARE", help=help_text
        )
    parser.add_argument(
        "--critical",
        action="append",
        default=[],
        type=_parse_dataset_setting,
        metavar="DATASET=FIELD,FIELD",
        help="stop a file that lacks one of these fields or leaves it blank",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--root", help="the folder that holds landing, bronze, silver and gold"
    )
    for layer in _LAYERS:
        common.add_argument(
            f"--{layer}", help=f"the {layer} folder, if it is not under --root"
        )
    common.add_argument(
        "--errors",
        help="the folder for malformed records, if they are not kept in bronze",
    )
    common.add_argument(
        "--holding", help="the folder for held files, if it is not under --root"
    )
    common.add_argument(
        "--encoding",
        help="the charset of all files (default: their feed's, else UTF-8)",
    )
    common.add_argument(
        "--feed-encoding",
        action="append",
        default=[],
        type=_parse_dataset_setting,
        metavar="DATASET=CHARSET",
        help="the charset of one dataset's files",
    )
    gate_parser = _build_quality_gate_parser()

    parser = argparse.ArgumentParser(prog="tourlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, *extra_parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = job.__doc__
        subparser = subparsers.add_parser(
            name,
            parents=[common, *extra_parents],
            help=help_text,
            description=help_text,
        )
        subparser.set_defaults(job=job)
        return subparser

    run_parser = add_command("run", _run, gate_parser)
    run_parser.add_argument("--dataset", required=True)
    run_parser.add_argument(
        "--ingestion-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    run_parser.add_argument(
        "--append",
        action="store_true",
        help="keep the rows that silver has for this date",
    )
    add_command("run-all", _run_all, gate_parser)
    add_command("audit", _audit)
    incremental_parser = add_command("pick-up", _run_incremental, gate_parser)
    incremental_parser.add_argument(
        "--progress", required=True, help="the folder that remembers what is loaded"
    )
    gold_parser = add_command("gold", _refresh_gold)
    gold_parser.add_argument(
        "--changed-only",
        action="store_true",
        help="rewrite only the months that change",
    )
    withdraw_parser = add_command("withdraw", _withdraw)
    withdraw_parser.add_argument(
        "--ingestion-date", required=True, type=date.fromisoformat, nargs="+"
    )
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("--dataset", required=True, choices=FEEDS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a delivery failed, was stopped or was not found."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    paths = {
        name: path
        for name in (*_LAYERS, "errors", "holding")
        if (path := getattr(options, name))
    }
    if not options.root and not paths.keys() >= set(_LAYERS):
        parser.error("give --root, or all of --landing, --bronze, --silver and --gold")
    lake = replace(Lake.under(options.root), **paths) if options.root else Lake(**paths)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("tourlake")
    logger.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("tourlake")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        with scratch_scope(spark):
            report = list(options.job(spark, lake, options))
    except FileNotFoundError as exc:
        logger.error("not found: %s", exc)
        return 1
    for record in report:
        print(json.dumps(record, default=str, ensure_ascii=False))
    return int(any(record.get("status") in ("failed", "stopped") for record in report))
