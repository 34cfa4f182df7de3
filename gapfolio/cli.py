"""Command-line interface: one subcommand per job, plus ``query`` to run a named query on a data directory."""

import argparse
import inspect
import json
import logging
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gapfolio.errors import InputError
from gapfolio.jobs import (
    fact_store,
    harvest,
    history,
    refresh,
    reports,
    seed,
    upkeep,
    warehouse,
)
from gapfolio.operators.harvest import global_concept_counts
from gapfolio.operators.history import diff_snapshots
from gapfolio.plans.catalog import named_queries
from gapfolio.session import build_session
from gapfolio.settings import DEFAULTS, DENOMINATORS, UNIT_COLUMNS, Settings
from gapfolio.sources import curated, files, schemas
from gapfolio.sources.csv_records import scan_lines
from gapfolio.sources.keyed_table import list_expired_folders
from gapfolio.sources.storage import LOCAL_SCRATCH_VARIABLE, list_archived_outputs
from gapfolio.sources.tables import stream_landing
from gapfolio.streaming.documents import harvest_facts

Counts = dict[str, int]


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# Shared option definitions. Each subcommand lists the ones it accepts in COMMANDS.
OPTIONS = {
    "name": {"help": "the query; 'list' shows them all"},
    "--data": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "--documents": {"required": True, "help": "folder of JSON-lines work documents"},
    "--pages": {"required": True, "help": "Parquet table of saved response pages"},
    "--roster": {"required": True, "help": "CSV staff list with an author_id column"},
    "--aliases": {"help": "CSV alias rules; may be absent"},
    "--overrides": {"help": "CSV author overrides; may be absent"},
    "--rename": {
        "nargs": 2,
        "action": "append",
        "metavar": ("HEADER", "NAME"),
        "help": "read a CSV header as NAME",
    },
    "--taxonomy": {
        "required": True,
        "help": "taxonomy nodes as YAML, JSON lines or Parquet",
    },
    "--seed": {"required": True, "help": "CSV taxonomy seed"},
    "--facts": {"required": True, "help": "the fact table"},
    "--baseline": {"required": True, "help": "works per concept and year"},
    "--files": {"required": True, "help": "folder of fact CSV files of any layout"},
    "--exports": {"required": True, "help": "folder of the exported reports"},
    "--output": {"required": True, "help": "folder to write under"},
    "--store": {
        "required": True,
        "help": "folder of the stored facts: the --output of a harvest",
    },
    "--updates": {
        "nargs": "*",
        "default": [],
        "help": "Parquet fact tables with harvested_at, in order of delivery",
    },
    "--instant": {
        "required": True,
        "type": _parse_timestamp,
        "help": "ISO date and time, UTC unless it says otherwise",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "list what was added and dropped since this instant instead",
    },
    "--format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "of facts and baseline",
    },
    "--unit": {"dest": "unit_id", "help": "ID of a unit"},
    "--years": {
        "nargs": 2,
        "type": int,
        "metavar": ("FIRST", "LAST"),
        "help": "span of years to look at",
    },
    "--held-out-from": {
        "type": int,
        "metavar": "YEAR",
        "help": "first year that a model must not learn from",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '5 minutes'; else stop when caught up",
    },
    "--start-date": {
        "type": date.fromisoformat,
        "help": f"first publication date (default {DEFAULTS.start_date})",
    },
    "--lookback": {
        "type": int,
        "help": f"observed years that growth spans (default {DEFAULTS.lookback})",
    },
    "--threshold": {
        "type": int,
        "help": f"headcount for critical mass (default {DEFAULTS.threshold})",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day from which recent works are counted",
    },
    "--unit-column": {
        "choices": UNIT_COLUMNS,
        "help": "what the reports treat as the unit",
    },
    "--denominator": {
        "choices": DENOMINATORS,
        "help": "count a concept once per active unit, or just once",
    },
}
_CURATION_OPTIONS = ("--roster", "--aliases", "--overrides", "--rename")
_TABLE_OPTIONS = ("--facts", "--baseline", "--seed", "--format", "--rename")
_METRIC_OPTIONS = ("--lookback", "--threshold", "--unit-column", "--denominator")


def _build_settings(args: argparse.Namespace, base: Settings = DEFAULTS) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _get_column_renames(args: argparse.Namespace) -> dict[str, str]:
    return dict(args.rename or ())


def _get_curation_files(args: argparse.Namespace) -> curated.CurationFiles:
    return curated.CurationFiles(
        args.roster, args.aliases, args.overrides, _get_column_renames(args)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Run the full pipeline from work documents to exported reports; a restart skips completed stages."""
    return refresh.refresh_portfolio(
        spark,
        args.documents,
        _get_curation_files(args),
        args.taxonomy,
        args.output,
        _build_settings(args),
    )


def _harvest(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Build the fact table and its baseline from work documents."""
    start_date = _build_settings(args).start_date
    return harvest.run_harvest(
        spark,
        args.documents,
        _get_curation_files(args),
        args.output,
        start_date,
        args.format,
    )


def _harvest_pages(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Build the fact table from saved response pages, skipping authors whose fetch is incomplete."""
    pages = files.read_dataset(spark, args.pages, schemas.RESULT_PAGES)
    return harvest.run_page_harvest(
        pages, _get_curation_files(args).load(spark), args.output, args.format
    )


def _harvest_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream incoming work documents and append their fact rows exactly once."""
    docs = stream_landing(spark, args.documents, "work_docs", "json")
    job = harvest_facts(
        docs,
        _get_curation_files(args).load(spark),
        args.output,
        _build_settings(args).start_date,
    )
    job.start(args.every).awaitTermination()


def _read_input_csv_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files.require_input(spark, args.files)
    return scan_lines(
        spark, args.files, pathGlobFilter="*.csv", recursiveFileLookup=True
    )


def _read_update_batches(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    return [
        files.read_dataset(spark, path, schemas.TIMED_FACTS) for path in args.updates
    ]


def _validate_files(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Validate each fact CSV file using its own header and write the results."""
    return upkeep.summarize_validation_results(
        upkeep.validate_fact_files(_read_input_csv_lines(spark, args), args.output)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Load fact CSV files with different schemas into one typed table."""
    return upkeep.load_fact_files(_read_input_csv_lines(spark, args), args.output)


def _maintain(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Harvest into the fact store, merge the updates, reassign units and export the reports."""
    docs = files.scan_works_json(spark, args.documents)
    taxonomy = curated.load_taxonomy(spark, args.taxonomy)
    curation = _get_curation_files(args).load(spark)
    return upkeep.maintain_portfolio(
        docs,
        curation,
        _read_update_batches(spark, args),
        taxonomy,
        args.store,
        _build_settings(args),
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Merge update batches into the fact store and recompute the baseline."""
    authorship_counts = Counter()
    for batch in _read_update_batches(spark, args):
        authorship_counts.update(upkeep.merge_updates(batch, args.store))
    return {
        **authorship_counts,
        fact_store.BASELINE: fact_store.write_baseline(spark, args.store),
    }


def _reassign(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Apply the current overrides and alias rules to the fact store."""
    aliases = curated.load_aliases(spark, args.aliases, _get_column_renames(args))
    overrides = curated.load_overrides(spark, args.overrides, _get_column_renames(args))
    return {
        upkeep.UNIT_REASSIGNMENTS: upkeep.reassign_units(
            aliases, overrides, args.store
        ).count()
    }


def _sync_roster(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Delete the facts of authors who are not on the roster, and queue roster authors who have no facts."""
    return upkeep.sync_roster(
        curated.load_roster(spark, args.roster, _get_column_renames(args)), args.store
    )[1]


def _history(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Add the record versions in the update batches to the fact history table."""
    return {
        "intervals": sum(
            history.extend_history(batch, args.store)
            for batch in _read_update_batches(spark, args)
        )
    }


def _export_facts_as_of(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Write a point-in-time snapshot of the facts from the history table."""
    if args.since:
        changes = diff_snapshots(
            history.read_history(spark, args.store), args.since, args.instant
        )
        return {"changes": files.write_dataset(changes, f"{args.output}/changes")}
    facts = history.facts_as_of(spark, args.store, args.instant)
    tables = {
        fact_store.FACTS: facts,
        fact_store.BASELINE: global_concept_counts(facts),
    }
    return files.write_datasets(tables, args.output)


def _restate(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Compare gap scores as of an earlier timestamp with current scores, listing the causes and works behind each change."""
    baseline = files.read_dataset(spark, args.baseline, schemas.BASELINE)
    gaps = history.restate_gaps(
        args.store, baseline, args.instant, args.output, _build_settings(args)
    )
    return {history.RESTATED_GAPS: gaps.count()}


def _list_expired_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the obsolete directories that earlier jobs left in a store or other output directory."""
    for folder in list_expired_folders(spark, args.store) + list_archived_outputs(
        spark, args.store
    ):
        print(json.dumps(folder))


def _build_seed(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Flatten the curated taxonomy into a CSV seed."""
    return seed.build_seed(curated.load_taxonomy(spark, args.taxonomy), args.output)


def _build_models(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Build and write the twelve warehouse models."""
    inputs = warehouse.WarehouseInputs(
        args.facts,
        args.baseline,
        args.roster,
        args.seed,
        args.format,
        _get_column_renames(args),
    )
    return dict(
        warehouse.row_counts(
            warehouse.build_warehouse(spark, inputs, args.output, _build_settings(args))
        ).collect()
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Write the four dashboard reports as CSV."""
    facts = fact_store.read_fact_table(
        spark, args.facts, args.format, _get_column_renames(args), _build_settings(args)
    )
    baseline = fact_store.read_baseline_table(
        spark, args.baseline, args.format, _get_column_renames(args)
    )
    return reports.run_export(
        facts,
        baseline,
        seed.read_seed(spark, args.seed),
        args.exports,
        _build_settings(args),
    )


def _print_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one unit's matrix points, treemap tiles and top gaps as JSON lines."""
    if args.unit_id is None:
        raise InputError("Name the unit with --unit.")
    panels = reports.read_dashboard(spark, args.exports, args.unit_id)
    for row in panels.orderBy("panel", "gap_rank", "item").toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _query(spark: SparkSession, args: argparse.Namespace) -> Counts:
    """Run a named query on a data directory and write its result as Parquet to <output>/result."""
    if (query := named_queries().get(args.name)) is None:
        raise InputError(f"There is no query {args.name!r}; 'list' shows them all.")
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in ("unit_id", "years", "held_out_from")
        if (value := getattr(args, name))
    }
    if _build_settings(args) != DEFAULTS or "settings" in query_params:
        kwargs["settings"] = _build_settings(
            args,
            (
                query_params["settings"].default
                if "settings" in query_params
                else DEFAULTS
            ),
        )
    if unsupported := sorted(kwargs.keys() - query_params.keys()):
        raise InputError(f"{args.name} takes no {', '.join(unsupported)}.")
    if "output_dir" in query_params:
        kwargs["output_dir"] = args.output
    return {
        args.name: files.write_dataset(
            query(spark, args.data, **kwargs), f"{args.output}/result"
        )
    }


COMMANDS: dict[
    str,
    tuple[Callable[[SparkSession, argparse.Namespace], Counts | None], tuple[str, ...]],
] = {
    "refresh": (
        _refresh,
        (
            "--documents",
            *_CURATION_OPTIONS,
            "--taxonomy",
            "--output",
            "--start-date",
            *_METRIC_OPTIONS,
        ),
    ),
    "harvest": (
        _harvest,
        ("--documents", *_CURATION_OPTIONS, "--output", "--start-date", "--format"),
    ),
    "harvest-pages": (
        _harvest_pages,
        ("--pages", *_CURATION_OPTIONS, "--output", "--format"),
    ),
    "harvest-stream": (
        _harvest_stream,
        ("--documents", *_CURATION_OPTIONS, "--output", "--start-date", "--every"),
    ),
    "upkeep": (
        _maintain,
        (
            "--documents",
            *_CURATION_OPTIONS,
            "--updates",
            "--taxonomy",
            "--store",
            "--start-date",
            *_METRIC_OPTIONS,
        ),
    ),
    "merge": (_merge, ("--updates", "--store")),
    "reassign": (_reassign, ("--aliases", "--overrides", "--rename", "--store")),
    "sync-roster": (_sync_roster, ("--roster", "--rename", "--store")),
    "history": (_history, ("--updates", "--store")),
    "facts-at": (_export_facts_as_of, ("--store", "--instant", "--since", "--output")),
    "restate": (
        _restate,
        (
            "--store",
            "--instant",
            "--baseline",
            "--output",
            "--lookback",
            "--denominator",
        ),
    ),
    "expired": (_list_expired_folders, ("--store",)),
    "check-files": (_validate_files, ("--files", "--output")),
    "load": (_load, ("--files", "--output")),
    "seed": (_build_seed, ("--taxonomy", "--output")),
    "models": (
        _build_models,
        (*_TABLE_OPTIONS, "--roster", "--output", "--as-of", *_METRIC_OPTIONS),
    ),
    "export": (_export, (*_TABLE_OPTIONS, "--exports", *_METRIC_OPTIONS)),
    "dashboard": (_print_dashboard, ("--exports", "--unit")),
    "query": (
        _query,
        (
            "name",
            "--data",
            "--output",
            "--unit",
            "--years",
            "--held-out-from",
            "--start-date",
            "--as-of",
            *_METRIC_OPTIONS,
        ),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="gapfolio", description="Research-portfolio analytics on Apache Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    subcommands.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subcommand.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print its output row counts as a single line of JSON."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gapfolio").setLevel(logging.INFO)
    os.environ.setdefault(
        LOCAL_SCRATCH_VARIABLE,
        os.path.join(tempfile.gettempdir(), f"gapfolio-{os.getpid()}"),
    )
    handler, _ = COMMANDS[args.command]
    try:
        counts = handler(build_session(f"gapfolio {args.command}"), args)
    except InputError as error:
        raise SystemExit(f"gapfolio: {error}") from error
    if counts is not None:
        print(json.dumps(counts))
