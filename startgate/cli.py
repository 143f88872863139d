"""Command-line interface: ``python -m startgate --warehouse ROOT JOB [options]``."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from startgate import schemas
from startgate.ml.families import BOOSTING, FAMILIES, family_of
from startgate.operators import (
    cleaning,
    race_times,
    ratings,
    register,
    selection,
    standings,
)
from startgate.plans import (
    clean,
    features,
    ingest,
    predict,
    projection,
    retrain,
    run_all,
    train,
    upcoming,
)
from startgate.session import build_session
from startgate.sources.inputs import read_table
from startgate.sources.warehouse import TABLES, Warehouse
from startgate.streaming import results as result_streams
from startgate.streaming.runner import run_available_now, read_stream

Job = Callable[[Warehouse, argparse.Namespace], DataFrame | None]

_CLI_OPTIONS = {
    "pages": {"required": True, "help": "table of saved pages"},
    "input": {"help": "table of raw race files, if not the warehouse's own"},
    "delivery": {"required": True, "help": "table of delivered race files"},
    "landing": {"required": True, "help": "folder in which race files land"},
    "start-lists": {"required": True, "help": "table of start lists"},
    "first-season": {"type": int, "help": "first season code to crawl"},
    "last-season": {"type": int, "help": "last season code to crawl"},
    "only-new": {
        "action": "store_true",
        "help": "leave what is already stored as it is",
    },
    "untuned": {
        "action": "store_true",
        "help": "fit each model once, without a search",
    },
    "grids": {
        "type": json.loads,
        "help": 'grids to search, such as {"lasso": {"c": [0.1, 1]}}',
    },
    "run-id": {"required": True, "help": "name of the run; give it again to resume"},
    "stages": {"nargs": "+", "choices": run_all.STAGES, "default": run_all.STAGES},
    "also": {
        "nargs": "+",
        "choices": list(result_streams.TABLE_UPDATERS),
        "default": (),
    },
    "season": {"type": int, "help": "starting year of a season"},
    "gender": {"choices": ["men", "women"]},
    "name": {"help": "an athlete's name"},
    "race-id": {"help": "such as Slalom_men_2024-01-14_Wengen"},
    "model": {"type": family_of, "help": ", ".join(FAMILIES)},
    "since": {
        "type": date.fromisoformat,
        "help": "evaluate on all races from this day, not on the holdout",
    },
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return decorator


def _read_pages(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return read_table(warehouse.spark, args.pages, schemas.RACE_PAGES)


def _read_season_results(
    warehouse: Warehouse, season: int | None = None, **filters
) -> DataFrame:
    return selection.slice_results(
        cleaning.with_season(warehouse["features"].read(season, season)), **filters
    )


@_register_job("crawl", "pages", "first-season", "last-season", "only-new")
def _crawl(warehouse, args):
    """Ingest races from saved pages as raw race files."""
    watermark = (
        ingest.newest_race_date(warehouse["features"].read()) if args.only_new else None
    )
    ingest.ingest_seasons(
        _read_pages(warehouse, args),
        warehouse,
        args.first_season,
        args.last_season,
        watermark,
    )


@_register_job("clean", "input", "only-new")
def _clean(warehouse, args):
    """Validate and cast raw race files, and list the quarantined ones."""
    raw_df = read_table(
        warehouse.spark, args.input or warehouse.location("raw"), schemas.RAW
    )
    (clean.clean_new if args.only_new else clean.clean_all)(raw_df, warehouse)
    return clean.quarantine_report(warehouse)


@_register_job("features")
def _features(warehouse, args):
    """Rebuild the feature table from the clean table."""
    features.build_features(warehouse)


@_register_job("deliver", "delivery", "only-new")
def _ingest_delivery(warehouse, args):
    """Merge a delivery of new and corrected race files into the feature table."""
    delivery_df = read_table(warehouse.spark, args.delivery, schemas.LANDED_RAW)
    (features.add_delivery if args.only_new else features.merge_delivery)(
        delivery_df, warehouse
    )


@_register_job("refresh", "pages")
def _refresh(warehouse, args):
    """Crawl the new events, clean their races and rebuild the features."""
    features.refresh_from_pages(_read_pages(warehouse, args), warehouse)


@_register_job("stream", "landing", "also")
def _stream(warehouse, args):
    """Ingest the race files that have landed since the last run."""
    raw_stream = read_stream(warehouse.spark, args.landing, schemas.RAW)
    run_available_now(result_streams.clean_arrivals(raw_stream, warehouse, args.also))


@_register_job("compact")
def _compact(warehouse, args):
    """Compact each table's upserts into a single version, and list the obsolete folders."""
    for name in TABLES:
        warehouse[name].compact()
    obsolete_folders = [
        (name, folder)
        for name in TABLES
        for folder in warehouse[name].obsolete_folders()
    ]
    return warehouse.spark.createDataFrame(
        obsolete_folders, "table string, obsolete_folder string"
    )


@_register_job("train", "grids", "untuned")
def _train(warehouse, args):
    """Save the holdout set, then tune and save the podium models, using the full parameter grids by default."""
    return (
        train.fit_models(warehouse)
        if args.untuned
        else train.tune_models(warehouse, args.grids)
    )


@_register_job("predict", "model")
def _predict(warehouse, args):
    """Save ranked predictions for the holdout set."""
    predict.store_predictions(warehouse, [args.model] if args.model else FAMILIES)


@_register_job("run", "pages", "run-id", "stages", "grids")
def _run(warehouse, args):
    """Run every stage from saved pages to predictions, resuming where an earlier attempt stopped."""
    run_all.run_stages(
        _read_pages(warehouse, args), warehouse, args.run_id, args.stages, args.grids
    )


@_register_job("leaderboard", "season", "gender")
def _leaderboard(warehouse, args):
    """Show the top ten athletes per season and gender."""
    leaderboards_df = standings.leaderboards(
        _read_season_results(warehouse, season=args.season, gender=args.gender)
    )
    return leaderboards_df.orderBy(*standings.LEADERBOARD_KEY, "position")


@_register_job("history", "name")
def _history(warehouse, args):
    """Show an athlete's points by season."""
    return standings.build_season_history(
        _read_season_results(warehouse, name=args.name)
    )


@_register_job("forecast", "race-id", "model")
def _forecast(warehouse, args):
    """Show the predicted and actual podiums of recent races."""
    return predict.forecast_board(warehouse, args.race_id, args.model)


@_register_job("evaluate", "model", "since")
def _evaluate(warehouse, args):
    """Show accuracy, precision, recall and F1 of the saved models."""
    model_names = [args.model] if args.model else FAMILIES
    if args.since:
        return predict.model_report(warehouse, model_names, args.since)
    return predict.compare_models(warehouse, model_names)


@_register_job("upcoming", "start-lists", "model")
def _upcoming(warehouse, args):
    """Fit a model on pre-race form and forecast the races in the given start lists."""
    results_df = warehouse["features"].read()
    model_name = args.model or BOOSTING
    upcoming.fit_model(results_df, warehouse, model_name)
    start_lists_df = read_table(warehouse.spark, args.start_lists, schemas.START_LISTS)
    return upcoming.predict(start_lists_df, results_df, warehouse, model_name)


@_register_job("retrain", "delivery")
def _retrain(warehouse, args):
    """Ingest a delivery's new files, retrain the podium models, and promote those that perform at least as well."""
    return retrain.retrain_after(
        read_table(warehouse.spark, args.delivery, schemas.LANDED_RAW), warehouse
    )


@_register_job("calibration", "model")
def _calibration(warehouse, args):
    """Compare the saved models' predicted podium probabilities with the observed rates."""
    return predict.calibration(
        warehouse, [args.model] if args.model else FAMILIES
    ).orderBy("model", "band")


@_register_job("importance", "model")
def _importance(warehouse, args):
    """Show the feature importances of the saved models."""
    return predict.input_importance(
        warehouse, [args.model] if args.model else FAMILIES
    ).orderBy("position", "model")


@_register_job("project", "start-lists")
def _project_standings(warehouse, args):
    """Save the current season's projected standings, including expected points from the remaining races."""
    start_lists_df = read_table(warehouse.spark, args.start_lists, schemas.START_LISTS)
    projected_df = projection.project_standings(
        warehouse["features"].read(), start_lists_df, warehouse
    )
    return projected_df.orderBy("projected_position", "gender")


@_register_job("register")
def _build_athlete_registry(warehouse, args):
    """Build the athlete registry, which links name variants and disambiguates athletes with the same name."""
    warehouse["register"].replace(
        register.build_athlete_register(warehouse["features"].read())
    )


@_register_job("ratings")
def _ratings(warehouse, args):
    """Show each athlete's rating per discipline, estimated from full finishing orders."""
    return ratings.rate_athletes(warehouse["features"].read()).orderBy(
        "position", "gender", "discipline"
    )


@_register_job("gaps")
def _time_gaps(warehouse, args):
    """Show each starter's gap to the best time and the places gained after the first run."""
    return race_times.compute_time_gaps(warehouse["raw"].read())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="startgate", description="Alpine race analytics on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables and models"
    )
    parser.add_argument(
        "--location",
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="keep one table elsewhere",
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole answer, as Parquet; else its first rows are shown",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    locations = dict(entry.split("=", 1) for entry in args.location)
    result_df = args.job(Warehouse(build_session(), args.warehouse, **locations), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(50, truncate=False)
