"""Command-line interface for the batch jobs: ``python -m snaptrail <command> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from snaptrail.errors import LoadError
from snaptrail.movements import IDENTIFIED_MOVEMENTS, MOVEMENTS, TAGGED_MOVEMENTS
from snaptrail.plans import maintenance, publish, report
from snaptrail.plans.cut_over import attach_ids
from snaptrail.plans.ingest import ingest, replay_late
from snaptrail.plans.landing import ingest_landing
from snaptrail.plans.profile import profile_folder
from snaptrail.session import build_session
from snaptrail.sources.drop_folders import read_drop_folders
from snaptrail.sources.landing_store import LandingStore
from snaptrail.sources.publication import VersionedDataset
from snaptrail.sources.snapshot_folder import SnapshotFolder
from snaptrail.sources.store import Store

log = logging.getLogger("snaptrail")

FEEDS = {
    "movements": MOVEMENTS,
    "tagged": TAGGED_MOVEMENTS,
    "identified": IDENTIFIED_MOVEMENTS,
}
FEED_HELP = "'tagged' if the files always had a txn_id, 'identified' after adopt-ids"
ARGUMENTS = {
    "input": {"help": "folder of snapshot files"},
    "file": {"help": "path of one snapshot"},
    "root": {"help": "folder with a drop folder per feed"},
    "store": {"help": "folder of the store"},
    "target": {"help": "folder of the new store"},
    "output": {"help": "folder of the published tables"},
    "snapshot": {"help": "snapshot number", "type": int},
    "--rows": {"help": "rows to print of each report", "type": int, "default": 20},
    "--recheck": {
        "help": "fingerprint only so many of the latest loaded files again (default: all)",
        "type": int,
    },
}


def _open_store(
    spark: SparkSession, args: argparse.Namespace, path_arg: str = "store"
) -> Store:
    return Store(spark, getattr(args, path_arg), FEEDS[args.feed])


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the unseen snapshots of a folder."""
    for result in ingest(args.input, _open_store(spark, args), recheck=args.recheck):
        log.info("%s: %s", result.file_name, result.status)


def _ingest_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the drop folders of many small feeds, each into a history of its own."""
    files = ingest_landing(
        read_drop_folders(spark, args.root),
        LandingStore(spark, args.store, FEEDS[args.feed]),
    )
    status_counts = dict(files.groupBy("status").count().collect())
    if status_counts.keys() - {"LOADED", "SKIPPED"}:
        raise LoadError(f"Some feeds stopped at a bad file: {status_counts}")
    log.info("Files: %s", status_counts)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the reports on loads, changes, quality and the current state."""
    version = report.publish_reports(
        _open_store(spark, args), VersionedDataset(spark, args.output)
    )
    log.info("Reports are in %s", version.path)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows of each published report."""
    version = VersionedDataset(spark, args.output).latest()
    version.read("generated").show(truncate=False)
    for name in filter(version.has, report.INSIGHT_REPORTS):
        print(name)
        version.read(name).orderBy("position").show(args.rows, truncate=False)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the unseen snapshots and, if all of them commit, publish the reports."""
    output = VersionedDataset(spark, args.output)
    load = partial(ingest, args.input, recheck=args.recheck)
    report.load_and_report(
        _open_store(spark, args), load, output, report.INSIGHT_REPORTS
    )
    log.info("Reports are in %s", output.latest().path)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the snapshots of a folder without loading them."""
    version = profile_folder(
        SnapshotFolder(spark, args.input, FEEDS[args.feed]),
        VersionedDataset(spark, args.output),
    )
    log.info("Profiles are in %s", version.path)


def _publish_current(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the current movements with a folder per business date."""
    output = VersionedDataset(spark, args.output)
    publish.publish_current(
        _open_store(spark, args).read().current(), "movement_date", output
    )
    log.info("The current movements are in %s", output.latest().path)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current state as a snapshot in the source's own format."""
    state = _open_store(spark, args).read()
    if state.head is None:
        raise LoadError(f"Nothing has been loaded into {args.store}")
    folder = SnapshotFolder(spark, args.output, state.store.feed)
    log.info("Wrote %s", publish.export_snapshot(state.current(), folder, state.head))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay the raw layer into a new store."""
    maintenance.rebuild_store(
        _open_store(spark, args).read(), _open_store(spark, args, "target")
    )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the store as it stood after a snapshot into a new one."""
    maintenance.copy_store(
        _open_store(spark, args).read().through(args.snapshot),
        _open_store(spark, args, "target"),
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in a late snapshot, and load the higher ones again from the store's raw rows."""
    store = _open_store(spark, args)
    renumbered = replay_late(args.file, store).where(
        f"former_record_id != {store.feed.record_id}"
    )
    log.info("%d versions have another record id now", renumbered.count())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the store into a new one that holds the changes of all its loads together."""
    maintenance.copy_store(
        _open_store(spark, args).read(), _open_store(spark, args, "target")
    )


def _adopt_ids(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the store into a new one that matches by txn_id, given a folder with its last snapshot and those ids."""
    state = _open_store(spark, args).read()
    folder = SnapshotFolder(spark, args.input, IDENTIFIED_MOVEMENTS)
    file_names = [
        name
        for name, snapshot_id in folder.discover().items()
        if snapshot_id == state.head
    ]
    if not file_names:
        raise LoadError(f"{args.input} does not hold snapshot {state.head}")
    unresolved = attach_ids(
        state,
        folder.read({file_names[0]: state.head}),
        Store(spark, args.target, IDENTIFIED_MOVEMENTS),
    )
    log.info("%d records have no id, or share theirs", unresolved.count())


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repeat the checks of every load on what is stored now."""
    failed = (
        maintenance.verify_store(_open_store(spark, args).read())
        .where("NOT passed")
        .orderBy("snapshot_id")
        .first()
    )
    if failed:
        raise LoadError(f"The store is damaged: {failed.asDict()}")
    log.info("Every snapshot passes")


COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], list[str]]
] = {
    "ingest": (_ingest, ["input", "store", "--recheck"]),
    "ingest-feeds": (_ingest_feeds, ["root", "store"]),
    "report": (_report, ["store", "output"]),
    "show": (_show, ["output", "--rows"]),
    "daily": (_daily, ["input", "store", "output", "--recheck"]),
    "profile": (_profile, ["input", "output"]),
    "publish-current": (_publish_current, ["store", "output"]),
    "export": (_export, ["store", "output"]),
    "rebuild": (_rebuild, ["store", "target"]),
    "rollback": (_rollback, ["store", "snapshot", "target"]),
    "replay": (_replay, ["file", "store"]),
    "compact": (_compact, ["store", "target"]),
    "adopt-ids": (_adopt_ids, ["input", "store", "target"]),
    "verify": (_verify, ["store"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 1 if a snapshot was rejected or a check failed."""
    parser = argparse.ArgumentParser(
        prog="snaptrail", description="Keep an auditable history of full snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument(
            "--feed", choices=FEEDS, default="movements", help=FEED_HELP
        )
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0
