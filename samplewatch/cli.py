"""Load wastewater measurements, report on them and leave digests ready to send."""

import argparse
import logging
from collections.abc import Callable, Sequence

from samplewatch.jobs import ingest, notify, retraction, upkeep
from samplewatch.jobs.curation import CuratedHistory
from samplewatch.operators import digest
from samplewatch.operators.digest import Wording
from samplewatch.operators.load import FAILED
from samplewatch.operators.report import build_watchlist_report
from samplewatch.operators.watchlist import Watchlist
from samplewatch.plans.catalog import all_queries
from samplewatch.session import build_session
from samplewatch.sources import csv_files
from samplewatch.sources.history import History
from samplewatch.sources.outbox import Outbox
from samplewatch.streaming.ingest import BATCH_BYTES, load_landed_files


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("samplewatch").setLevel(logging.INFO)
    arguments.command(arguments)


def run(arguments: argparse.Namespace) -> None:
    """Load the new downloads, then leave one digest in the outbox."""
    locations = arguments.source, arguments.history, arguments.outbox, arguments.base
    notify.poll_and_notify(
        build_session(), *locations, *_load_digest_options(arguments), arguments.format
    )


def run_file(arguments: argparse.Namespace) -> None:
    """Like run, for one file that is republished under one name. A failed load leaves no digest."""
    locations = arguments.source, arguments.history, arguments.outbox, arguments.base
    if (
        notify.poll_file(
            build_session(),
            *locations,
            *_load_digest_options(arguments),
            arguments.poll,
        )
        == FAILED
    ):
        raise SystemExit(
            f"{arguments.source} has a new sample that is NaN, so nothing of it was stored."
        )


def follow(arguments: argparse.Namespace) -> None:
    """Like run, but as a stream, for many small files that are named for their poll times."""
    history = History.open(build_session(), arguments.history, arguments.base)
    locations = (
        Outbox(history.spark, arguments.outbox),
        arguments.source,
        arguments.state,
    )
    load_landed_files(
        history, *locations, *_load_digest_options(arguments), arguments.batch_bytes
    )


def load_snapshots(arguments: argparse.Namespace) -> None:
    """Like run, but leave one digest for each poll, to catch up on a backlog."""
    history = History.open(build_session(), arguments.history, arguments.base)
    ingest.load_files(
        history,
        csv_files.list_loads(history.spark, arguments.source),
        again=arguments.again,
    )
    notify.announce_each_poll(
        history,
        Outbox(history.spark, arguments.outbox),
        *_load_digest_options(arguments),
    )


def report(arguments: argparse.Namespace) -> None:
    """Print the digest of the history as it stands. Nothing is written."""
    watchlist, wording = _load_digest_options(arguments)
    rows = build_watchlist_report(
        _open_existing_history(arguments).samples(), watchlist
    )
    print(digest.messages(rows, wording=wording).first().message)


def compact(arguments: argparse.Namespace) -> None:
    """Rewrite the history as a few files per collection month."""
    upkeep.compact(_open_existing_history(arguments))


def retract(arguments: argparse.Namespace) -> None:
    """Take one load back out of the history, and refill its samples from later files."""
    history = _open_existing_history(arguments)
    loads = csv_files.list_loads(history.spark, arguments.source)
    retraction.retract_file(history, loads, arguments.poll, arguments.load_id)


def curate(arguments: argparse.Namespace) -> None:
    """Publish a cleaned copy of the history, with a quarantine of the samples that can't be right."""
    history = _open_existing_history(arguments)
    CuratedHistory(history.spark, arguments.output).publish(history.samples())


def export(arguments: argparse.Namespace) -> None:
    """Write the history as CSV files in the feed's own format."""
    csv_files.export_samples(
        _open_existing_history(arguments).samples(), arguments.output
    )


def query(arguments: argparse.Namespace) -> None:
    """Run one ready-made query over a folder of input tables."""
    result = all_queries()[arguments.name](build_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:32}{function.__doc__}")


def _load_digest_options(arguments: argparse.Namespace) -> tuple[Watchlist, Wording]:
    watchlist = Watchlist(tuple(arguments.counties), tuple(arguments.pathogens))
    return watchlist, Wording(arguments.header, arguments.no_data)


def _open_existing_history(arguments: argparse.Namespace) -> History:
    history = History(build_session(), arguments.history)
    if not history.exists():
        raise SystemExit(f"There is no history at {arguments.history}.")
    return history


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--history", required=True, help="folder of the history")

    loading = argparse.ArgumentParser(add_help=False, parents=[stored])
    loading.add_argument(
        "--source", required=True, help="where the publishers' files are"
    )
    loading.add_argument("--outbox", required=True, help="folder of the outbox")
    loading.add_argument(
        "--base", help="Parquet table of samples that a new history continues"
    )

    style = argparse.ArgumentParser(add_help=False)
    style.add_argument(
        "--counties",
        nargs="+",
        default=Watchlist.counties,
        help="watched counties, in report order",
    )
    style.add_argument(
        "--pathogens",
        nargs="+",
        default=Watchlist.pathogens,
        help="watched pathogens, in report order",
    )
    style.add_argument(
        "--header", default=Wording.header, help="first line of the digest"
    )
    style.add_argument(
        "--no-data", default=Wording.no_data, help="notice for a pair without samples"
    )

    parser = argparse.ArgumentParser(prog="samplewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    formats = {"choices": notify.SOURCE_FORMATS, "default": "csv"}
    add(run, loading, style).add_argument(
        "--format", **formats, help="a folder of CSV files, or a table of downloads"
    )
    one_file = add(run_file, loading, style)
    one_file.add_argument(
        "--poll", type=int, help="poll time, if not the file's modification time"
    )
    stream = add(follow, loading, style)
    stream.add_argument(
        "--state", required=True, help="folder for the stream's saved progress"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="most bytes of files in one micro-batch",
    )
    snapshots = add(load_snapshots, loading, style)
    snapshots.add_argument(
        "--again",
        action="store_true",
        help="also load finished snapshots, to retry failed ones",
    )
    add(report, stored, style)
    add(compact, stored)
    repair = add(retract, stored)
    repair.add_argument(
        "--source", required=True, help="folder of the CSV files that were loaded since"
    )
    repair.add_argument(
        "--poll",
        required=True,
        type=int,
        help="poll time of the bad load, as in the load log",
    )
    repair.add_argument(
        "--load-id",
        type=int,
        help="its id in the load log, if several loads share that time",
    )
    add(curate, stored).add_argument(
        "--output", required=True, help="folder of the cleaned copy"
    )
    add(export, stored).add_argument(
        "--output", required=True, help="new folder for the CSV files"
    )
    ready_made = add(query)
    ready_made.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of the names that 'queries' lists",
    )
    ready_made.add_argument("--data", required=True, help="folder of the input tables")
    ready_made.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    add(queries)
    return parser
