"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace
from typing import Any

from cardwarden import schemas
from cardwarden.cli.addresses import Addresses
from cardwarden.cli.options import (
    CommandSet,
    threshold_options,
    thresholds_from_args,
    window_options,
)
from cardwarden.jobs.corrections import CorrectableHistory
from cardwarden.operators.profiles import build_card_profiles
from cardwarden.operators.throttle import NOTIFICATION_SCHEMA
from cardwarden.plans.scratch import materialize
from cardwarden.sources.merging import MERGE_EVERY
from cardwarden.sources.tables import FolderTable
from cardwarden.sources.topics import START_POSITIONS, FolderTopic
from cardwarden.streaming.confirmation import ConfirmedFraudJoin
from cardwarden.streaming.detector import AUDITED_VERDICT_SCHEMA, Detector
from cardwarden.streaming.ingest import (
    CounterIngest,
    HistoryIngest,
    Relay,
    TransactionIngest,
)
from cardwarden.streaming.job import LIVE_TRIGGER_INTERVAL, MessageJob, StreamJob
from cardwarden.streaming.monitor import (
    LabelRates,
    Monitor,
    ProfileUpdater,
    VerdictSplitter,
)
from cardwarden.streaming.notifications import (
    INSTANT_ALERT_SCHEMA,
    AlertThrottle,
    InstantAlerts,
)
from cardwarden.streaming.stateful import (
    CardSessionizer,
    MessageDeduplicator,
    WindowBuffer,
)

_INGEST_JOBS = {
    "transactions": (TransactionIngest, schemas.INGESTED_TRANSACTION_SCHEMA),
    "counter": (CounterIngest, schemas.PROCESSED_EVENT_SCHEMA),
    "history": (HistoryIngest, schemas.HISTORY_SCHEMA),
}


def detect(addresses: Addresses, args: Namespace) -> None:
    """Run the streaming detector, bootstrapping profiles from the history table on the first run."""
    job = _build_detector(addresses, args)
    job.learn_from(job.history.read())
    _run_job(job, args)


def correct(addresses: Addresses, args: Namespace) -> None:
    """Insert and relabel rows in a stopped detector's history, then resume it with the corrected profiles."""
    job = _build_detector(addresses, args)
    relabelled_df = addresses.read(
        args.reflag, {**schemas.HISTORY_SCHEMA, "new_flag": "string"}
    )
    job.learn_from(job.history.read())
    job.correct_history(
        addresses.read(args.add, schemas.HISTORY_SCHEMA), relabelled_df, args.name
    )
    _run_job(job, args)


def relay(addresses: Addresses, args: Namespace) -> None:
    """Copy a consumer group's unconsumed messages to a table without modification."""
    source = addresses.topic(args.source, args.start, args.batch_limit, args.group)
    _run_job(
        Relay(
            addresses.spark,
            source,
            addresses.table(args.to, schemas.MESSAGE_SCHEMA),
            args.folder,
        ),
        args,
    )


def monitor(addresses: Addresses, args: Namespace) -> None:
    """Consume the verdict feed and maintain totals, plot points and an alert log."""
    job = _build_message_job(
        Monitor,
        addresses,
        args,
        labels=addresses.read(args.labels, schemas.LABEL_SCHEMA),
    )
    _run_job(job, args)
    job.legend().orderBy("anomaly_name").show(truncate=False)


def ingest(addresses: Addresses, args: Namespace) -> None:
    """Ingest a feed into a typed table."""
    job_class, schema = _INGEST_JOBS[args.kind]
    _run_job(
        _build_message_job(
            job_class, addresses, args, target=addresses.table(args.to, schema)
        ),
        args,
    )


def split(addresses: Addresses, args: Namespace) -> None:
    """Fan the verdict feed out to an alert feed and a table of normal transactions."""
    sinks = {
        "alerts": addresses.topic(args.alerts),
        "normal": addresses.table(args.normal, schemas.VERDICT_SCHEMA),
    }
    _run_job(_build_message_job(VerdictSplitter, addresses, args, **sinks), args)


def rates(addresses: Addresses, args: Namespace) -> None:
    """Count verdicts per label over a one-hour window that slides every 15 minutes."""
    _run_job(_build_message_job(LabelRates, addresses, args), args)


def profiles(addresses: Addresses, args: Namespace) -> None:
    """Incrementally update the card profile table from the verdict feed."""
    _run_job(_build_message_job(ProfileUpdater, addresses, args), args)


def instant(addresses: Addresses, args: Namespace) -> None:
    """Emit alerts without waiting for a window to close, using a history snapshot taken at startup."""
    profiles_df = materialize(
        build_card_profiles(addresses.read(args.history, schemas.HISTORY_SCHEMA)),
        "profiles",
    )
    job_kwargs = {
        "profiles": profiles_df,
        "alerts": addresses.table(args.to, INSTANT_ALERT_SCHEMA),
        "thresholds": thresholds_from_args(args),
    }
    _run_job(_build_message_job(InstantAlerts, addresses, args, **job_kwargs), args)


def notify(addresses: Addresses, args: Namespace) -> None:
    """Throttle alerts to at most one per cooldown period for each card and label."""
    notifications_table = addresses.table(args.to, NOTIFICATION_SCHEMA)
    _run_job(
        _build_message_job(
            AlertThrottle,
            addresses,
            args,
            notifications=notifications_table,
            pause_seconds=args.pause_seconds,
        ),
        args,
    )


def deduplicate(addresses: Addresses, args: Namespace) -> None:
    """Deduplicate redelivered card messages so that each is stored once."""
    source = addresses.topic(args.source, args.start, args.batch_limit, args.group)
    _run_job(
        MessageDeduplicator(addresses.spark, source, args.output, args.folder), args
    )


def windows(addresses: Addresses, args: Namespace) -> None:
    """Buffer messages per card and emit complete windows, in order, as they close."""
    source = addresses.topic(args.source, args.start, args.batch_limit, args.group)
    _run_job(
        WindowBuffer(
            addresses.spark,
            source,
            args.output,
            args.folder,
            args.window_seconds,
            args.grace_seconds,
        ),
        args,
    )


def sessions(addresses: Addresses, args: Namespace) -> None:
    """Sessionize a folder of typed transactions by card."""
    source = _open_transaction_topic(addresses, args)
    _run_job(
        CardSessionizer(
            addresses.spark,
            source,
            args.output,
            args.folder,
            args.window_seconds,
            args.grace_seconds,
        ),
        args,
    )


def confirm(addresses: Addresses, args: Namespace) -> None:
    """Join a folder of typed transactions with reviews that confirm fraud within the time limit."""
    source = _open_transaction_topic(addresses, args)
    reviews = FolderTopic(addresses.spark, args.reviews, schemas.REVIEW_SCHEMA)
    _run_job(
        ConfirmedFraudJoin(
            addresses.spark, source, reviews, args.output, args.folder, args.hours
        ),
        args,
    )


def add_commands(commands: CommandSet) -> None:
    """Register the streaming commands and their options."""
    stream_parser = _stream_options()
    threshold_parser = threshold_options()
    window_parser = window_options()
    message_parser = ArgumentParser(add_help=False, parents=[stream_parser])
    message_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a message instead of quarantining it",
    )
    grace_parser = ArgumentParser(add_help=False)
    grace_parser.add_argument(
        "--grace-seconds",
        type=int,
        default=0,
        help="how far behind the feed a message may come",
    )
    detector_parser = ArgumentParser(
        add_help=False,
        parents=[message_parser, threshold_parser, window_parser, grace_parser],
    )
    detector_parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="window by this machine's clock, not the broker's",
    )
    detector_parser.add_argument(
        "--echo",
        action="store_true",
        help="publish each sender's whole message as the event",
    )
    detector_parser.add_argument(
        "--audit", metavar="TABLE", help="where to log the profile behind each verdict"
    )

    commands.add(detect, detector_parser, verdicts="FEED", history="TABLE")
    parser = commands.add(
        correct, detector_parser, verdicts="FEED", history="TABLE", name="NAME"
    )
    parser.add_argument("--add", metavar="TABLE", help="history rows to add")
    parser.add_argument(
        "--reflag",
        metavar="TABLE",
        help="history rows as they stand, each with its new_flag",
    )

    commands.add(relay, stream_parser, to="TABLE")
    commands.add(monitor, message_parser, labels="TABLE")
    commands.add(ingest, message_parser, to="TABLE").add_argument(
        "kind", choices=_INGEST_JOBS
    )
    commands.add(split, message_parser, alerts="FEED", normal="FOLDER")
    commands.add(rates, message_parser)
    commands.add(profiles, message_parser)
    commands.add(instant, message_parser, threshold_parser, history="TABLE", to="TABLE")
    commands.add(notify, message_parser, grace_parser, to="TABLE").add_argument(
        "--pause-seconds", type=int, default=60
    )
    commands.add(deduplicate, stream_parser, output="FOLDER")
    commands.add(windows, stream_parser, grace_parser, window_parser, output="FOLDER")
    commands.add(sessions, stream_parser, grace_parser, window_parser, output="FOLDER")
    commands.add(
        confirm, stream_parser, reviews="FOLDER", output="FOLDER"
    ).add_argument("--hours", type=int, default=24)


def _stream_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--source", required=True, metavar="FEED")
    parser.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its checkpoint, state and quarantine",
    )
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default="earliest",
        help="where a new job begins",
    )
    parser.add_argument(
        "--group",
        help="the consumer group, which has a position in the feed of its own",
    )
    parser.add_argument(
        "--batch-limit", type=int, help="the most files or Kafka messages in one batch"
    )
    parser.add_argument(
        "--interval",
        default=LIVE_TRIGGER_INTERVAL,
        help="the time between live batches",
    )
    parser.add_argument(
        "--mode",
        choices=("live", "catch-up", "finish"),
        default="live",
        help="keep running; stop after the backlog; or stop after it and close the last windows",
    )
    return parser


def _build_message_job[Job: MessageJob](
    kind: type[Job], addresses: Addresses, args: Namespace, **job_kwargs: Any
) -> Job:
    source = addresses.topic(args.source, args.start, args.batch_limit, args.group)
    quarantine = FolderTable(
        addresses.spark,
        f"{args.folder}/quarantine",
        schemas.REJECTED_MESSAGE_SCHEMA,
        MERGE_EVERY,
    )
    return kind(
        addresses.spark,
        source,
        quarantine=None if args.strict else quarantine,
        folder=args.folder,
        **job_kwargs,
    )


def _build_detector(addresses: Addresses, args: Namespace) -> Detector:
    history_table = addresses.table(args.history, schemas.HISTORY_SCHEMA)
    return _build_message_job(
        Detector,
        addresses,
        args,
        verdicts=addresses.topic(args.verdicts),
        history=CorrectableHistory(
            addresses.spark, history_table, f"{args.folder}/corrections"
        ),
        thresholds=thresholds_from_args(args),
        window_seconds=args.window_seconds,
        grace_seconds=args.grace_seconds,
        wall_clock=args.wall_clock,
        echo=args.echo,
        audit=args.audit and addresses.table(args.audit, AUDITED_VERDICT_SCHEMA),
    )


def _open_transaction_topic(addresses: Addresses, args: Namespace) -> FolderTopic:
    return FolderTopic(
        addresses.spark,
        args.source,
        schemas.TRANSACTION_SCHEMA,
        args.start,
        args.batch_limit,
        args.group,
    )


def _run_job(job: StreamJob, args: Namespace) -> None:
    if args.mode == "live":
        job.start(args.interval).awaitTermination()
    elif args.mode == "finish":
        job.finish()
    else:
        job.catch_up()
