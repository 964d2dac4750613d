"""CLI commands for batch jobs."""

from argparse import Namespace
from datetime import UTC, date, datetime, time

from cardwarden.cli.addresses import Addresses
from cardwarden.cli.options import (
    CommandSet,
    threshold_options,
    thresholds_from_args,
    window_options,
)
from cardwarden.config import Windowing
from cardwarden.jobs import history
from cardwarden.jobs.backfill import Backfill, ReviewFeedback
from cardwarden.jobs.intake import publish_transactions, validate_transactions
from cardwarden.jobs.outcomes import OutcomeTable
from cardwarden.jobs.retention import RetainedHistory
from cardwarden.jobs.scoring import run_replay, run_snapshot
from cardwarden.operators import injection
from cardwarden.queries.catalog import all_queries
from cardwarden.schemas import (
    CARD_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
    TRANSACTION_SCHEMA,
)


def query(addresses: Addresses, args: Namespace) -> None:
    """Run a query on a folder of tables, then preview the result or write it to Parquet."""
    result_df = all_queries()[args.name](addresses.spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def validate(addresses: Addresses, args: Namespace) -> None:
    """Split archived transactions into valid and rejected rows."""
    validate_transactions(
        addresses.read(args.transactions, TRANSACTION_SCHEMA), args.output, args.strict
    )


def score(addresses: Addresses, args: Namespace) -> None:
    """Score archived transactions against a history snapshot or with feedback."""
    run_scoring = run_replay if args.feedback else run_snapshot
    transactions_df = addresses.read(args.transactions, TRANSACTION_SCHEMA)
    history_df = addresses.read(args.history, HISTORY_SCHEMA)
    run_scoring(
        transactions_df,
        history_df,
        args.output,
        thresholds_from_args(args),
        Windowing(args.window_seconds),
    )


def backfill(addresses: Addresses, args: Namespace) -> None:
    """Score archived transactions for one day or all days, resuming from the stored profiles."""
    transactions_df = addresses.read(args.transactions, TRANSACTION_SCHEMA)
    job = Backfill(
        addresses.spark,
        args.folder,
        thresholds_from_args(args),
        Windowing(args.window_seconds),
    )
    job.start(addresses.read(args.history, HISTORY_SCHEMA))
    if args.day:
        job.run_day(transactions_df, args.day)
    else:
        job.run_all(transactions_df)


def nightly(addresses: Addresses, args: Namespace) -> None:
    """Apply the analyst reviews received so far to the stored history, then score one day against it."""
    job = ReviewFeedback(
        addresses.spark,
        args.folder,
        thresholds_from_args(args),
        Windowing(args.window_seconds),
    )
    job.start(addresses.read(args.history, HISTORY_SCHEMA))
    job.run_day(
        addresses.read(args.transactions, TRANSACTION_SCHEMA),
        addresses.read(args.reviews, REVIEW_SCHEMA),
        args.day,
    )


def retire(addresses: Addresses, args: Namespace) -> None:
    """Archive history rows before a UTC cutoff date, keeping a summary so that profiles are unchanged."""
    history_table = RetainedHistory(addresses.spark, args.folder)
    if not history_table.exists():
        history_table.append(addresses.read(args.history, HISTORY_SCHEMA), "opening")
    history_table.retire(datetime.combine(args.before, time.min, UTC))


def publish(addresses: Addresses, args: Namespace) -> None:
    """Publish archived transactions as card messages."""
    transactions_df = addresses.read(args.transactions, TRANSACTION_SCHEMA)
    publish_transactions(
        transactions_df, addresses.topic(args.to), args.quarantine, args.batch_key
    )


def inject(addresses: Addresses, args: Namespace) -> None:
    """Write a copy of archived transactions with labelled synthetic fraud injected at random."""
    transactions_df = addresses.read(args.transactions, TRANSACTION_SCHEMA)
    assigned_df = injection.assign_random_anomalies(
        transactions_df, args.seed, args.rate
    )
    injection.plant(
        assigned_df, addresses.read(args.cards, CARD_SCHEMA), like=transactions_df
    ).write.parquet(args.output)


def reviews(addresses: Addresses, args: Namespace) -> None:
    """Merge a batch of analyst reviews into the current outcomes table."""
    OutcomeTable(addresses.spark, args.folder).merge(
        addresses.read(args.reviews, REVIEW_SCHEMA), args.batch_key
    )


def repair(addresses: Addresses, args: Namespace) -> None:
    """Insert published verdicts that are missing from a history table."""
    history_table = addresses.table(args.history, HISTORY_SCHEMA)
    quarantine = addresses.table(args.quarantine, REJECTED_MESSAGE_SCHEMA)
    history.repair(
        addresses.read(args.verdicts, MESSAGE_SCHEMA),
        history_table,
        quarantine,
        args.batch_key,
    )


def compact(addresses: Addresses, args: Namespace) -> None:
    """Rewrite a history table partitioned by day, and show the manifest."""
    history.compact(addresses.read(args.history, HISTORY_SCHEMA), args.output).orderBy(
        "event_day"
    ).show()


def add_commands(commands: CommandSet) -> None:
    """Register the batch commands and their options."""
    scoring_options = (threshold_options(), window_options())

    parser = commands.add(query, data="FOLDER")
    parser.add_argument("name", choices=all_queries(), metavar="NAME")
    parser.add_argument("--output", metavar="FOLDER")

    parser = commands.add(validate, transactions="TABLE", output="FOLDER")
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid row, and write nothing",
    )

    parser = commands.add(
        score, *scoring_options, transactions="TABLE", output="FOLDER"
    )
    parser.add_argument("--history", metavar="TABLE")
    parser.add_argument(
        "--feedback",
        action="store_true",
        help="let normal rows train the later windows",
    )

    parser = commands.add(
        backfill, *scoring_options, transactions="TABLE", folder="FOLDER"
    )
    parser.add_argument(
        "--history", metavar="TABLE", help="what the first day starts from"
    )
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the UTC day of arrival; by default all, oldest first",
    )

    parser = commands.add(
        nightly,
        *scoring_options,
        transactions="TABLE",
        reviews="TABLE",
        folder="FOLDER"
    )
    parser.add_argument(
        "--history", metavar="TABLE", help="what the first day starts from"
    )
    parser.add_argument(
        "--day", type=date.fromisoformat, required=True, help="the UTC day of arrival"
    )

    parser = commands.add(retire, folder="FOLDER")
    parser.add_argument(
        "--history", metavar="TABLE", help="what the live table starts as"
    )
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first UTC day that stays live",
    )

    parser = commands.add(inject, transactions="TABLE", cards="TABLE", output="FOLDER")
    parser.add_argument(
        "--rate",
        type=float,
        default=injection.DEFAULT_INJECTION_RATE,
        help="the share of rows that become fraud",
    )
    parser.add_argument("--seed", type=int, default=0)

    commands.add(
        publish, transactions="TABLE", to="FEED", quarantine="FOLDER", batch_key="NAME"
    )
    commands.add(reviews, reviews="TABLE", folder="FOLDER", batch_key="NAME")
    commands.add(
        repair,
        verdicts="FOLDER",
        history="TABLE",
        quarantine="FOLDER",
        batch_key="NAME",
    )
    commands.add(compact, history="TABLE", output="FOLDER")
