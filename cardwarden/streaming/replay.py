"""Replay archived data through a streaming job in chunks, restarting the job between chunks."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardwarden.sources.topics import FolderTopic
from cardwarden.streaming.job import StreamJob


def split_into_time_chunks(
    df: DataFrame, n_chunks: int, clock: str = "arrived_at"
) -> list[DataFrame]:
    """Split all rows into ``n_chunks`` disjoint, roughly equal-sized chunks by the ``clock`` column, oldest first."""
    if n_chunks < 2:
        return [df]
    micros_expr = f"unix_micros({clock})"
    quantiles = ", ".join(f"{i / n_chunks!r}D" for i in range(1, n_chunks))
    boundaries = df.selectExpr(
        f"percentile_approx({micros_expr}, array({quantiles}))"
    ).first()[0] or [0] * (n_chunks - 1)
    lower_filters = [
        "true",
        *(f"{clock} > timestamp_micros({boundary})" for boundary in boundaries),
    ]
    upper_filters = [
        *(f"{clock} <= timestamp_micros({boundary})" for boundary in boundaries),
        "true",
    ]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay_chunks(
    chunks: list[DataFrame], topic: FolderTopic, job_factory: Callable[[], StreamJob]
) -> None:
    """Publish each chunk to the topic and process it with a new job instance, restored only from its folder."""
    for i, chunk in enumerate(chunks):
        topic.append(chunk, f"instalment-{i}")
        job_factory().catch_up()
