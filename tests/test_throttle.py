"""Test that throttling a hot key in time-range segments matches a single pass over its alerts."""

from collections import defaultdict
from random import Random

import pytest

from cardwarden.operators.throttle import (
    THROTTLE_KEY_SCHEMA,
    COOLDOWN_SCHEMA,
    throttle_alerts,
)
from cardwarden.plans.hot_keys import HotKeys
from cardwarden.schemas import ARRIVAL_SCHEMA
from tests.builders import START, timestamp_at, make_df, settings


def throttle_in_one_pass(
    alerts: list[dict],
    cooldown_seconds: int,
    notified_at: dict[int, float],
    suppressed_counts: dict[int, int],
) -> list[tuple]:
    notifications = []
    for alert in sorted(alerts, key=lambda alert: (alert["arrived_at"], alert["seq"])):
        card_id = alert["card_id"]
        seconds = (alert["arrived_at"] - START).total_seconds()
        if (
            card_id not in notified_at
            or seconds - notified_at[card_id] >= cooldown_seconds
        ):
            notifications.append((alert["seq"], suppressed_counts[card_id]))
            notified_at[card_id], suppressed_counts[card_id] = seconds, 0
        else:
            suppressed_counts[card_id] += 1
    return sorted(notifications)


@pytest.mark.parametrize("pause, last_notified", [(1, None), (2, 130.5), (3, -1.0)])
def test_throttling_split_hot_keys_matches_single_pass(
    spark, split_everything, pause, last_notified
):
    rng, seconds, alerts = Random(pause), 0.0, []
    for seq in rng.sample(range(3000), 3000):
        seconds += rng.choices(
            [0, 0.25, 0.5, 1, 2, 59.75, 200], weights=[90, 300, 200, 50, 20, 3, 1]
        )[0]
        card_id = rng.choice([1, 1, 1, 2, rng.randrange(3, 40)])
        alerts.append(
            {
                "seq": seq,
                "arrived_at": timestamp_at(seconds),
                "card_id": card_id,
                "anomaly_name": "geo",
            }
        )
    notified_at = {}
    suppressed_counts = defaultdict(int)
    cooldowns = []
    if last_notified is not None:
        for card_id in (1, 5):
            notified_at[card_id], suppressed_counts[card_id] = last_notified, 7
            notified_micros = round(timestamp_at(last_notified).timestamp() * 1e6)
            cooldowns.append(
                {
                    "card_id": card_id,
                    "anomaly_name": "geo",
                    "notified_micros": notified_micros,
                    "n_unreported": 7,
                }
            )

    alerts_df = make_df(spark, alerts, {**ARRIVAL_SCHEMA, **THROTTLE_KEY_SCHEMA})
    assert len(HotKeys.find(alerts_df, list(THROTTLE_KEY_SCHEMA)).parts) == 2
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        notifications = (
            throttle_alerts(
                alerts_df, make_df(spark, cooldowns, COOLDOWN_SCHEMA), pause
            )
            .select("seq", "n_suppressed")
            .collect()
        )
    assert sorted(notifications) == throttle_in_one_pass(
        alerts, pause, notified_at, suppressed_counts
    )
