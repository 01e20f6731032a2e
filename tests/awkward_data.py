"""A small synthetic dataset that covers the edge cases the schemas allow.

It includes nulls, malformed labels, duplicates, ties, sub-second timestamps, extreme ids,
multi-week gaps, days without views, late and early arrivals, daylight saving transitions, and
skew: one user, one post and one conversation each account for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, time, timedelta

_USERS = [0, -7, 2**63 - 1, -(2**63), *range(10, 70)]
_BUSY_USER, _BUSY_POST, _BUSY_PARTNER = 11, 5, 12

_ACTIONS = ["view"] * 10 + ["like"] * 4 + ["LIKE", "like ", "share", "", None]
_OS_VALUES = (
    ["iOS"] * 8
    + ["Android"] * 8
    + ["web", "ios", " iOS", "ｉOS", "Android ", "😀", "", None]
)
_SOURCES = (
    ["ads"] * 8 + ["organic"] * 8 + ["Ads", "orgánico", "ads?" + "x" * 500, "", None]
)
_DELAY_SECONDS = [0, 0, 1, 5, 5, 60, -90, 3600, 86400, 3 * 86400, 12 * 86400]

_DAYS = [
    date(2023, 11, 5),
    date(2023, 12, 31),
    date(2024, 1, 1),
    *(date(2024, 1, day) for day in (5, *range(12, 27), 28, 30, 31)),
    date(2024, 2, 29),
    date(2024, 3, 10),
]
_DAY_WITHOUT_VIEWS = date(2024, 1, 28)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    feed = _add_duplicates(rng, [_random_feed_row(rng) for _ in range(2500)])
    messages = _add_duplicates(rng, [_random_message_row(rng) for _ in range(900)])
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "feed_lines": _generate_raw_lines(rng, feed[:400], _encode_json),
        "message_lines": _generate_raw_lines(rng, messages[:400], _encode_tsv),
        "report_runs": _generate_report_runs(rng),
        "events": [
            (
                index // 2,
                row[3],
                row[0],
                rng.choice(["view", "click", "like", "Click", None]),
            )
            for index, row in enumerate(feed[:600])
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    start = datetime.combine(rng.choice(_DAYS), time())
    minutes = rng.choice(
        [0, 30, 60, 90, 120, 150, 151, 660, 1110, 1439, rng.randrange(1440)]
    )
    return start + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, 59_999_999])
    )


def _random_load_time(rng: random.Random, event_time: datetime) -> datetime:
    if rng.random() < 0.1:
        deadline = datetime.combine(
            event_time.date() + timedelta(rng.choice([1, 7])), time(11)
        )
        return deadline + timedelta(microseconds=rng.choice([0, 1]))
    return event_time + timedelta(seconds=rng.choice(_DELAY_SECONDS))


def _random_user(rng: random.Random, event_time: datetime) -> int:
    """Pick a user from a sliding window of ids, so new and lapsed users appear throughout."""
    window_end = 10 + 2 * _DAYS.index(event_time.date())
    return rng.choice(_USERS[max(0, window_end - 25) : window_end])


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _pick_user_label(rng: random.Random, user_id: int, labels: list):
    """Return a fixed label for most users and a random one for every fourth user."""
    return rng.choice(labels) if user_id % 4 == 3 else labels[user_id % 16]


def _random_feed_row(rng: random.Random) -> tuple:
    event_time = _random_timestamp(rng)
    is_hot_key = rng.random() < 1 / 3
    user_id, post_id = (
        (_BUSY_USER, _BUSY_POST)
        if is_hot_key
        else (_random_user(rng, event_time), rng.randrange(-1, 25))
    )
    action = "like" if event_time.date() == _DAY_WITHOUT_VIEWS else rng.choice(_ACTIONS)
    labels = _pick_user_label(rng, user_id, _OS_VALUES), _pick_user_label(
        rng, user_id // 2, _SOURCES
    )
    ids = _maybe_null(rng, user_id), _maybe_null(rng, post_id)
    return (
        *ids,
        action,
        _maybe_null(rng, event_time),
        *labels,
        _random_load_time(rng, event_time),
    )


def _random_message_row(rng: random.Random) -> tuple:
    event_time = _random_timestamp(rng)
    if rng.random() < 1 / 3:
        sender, receiver = rng.sample([_BUSY_USER, _BUSY_PARTNER], 2)
    else:
        sender = (
            _random_user(rng, event_time) if rng.random() < 0.9 else rng.choice(_USERS)
        )
        group_start = _USERS.index(sender) // 6 * 6
        receiver = rng.choice(_USERS[group_start : group_start + 6])
    ids = _maybe_null(rng, sender), _maybe_null(rng, receiver)
    return (
        *ids,
        _maybe_null(rng, event_time),
        _pick_user_label(rng, sender, _OS_VALUES),
        _random_load_time(rng, event_time),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    redelivered = [(*row[:-1], row[-1] + timedelta(2)) for row in rng.sample(rows, 40)]
    rows = rows + rng.sample(rows, 40) + redelivered
    rng.shuffle(rows)
    return rows


def _encode_json(rng: random.Random, row: tuple) -> str:
    user_id, post_id, action, event_time, os_name, source, _ = row
    fields = {
        "user_id": rng.choice([user_id] * 6 + [str(user_id), 1.5, "guest"]),
        "post_id": rng.choice([post_id] * 6 + [f"00{post_id}", "draft"]),
        "action": action,
        "time": event_time and str(event_time),
        "os": os_name,
        "source": source,
        "client": {"user_id": 999, "time": "2024-01-01 00:00:00"},
    }
    sampled_fields = rng.sample(list(fields.items()), rng.choice([6, 7, 7, 7]))
    return json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5)


def _encode_tsv(rng: random.Random, row: tuple) -> str:
    fields = [r"\N" if value is None else str(value) for value in row[:-1]]
    return rng.choice(["\t"] * 12 + [",", "\t\t"]).join(fields)


def _generate_raw_lines(rng: random.Random, rows: list[tuple], encode) -> list[tuple]:
    lines = []
    for line_number, row in enumerate(rows):
        payload = encode(rng, row)
        if rng.random() < 0.1:
            malformed_payloads = [
                None,
                "",
                "null",
                "[]",
                f"[{payload}]",
                payload[:-1],
                payload[:9],
            ]
            payload = rng.choice(malformed_payloads)
        lines.append((line_number, payload, row[-1]))
    return lines + rng.sample(lines, 30)


def _generate_report_runs(rng: random.Random) -> list[tuple]:
    runs = []
    for run_id in rng.sample(range(1000), 90):
        as_of = date(2024, 1, 10) + timedelta(rng.randrange(25))
        started_at = datetime.combine(
            as_of + timedelta(rng.choice([0, 0, 0, 1, 9, -3])), time(11)
        )
        report = rng.choice(["feed"] * 4 + ["app"] * 3 + ["App", "a/b=c"])
        outcome = rng.choice(["success"] * 4 + ["failed", "Success", None])
        runs.append((run_id, report, as_of, 1, started_at, outcome))
    return runs
