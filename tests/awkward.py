"""A small data set, made up for the tests, that is dense in ties, boundaries, nulls and dirt.

Times cluster on the limits that the jobs use (a minute, half an hour, an hour, a day, a week) and
a microsecond to either side. One visitor and one job each hold about a third of the rows.
"""

from __future__ import annotations

import json
import random
import uuid
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.support import utc, write_dataset
from tracklytics.schema import COUNT_COLUMNS, JOB_DIMENSION_SCHEMA, TEXT_FIELDS

JOB_IDS = ["J1"] * 7 + [
    "J2",
    "J3",
    "J4",
    "J5",
    "J6",
    "J7",
    "j1",
    "J1 ",
    "",
    "0",
    "Ｊ",
    "😀",
    "L" * 51,
]
VISITOR_IDS = (
    ["robot"] * 12 + [f"V{n}" for n in range(20)] + [None, None, "", "v1", "V1 "]
)
COMPANY_IDS = ["C1", "C2", "C3", "C4", "c1", "C1 ", "", None, None]
COLUMN_VALUES = {
    "custom_track": ["click"] * 9
    + ["conversion"] * 3
    + ["qualified", "unqualified"] * 2
    + ["view", "Click", " click", None],
    "bid": ["1.5"] * 6
    + ["1.50", "2", " 2.0 ", ".5", "3.", "-1", "+1e1", "0", "-0", None, None]
    + [
        "",
        "abc",
        "NaN",
        "Infinity",
        "1,75",
        "$1.20",
        "1d",
        "0x10",
        "1e999",
        "\t1",
        "1\n",
        "１",
    ],
    "job_id": JOB_IDS,
    "uid": VISITOR_IDS,
    "publisher_id": ["P1"] * 4
    + ["P2", "P3", "p1", "P1 ", "0", "", None, "😀" * 50, "W" * 51],
    "campaign_id": ["K1", "K1", "K2", "0", "", None],
    "group_id": ["G1", "G1", "G2", "0", None],
    "tz": [
        "+0530",
        "-0330",
        "+0000",
        "+1459",
        "-1400",
        "+1500",
        "+0060",
        "+07",
        " +0100",
        "",
        None,
    ],
    "bn": [
        "Lark 42",
        " lark  4.2 ",
        "Tern Way 9",
        "Lark42",
        "42",
        "Lark 4b",
        "Lark 1 2",
        "",
        None,
    ],
    "md": ["true", " TRUE ", "false", "False", "yes", "", None],
    "sr": ["767x1", "768 X 1024", "1439x900", " 1440x900 ", "0x0", "800x000", "00001x1"]
    + ["123456x1", "1x2x3", "x", None],
    "rl": [
        "https://www.a.example/x?y#z",
        " HTTP://A.example ",
        "http://u:p@q@www.a.example:80",
    ]
    + [
        "http://www.www.b.example?x@y",
        "http://b.example:",
        "https://",
        "http://www.",
        "http://:80",
    ]
    + ["ftp://a.example", "a.example", " ", "", None],
    "utm_source": ["mail", " Mail ", "ÉCHO", "écho", "(none)", "", None],
    "utm_medium": ["feed", "FEED", " ", None],
    "utm_campaign": ["spring", None],
    "utm_term": ["nurse", "welder", "", None],
    "dt": ['He said "hi"', "back\\slash", "line\nbreak", "霧丘町 🚲", " padded ", None],
}
_DAYS = [0, 0, 1, 2, 3, 4, 7, 7, 8, 14, 20, 21, 22, 27, 28, 29, 31]
_SECONDS = [0, 0, 1, 2, 3, 30, 59, 60, 61, 120, 240, 300, 1800, 2100, 3600, 5400, 7200]
_MICROS = [0, 0, 0, 0, 1, -1, 1000, 500_000]


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.01:
        return utc(
            rng.choice(["1969-12-31 23:59:59.5", "1998-01-01 23:59:59", "1998-01-02"])
        )
    return utc("2025-03-03") + timedelta(
        days=rng.choice(_DAYS),
        hours=rng.choice([0, 0, 10, 10, 10, 23]),
        seconds=rng.choice(_SECONDS),
        microseconds=rng.choice(_MICROS),
    )


def _random_event_id(rng: random.Random, ts: datetime) -> str | None:
    true_time = ts + timedelta(
        seconds=rng.choice([0, 0, 60, 61, -60, -61, 9000, -9000])
    )
    ticks = (true_time - utc("1582-10-15")) // timedelta(microseconds=1) * 10
    time_fields = (ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, ticks >> 48)
    text = str(uuid.UUID(fields=(*time_fields, 0, 0, rng.randrange(3)), version=1))
    return rng.choice(
        [text] * 6 + [text.upper(), text[:-1], f"{text[:14]}4{text[15:]}", "", None]
    )


def _fields(rng: random.Random, ts: datetime) -> dict:
    chosen = {name: rng.choice(COLUMN_VALUES.get(name, [None])) for name in TEXT_FIELDS}
    return {**chosen, "create_time": _random_event_id(rng, ts)}


def _delay(rng: random.Random) -> timedelta:
    seconds = [0, 0, 1, 300, 300.000001, 301, 7200, 172_800, -0.5, -7200]
    return timedelta(seconds=rng.choice(seconds))


def _generate_stored_events(rng: random.Random) -> list[dict]:
    by_key = {}
    for _ in range(4000):
        ts = _random_timestamp(rng)
        fields = _fields(rng, ts)
        day = ts.date() + timedelta(days=rng.choice([0] * 12 + [1, -1]))
        row = {**fields, "event_date": day, "ts": ts, "written_at": ts + _delay(rng)}
        by_key[day, ts, fields["job_id"]] = row
    return list(by_key.values())


def _random_payload(rng: random.Random, ts: datetime, fields: dict) -> bytes | None:
    zone = timezone(timedelta(minutes=rng.choice([330, -300, 0])))
    plain = ts.replace(tzinfo=None).isoformat(" ")
    good_times = [plain] * 12 + [
        f"{plain}Z",
        ts.astimezone(zone).isoformat(),
        plain[:10],
    ] * 2
    bad_times = [
        None,
        plain[11:],
        f"{plain} UTC",
        "2025-02-30",
        f"{plain[:10]} 24:00:00",
        17,
    ]
    message = {**fields, "ts": rng.choice(good_times * 3 + bad_times)}
    changes = [
        {"bid": 1.25},
        {"md": True},
        {"job_id": 7},
        {"job_id": None},
        {"dt": {"a": [1, None]}},
    ]
    message.update(
        rng.choice([{}] * 12 + changes + [{"Job_ID": "x", "": [], 'q"/': -2}])
    )
    message.pop(rng.choice([*TEXT_FIELDS, "ts"] + ["nothing"] * 40), None)
    body = json.dumps(message, ensure_ascii=rng.random() < 0.5).encode()
    # Deliberately corrupted forms.
    broken = [
        None,
        b"",
        b"null",
        body[:-9],
        b"[" + body + b"]",
        body + b" x",
        body + body,
    ]
    return rng.choice(
        [body] * 120 + [b" " + body + b"\n", body.replace(b"J", b"\xff"), *broken]
    )


def _generate_topic_records(rng: random.Random, stored: list[dict]) -> list[dict]:
    records, offsets = [], [0, 2**20 - 300, 2**40]
    for _ in range(2500):
        ts = _random_timestamp(rng)
        fields = _fields(rng, ts)
        if rng.random() < 0.1:
            known = rng.choice(stored)
            ts = known["ts"]
            fields = {name: known[name] for name in TEXT_FIELDS}
        repeats = records and rng.random() < 0.1
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 200 + [2, 2, 5, 3 * 2**20])
        records.append(
            {
                "partition_no": partition,
                "record_offset": offsets[partition],
                "appended_at": max(ts + _delay(rng), utc("2025-03-01")),
                "payload": (
                    rng.choice(records)["payload"]
                    if repeats
                    else _random_payload(rng, ts, fields)
                ),
            }
        )
    # Deliberately corrupted: an object that closes the array which the decoder puts around it.
    whole = b'{"ts":"2025-04-01","job_id":"J1"}'
    for offset, payload in enumerate([whole + b'],"x":[', b'],"items":[' + whole]):
        position = {
            "partition_no": 3,
            "record_offset": offset,
            "appended_at": utc("2025-04-01"),
        }
        records.append({**position, "payload": payload})
    rng.shuffle(records)
    return records


def _random_listing(rng: random.Random) -> dict:
    return {
        "job_id": rng.choice([*JOB_IDS[:-3], "idle", None]),
        "group_id": rng.choice(COLUMN_VALUES["group_id"]),
        "campaign_id": rng.choice(COLUMN_VALUES["campaign_id"]),
        "company_id": rng.choice(COMPANY_IDS),
    }


def _generate_job_table(rng: random.Random) -> list[dict]:
    names = rng.sample(range(100), 12)
    chain = [
        {"job_id": f"link{place}", "company_id": f"D{names[place + end]}"}
        for place in range(11)
        for end in (0, 1)
    ]
    loners = [
        {"job_id": None, "company_id": "alone"},
        {"job_id": "own", "company_id": "single"},
    ]
    return [_random_listing(rng) for _ in range(30)] * 2 + chain + loners


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    names = JOB_DIMENSION_SCHEMA.names
    headers = {
        "a.csv": ",".join(names),
        "_b c+%41/é.csv": " company_id ,\tcampaign_id,job_id,group_id\r",
        "": ",".join(reversed(names)),
        "0007": ",".join(names),
        "upper.csv": ",".join(names).upper(),
        "twice.csv": "job_id,job_id,group_id,company_id",
        "extra.csv": ",".join([*names, ""]),
        "blank_first.csv": "",
        "no_first.csv": None,
    }
    odd_lines = [
        "",
        " \t\r",
        ",,,",
        ",",
        "a",
        r"\N, \N ,x,y",
        '"a,b",c,d',
        "a,b,c,d,e",
        "a\rb,c,d,e\r",
    ]
    lines = []
    for file_name, header in headers.items():
        body = [
            ",".join(value or "" for value in _random_listing(rng).values())
            for _ in range(15)
        ]
        texts = [header, ",".join(names), *body, *odd_lines, *body[:3]]
        lines += [
            {"file_name": file_name, "line_no": number, "line_text": text}
            for number, text in enumerate(texts, start=1)
            if text is not None
        ]
    rng.shuffle(lines)
    return lines


def _generate_fact_rows(rng: random.Random, id_column: str, count: int) -> list[dict]:
    loads = [
        utc("2025-03-04"),
        utc("2025-03-10 10:00"),
        utc("2025-03-10 10:35:00.25"),
        None,
    ]
    days = [date(2025, 3, 10)] * 5 + [
        date(2025, 2, 28),
        date(2025, 3, 12),
        date(2025, 3, 31),
        None,
    ]
    return [
        {
            id_column: number,
            "job_id": rng.choice(
                ["J1"] * 8 + ["J1 ", "j1", "J2", "unlisted", "", "L" * 51, None]
            ),
            "dates": rng.choice(days),
            "hours": rng.choice([10] * 6 + [5, 34, None]),
            "publisher_id": rng.choice(["P1"] * 8 + ["0", "😀" * 50, "W" * 51, None]),
            "campaign_id": rng.choice(["K1"] * 6 + ["0", None]),
            "group_id": rng.choice(["G1"] * 6 + ["0", None]),
            "bid_set": rng.choice([1.5, 1.5, 0.0, None]),
            "spend_hour": rng.choice([3.0, 3.0, 0.0, None]),
            **{name: rng.choice([2] * 6 + [1, 0, None]) for name in COUNT_COLUMNS},
            "company_id": rng.choice(COMPANY_IDS),
            "updated_at": rng.choice(loads),
            "sources": rng.choice(["Cassandra"] * 10 + ["Partner", "S" * 256, None]),
        }
        for number in rng.sample(range(10 * count), count)
    ]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    stored = _generate_stored_events(rng)
    return write_dataset(
        folder,
        tracking_store=stored,
        topic_records=_generate_topic_records(rng, stored),
        job_table=_generate_job_table(rng),
        job_csv_lines=_generate_csv_lines(rng),
        hourly_fact=_generate_fact_rows(rng, "id", 900),
        fact_staging=_generate_fact_rows(rng, "stage_id", 500),
    )
