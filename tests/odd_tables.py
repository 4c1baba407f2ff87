"""Generators for small synthetic input tables that cover edge cases.

The events are skewed: a third share one ID, many share a timestamp, and a sixth are duplicates of one row.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from pawledger.feeds import FEEDS, PLACEHOLDER_ID
from tests.support import append_parquet_file

# Maps each column to (typical values, edge cases). Most values are drawn from the first list.
COLUMN_VALUES = {
    "name": (
        ["Pip", "*wob", None],
        ["o'WOB", "NONE", " none ", "ÑIMBO", "k9x", 'Pif, the "Third"', "*"],
    ),
    "monthyear": (["2019-05"], ["May"]),
    "found_location": (
        ["Fenby (ZQ)", "1 Elm St in Fenby (ZQ)"],
        [
            "FENBY\u00a0 (ZQ) ",
            'a "b", c\\',
            "two\nlines",
            "two\r\nlines",
            "ends in\r",
            '"',
            "#1",
            "x" * 20_000,
        ],
    ),
    "intake_type": (
        ["Found Stray", "found STRAY", "Owner Handover"],
        ["\tWild-rescue", "NONE"],
    ),
    "intake_condition": (["Healthy", "Injured"], ["sick\u2003"]),
    "animal_type": (
        ["Dog", "Dog", "dog", "Cat"],
        [" CAT\u00a0", "Bird", "n/A", 'Odd, "One"'],
    ),
    "sex_upon_intake": (
        ["Intact Male", "Spayed Female"],
        ["Unknown", "intact\tfemale", "Male", "a b c", "None NA"],
    ),
    "sex_upon_outcome": (
        ["Neutered Male", "Spayed Female"],
        ["UNKNOWN", "SPAYED  FEMALE", "null Male"],
    ),
    "age_upon_intake": (
        ["2 years", "3 Months", "9 years"],
        ["-1 days", "1.5 weeks old", ".25 year", "2 yrs", "1e3 days"],
    ),
    "age_upon_outcome": (["2 years"], ["adult"]),
    "breed": (
        ["Fen Hound Mix", "Fen Hound", "Softcoat/Lop"],
        ["/Fen", "Fen Mixed", "fen hound", "Fen Hond", "NA/Lop"],
    ),
    "color": (["Soot", "Oat"], [" Soot"]),
    "date_of_birth": (
        ["2018-03-31", "03/31/2018", "2017-01-01"],
        ["2018-02-30", "2018-03-30T23:00:00-05:00"],
    ),
    "outcome_type": (
        ["Adoption", "Transfer Out", "RTO", "Euthanized"],
        ["Rto-Adopt", "died", "Released"],
    ),
    "outcome_subtype": ([None, "Foster Home"], ["TNVR"]),
}
NULL_LIKE_VALUES = [None, "", " ", "NULL", "n/a", "\t"]
INVALID_TIMESTAMPS = [
    "junk",
    "2019-02-30",
    "18:20:00",
    "0219-05-08",
    "5/8/9999",
    "2019-05-08T24:00",
    *NULL_LIKE_VALUES,
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%S.000",
    "%Y-%m-%d %H:%MZ",
    "%m/%d/%Y %I:%M:%S %p",
    " %Y-%m-%dt%H:%M:%S+00:00\u00a0",
]

# Midnight on 2019-03-10 falls in a DST gap in the test session's time zone.
ANCHOR_DATES = [
    datetime(2017, 12, 31),
    datetime(2019, 3, 10),
    datetime(2023, 12, 1),
    datetime(2025, 1, 6),
]
TIME_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 30, 60, 120, 181)] + [
    timedelta(days) for days in (1, 30, 365)
]


def generate_record(rng, feed):
    record = {}
    for column in feed.columns:
        typical_values, edge_cases = COLUMN_VALUES.get(column, ([None], [None]))
        record[column] = rng.choice(
            rng.choices([typical_values, edge_cases, NULL_LIKE_VALUES], [14, 4, 1])[0]
        )
    id_pools = [
        [PLACEHOLDER_ID],
        [f"A{rng.randrange(900):010d}"],
        [*NULL_LIKE_VALUES, "a0000000001", " A0000000001"],
    ]
    record["animal_id"] = rng.choice(rng.choices(id_pools, [3, 12, 1])[0])
    event_time = rng.choice(ANCHOR_DATES) + sum(
        rng.choices(TIME_OFFSETS, k=rng.randrange(4)), timedelta()
    )
    is_invalid = rng.random() < 0.05
    record["datetime"] = (
        rng.choice(INVALID_TIMESTAMPS)
        if is_invalid
        else event_time.strftime(rng.choice(TIMESTAMP_FORMATS))
    )
    return record


def generate_feed(rng, feed, size=1800):
    duplicate_record = generate_record(rng, feed) | {
        "animal_id": PLACEHOLDER_ID,
        "datetime": "2019-03-10",
    }
    seq_numbers = rng.sample(range(-5, 2 * size), size)
    records = [
        duplicate_record if rng.random() < 1 / 6 else generate_record(rng, feed)
        for _ in seq_numbers
    ]
    return [
        record | {"source_seq": seq << 31} for seq, record in zip(seq_numbers, records)
    ]


def generate_changes(rng, feed):
    changes = [
        generate_record(rng, feed)
        | {
            "change_id": change_id,
            "source_seq": rng.choice([7, rng.randrange(60), rng.randrange(4000)]) << 31,
            "changed_at": datetime(2026, 4, rng.randint(1, 4)),
            "is_deleted": rng.random() < 0.3,
        }
        for change_id in range(400)
    ]
    changes += rng.choices(changes, k=80)
    rng.shuffle(changes)
    return changes


def generate_page(rng, feed, size):
    extra_fields = [
        {},
        {},
        {"weight.kg": 2.5, "ward": {"pens": [1]}},
        {"Name": "x", "feed": "y", "": "z"},
        {"color": 7},
    ]
    records = [
        generate_record(rng, feed) | rng.choice(extra_fields) for _ in range(size)
    ]
    payload = [
        {k: v for k, v in record.items() if v is not None or rng.random() < 0.3}
        for record in records
    ]
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def generate_responses(rng):
    failures = [
        (500, "[]"),
        (None, None),
        (200, None),
        (200, '{"error":true}'),
        (200, '[{"name":"Pi'),
        (200, "[1]"),
    ]
    failures += [
        (200, "[null]"),
        (200, "[] []"),
        (200, "[{'name':'Pip'}]"),
        (503, "<html>"),
        (200, ""),
    ]
    responses = []
    for portal_id in range(40):
        for feed, feed_name in [
            *((feed, feed.name) for feed in FEEDS),
            *[(FEEDS[0], "../Lost & found")] * (portal_id < 2),
        ]:
            limit = rng.choice([5, 6, 20])
            total = 400 if portal_id == 0 else rng.randrange(30)
            offsets = [
                *range(0, total + 1, limit),
                *[rng.choice([-5, 3, total + 2 * limit])] * (portal_id % 7 == 3),
            ]
            for offset in offsets:
                for _ in range(rng.choices([0, 1, 2, 3], [portal_id > 1, 14, 4, 1])[0]):
                    status = 200
                    body = generate_page(rng, feed, max(0, min(limit, total - offset)))
                    if portal_id > 1 and rng.random() < 0.15:
                        status, body = rng.choice(failures)
                    request = {
                        "portal_id": portal_id,
                        "feed": feed_name,
                        "page_offset": offset,
                        "page_limit": limit,
                    }
                    fetched_at = datetime(2026, 5, rng.randint(1, 2))
                    responses.append(
                        request
                        | {
                            "fetched_at": fetched_at,
                            "http_status": status,
                            "body": body,
                        }
                    )
    rng.shuffle(responses)
    return [
        response | {"response_id": response_id}
        for response_id, response in enumerate(responses)
    ]


def generate_csv_text(rng, feed):
    header = [column for column in feed.columns if rng.random() < 0.97]
    header += rng.sample(
        ["kennel", "name", "Breed", "sex", "outcome_category", "a.b`c"],
        rng.randrange(3),
    )
    rng.shuffle(header)
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_terminator,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\ufeff", line_terminator]))
    writer.writerow(header)
    for _ in range(rng.randrange(25)):
        record = generate_record(rng, feed)
        fields = [record.pop(column, "K-1") for column in header]
        writer.writerow(fields[: rng.choice([None] * 8 + [0, 3])])
    return buffer.getvalue() + rng.choice(
        [""] * 12 + ['"never closed', "," * 30, 'last,"one"']
    )


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    files = [
        (feed.name, generate_csv_text(rng, feed)) for feed in FEEDS for _ in range(40)
    ]
    files += [
        ("intakes", ""),
        ("intakes", "\ufeff\r\n"),
        ("NULL", generate_csv_text(rng, FEEDS[0])),
    ]
    breeds = {3: "Fen Hound", 40: "Fen Hound", 41: "Gone", 2**40: "fen HOUND"}
    tables = {
        **{feed.raw_table: generate_feed(rng, feed) for feed in FEEDS},
        **{feed.changes_table: generate_changes(rng, feed) for feed in FEEDS},
        "feed_pages": generate_responses(rng),
        "raw_files": [
            {"file_id": file_id, "feed": feed, "csv_text": text}
            for file_id, (feed, text) in enumerate(files)
        ],
        "known_breeds": [
            {"breed_id": breed_id, "primary_breed": breed}
            for breed_id, breed in breeds.items()
        ],
        "stray_calls": [],
    }
    for table_name, records in tables.items():
        for start in range(3):
            append_parquet_file(data_dir, table_name, records[start::3])
    return str(data_dir)
