"""Small tables covering every edge case that the data model allows, each with a hot key.

All names, email addresses, postal addresses and malformed files here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta

from rollbook.deliveries.records import expected_headers
from tests.tables import at, csv_text, record

_TIMES = [
    at(text)
    for text in (
        "1970-01-01",
        "2022-01-01",
        "2022-01-01 23:59:59.5",
        "2023-06-01 08:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-03-09 02:30",
        # New York DST transitions: a nonexistent local time and an ambiguous one.
        "2024-03-10 02:30",
        "2024-11-03 01:30",
        # Exactly 90 days after January 1, and one microsecond later.
        "2024-03-31",
        "2024-03-31 00:00:00.000001",
        "2024-12-31 23:59:59.5",
        "2025-01-01",
        "2025-02-28 23:59:59.9",
        "2025-04-01",
    )
]
_NAMES = [
    *(
        None,
        "",
        " ",
        "NULL",
        "#1",
        "Doe, Sam",
        "doe, sam ",
        " DOE, SAM",
        "Doe, Sim",
        "Do, Sum",
    ),
    *(
        "José",
        "jose",
        "Jose\u0301",
        "Ann\n\n;Bo",
        'O"Hara',
        "Иван",
        "ИВАН",
        "Иваны",
        "🙂",
        "\ufffd",
    ),
    *(
        "Long " * 6 + "abc",
        "Long " * 6 + "a",
        "x" + "Long " * 10,
        "Long " * 10 + "y",
        "é" * 600,
    ),
]
_TEXTS = [
    *(None, "", "Visit", " visit ", "NULL"),
    *('said "no", twice', "back\\slash\\", "one\r\ntwo\rthree"),
    *("<p>DAMP</p>lock", "unlock, damper, Heating_2", "élock", "loc\u212a", "🙂" * 255),
]
_EMAILS = [
    *(
        None,
        "",
        "a@example.org",
        " A@example.org",
        "A@EXAMPLE.ORG ",
        "b" * 250 + "@example.org",
    ),
    *(f"{number}@example.org" for number in range(40)),
    *["none@example.org"] * 12,
]
_STREETS = [None, "", "1 Elm St", "1 ELM ST ", "2 Oak St\nFlat 1", "3 Ash St"]
_POSTAL_CODES = [
    None,
    "",
    " ",
    "-12",
    "01234",
    "01234",
    "01234-5678",
    " 01234 ",
    "05678",
]
_DAYS = [
    *(
        None,
        "",
        "2024011",
        "20240101\n",
        " 20240101",
        "２０２４０１０１",
        "20240230",
        "00000101",
    ),
    *("00010101", "15821010", "99991231", "20190101"),
    *["20220101", "20231231", "20240101", "20240310", "20241231"] * 4,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed_id(max_id: int) -> int:
        """Return the hot key a third of the time, else a random id. Multiples of 11 do not exist."""
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)

    def maybe_replace(default: object, *edge_cases: object) -> object:
        return default if rng.random() < 0.93 else choice(edge_cases)

    def generate_activity_values() -> tuple:
        timestamp = choice(
            [*_TIMES, None, *[at("2024-01-01") + timedelta(rng.randrange(400))] * 10]
        )
        status = choice(
            [1, 2, 2, 3, 4, 5, 2 if timestamp and timestamp.year > 2022 else None]
        )
        flags = (
            maybe_replace(0, 1, None),
            maybe_replace(0, 1, None),
            maybe_replace(1, 0, None),
        )
        type_id = choice([35, 35, 36, 7, 7, 1, None])
        return (
            choice([None, 5]),
            type_id,
            choice(_TEXTS),
            timestamp,
            status,
            choice(_TEXTS),
            *flags,
        )

    def generate_change_feed(count: int, max_id: int, generate_values) -> list[tuple]:
        rows = []
        for change_id in rng.sample(range(count), count):
            changed_at = at("2024-03-09 20:00") + timedelta(
                minutes=15 * rng.randrange(160)
            )
            changed_at += timedelta(microseconds=maybe_replace(0, 1))
            lag = timedelta(
                seconds=choice([-0.0015, 0, 5.4321, 3600, 3600.000001, 90000])
            )
            change_kind = choice(["insert", "update", "update", "delete", "DELETE"])
            rows.append(
                (
                    change_id,
                    sample_skewed_id(max_id),
                    change_kind,
                    changed_at,
                    changed_at + lag,
                    *generate_values(),
                )
            )
        return rng.sample(rows + rows[:9] + rows[:1] * 40, count + 49)

    hot_activity = (
        1,
        None,
        35,
        "Mailing",
        at("2024-02-01"),
        1,
        "damp " * 30_000,
        0,
        0,
        1,
    )
    activities = [
        hot_activity,
        *[(n, *generate_activity_values()) for n in range(2, 260) if n % 11],
    ]
    roles = [1, 1, 2, 2, 3, 3, 3, 3, None, 4]
    links = [
        (rng.randint(2, 280), sample_skewed_id(90), choice(roles)) for _ in range(900)
    ]
    links += [(1, contact_id, 3) for contact_id in range(1, 70)] + [(1, 2, 3)] * 350
    links += [(1, contact_id, 2) for contact_id in range(2, 8)] + [(1, 3, 1)]
    for original_id, duplicate_id in ((3, 300), (3, 301), (4, 302), (5, 303), (6, 304)):
        activities.append((duplicate_id, *activities[original_id - 1][1:]))
        links += [(duplicate_id, *link[1:]) for link in links if link[0] == original_id]

    def sample_contact_id() -> int | None:
        return maybe_replace(rng.randint(1, 90), None)

    def sample_primary_flag() -> int | None:
        return choice([1, 1, 1, 0, None])

    def generate_address(contact_id: int | None) -> tuple:
        street_fields = "Elm", choice([None, 1]), choice(_STREETS)
        return (
            contact_id,
            *street_fields,
            choice(_TEXTS),
            choice(_POSTAL_CODES),
            sample_primary_flag(),
        )

    return {
        "activity": activities,
        "activity_contact": rng.sample(links, len(links)),
        "contact": [(n, _NAMES[n % len(_NAMES)]) for n in range(1, 100) if n % 11],
        "email": [
            (
                choice([sample_contact_id(), sample_contact_id(), 80]),
                choice(_EMAILS),
                sample_primary_flag(),
            )
            for _ in range(150)
        ],
        "address": [
            generate_address(choice([sample_contact_id(), sample_contact_id(), 81]))
            for _ in range(180)
        ],
        "report_target": [
            (
                *rng.choices([*_NAMES, "é" * 40_000], k=2),
                choice(_EMAILS),
                "a\n\n;\n\n;a;\nb",
            )
            + (
                choice([35, None]),
                choice([*_TEXTS, "s" * 256]),
                choice([*_TIMES, None]),
            )
            + (choice([2, None]), choice(_TEXTS))
            for _ in range(60)
        ],
        "export_file": _generate_export_files(rng),
        "run_request": [
            (n, choice(_TIMES), choice(_DAYS), choice(_DAYS), choice([0, 0, 1, None]))
            for n in range(120)
        ],
        "activity_change": generate_change_feed(
            300,
            280,
            lambda: (
                maybe_replace(sample_skewed_id(4), None),
                *generate_activity_values(),
            ),
        ),
        "contact_change": generate_change_feed(40, 100, lambda: (choice(_NAMES),)),
    }


def _generate_export_files(rng: random.Random) -> list[tuple]:
    choice, headers = rng.choice, expected_headers()
    numbers = [*["35", "007"] * 8, "", "-1", " 7", "７", "1234567890", "7\n"]
    timestamps = [
        *[
            "2024-03-10 02:30:00",
            "20240229235959",
            "0001-01-01 00:00:00",
            "99991231235959",
        ]
        * 4,
        *(
            "",
            "2023-02-29 10:00:00",
            "20240101240000",
            "20240101235960",
            "00000101000000",
        ),
        *(
            "2024-01-01T10:00:00",
            "2024-1-1 10:00:00",
            "2024-01-01 24:00:00",
            "20240101100000\n",
        ),
    ]

    def generate_records(count: int) -> list[list]:
        return [
            record(
                activity_id=choice([1, 1, 2, "003", "x", "9" * 19]),
                target_name=choice(_NAMES),
                activity_type_id=choice(numbers),
                status_id=choice(numbers),
                activity_date_time=choice(timestamps),
                subject=choice([*_TEXTS, "s" * 256]),
                details=choice(_TEXTS),
            )
            for _ in range(count)
        ]

    snapshot_headers = [headers[7], headers[11]]
    file_contents = [
        *(
            "",
            "\r\n\n",
            "\ufeff",
            csv_text(),
            csv_text() + "\n",
            csv_text(header=record()),
        ),
        csv_text(*generate_records(150)),
        "\ufeff\n" + csv_text(*generate_records(20), ending="\n\n"),
        "\ufeff" + csv_text(*generate_records(20)).removesuffix("\r\n"),
        csv_text(
            record(), record()[1:], [*record(), ""], [""], record(details="x," * 60_000)
        ),
        csv_text(record(details="cut, off\nin the middle"))[:-8],
        csv_text(
            *[["x", *row[::-1], ""] for row in generate_records(20)],
            header=["a,b", *headers[::-1], ""],
        ),
        csv_text([*record(), 1], header=[*headers, headers[7]]),
        csv_text(record()[1:], header=headers[1:]),
        csv_text(
            *[[choice(numbers), timestamp] for timestamp in timestamps],
            ["1"],
            [1, 2, 3],
            header=snapshot_headers,
        ),
        csv_text([timestamps[1], 1], header=snapshot_headers[::-1]),
        *[csv_text(record(status_id=1), record(status_id=3))] * 8,
    ]
    return [
        (file_id, choice(["north", "North"]), "export.csv", choice(_TIMES[:3]), content)
        for file_id, content in enumerate(file_contents)
    ]
