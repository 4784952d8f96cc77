"""Small edge-case input tables with nulls, duplicates, hot keys, ties and malformed values.

All data is synthetic, including the corrupted texts and payloads.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    geocoder_body,
    listing_body,
    post_payload,
    score_payload,
    write_tables,
)

SUBJECTS = ["ada", "ada", "ada", "bob", "Zoë/2=x", "007", ""]
STATES = [
    "Ohio",
    "Ohio",
    "Texas",
    "Utah",
    "ohio",
    " Texas",
    "District of Columbia",
    "",
    None,
]
HANDLES = ["hot", "hot", "hot", "Hot", "ann", "bo_1", "cy", "dee", "", None]
COUNTS = [0, 1, 7, 7, 2_000_000_000, -1, None]
DATASETS = ["bulk"] * 6 + [f"d{number}" for number in range(14)] + ["D1", "é", ""]

WORDS = (
    "good GOOOOOD bad not very votes vote taxes parties women children glasses leaves axes the "
    "thes was wolves #Vote #vote #vote2020 #Café ##x_1 @ann @Bo_1, @hot a@b.example @@cy @dee@ann "
    ":) :-:) ;D :\\ O:-) d[-_-]b $_$ https://t.example/a\nb www.x.example İstanbul señora 😀 "
    'x1y "quoted" back\\slash a,b \t \xa0 \u2028 \r\n \r \x1f NaN'
).split(" ")

LEXICON = [
    *(
        (noun, "noun", None)
        for noun in "vote vote tax party woman child glass glasses".split()
    ),
    *((noun, "noun", None) for noun in "leaf leave ax axe axis wolf the wa".split()),
    ("children", "irregular", "child"),
    ("axes", "irregular", "axis"),
    ("axes", "irregular", "axe"),
    ("wolves", "irregular", None),
    ("women", "irregular", "unlisted"),
    *((word, "stop", None) for word in "the the was very url".split()),
]

TIMES = [
    "Mon Apr 01 10:15:30 +0000 2024",
    " fri APR 01 10:15:30 -0530 2024 ",
    "Sat Mar 09 19:30:00 +0000 2024",
    "Fri Feb 30 10:15:30 +0000 2024",
    "Mon Abc 01 10:15:30 +0000 2024",
    "Thu Jan 01 00:00:00 +0000 1970",
    "2024-02-28T20:00:00.999Z",
    "2024-04-01T10:15:30-00:30",
    "2024-03-10 02:30:00",
    "2024-04-01 25:00:00",
    "2024-04-01\n",
    "2024-04-01",
    "2024-4-1",
    "",
    None,
]
JOIN_DATES = [
    datetime(1970, 1, 1, 8),
    datetime(2024, 2, 9, 2),
    datetime(2024, 3, 9),
    None,
]

GEOCODER_RESPONSES = [
    ("Austin", 200, geocoder_body("Austin, Travis County, Texas, United States")),
    ("austin", 200, geocoder_body("Boise, Ada County, Idaho, 83702, United States")),
    ("DC", 200, geocoder_body("Washington, District of Columbia, United States")),
    ("", 200, geocoder_body("Utah\xa0,\tUnited States")),
    ("None", 200, geocoder_body("Delaware, Ohio, United States")),
    ("USA", 200, geocoder_body("United States")),
    ("abroad", 200, geocoder_body("Florida,,Uruguay")),
    ("later hit is junk", 200, geocoder_body("Ohio, United States")[:-1] + ", 5]"),
    ("first hit is junk", 200, "[5, " + geocoder_body("Ohio, United States")[1:]),
    ("hit as text", 200, json.dumps([geocoder_body("Ohio, United States")[1:-1]])),
    ("no array", 200, geocoder_body("Ohio, United States")[1:-1]),
    ("trailing junk", 200, geocoder_body("Ohio, United States") + " x"),
    ("no latitude", 200, '[{"display_name": "Ohio, United States", "lon": "1"}]'),
    ("no hits", 200, "[]"),
    ("throttled", 429, geocoder_body("Ohio, United States")),
    ("timed out", None, None),
]
LOCATIONS = (
    ["Austin"] * 8 + [query for query, _, _ in GEOCODER_RESPONSES] + ["unseen", None]
)

PLACES = [
    ("Travis County", "Texas", "United States"),
    ("Ohio", "43004", "United States"),
    ("Ohio", "Ohio", "United States"),
    ("Delaware", "Ohio", "United States"),
    ("Washington", "District of Columbia", "United States"),
    (None, "Guam", "United States"),
    (None, "Florida", "Uruguay"),
    ("Ohio", None, None),
]
DEGREES = [
    "0",
    "-0.1",
    "0.25",
    "0.49999",
    "0.6",
    "90",
    "90.01",
    "-180.0",
    "1e1",
    " 1",
    "1.",
    None,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[1, 2]",
    b'{"tweet": NaN}',
    b'{"tweet": "cut',
    b'{"tweet": "\xff"}',
    b"{'tweet': 'good'}",
    b'{"Tweet": "good"}',
    b'{"tweet": "good",}',
    b'{"tweet": "good"} {"tweet": "bad"}',
    b'[{"tweet": "good"}]',
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables to ``folder``. Output is deterministic for a given seed."""
    generator = _RowGenerator(seed)
    return write_tables(
        folder,
        run_listings=generator.listings(),
        dataset_ledger=generator.ledger(),
        dataset_fetches=generator.fetches(),
        scraped_posts=generator.items(),
        post_archive=generator.archive(),
        geocoder_responses=GEOCODER_RESPONSES,
        history_posts=generator.history(),
        post_messages=generator.post_messages(),
        sentiment_messages=generator.score_messages(),
        labeled_posts=[
            (n, generator.text(), generator.choice([0, 1, 0, 1, 2, None]))
            for n in range(80)
        ],
        lexicon=LEXICON,
        sentiment_models=[
            generator.model(name) for name in ("current", "previous", "third")
        ],
    )


class _RowGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.copied_text = "Very good votes, not bad taxes #Vote @ann"

    def text(self) -> str | None:
        word_count = self.choice([1, 3, 6, 9, 12, 12, 12, 400])
        random_text = " ".join(self.choices(WORDS, k=word_count))
        return self.choice([random_text] * 6 + [self.copied_text] * 4 + ["", " ", None])

    def time(self, start: datetime, steps: int, step_seconds: int) -> datetime:
        jitter = self.choice([0, 0, 0, 1])
        return start + timedelta(seconds=self.randrange(steps) * step_seconds + jitter)

    def ids(self, count: int) -> list[int]:
        return [
            number * 10**10 for number in self.sample(range(-count, 4 * count), count)
        ]

    def listings(self) -> list[tuple]:
        bodies = [
            listing_body(*self.choices([*DATASETS, "empty", None], k=7))
            for _ in range(14)
        ]
        bodies += [None, "<html>", listing_body("cut")[:-1], listing_body("junk") + "x"]
        bodies += [
            '{"data": {"items": [5, {}, {"defaultDatasetId": "d3"}]}}',
            '{"data": 1}',
        ]
        fetched_at = datetime(2024, 4, 9)
        return [
            (listing_id, self.choice(SUBJECTS), fetched_at, body)
            for listing_id, body in zip(self.ids(len(bodies)), bodies)
        ]

    def ledger(self) -> list[tuple]:
        statuses = [0, 0, 0, 1, 1, 2, None]
        return [
            (
                ledger_id,
                self.choice(SUBJECTS),
                self.choice(DATASETS),
                self.choice(statuses),
            )
            for ledger_id in self.ids(40)
        ]

    def fetches(self) -> list[tuple]:
        failure_statuses = {"d0": 500, "d1": None}
        return [
            (
                name,
                self.time(datetime(2024, 4, 9), 2, 60),
                failure_statuses.get(name, 200),
            )
            for name in sorted({*DATASETS, "empty"} - {"d2"})
        ]

    def post_id(self) -> str | None:
        return self.choice(
            [f"t{self.randrange(300)}"] * 9 + ["hot", "hot", "T1", "", None]
        )

    def items(self) -> list[dict]:
        items = [self.item(position) for position in self.sample(range(1000), 400)]
        return items + self.choices(items, k=40) + items[:1] * 60

    def item(self, position: int) -> dict:
        author = {
            "id": self.choice([*HANDLES, "only scraped"]),
            "user_name": self.choice(HANDLES),
            "name": self.choice(HANDLES),
            "description": self.choice(["", " spaced ", None]),
            "created_at": self.choice(TIMES),
            "followers": self.choice(COUNTS),
            "location": self.choice(LOCATIONS),
        }
        return {
            "id": self.post_id(),
            "subject": self.choice(SUBJECTS),
            "dataset_id": self.choice(DATASETS),
            "item_pos": position,
            "created_at": self.choice(TIMES),
            "text": self.text(),
            "like_count": self.choice(COUNTS),
            "retweet_count": self.choice(COUNTS),
            "author": self.choice([author] * 10 + [{}, None]),
        }

    def archive(self) -> list[tuple]:
        return [self.archived_post(archive_id) for archive_id in self.ids(400)]

    def archived_post(self, archive_id: int) -> tuple:
        # Cluster timestamps around the US daylight saving time gap.
        day = datetime(2024, 3, self.choice([3, 10, 10, 10, 11]), 1)
        geo_fields = (self.choice(DEGREES), self.choice(DEGREES), *self.choice(PLACES))
        return (
            archive_id,
            self.choice(SUBJECTS),
            self.choice([self.time(day, 20, 600)] * 9 + [None]),
            self.post_id(),
            self.text(),
            self.choice(COUNTS),
            self.choice(COUNTS),
            self.choice([*HANDLES, "only archived"]),
            self.choice(HANDLES),
            self.choice(["Ann  "] * 20 + ["😀" * 255, "x" * 256]),
            self.choice(["", "y" * 300, None]),
            self.choice(JOIN_DATES),
            self.choice(COUNTS),
            self.choice(LOCATIONS),
            *self.choice([geo_fields] * 4 + [(None,) * 5]),
            self.choice([0, None]),
        )

    def history(self) -> list[tuple]:
        def generate_fields() -> tuple:
            filler = self.choice(["1.2e+18", "", None])
            state = self.choice(STATES)
            code = self.choice(["OH", "TX", "oh", "", None])
            return (
                filler,
                filler,
                self.text(),
                "1.0",
                "0.0",
                "u",
                "Norway",
                state,
                code,
            )

        return [
            (record_id, self.choice(SUBJECTS), *generate_fields())
            for record_id in self.ids(300)
        ]

    def post_messages(self) -> list[tuple]:
        def generate_payload() -> bytes | None:
            tweet = self.choice([self.text()] * 8 + [42, True])
            payload = post_payload(
                tweet, self.choice(STATES), self.choice(["OH", None])
            )
            duplicate = post_payload(self.copied_text)
            return self.choice(
                [payload, payload, duplicate, self.choice(MALFORMED_PAYLOADS)]
            )

        start = datetime(2024, 4, 14, 23, 30)
        return [
            (
                message_id,
                self.choice(SUBJECTS),
                self.time(start, 7, 600),
                generate_payload(),
            )
            for message_id in self.ids(300)
        ]

    def score_messages(self) -> list[tuple]:
        invalid_fields = [{"sentiment": value} for value in (2, "1", 1.0, True, None)]
        invalid_fields += [{"name": value} for value in (7, ["ada"], None)]
        invalid_fields += [
            {"timestamp": text}
            for text in ("2024-02-30 10:00:00", "2024-03-10T10:00:00")
        ]

        def generate_payload() -> bytes | None:
            day = datetime(2024, 3, self.choice([1, 9, 10, 10, 11, 12, 26]))
            fields = {
                "name": self.choice(SUBJECTS),
                "state": self.choice(STATES),
                "sentiment": self.randrange(2),
                **self.choice([{}] * 40 + invalid_fields),
            }
            payload = score_payload(self.time(day, 9, 1800), **fields)
            return self.choice(
                [payload] * 15 + [payload + b"x", self.choice(MALFORMED_PAYLOADS)]
            )

        return [
            (message_id, None, datetime(2024, 4, 1), generate_payload())
            for message_id in self.ids(700)
        ]

    def model(self, name: str) -> tuple:
        terms = [
            "good",
            "bad",
            "vote",
            "tax",
            "user",
            "url",
            "emojismile",
            "the",
            "leaf",
            "axe",
        ]
        terms += ["not bad", "good good", "vote vote", "user user"]
        nodes: list[dict] = []

        def build_subtree(tree: int, node: int, depth: int) -> None:
            if depth == 0 or self.random() < 0.15:
                nodes.append(
                    {"tree": tree, "node": node, "leaf": self.randint(-4, 4) / 8}
                )
                return
            low, high = 3 * node + 2, 3 * node + 1
            split = {
                "term": self.choice(terms),
                "threshold": self.choice([0.0, 0.0, 0.31, 0.62]),
            }
            nodes.append(
                {"tree": tree, "node": node, "low": low, "high": high, **split}
            )
            build_subtree(tree, low, depth - 1)
            build_subtree(tree, high, depth - 1)

        for tree, depth in ((-1, 0), (0, 3), (4, 5), (9, 4), (70_000, 2)):
            build_subtree(tree, 0, depth)
        self.shuffle(nodes)
        return (
            name,
            [{"term": term, "idf": self.uniform(1, 6)} for term in terms],
            nodes,
        )
