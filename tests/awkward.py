"""Generate small random tables that cover the edge cases the schemas allow.

All data is synthetic, including the deliberately malformed page bodies. The data is skewed: each
table has a hot key, and each feed a duplicated row, that accounts for about a third of its rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

NAN, INF = float("nan"), float("inf")

CLIENT_IDS = [-(2**63), -7, 0, *range(1, 30), 2**63 - 1]
PROJECT_IDS = [-(2**63), -7, 0, *range(1, 70), 2**53 + 1, 2**63 - 1]
NEW_PROJECT_IDS = list(range(900, 908))
NAMES = [
    None,
    "",
    "  ",
    "\t",
    "Acme",
    "acme",
    " ACME  ",
    "Acme  Works",
    "acme works",
    'Say "hi"\\',
    "Cedar/Co",
    "two\nlines",
    "Élan",
    "élan",
    "ｚenith",
    "🌿 Fern",
    "null",
    "x" * 40_000,
]
HOURS = [
    None,
    NAN,
    INF,
    0.0,
    -0.0,
    -0.5,
    0.25,
    0.75,
    1 / 3,
    1.5,
    8.0,
    24.0,
    24.01,
    -30.0,
]
RATES = [None, None, NAN, -INF, 0.0, 0.01, 0.25, 20.06, 99.99, 1234567.89]
# Timestamps around daylight saving transitions, a year boundary and the Unix epoch.
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
]
DAYS = [
    None,
    date(1969, 12, 31),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
]
DAYS += [date(2024, month, day) for month in range(7, 12) for day in (1, 30)]
FLAGS = [True, False, None]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(random.Random(seed)).tables()


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng
        self.pick = rng.choice

    def tables(self) -> dict[str, list[dict]]:
        client_records = [self.client_record(index) for index in range(60)]
        project_records = [self.project_record(index) for index in range(130)]
        entries = [self.entry() for _ in range(400)]
        entries += [entries[0]] * 150 + entries[:20]
        return {
            "src_clients": [self.client(source_id) for source_id in CLIENT_IDS],
            "src_projects": [
                self.stored_project(source_id) for source_id in PROJECT_IDS
            ],
            "time_entries": [
                {"id": 3 * n - 30, **entry} for n, entry in enumerate(entries)
            ],
            "entry_changes": self.feed("entry_id", list(range(-33, 60)), self.entry),
            "project_changes": self.feed(
                "project_id", PROJECT_IDS[:20] + NEW_PROJECT_IDS[:-1], self.project
            ),
            "dest_clients": client_records,
            "dest_projects": project_records,
            "dest_pages": self.fetches(client_records, project_records),
            "write_calls": self.with_copies([self.call(index) for index in range(150)]),
            "store_replies": self.replies(client_records, project_records),
        }

    def skewed(self, values: list):
        return values[3] if self.dice.random() < 1 / 3 else self.pick(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + [rows[5]] * (len(rows) // 2) + self.dice.sample(rows, 15)
        )
        return self.dice.sample(with_duplicates, len(with_duplicates))

    def name(self) -> str | None:
        return (
            self.pick(NAMES)
            if self.dice.random() < 0.5
            else f"Name {self.dice.randrange(60)}"
        )

    def key(self, ids: list[int]) -> str | None:
        text = str(self.skewed([*ids, 404]))
        mistyped = [
            f"00{text}",
            f" {text} ",
            f"{text}.0",
            f"+{text}",
            f"{text}\n",
            f"{text}.00",
        ]
        invalid = [None, None, "", ".0", "-0", "TBD", "٧", "9" * 24, str(2**63)]
        return text if self.dice.random() < 0.7 else self.pick(mistyped + invalid)

    def link(self) -> str | None:
        return self.skewed(
            [None, "gone", "RECC1", *(f"recC{index}" for index in range(60))]
        )

    def client(self, source_id: int) -> dict:
        return {"id": source_id, "name": self.name(), "is_active": self.pick(FLAGS)}

    def project(self) -> dict:
        return {
            "name": self.pick(["Acme", None]),
            "is_active": self.pick([True, True, None]),
            "client_id": self.skewed([*CLIENT_IDS[:7], None, 404]),
            "created_at": self.pick([None, *TIMES]),
        }

    def stored_project(self, source_id: int) -> dict:
        return {
            **self.project(),
            **self.client(source_id),
            "client_id": self.skewed([*CLIENT_IDS, None, None, 404, 404]),
            "is_billable": self.pick(FLAGS),
            "budget_hours": self.pick(
                [None, NAN, INF, -1.0, 0.0, 1e-12, 1.5, 24.0, 1e300]
            ),
        }

    def entry(self) -> dict:
        return {
            "project_id": self.skewed(
                [*PROJECT_IDS[:50], *NEW_PROJECT_IDS, None, None]
            ),
            "hours": self.pick(HOURS),
            "cost_rate": self.pick(RATES),
            "billable_rate": self.pick(RATES),
            "user_id": self.skewed([None, *range(12)]),
            "task": self.pick([None, "", "Design", "design"]),
            "spent_date": self.pick(DAYS),
            "billable": self.pick(FLAGS),
            "notes": self.pick(NAMES),
            "created_at": self.pick([None, *TIMES]),
        }

    def feed(self, key_column: str, ids: list[int], make_row) -> list[dict]:
        changes = []
        for index in range(160):
            changed_at = self.pick(TIMES[:2]) + timedelta(days=self.dice.randrange(4))
            delay = timedelta(seconds=self.pick([-0.5, 0, 0.5, 3600, 2 * 86400]))
            is_deleted = self.dice.random() < 0.2
            row = {} if is_deleted and index % 2 else make_row()
            metadata = {"change_id": 7 * index - 20, key_column: self.skewed(ids)}
            metadata |= {"changed_at": changed_at, "loaded_at": changed_at + delay}
            changes.append({**row, **metadata, "is_deleted": is_deleted})
        return self.with_copies(changes)

    def record(self, record_id: str) -> dict:
        return {
            "record_id": record_id,
            "scan_pos": self.dice.randrange(-50, 400),
            "in_view": self.dice.random() < 0.85,
            "is_active": self.pick(FLAGS),
            "notes": self.pick([None, None, "", "keep", "also keep"]),
        }

    def client_record(self, index: int) -> dict:
        key = self.key(CLIENT_IDS)
        return {**self.record(f"recC{index}"), "client_id": key, "name": self.name()}

    def project_record(self, index: int) -> dict:
        totals = [None, NAN, INF, 0.0, -0.0, 0.005, 15.05]
        return {
            **self.record(f"recP{index}"),
            "project_id": self.key(PROJECT_IDS),
            "client_id": self.key(CLIENT_IDS),
            "project_name": self.name(),
            "client_record_id": self.link(),
            "total_cost": self.pick(totals),
            "total_billing": self.pick(totals),
        }

    def served(self, record: dict) -> dict | int | None:
        fields = {
            "client_id": self.pick([record["client_id"]] * 4 + [self.pick(CLIENT_IDS)]),
            "project_id": self.pick(
                [record.get("project_id")] * 4 + [self.pick(PROJECT_IDS)]
            ),
            "Name": record.get("name"),
            "Project Name": record.get("project_name"),
            "Client Name": self.pick(
                [[record.get("client_record_id")]] * 3 + [[], ["a", "b"]]
            ),
            "Is Active?": record["is_active"],
            "total_cost": self.pick([None, "n/a", "12.5", "NaN", True, 0, 15.05, 1e-7]),
            "total_billing": self.pick([None, 15.05, [1], {"amount": 1}]),
            "Notes": record["notes"],
            "Colour": {"nested": ["unknown"]},
        }
        non_null = {
            label: value for label, value in fields.items() if value is not None
        }
        payload = {
            "id": record["record_id"],
            "fields": self.pick([non_null] * 8 + [fields, {}]),
        }
        malformed = [
            None,
            7,
            {"fields": non_null},
            {"id": "recNew"},
            json.dumps(payload),
        ]
        return payload if self.dice.random() < 0.9 else self.pick(malformed)

    def fetches(
        self, client_records: list[dict], project_records: list[dict]
    ) -> list[dict]:
        fetches = []
        stores = {
            "clients": client_records,
            "projects": project_records,
            "tasks": client_records,
        }
        for entity, records in stores.items():
            for page_no in [-1, 0, 2, 3, 5, 8, 13, 2**40]:
                page = {"entity": entity, "page_no": page_no, "fetched_at": TIMES[0]}
                for _ in range(20 if page_no == 2 else self.pick([1, 1, 2])):
                    sample = self.dice.choices(records, k=self.pick([0, 6, 15, 15]))
                    body = {"records": [self.served(record) for record in sample]}
                    body |= self.pick(
                        [{}, *({"offset": t} for t in (None, "t3", "t5", "t99"))]
                    )
                    # Only the entity that is not synced may have a broken pagination chain.
                    if entity != "tasks" and body.get("offset") == "t99":
                        body["offset"] = "t3"
                    body_json = json.dumps(body, ensure_ascii=self.pick([True, False]))
                    page["page_token"] = self.pick([None, f"t{page_no}", f"t{page_no}"])
                    if entity != "tasks" and page_no in (3, 5):
                        page["page_token"] = f"t{page_no}"
                    fetches.append({**page, "http_status": 200, "body": body_json})
                    fetches.append({**page, **self.bad_reply(body_json)})
        fetches.append({"entity": "tasks", "page_no": 99, "fetched_at": TIMES[0]})
        self.dice.shuffle(fetches)
        return [{"fetch_id": index, **fetch} for index, fetch in enumerate(fetches)]

    def replies(
        self, client_records: list[dict], project_records: list[dict]
    ) -> list[dict]:
        """Generate complete, broken and cyclic page chains, reusing tokens across segments."""
        responses = []
        stores = {
            "clients": client_records,
            "projects": project_records,
            "tasks": client_records,
        }
        lengths = {-3: 1, 0: 2, 1: 40, 4: 5, 5: 3, 6: 8, 7: 4, 2**40: 9}
        for (entity, records), (segment_no, length) in product(
            stores.items(), lengths.items()
        ):
            tokens = [None, "", "t", "T", " t", *map(str, range(40))][:length]
            last_offset = self.pick(
                [None, None, "unknown", tokens[-1], self.pick(tokens)]
            )
            links = list(zip(tokens, [*tokens[1:], last_offset]))
            links += [("stray", self.pick([*tokens, "nowhere"])), ("loop", "loop")]
            for token, offset in links[segment_no == 5 :]:
                page = {"entity": entity, "stretch_no": segment_no, "page_token": token}
                for _ in range(self.pick([1, 1, 2])):
                    sample = self.dice.choices(records, k=self.pick([0, 1, 3]))
                    body = {
                        "records": [self.served(record) for record in sample],
                        "offset": offset,
                    }
                    responses.append({**page, **self.bad_reply(json.dumps(body))})
                    if (segment_no, token) != (6, "T"):
                        responses.append(
                            {**page, "http_status": 200, "body": json.dumps(body)}
                        )
        self.dice.shuffle(responses)
        return [
            {"fetch_id": index, **response} for index, response in enumerate(responses)
        ]

    def bad_reply(self, valid: str) -> dict:
        bodies = [
            None,
            "",
            "null",
            "<html>",
            valid[:-1],
            valid[: len(valid) // 2],
            valid + "}",
        ]
        bodies += [
            f"[{valid}]",
            '{"records": {}}',
            '{"records": null}',
            "{'records': []}",
        ]
        responses = [(200, body) for body in bodies] + [(None, valid), (429, valid)]
        return dict(zip(("http_status", "body"), self.pick(responses)))

    def call(self, index: int) -> dict:
        offset = self.pick(
            [200_000 * self.dice.randrange(12)] * 3 + [999_999, 1, 30_000_000]
        )
        keys = [self.key(PROJECT_IDS[:25]) for _ in range(self.pick([0, 1, 3, 10]))]
        return {
            "call_id": index * 37 % 151,
            "run_id": self.pick([1, 1, 2, 3]),
            "entity": self.pick(["clients", "projects", "projects", "tasks"]),
            "write_kind": self.pick(["update", "create", "create", "delete"]),
            "batch_no": index,
            "sent_at": self.pick([TIMES[0], TIMES[1], TIMES[-1]])
            + timedelta(microseconds=offset),
            "latency_ms": self.pick([None, 0, 30, 2**31 - 1]),
            "http_status": self.pick([200, 200, 200, 429, 503, None]),
            "record_keys": keys,
        }
