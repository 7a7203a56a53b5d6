"""Seeded random generator for input tables with many edge-case values.

All data, including the corrupted JSON, is synthetic. IDs and timestamps have low cardinality,
so that resent records, ties and overlaps are common.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from tests import builders
from waybill.schemas import KNOWN_STATUSES

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "é", "￮", "😀"]
_INVALID_TIMESTAMPS = [
    "",
    "  ",
    "n/a",
    "31/02/2026 10:15",
    "2026-02-30T08:00:00",
    "10:15",
]
_RUN_DATES = [dt.date(2026, 2, day) for day in (1, 2, 3, 5, 9, 10, 18)]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        ids = [f"D{number}" for number in range(500)] + _EDGE_CASE_IDS
        events = [self._event() | {"event_id": f"E{number}"} for number in range(900)]
        runs = {day: self._run() for day in _RUN_DATES}
        runs[_RUN_DATES[2]] |= {"deliveries": [], "delivery_events": []}
        runs[_RUN_DATES[3]]["vehicles"] = []
        out_of_order_runs = dict(self._random.sample(list(runs.items()), len(runs)))
        tables = builders.received(out_of_order_runs) | {
            "staged_deliveries": [
                self._delivery() | {"delivery_id": delivery_id} for delivery_id in ids
            ],
            "staged_events": [
                event for event in events if event["delivery_id"] is not None
            ],
        }
        return {name: self._with_copies(rows) for name, rows in tables.items()} | {
            "raw_files": self._raw_files(),
            "source_pages": self._source_pages(),
        }

    def _pick(self, *options):
        return self._random.choice(options)

    def _mostly(self, default, *alternatives, share: float = 0.1):
        return self._pick(*alternatives) if self._random.random() < share else default

    def _id(self, prefix: str, count: int) -> str | None:
        number = self._mostly(self._random.randrange(count), 0, share=0.3)
        return self._mostly(f"{prefix}{number}", None, None, *_EDGE_CASE_IDS)

    def _time(self) -> dt.datetime:
        default_day = dt.date(2025, 12, 27) + dt.timedelta(
            self._pick(0, 1, 2, 4, 5, 6, 23, 37, 39)
        )
        day = self._mostly(default_day, dt.date(2024, 2, 29), share=0.01)
        return builders.at(
            self._pick(0, 0, 30, 60, 180, 181, 300, 959) + self._fraction(), day
        )

    def _fraction(self) -> float:
        return self._pick(0, 0, 0, 0.4, 0.999999, 1) / 60

    def _status(self) -> str | None:
        valid_status = self._mostly(self._pick(*KNOWN_STATUSES), "DELIVERED", share=0.3)
        return self._mostly(
            valid_status,
            None,
            "",
            "LOST",
            " failed ",
            "Delivered",
            "\tFAILED",
            share=0.2,
        )

    def _delivery(self) -> dict:
        start = self._time()

        def offset_from_start(*minutes: float) -> dt.datetime | None:
            offset = dt.timedelta(minutes=self._pick(*minutes) + self._fraction())
            return self._mostly(start + offset, None)

        return {
            "delivery_id": self._id("D", 40),
            "driver_id": self._id("R", 8),
            "vehicle_id": self._id("V", 8),
            "pickup_location_id": self._id("L", 12),
            "delivery_location_id": self._id("L", 12),
            "scheduled_pickup_time": self._mostly(start, None),
            "actual_pickup_time": offset_from_start(0, -5, 8, 30),
            "scheduled_delivery_time": offset_from_start(60, 60, 60, 0, 30, 5000),
            "actual_delivery_time": offset_from_start(60, 75, 76, -10, 0, 300, 2000),
            "delivery_status": self._status(),
            "delivery_attempts": self._pick(1, 1, 2, 3, 0, -1, None),
            "distance_km": self._pick(
                9.99, 10.0, 1.005, 24.5, 25.0, 50.0, 0.0, -3.5, 700.0, None
            ),
        }

    def _event(self) -> dict:
        return {
            "event_id": self._id(self._pick("E", "new E"), 60),
            "delivery_id": self._id("D", 40),
            "event_timestamp": self._mostly(self._time(), None),
            "event_type": self._mostly("STATUS_CHANGE", "RESCAN", "rescan", None),
            "location_id": self._id("L", 14),
            "status": self._status(),
        }

    def _members(
        self, key: str, prefix: str, count: int, **column_values: list
    ) -> list[dict]:
        ids = [
            f"{prefix}{number}"
            for number in range(count)
            if self._random.random() < 0.95
        ]
        ids += [self._id(prefix, count) for _ in range(4)] + [None, "", "😀"]
        return [
            {key: member_id}
            | {
                name: self._mostly(
                    random.Random(f"{member_id}{name}").choice(values), *values
                )
                for name, values in column_values.items()
            }
            for member_id in ids
        ]

    def _as_sent(self, record: dict) -> dict:
        def to_raw_value(value: object) -> object:
            if isinstance(value, dt.datetime):
                text = value.isoformat(self._pick("T", " "))
                utc_offset = self._pick("", "", "Z", "+02:00", "-09:30")
                return self._mostly(text + utc_offset, *_INVALID_TIMESTAMPS)
            if isinstance(value, int | float):
                return self._mostly(value, "two", "12,5", "7 km", "", "+2", "7d")
            return value

        return {name: to_raw_value(value) for name, value in record.items()}

    def _run(self) -> dict[str, list[dict]]:
        hire_dates = [
            "2020-01-01",
            "2025-12-01",
            "2025-07-01",
            "2026-01-01",
            "2025-02-30",
            "n/a",
            None,
        ]
        return {
            "drivers": self._members(
                "driver_id",
                "R",
                8,
                name=["Zoë Ünal", "O'Neil", 'say "hi"\n', None],
                hire_date=hire_dates,
                region=["North", "North", "north ", None],
            ),
            "vehicles": self._members(
                "vehicle_id",
                "V",
                8,
                type=["van", "VAN", None],
                capacity_kg=[0, 50, None],
            ),
            "locations": self._members(
                "location_id",
                "L",
                12,
                city=["Åby", "", None],
                zone=["Zone-A", "Zone-B", "zone-a", "", None],
                latitude=[50.0, 50.1, 50.2, 50.3, -90.0, 91.0, None],
                longitude=[8.0, 8.1, 8.2, 8.3, 180.0, -181.0],
            ),
            "deliveries": [
                self._as_sent(self._delivery()) for _ in range(self._pick(10, 50, 50))
            ],
            "delivery_events": [self._as_sent(self._event()) for _ in range(80)],
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        return self._random.sample(rows, len(rows))

    def _drifted_run(self) -> dict[str, list[dict]]:
        def apply_schema_drift(record: dict) -> dict:
            extra_field = {
                "note": self._pick(
                    "x" * 300, [1, {"a": None}], {"b": []}, True, 1.5, None
                )
            }
            title_cased = {name.title(): value for name, value in record.items()}
            truncated = dict(list(record.items())[:-1])
            return self._mostly(
                record,
                record | extra_field,
                title_cased,
                truncated | title_cased,
                truncated,
                {},
            )

        return {
            name: list(map(apply_schema_drift, records))
            for name, records in self._run().items()
        }

    def _broken(self, text: str, **replacements: list) -> str | None:
        document = json.loads(text)
        field = self._pick(*replacements)
        without_field = {key: value for key, value in document.items() if key != field}
        mutated = json.dumps(without_field | {field: self._pick(*replacements[field])})
        unparsable = self._pick(
            None, "", " ", text[:-1], text + "x", text + text, "{'a': 1}"
        )
        non_object = self._pick(f"[{text}]", "[]", "null", "7", '"text"')
        return self._pick(
            mutated, mutated, mutated, json.dumps(without_field), unparsable, non_object
        )

    def _raw_files(self) -> list[dict]:
        def corrupt_envelope(body: str) -> str | None:
            count = json.loads(body)["record_count"]
            return self._broken(
                body,
                entity=["Drivers", None, 5],
                extraction_date=["2026-2-1", "2026-02-01T00:00:00"],
                records=[[], {}, "[]", None],
                record_count=[0, str(count), float(count), count + 0.5, True],
            )

        def reformat_json(body: str) -> str:
            return json.dumps(
                json.loads(body), indent=1, sort_keys=True, ensure_ascii=False
            )

        batches = []
        for depot in ["north", "North", "a b", "é=1", ".."]:
            for day in _RUN_DATES[:4]:
                valid = builders.envelopes(depot, day, self._drifted_run())
                alternate = builders.envelopes(depot, day, self._drifted_run())
                sampled_paths = self._random.sample(sorted(valid), self._pick(1, 2, 5))
                corrupted = {
                    path: corrupt_envelope(valid[path]) for path in sampled_paths
                }
                resent = {
                    path: self._pick(alternate[path], reformat_json(valid[path]))
                    for path in sampled_paths
                }
                passing_batches = self._pick(
                    [valid], [valid, resent], [valid, resent], [corrupted, valid]
                )
                batches += self._mostly(
                    passing_batches, [valid, corrupted], [corrupted], share=0.5
                )
        body = builders.make_envelope(
            "drivers", _RUN_DATES[0], [{"driver_id": "stray"}]
        )
        path = builders.envelope_path("north", _RUN_DATES[0], "drivers")
        invalid_paths = [
            f"{path}.tmp",
            f"x/{path}",
            path.replace("02-01", "02-30"),
            "north/raw/_SUCCESS",
        ]
        return builders.landed(
            *batches, dict.fromkeys(invalid_paths, body), {invalid_paths[0]: body}
        )

    def _source_pages(self) -> list[dict]:
        def simulate_responses(page: dict) -> list[dict]:
            body = json.loads(page["body"])
            failed = page | {"http_status": self._pick(503, None), "body": "try later"}
            corrupted_body = self._broken(
                page["body"], items=[{}, None], total_pages=["1", 1.5, None, True]
            )
            corrupted = page | {"body": corrupted_body}
            last_page = page | {
                "body": json.dumps(body | {"total_pages": self._pick(0, 1)})
            }
            empty_page = page | {"body": json.dumps(body | {"items": []})}
            out_of_range = corrupted | {"page": page["page"] + 50}
            recoverable = [
                [failed, page],
                [page, failed],
                [corrupted, page],
                [page, out_of_range],
            ]
            return self._mostly(
                [page],
                *recoverable,
                [],
                [failed],
                [page, corrupted],
                [last_page],
                [empty_page],
            )

        runs = [
            (depot, day)
            for depot in ["north", "a/b", "..", ""]
            for day in _RUN_DATES[:4]
        ]
        pages = [
            page
            for run in runs
            for page in builders.pages(*run, self._drifted_run(), 15)
        ]
        return builders.make_source_pages(
            response for page in pages for response in simulate_responses(page)
        )
