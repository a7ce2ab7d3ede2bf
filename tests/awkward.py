"""Random edge-case data for the input table schemas.

Values come from small pools, so ties, duplicates and boundary values are common. All content is
synthetic, and many request bodies, log lines and team sheets are deliberately malformed.
"""

import base64
import json
import random

from tests.builders import at, make_engagement_payload, match_message, record, make_uuid
from touchline.operators.messages import to_camel_case
from touchline.vocabulary import ENGAGEMENT_TYPES, EVENT_TYPES

DAY = 86_400
LATENCY = "http_request_duration_seconds"
MATCHES = ["m1", "m1", "m1", "m5", "M1", "", " m1", "é😀", "\uffff"]
USERS = ["guest", "guest", "u0", "u4", "u5", "U5", "", "ü"]
MINUTES = [0, 1, 5, 6, 6, 6, 7, 14, 15, 16, 30, 31, 60, 120, 121, 255]
MATCH_EVENT_TYPES = [*EVENT_TYPES, "goal", "goal", "goal", "goal", "Goal", "", "a=1,b"]
ACTION_TYPES = [*ENGAGEMENT_TYPES, "session", "reaction", "REACTION", ""]
DEVICES = ["mobile", "desktop", "tablet", "tv", "unknown", "TV", ""]
METADATA = [
    "{}",
    "",
    "null",
    "[1]",
    '"text"',
    '{"minute":',
    "{'minute':3}",
    '{"minute":45}',
    '{"minute":"45+2","on_target":"yes"}',
    '{"minute":4.0,"distance_meters":1e1}',
    '{"persona":"fan","assist":"Zoë","distance_meters":12.5,"on_target":true}',
    '{"persona":7,"player_in":null,"player_out":"B","distance_meters":30}',
    '{"persona":""}',
    '{"Persona":"x","nested":{"persona":"y","minute":2},"score_home":9223372036854775808}',
    ' { "reason" : "line\\nbreak" , "score_away" : -1 } ',
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "{}",
    "[]",
    "7",
    '"x"',
    "{",
    "{'a':1}",
    '{"a":1,}',
    "nope",
]
INVALID_VALUES = [
    None,
    ...,
    "",
    " ",
    7,
    1.0,
    True,
    [],
    {},
    "7",
    "true",
    "{}",
    2**63,
    -1,
    256,
]
TIMES = [
    "2025-05-31T19:59:00Z",
    "2025-05-31T20:00:00.123456789Z",
    "2025-06-01T01:29:59.9+05:30",
    "2025-05-30T23:59:59.9995-00:00",
    "2025-02-30T00:00:00Z",
    "2025-05-31 20:00:00Z",
    "2025-05-31",
]
TEAM_SHEET_CSVS = [
    None,
    "",
    "\n",
    "Name,Number\n",
    "Name,Number\nAda,7\nBea,7\n\nCy,07\n",
    'Position\nGK\n""\n',
    'Number,Foot,Name\r\n1,left,"Dee, ""D"""\r\n2,,"two\nlines"',
    "Name,Number\nEd,x\n",
    "Name,Number\nFay\n",
    'Name,Number\n"Gil,1\n',
    'Name,Number\nH"al,1\n',
    "Name,Position\n Ivy ,\n,FW",
]


def generate_edge_case_tables(seed, size=300):
    """Generate rows, as dicts, for each of the twelve input tables."""
    generator = _RandomDataGenerator(seed)
    return {
        "match_events": generator.with_repeats(generator.match_event, size),
        "engagement_events": generator.with_repeats(generator.engagement, 3 * size),
        "active_sessions": generator.with_repeats(generator.session, size),
        "api_events": generator.with_repeats(generator.api_event, size),
        "match_requests": [
            generator.request(n, generator.match_message()) for n in range(size)
        ],
        "engagement_requests": [
            generator.request(n, generator.batch()) for n in range(size)
        ],
        "topic_records": [generator.record(n) for n in range(2 * size)],
        "consumer_flushes": [generator.flush(n, 2 * size) for n in range(size // 3)],
        "service_logs": [generator.log_line(n) for n in range(size)],
        "sender_calls": [generator.call(n) for n in range(size // 10)],
        "roster_files": [generator.roster(n) for n in range(size // 5)],
        "metric_samples": generator.samples(),
    }


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def with_repeats(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows, k=count // 4) + [rows[0]] * 10
        return self.sample(rows, len(rows))

    def time(self):
        anchor = self.pick(
            0, 0, 0, -300, -3600, -7200, -72_000, -7 * DAY, -30 * DAY, -90 * DAY
        )
        offset = self.pick(-120, -61, 0, 0, 30, 59, 120, 150)
        return at(anchor + offset + self.pick(0, 0, 0, -0.001, 0.001, 0.999))

    def screen(self):
        return {
            "device_type": self.choice(DEVICES),
            "platform": self.pick("ios", "web", ""),
            "country_code": self.pick("BR", ""),
        }

    def viewer(self):
        return {
            "match_id": self.choice([*MATCHES, "unplayed"]),
            "user_id": self.choice(USERS),
            "session_id": self.pick("s", ""),
            **self.screen(),
        }

    def match_event(self):
        team_id = self.pick(1, 1, 2, 2, 0, 255)
        return {
            "event_id": make_uuid(self.randrange(60)),
            "match_id": self.choice([*MATCHES, "unwatched"]),
            "event_type": self.choice(MATCH_EVENT_TYPES),
            "team_id": team_id,
            "player_id": self.pick(
                "", "player_2_1", *(f"player_{team_id}_{n}" for n in ("1", "7", "07"))
            ),
            "game_minute": self.choice(MINUTES),
            "metadata": self.choice(METADATA),
            "ts": self.time(),
        }

    def engagement(self):
        return {
            "event_id": make_uuid(self.randrange(700)),
            **self.viewer(),
            "engagement_type": self.choice(ACTION_TYPES),
            "engagement_subtype": self.pick(
                "join", "leave", "leave", "reconnect", "cheer", ""
            ),
            "related_game_event_id": self.pick(None, make_uuid(self.randrange(70))),
            "game_minute": self.choice(MINUTES),
            "content": self.pick("", "2-1", "12", 'say "hi"\n😀\u2028', "\\"),
            "metadata": self.choice(METADATA),
            "ts": self.time(),
        }

    def session(self):
        start = self.pick(0, 0, -72_000, -72_300)

        def random_timestamp():
            return at(start + self.pick(-600, -300, -299.999, -60, 0, 0.001, 90))

        return {
            **self.viewer(),
            "joined_at": random_timestamp(),
            "last_heartbeat": random_timestamp(),
            "left_at": self.pick(None, random_timestamp()),
            "total_watch_time_seconds": self.pick(0, 1, 60, 70_000, 2**33),
            "engagement_count": self.pick(0, 3),
        }

    def api_event(self):
        return {
            "event_id": make_uuid(self.randrange(20)),
            "ts": self.time().replace(microsecond=0),
            "endpoint": self.pick(
                "/api/events", "/api/events", "/api/engagements", "", "/é", "/A"
            ),
            "method": self.pick("POST", "POST", "GET", ""),
            "status_code": self.pick(
                101, 200, 202, 202, 202, 299, 300, 399, 400, 499, 500, 999
            ),
            "response_time_ms": self.pick(
                0, 5, 6, 250, 10_000, 10_001, 65_535, 65_536, 2**32
            ),
            "request_size_bytes": self.pick(0, 2**40),
            "response_size_bytes": self.randrange(9),
        }

    def spelled_id(self):
        uuid = make_uuid(self.randrange(90))
        invalid_id = self.pick(
            uuid[1:],
            f" {uuid}",
            f"{uuid}\n",
            f"{{{uuid}",
            f"{{{uuid.replace('-', '')}}}",
        )
        valid_ids = (
            uuid.upper(),
            uuid.replace("-", ""),
            f"{{{uuid}}}",
            f"urn:uuid:{uuid}",
        )
        return self.pick(*[uuid] * 6, *valid_ids, invalid_id)

    def spoiled(self, message):
        if self.random() < 0.3:
            message[self.choice([*message, "extra"])] = self.choice(INVALID_VALUES)
        return {name: value for name, value in message.items() if value is not ...}

    def match_message(self):
        return self.spoiled(
            match_message(
                eventId=self.spelled_id(),
                matchId=self.choice(MATCHES),
                eventType=self.choice(MATCH_EVENT_TYPES),
                timestamp=self.choice(TIMES),
                teamId=self.pick(1, 1, 2, 2, 0, 255, 256),
                metadata={
                    "minute": self.pick(0, 45, 255, 256, -1, 300.0, "9", None),
                    "note": "é\n",
                },
            )
        )

    def element(self):
        return self.spoiled(
            make_engagement_payload(
                event_id=self.spelled_id(),
                **(self.viewer() | {"session_id": self.pick("s", "s", "s", " ", "")}),
                engagement_type=self.choice(ACTION_TYPES),
                related_game_event_id=self.pick(None, "", self.spelled_id()),
                game_minute=self.choice(MINUTES),
                content=self.pick("", "1", "{not json", "😀"),
                metadata=self.pick({}, {"persona": "fan", "deep": [1.5, None]}),
                timestamp=self.choice(TIMES),
            )
        )

    def batch(self):
        events = [self.element() for _ in range(self.randrange(5))]
        return self.spoiled(
            {"events": events + self.pick([], [], [], events[:1], [None], [3])}
        )

    def text(self, message):
        return (
            self.choice(MALFORMED_BODIES)
            if self.random() < 0.1
            else json.dumps(message)
        )

    def request(self, request_id, message):
        return {
            "request_id": request_id,
            "received_at": self.time(),
            "body": self.text(message),
        }

    def record(self, offset):
        topic = self.pick(
            "events", "events", "engagements", "engagements", "retry", "dead", "other"
        )
        message = self.match_message()
        if topic == "engagements":
            message = {
                to_camel_case(name): value for name, value in self.element().items()
            }
        elif topic == "dead":
            message = self.spoiled({"event": message, "reason": "gone"})
        retry_counts = self.choices(
            [None, b"", b"\x00", b"\x02", b"\x03x", b"1", b"\xff"], k=2
        )
        headers = [
            {
                "key": self.pick("retry_count", "retry_count", "Retry_Count"),
                "value": None if count is None else base64.b64encode(count).decode(),
            }
            for count in retry_counts
        ]
        body = self.text(message)
        return record(
            offset,
            (
                b"\xff\xfe\x00"
                if self.random() < 0.02
                else None if body is None else body.encode()
            ),
            topic=topic,
            partition_id=self.pick(0, 7),
            ts=self.time(),
            record_key=self.pick(None, b"\x80key"),
            headers=self.pick(None, "[]", json.dumps(headers), json.dumps(headers)),
        )

    def flush(self, flush_id, num_offsets):
        first_offset = self.randrange(num_offsets)
        return {
            "flush_id": flush_id,
            "topic": self.pick("events", "engagements", "retry", "gone"),
            "partition_id": self.pick(0, 7, 8),
            "first_offset": first_offset,
            "last_offset": first_offset + self.pick(-2, 0, 1, 63, 64, 200),
            "flushed_at": self.time(),
            "outcome": self.pick("success", "error", "error", "ERROR"),
            "duration_ms": self.pick(0, 10, 11, 20_000),
        }

    def log_line(self, index):
        log_entry = self.spoiled(
            {
                "time": self.choice(TIMES),
                "msg": self.pick(*["request completed"] * 5, "Request completed"),
                "method": "GET",
                "path": self.pick("/", " /é"),
                "remote_addr": "192.0.2.1:80",
                "status": self.pick(99, 100, 200, 200, 999, 1000),
                "duration": self.pick(-1, 0, 999_999, 1_000_000, 2**62 + 1),
            }
        )
        return {"line_id": index - 5, "instance": "api", "line": self.text(log_entry)}

    def call(self, call_id):
        return {
            "call_id": call_id,
            "match_id": self.choice([*MATCHES, "unsent"]),
            "endpoint": self.pick("/api/events", "/api/engagements", "/other"),
            "event_count": self.pick(0, 5, 2**31 - 1),
            "status_code": self.pick(None, None, 200, 202, 204, 500),
            "latency_ms": self.pick(None, 1.5, 40.0),
        }

    def roster(self, file_id):
        return {
            "file_id": file_id,
            "match_id": self.choice(MATCHES),
            "team_id": self.pick(1, 2),
            "csv_text": self.choice(TEAM_SHEET_CSVS),
        }

    def samples(self):
        requests = [
            ("/api/a", "200"),
            ("/api/a", "503"),
            ("/api/b", "5000"),
            ("/up", "404"),
        ]
        bucket_bounds = ["0.1", "1", "1.0", "2.5e1", "+Inf", "junk"]
        series = [
            *(("http_requests_total", {"path": p, "status": s}) for p, s in requests),
            *(
                (f"{LATENCY}_bucket", {"path": "/api/a", "le": bound})
                for bound in bucket_bounds
            ),
            (f"{LATENCY}_bucket", {"path": "/api/b", "le": "+Inf"}),
            (f"{LATENCY}_bucket", {"path": "/api/c", "le": "1"}),
            *(("message_size_bytes_bucket", {"le": bound}) for bound in bucket_bounds),
            *((f"{LATENCY}_{suffix}", {"path": "/é"}) for suffix in ("sum", "count")),
            *((f"message_size_bytes_{suffix}", {}) for suffix in ("sum", "count")),
            ("events_ingested_total", {"event_type": "goal"}),
            ("proxy_tls_certs_not_after", {"cn": "site.invalid"}),
            *(
                (name, {})
                for name in ("events_ingested_total", "messages_produced_total", "up")
            ),
            *(
                (name, {})
                for name in ("produce_errors_total", "proxy_open_connections")
            ),
        ]
        rows = [
            row
            for metric, labels in series
            for instance in ("a", "b")
            for row in self.scrapes(
                metric, labels | {"job": "api", "instance": instance}
            )
        ]
        return self.sample(rows, len(rows))

    def scrapes(self, metric, labels):
        value = self.pick(0.0, 1.0, -3.0, 500.0)
        # Cover windows that span midnight, span an hour boundary, and end just after NOW.
        for start in (-72_400, -3900, -500):
            offset_seconds = start + self.pick(0, 0, 7.25, 100)
            while offset_seconds < start + 560:
                shuffled_labels = dict(self.sample(list(labels.items()), len(labels)))
                yield {
                    "metric": metric,
                    "labels": json.dumps(shuffled_labels),
                    "ts": at(offset_seconds),
                    "sample_value": self.pick(
                        *[value] * 20, float("nan"), float("-inf")
                    ),
                }
                offset_seconds += self.pick(
                    15, 15, 15, 15, 15, 15, 0.25, 14.75, 30, 60, 125
                )
                value = self.pick(
                    value, value, *[value + self.randrange(40)] * 9, 0.0, 1.0
                )
