"""Generators for small landed tables with many edge cases.

All names, addresses and corrupted values are synthetic. Values are sampled with a fixed seed
from a few typical values and many edge cases. Key collisions are intentional.
"""

import base64
import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.sources.landed import CUSTOMER_FIELDS, SCHEMAS

BLANKS = ["", " ", "\u3000\t", "\x85"]
DATES = [
    "2025-04-01",
    "2025-04-30",
    "2025-03-31",
    "2025-04-14",
    "2025-04-15",
    "2024-02-29",
]
EDGE_CASE_DATES = [
    "2025-02-29",
    "2025-4-7",
    "0000-01-01",
    "20250401",
    "2025-04",
    "２０２５-04-01",
    "1500-03-01",
]
TIMES = [
    "2025-04-01T10:00:00Z",
    "2025-04-01 12:00:00+02:00",
    "2025-04-03T23:30-01:00",
    *DATES[:2],
]
EDGE_CASE_TIMES = (
    EDGE_CASE_DATES
    + [
        f"2025-04-01{time}"
        for time in (
            *(
                "T10",
                "T10Z",
                "T10+18:00",
                "T10:15-18:01",
                "T24:00:00Z",
                "T10:60",
                "T10:15:60Z",
                "Z",
            ),
            *(
                "T10:15:00.1234567891Z",
                "T10:15:00.",
                "T10:15:00+01:60",
                "t10:15:00z",
                "T10:15:00+0100",
            ),
        )
    ]
    + ["1969-12-31T23:59:59.5Z"]
)
NUMBERS = [
    "5",
    "5.00",
    "0.125",
    "12.34",
    "2.6749999999999998",
    "0.0049999999999999999999",
]
EDGE_CASE_NUMBERS = [
    *(
        ".5",
        "5.",
        "+.5e1",
        "0e99",
        "-0.0",
        "-1e-400",
        "1e400",
        "-0.005",
        "1E2",
        "9999999999.995",
    ),
    *(
        "9999999999999999.995",
        "123456789012345678901234.565",
        "3e26",
        "NaN",
        "1.5d",
        "1_0",
        ".",
    ),
    *("e5", "١٢", "--3", "0x1F", "1e", "-7"),
]
JSON_NUMBERS = NUMBERS + [
    "-3",
    "-0",
    "1e2",
    "100",
    "1.005e0",
    "99999999999",
    "1e30",
    "2e23",
    "0",
]
EDGE_CASE_JSON = [
    '[{"a":1,"A":{"😀":2,"\\uffff":3}},{"a":"x","B":[1.5,-2,1e400]}]',
    *(
        "null",
        "true",
        "0",
        "7",
        "-7",
        "7.0",
        "12345678901234567890",
        '""',
        '" "',
        '"7"',
        "[]",
    ),
    *(
        '{"a":1,"b":[1e2]}',
        '{"b": [100], "a": 1.0}',
        '["5", 5]',
        '"x\\u00a0"',
        '"İΣ \\"q\\"\\n"',
    ),
]
EMAILS = [f"user{number}@mail.example" for number in range(25)]
EDGE_CASE_EMAILS = [
    *(
        "USER1@Mail.Example",
        "a@b",
        "a@.b",
        "a@b.",
        "a@..b",
        "@a.b",
        "a@",
        "a@@b.cd",
        "a b@c.de",
    ),
    *("a\u2003b@c.de", "a\x1fb@c.de", "ΟΔΟΣ@x.example", "plain", 'q"x,y@z.example'),
]
EDGE_CASE_TEXTS = [
    "\\N",
    "\\",
    '"',
    "a,b",
    "a\r\nb",
    "a\rb",
    "\n",
    "#1",
    "\ufeffx",
    "😀",
    "\uffff",
    "a\0b",
]
HEADER = "customer_id,email,country,consent,updated_at"


class EdgeCaseDataBuilder:
    """Generates test rows. Each table's generator method is named after the table."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, typical, edge_cases=(), odds=0.12):
        return self.random.choice(
            list(edge_cases if edge_cases and self.random.random() < odds else typical)
        )

    def text(self, typical, edge_cases=(), odds=0.07):
        value = self.pick(typical, [*edge_cases, *BLANKS], odds)
        return self.pick([value], [f"\u2003{value}\t", f" {value}\xa0\n"], 0.1)

    def field(self, typical, edge_cases=(), odds=0.07):
        return self.pick([self.text(typical, edge_cases, odds)], [None], 0.02)

    def near(self, *datetime_parts):
        offsets = (
            0,
            0,
            1e-6,
            -1e-6,
            0.9,
            600,
            600.000001,
            3600,
            3600.5,
            -86400,
            14 * 86400,
        )
        return datetime(*datetime_parts, tzinfo=UTC) + timedelta(
            seconds=self.pick(offsets)
        )

    def member(self, value):
        return self.pick(
            [json.dumps(value, ensure_ascii=self.pick([True, False]))],
            EDGE_CASE_JSON,
            0.06,
        )

    def document(self, members, odds=0.08):
        pairs = [
            f"{json.dumps(name)}:{self.pick(['', ' '])}{text}"
            for name, text in members.items()
        ]
        pairs = [pair for pair in pairs if self.random.random() > 0.02]
        text = (
            "{"
            + ",".join(self.pick([pairs, self.random.sample(pairs, len(pairs))]))
            + "}"
        )
        malformed = [
            text[:-1],
            text + text,
            text + "]",
            text + ",1",
            f"[{text}]",
            text + " x",
            "{}",
        ]
        malformed += [
            "\ufeff" + text,
            text[:-1] + ',"a":1,"a":1}',
            text[:-1] + ',"a":NaN}',
            "",
            "1]",
        ]
        return self.pick(
            [text], [*malformed, f"\t{text}\r", text.replace(",", ",\n"), "null"], odds
        )

    def partner_deliveries(self):
        for delivery in (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14):
            due_at = self.near(2025, 5, self.pick([1, 1, 20]))
            arrived_at = self.pick(
                [due_at, self.near(2025, 5, 1), self.near(2025, 5, 20)], [None], 0.2
            )
            version = self.pick([1, 2, 4], [3])
            yield delivery, self.pick(
                [1, 2], [3]
            ), version, f"c{delivery}", f"e{delivery}", due_at, arrived_at

    def partner_customers(self):
        for delivery, row_count in {
            1: 30,
            2: 25,
            3: 25,
            4: 20,
            5: 1,
            7: 15,
            -3: 9,
            9: 9,
        }.items():
            for line_number in range(2, row_count + 2):
                yield (
                    delivery,
                    line_number,
                    self.field(
                        [f"c{n}" for n in range(16)], ["7", "C1", *EDGE_CASE_TEXTS], 0.2
                    ),
                    self.field(EMAILS, EDGE_CASE_EMAILS, 0.15),
                    *(
                        self.field(["Ada"], EDGE_CASE_TEXTS + EDGE_CASE_EMAILS)
                        for _ in range(2)
                    ),
                    self.field(["DK", "SE"], ["dk", "Denmark", "XX"]),
                    self.field(TIMES[:2], EDGE_CASE_TIMES + TIMES, 0.25),
                    self.field(["active", "ACTIVE"], ["enabled", "inactive"]),
                    self.field(["true", "TRUE"], ["yes", "false"]),
                    self.field(NUMBERS, EDGE_CASE_NUMBERS, 0.3),
                )

    def partner_events(self):
        extra_fields = (
            "currency",
            "campaign",
            "note",
            "device",
            "Source",
            "a",
            "a-b",
            "",
            "é.x",
            "😀",
            "\uffff",
        )
        for delivery, row_count in {
            1: 300,
            2: 200,
            3: 200,
            4: 99,
            6: 20,
            7: 40,
            8: 5,
            -3: 9,
        }.items():
            for line_number in range(1, row_count + 1):
                members = {
                    "event_id": self.member(self.text([f"e{n}" for n in range(700)])),
                    "customer_id": self.member(self.text([f"c{n}" for n in range(17)])),
                    "event_type": self.member(
                        self.text(["purchase", "Purchase", "page_view"], ["x"])
                    ),
                    "event_timestamp": self.member(
                        self.text(TIMES, EDGE_CASE_TIMES, 0.15)
                    ),
                    "amount": self.pick(JSON_NUMBERS, EDGE_CASE_JSON),
                    "source": self.member(self.text(["web", "STORE"], ["app"], 0.02)),
                }
                for name in self.random.sample(extra_fields, self.pick([0, 0, 1, 3])):
                    members[name] = self.pick(
                        [self.member(self.text(["EUR"], EMAILS))], EDGE_CASE_JSON, 0.5
                    )
                yield delivery, line_number, self.document(members)

    def field_rules(self):
        fields_by_dataset = {
            "customers": [*CUSTOMER_FIELDS, "tier"],
            "events": [
                "event_id",
                "source",
                "amount",
                "currency",
                "campaign",
                "note",
                "device",
                "a",
            ],
            "inbox": [*HEADER.split(","), "segment"],
        }
        pairs = [
            ("dk", "DK"),
            ("dk", "SE"),
            ("denmark", " DK"),
            ("se", None),
            ("", "DK"),
            (None, "x"),
        ]
        pairs += [
            ("enabled", "ACTIVE"),
            ("active", "active"),
            ("yes", "true"),
            ("TRUE", "false"),
        ]
        value_map = [
            {"source_value": source, "target_value": target} for source, target in pairs
        ]
        types = (
            "string",
            "string",
            "email",
            "boolean",
            "timestamp",
            "decimal",
            "object",
            "blob",
        )
        for dataset, fields in fields_by_dataset.items():
            for version in (1, 2, 4):
                for ordinal, name in enumerate(
                    self.random.sample(fields, len(fields) - 1)
                ):
                    yield (
                        *(
                            dataset,
                            version,
                            ordinal,
                            name,
                            self.pick(types),
                            self.pick([True, False]),
                        ),
                        self.pick([None, None, [], ["Eur", "WEB", "dk", "True", None]]),
                        self.pick([value_map], [None, []]),
                        self.pick([None, None, "", " n/a "]),
                        self.pick(
                            [
                                "identifier",
                                "internal",
                                "personal",
                                "sensitive",
                                "commercial",
                            ]
                        ),
                        self.pick([None], [*fields, "unknown"], 0.3),
                    )

    def customer_file(self):
        def format_csv_field(value):
            should_quote = (
                any(char in value for char in ',"\n') or self.random.random() < 0.1
            )
            return '"' + value.replace('"', '""') + '"' if should_quote else value

        odds, lines = self.pick([0, 0, 0.15]), []
        for _ in range(self.pick([0, 1, 3, 8])):
            values = (
                self.text(["k1", "k2", "K1", "😀", "\uffff", "k,3"], odds=odds),
                self.text(EMAILS + EDGE_CASE_EMAILS[-1:], EDGE_CASE_EMAILS, odds),
                self.text(["DK"], EDGE_CASE_TEXTS, 0.4),
                self.text(["true", "FALSE"], ["yes"], odds),
                self.text(TIMES + EDGE_CASE_TIMES[-1:], EDGE_CASE_TIMES, odds),
            )
            line = ",".join(map(format_csv_field, values))
            malformed = [
                f"{line},",
                "a,b",
                f'"x"y{line}',
                f'x"{line}',
                f'"{line}',
                " ",
                '""',
                "\r",
            ]
            lines.append(self.pick([line], malformed, odds * 2))
        edge_case_headers = [
            "\ufeff" + HEADER,
            HEADER + ",",
            HEADER.replace("email", '"email"'),
            "",
        ]
        line_ending = self.pick(["\n", "\r\n", "\n\r\n"])
        text = line_ending.join(
            [self.pick([HEADER], edge_case_headers), *lines]
        ) + self.pick([line_ending, ""])
        invalid_utf8 = [b"\xe9\n", b"\n\xc0\xaf\nok\n\xed\xa0\x80", b"\xf4\x90\x80\x80"]
        return self.pick(
            [text.encode()],
            [b"", *(text.encode() + suffix for suffix in invalid_utf8)],
            0.08,
        )

    def inbox_objects(self):
        days = ("20250301", "20250415", "20250416", "20250430", "20250332", "20251399")
        names = [
            f"customers_{day}_batch00{batch}.csv" for day in days for batch in (1, 2)
        ]
        edge_case_names = [
            names[0] + "\n",
            names[0].upper(),
            "_notes.txt",
            "a b%20#.csv",
            "../up.gz",
            "x" * 300,
        ]
        contents = [self.customer_file() for _ in range(70)]
        for upload in range(1, 80):
            partner = self.pick([1, 2, 3, 4])
            for name in sorted(
                {self.pick(names, edge_case_names) for _ in range(self.pick([1, 2]))}
            ):
                content = self.pick(contents, contents[:1], 0.3)
                digest = hashlib.sha256(content).hexdigest().encode()
                invalid_checksums = [
                    b"",
                    digest + b"0",
                    b"0" * 64,
                    digest + b" \xff",
                    b"\xef\xbb\xbf" + digest,
                ]
                checksum = self.pick(
                    [digest, "\u2003".encode() + digest.upper() + b" x\n"],
                    invalid_checksums,
                )
                for suffix, data in (
                    ("", content),
                    (".sha256", checksum),
                    (".complete", b""),
                ):
                    if self.random.random() > 0.07:
                        sender = self.pick([partner], [9], 0.05)
                        arrived_at = self.near(
                            2025, *self.pick([(5, 25), (5, 25), (6, 1), (4, 2)])
                        )
                        yield upload, sender, name + suffix, arrived_at, data

    def order_feed(self):
        names = (
            "orders_20250301.csv",
            "orders_20250420.csv",
            "orders_20250501.csv",
            "a/b é.csv",
            "",
            "z",
        )
        for name, odds in zip(names, (0.3, 0, 0.3, 0, 0, 0.1), strict=True):
            for line_number in range(2, 45):
                yield (
                    name,
                    line_number,
                    self.field([f"o{n}" for n in range(150)], EDGE_CASE_TEXTS, 0.2),
                    self.field(["c1", "c2"], EDGE_CASE_TEXTS, 0.3),
                    self.field(EMAILS[1:2], EDGE_CASE_EMAILS + EDGE_CASE_TEXTS, 0.3),
                    self.field(DATES[:2], EDGE_CASE_DATES + DATES, odds),
                    self.field(
                        NUMBERS[:2] + BLANKS[:1], EDGE_CASE_NUMBERS + NUMBERS, odds * 2
                    ),
                )

    def warehouse_lines(self):
        invalid_lines = [
            "a,b,c",
            "a,b,,,",
            '"a"x,b,,',
            '"a,b,,',
            "é" * 26 + ",b,,",
            "a,b, 2025-04-01,",
            " ",
        ]
        invalid_lines += ["a,b,,1 ", "a,b,2025-02-30,", "a,b,,1e16"]
        for file_index, last_line in enumerate(invalid_lines + [""] * 6):
            lines = ['any "header']
            for _ in range(20):
                order = self.pick(
                    ["o1", "o2", "", '""', '"a,""b"""', 'a"b', "é" * 25, " o1"]
                )
                customer = self.pick(["c0", "c1", '"c2"', "c3", "C1", ""])
                amount = self.pick([*NUMBERS, "", "-7", "1E2"])
                lines.append(f"{order},{customer},{self.pick([*DATES, ''])},{amount}")
            for line_number, line in enumerate([*lines, last_line], start=1):
                yield f"export_{file_index}", line_number, line

    def redelivered(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def stream_records(self):
        rows = []
        for seq in range(0, 900, 3):
            members = {
                "event_id": self.member(self.text([f"e{n}" for n in range(50)])),
                "customer_id": self.member(self.text(["c1"])),
                "email": self.member(self.text(EMAILS, EDGE_CASE_EMAILS, 0.4)),
                "amount": self.pick(JSON_NUMBERS, EDGE_CASE_JSON),
                self.pick(["😀", "Email"]): "1",
                "\uffff": "{}",
            }
            payload = self.document(members, odds=0.15)
            data = base64.b64encode(payload.encode()).decode()
            edge_case_data = [
                None,
                "",
                data[:-1],
                data + "\n",
                "/w==",
                "!!!!",
                "====",
                "e30=e30=",
            ]
            kinesis = {"data": self.pick([data], edge_case_data)}
            kinesis, body = self.pick(
                [(kinesis, None), (None, payload)], [(kinesis, "{}"), (None, None)]
            )
            ids = [self.pick([f"id{seq}", "", None]) for _ in range(2)]
            shard = self.pick(["s0", "s1", None], ["", "queue"])
            rows.append(
                (seq, self.near(2025, 5, 1), shard, "k", ids[0], kinesis, ids[1], body)
            )
        return self.redelivered(rows)

    def realtime_lines(self):
        rows = []
        for seq in range(300):
            members = {
                "event_id": self.member(self.text([f"e{n}" for n in range(25)])),
                "event_time": self.member(self.text(TIMES, EDGE_CASE_TIMES, 0.2)),
                "category": self.member(self.text(["rail", "Rail", "hotel"])),
                "amount": self.pick(JSON_NUMBERS, EDGE_CASE_JSON),
            }
            padding = self.pick(["", "\0\x1f "], ["\xa0"], 0.03)
            line = padding + self.document(members) + self.pick(["", "\r\n"])
            rows.append((seq, self.near(2025, 4, 1, 10), self.pick(["s0", "s1"]), line))
        return self.redelivered(rows)

    def cdc_rows(self):
        rows = [
            (
                seq,
                self.pick([None, "I", "U", "U", "U", "D"], ["X", "u", ""], 0.05),
                self.near(2025, 4, self.pick([1, 15, 15])),
                self.pick(["public"], ["Public"], 0.05),
                self.pick(["customers"], ["orders"], 0.05),
                self.pick([f"c{n}" for n in range(25)], ["c1"], 0.4),
                self.pick(EMAILS[:2], [None, "", EMAILS[0].upper()], 0.3),
                self.pick(
                    [datetime(2025, 1, 1, tzinfo=UTC)],
                    [None, self.near(2025, 1, 1)],
                    0.3,
                ),
            )
            for seq in range(300)
        ]
        return self.redelivered(rows)

    def cdc_topic(self):
        for offset in range(130):
            for partition in (0, 1):
                row_image = {
                    "customer_id": self.member(self.text([f"c{n}" for n in range(12)])),
                    "email": self.member(self.text(EMAILS)),
                    "updated_at": self.member(self.text(TIMES, EDGE_CASE_TIMES)),
                }
                source_metadata = {
                    "lsn": self.pick(
                        "0123", [str(2**63), str(2**63 - 1), *EDGE_CASE_JSON]
                    ),
                    "ts_ms": self.pick(
                        ["1743465600001", "1743465599999"], ["9" * 18, *EDGE_CASE_JSON]
                    ),
                }
                change = {
                    "op": self.member(self.pick("rcuud", "xU", 0.04)),
                    "before": self.pick([self.document(row_image, 0)], EDGE_CASE_JSON),
                    "after": self.pick([self.document(row_image, 0)], EDGE_CASE_JSON),
                    "source": self.pick(
                        [self.document(source_metadata, 0)], EDGE_CASE_JSON, 0.03
                    ),
                }
                envelopes = [
                    {"payload": self.document(change, 0)},
                    change | {"payload": self.pick(EDGE_CASE_JSON)},
                ]
                value = self.pick(
                    [self.document(self.pick([change], envelopes, 0.3))], [None], 0.05
                )
                topic = self.pick(
                    ["shop.public.customers"], ["shop.public.orders"], 0.05
                )
                yield topic, partition, offset, self.near(2025, 4, 1), None, value

    def source_snapshot(self):
        for number in range(5, 30):
            yield f"c{number}", self.pick(EMAILS[:2]), datetime(2025, 1, 1, tzinfo=UTC)

    def api_responses(self):
        days = [
            datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=15 * n)
            for n in range(-1, 7)
        ]
        rows = []
        for partner, window, page, attempt in product(
            range(30), range(7), range(1, 4), range(1, 6)
        ):
            status = self.pick([200, 200, 200, 503, 429, None], [404], 0.02)
            window_end = self.pick([days[window + 1]], [*days, None], 0.06)
            body = self.pick(["{}\n", "a\r\n\n b"], ["", "\n", None], 0.2)
            has_more = self.pick([page < 2], [True, None], 0.05)
            if self.random.random() > 0.05:
                rows.append(
                    (
                        partner,
                        days[window],
                        page,
                        attempt,
                        status,
                        window_end,
                        has_more,
                        body,
                    )
                )
        return self.redelivered(rows)


def write_table(path, table_name, rows):
    """Write tuples to a Parquet file with the schema declared for `table_name`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(output_dir, seed=1):
    """Write all landed tables, each with its rows in random order."""
    builder = EdgeCaseDataBuilder(seed)
    for name in SCHEMAS:
        rows = list(getattr(builder, name)())
        write_table(
            f"{output_dir}/{name}.parquet", name, builder.random.sample(rows, len(rows))
        )
