"""Generate a small shop dataset of edge cases that still satisfies the tables' key constraints.

Values have low cardinality, so nulls, ties, boundary values and hot keys often occur together.
All people, addresses and corrupted text here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse.sources.datasets import SCHEMAS

MAX_BIGINT = 2**63 - 1
# Batch boundaries, quarter ends, and the hour that daylight saving time skips in Paris.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-06-30 23:30",
        "2023-01-01",
        "2023-03-26 02:30",
        "2023-12-25",
        "2024-01-01",
        "2024-01-15",
        "2024-03-01",
        "2024-03-31 02:30",
        "2024-04-01",
        "2024-05-01",
    )
]
TIME_OFFSETS = [
    timedelta(minutes=m, microseconds=u)
    for m in (-30, 0, 10, 30, 60)
    for u in (0, 0, 1)
]
CUSTOMERS = [1] * 12 + [*range(2, 24), -7, MAX_BIGINT]
NAMES = [
    "Zoé Marin",
    "ZOE  MARIN ",
    "Zoe\u0301 Martin",
    "Joe Marin",
    "Åsa O'Neil",
    "Al",
    "李",
    "",
]
EMAILS = [f"p{n}@x.example" for n in range(40)] + [
    " P1@X.example ",
    "none@x.example",
    "no-at",
    " ",
]
PHONES = [f"+99 555-00{n:02}" for n in range(60)] + [
    "995550001",
    "0000000",
    "12-34",
    "",
    "٣٣٣٣٣٣٣",
]
CITIES = ["Évry", "evry ", "E\u0301VRY", "Evyr", "Lyon", " ", "", "42"]
STREETS = [
    "1, R. du  Bac",
    "r r. r.. av",
    "BD\u00a0Haut\tpl.\n",
    "rue r",
    ",,",
    "Av.Foch ΟΔΟΣ",
]
SEGMENTS = ["pro", "Pro", "por", "home", ""]
DATE_STRINGS = [
    "2023-01-01",
    " 03/04/2024 ",
    "04/25/2024",
    "20240229",
    "2023-02-30",
    "3/4/24",
    "",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2023-01-01\n",
    "\t2023-01-01",
    "13/13/2023",
    "２０２３0101",
    "31/12/9999",
]
CATEGORIES = [
    "Éclairage",
    " eclairage",
    "E\u0301CLAIRAGE",
    "Mode",
    "Moed",
    "Jouét",
    "jouet ",
    " ",
    "Loop",
]
SKUS = ["A"] * 4 + [
    "a",
    "A ",
    "É",
    "𝒜",
    "ﬁ",
    "",
    "unknown",
    *(f"S{n}" for n in range(14)),
]
AMOUNTS = [
    Decimal(text) for text in ("0", "100", "99.99", "-100", "0.01", "9999999999.99")
]

JSON_VALUES = {
    "order_id": [
        *map(str, range(1, 90, 7)),
        "-0",
        "3.0",
        "1e1",
        '"3"',
        str(MAX_BIGINT + 1),
        "null",
    ],
    "revision": ["1", "2", "3", "4", "5", "2147483648", "true"],
    "customer_id": ["1", "2", '"2"', "[1]", '{"a":1,"a":2}'],
    "ordered_at": [
        '"2024-07-31T23:30:00Z"',
        '"2024-08-01T00:30:00+02:00"',
        '"2024-03-31T02:30:00.25-0130"',
        '"2024-03-31T02:30Z"',
        '"2024-02-30T00:00:00Z"',
        '"2024-07-01T10:00:00"',
        "20240701",
    ],
    "order_status": ['"paid"', '"p\\u00e9"', "7", '""'],
    "ship_country": ['"XA"', '"XB"', '"xa"', "1"],
    "total_amount": [
        "1.005",
        "-2.675",
        "12",
        "1.5e2",
        "9999999999.995",
        '"3.50"',
        "1e400",
    ],
    "order_lines": [
        '[{"sku":"A","quantity":1,"unit_price":2.5},null,[1,"x"]]',
        "[]",
        "{}",
    ],
    "coupon": [
        '{"code":"X","percent":15}',
        '{"code":5,"percent":"15%"}',
        '{"percent":"15"}',
        '"X"',
        '{"percent":"99999999999%"}',
        '{"percent":1.0,"Code":"y"}',
        '{"percent":1,"percent":"07%"}',
    ],
    "gift": ["true", "false", '"true"', "1"],
}
MALFORMED_JSON = [
    "",
    " ",
    "[]",
    "null",
    '"x"',
    "{",
    "{} x",
    "{}{}",
    "{},1",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,}',
]
PAYLOADS = [
    '{"device":"tv","load_ms":5}',
    ' {"device":1,"load_ms":5.0} ',
    '{"load_ms":1,"load_ms":2}',
    "{}",
    '{"Device":"tv","load_ms":"5"}',
    '{\n"device":"pc"}',
]
LOG_LINE = '192.0.2.7 - - [{} {}] "GET {} HTTP/1.1" {} {} "{}"{}'
LOG_PARTS = [
    ["05/Jul/2024:14:00:53", "31/Mar/2024:02:30:00"] * 5
    + ["30/Feb/2024:00:00:00", "05/JUL/2024:14:00:53", "05/Jul/2024:24:00:00"],
    ["+0200", "-0930", "+0000"],
    ["/", "/a?b=1?c", "/é?", "?x", "/t\tab"],
    ["200", "404", "007"] * 3 + ["20"],
    ["-", "0", "9" * 18] * 3 + ["9" * 19],
    ["-", "", "Nav/7.0 (x y)"],
    [""] * 9 + [" "],
]
CSV_FIELDS = {
    "Ticket ID": ["1", "01", "2", "3", "4", "5", "9" * 18, "9" * 19, " 1", ""],
    "Customer.ID": ["7", "-7", "", "x"],
    "Opened-On": ["2024-07-01", " 03/04/2024", "04/25/2024", "soon"],
    "Topic/Reason": ["RETOUR É", " ", ""],
    "Score": ["1", "5", "6", "05", ""],
    "Message": ['"a, b"', '"say ""hi"""', '"two\r\n\nlines"', "back\\", '""', "\u2028"],
    "Agent Team": ["nuit", ""],
}


def write_edge_case_dataset(output_dir, seed):
    generator = _ShopDataGenerator(seed)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in getattr(generator, name)()
        ]
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )


class _ShopDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.15 else self.choice(values)

    def moment(self):
        return self.choice(TIMESTAMPS) + self.choice(TIME_OFFSETS)

    def with_copies(self, rows):
        return (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )

    def countries(self):
        return [
            ("XA", "Valdorie", "North", ["VD", "Twin", None]),
            ("XB", "Brézélie", "South", ["twin "]),
            ("XC", "İsle", None, None),
        ]

    def product_categories(self):
        nested_categories = [(n, f"Level {n}", n - 1) for n in range(11, 20)]
        return nested_categories + [
            (1, "Éclairage", 19),
            (2, "eclairage", None),
            (3, "Mode", 1),
            (4, "Loop", 5),
            (5, "Pool", 4),
            (6, "Self", 6),
        ]

    def known_errors(self):
        corrections = [
            ("email", "none@x.example", None),
            ("email", "no-at", "P2@x.example "),
            ("phone", "0000000", None),
            ("city", "Evyr", "Lyon"),
            ("city", "Evyr", "Évry"),
            ("segment", "por", "Pro"),
            ("segment", "Pro", "pro"),
            ("segment", "", None),
            ("country", "Vadlorie", "Valdorie"),
            ("category", "Moed", "MODE"),
            ("city", "pro", "x"),
        ]
        return [
            (correction_id, *correction)
            for correction_id, correction in enumerate(corrections)
        ]

    def campaigns(self):
        channels = ["mail", "mail", None, "ads"]
        return [
            (n, "Sale", channel, None, None) for n, channel in enumerate(channels, 1)
        ]

    def source_descriptors(self):
        feeds = [
            (
                "webshop/orders_v1",
                "webshop",
                "orders_v2",
                "source/{{env}}/webshop/orders_v1",
            ),
            (
                "webshop/nested",
                "Web-shop",
                "nested",
                "source/{{env}}/webshop/orders_v1/_sub",
            ),
            (
                "helpdesk/tickets_v1",
                "helpdesk",
                "tickets_v1",
                "source/{{env}}/helpdesk/tickets_v1",
            ),
            (
                "website/access_v1",
                "website",
                "access_v1",
                "source/{{env}}/website/access_v1",
            ),
            ("partner/shared", "partner", "shared", "shared"),
            ("partner/twice", "partner", "twice", "{{env}}/out_{{env}}"),
        ]
        return [
            (f"source/{p}.yml", s, e, "{{base_dir}}/transient/" + d)
            for p, s, e, d in feeds
        ]

    def erp_products(self):
        names = ["Hub-Ouest A/B.c\\d", "ΟΔΟΣ\tÉ", ""]
        return self.with_copies(
            [
                (
                    sku,
                    self.maybe(names),
                    self.maybe(CATEGORIES),
                    self.maybe(AMOUNTS),
                    None,
                )
                for sku in sorted(set(SKUS) - {"S1"})
            ]
        )

    def stock_extracts(self):
        dates = [
            date(2023, 12, 31),
            date(2024, 1, 15),
            date(2024, 1, 31),
            date(2024, 2, 1),
            date(2024, 3, 1),
        ]
        return self.with_copies(
            [
                (
                    self.choice(SKUS[:10]),
                    self.maybe(["D", "d "]),
                    self.choice(dates),
                    self.choice(["prod", "test"]),
                    self.maybe(["L"]),
                    self.maybe([0, 1, -1, 2**31 - 1]),
                    self.maybe([0.0, -0.0, 1.5, float("nan")]),
                )
                for _ in range(200)
            ]
        )

    def shop_orders(self):
        def make_order_line():
            values = (
                self.maybe(SKUS),
                self.maybe([1, 0, -2, 2**31 - 1]),
                self.maybe(AMOUNTS),
            )
            return self.maybe([dict(zip(("sku", "quantity", "unit_price"), values))])

        keys = {(self.randrange(60), self.randint(0, 3)) for _ in range(130)}
        keys |= {(MAX_BIGINT, revision) for revision in range(40)}
        return self.with_copies(
            [
                (
                    *key,
                    self.moment(),
                    self.maybe([self.moment()]),
                    self.maybe([*CUSTOMERS, 98, 99]),
                    self.maybe(NAMES),
                    self.maybe(EMAILS[-6:]),
                    self.maybe(["shipped", "Paid"]),
                    self.maybe(["XA", "XA", "XB", "XC", "xa"]),
                    self.maybe(DATE_STRINGS),
                    self.maybe(AMOUNTS),
                    self.maybe(
                        [[make_order_line() for _ in range(n)] for n in (0, 2, 30)]
                    ),
                    self.maybe(["", "note"]),
                )
                for key in sorted(keys)
            ]
        )

    def crm_customers(self):
        countries = [
            "xa",
            " BREZELIE",
            "Twin",
            "Vadlorie",
            "isle",
            " ",
            "Atlantis",
            "\tXA",
        ]
        return self.with_copies(
            [
                (
                    change_id,
                    self.choice(CUSTOMERS),
                    self.moment(),
                    self.moment(),
                    self.random() < 0.2,
                    self.maybe(NAMES),
                    self.maybe(EMAILS + [None] * 40),
                    self.maybe(PHONES + [None] * 60),
                    self.maybe(STREETS),
                    self.maybe(CITIES),
                    self.maybe(countries),
                    self.maybe(SEGMENTS),
                    self.maybe(DATE_STRINGS),
                    self.maybe([*range(1, 26), *[None] * 10]),
                )
                for change_id in range(120)
            ]
        )

    def helpdesk_contacts(self):
        return [
            (
                contact_id,
                self.moment(),
                self.maybe(["Zoé", " Zo ", "", "A"]),
                self.maybe(["Marin", "martins", " "]),
                self.maybe(EMAILS),
                self.maybe(PHONES),
                self.maybe(
                    [{"street": self.maybe(STREETS), "city": self.maybe(CITIES)}]
                ),
                self.maybe([*CUSTOMERS, 99]),
            )
            for contact_id in range(-3, 40)
        ]

    def web_events(self):
        event_types = ["view", "cart", "checkout", "purchase"] * 2 + ["signup", "VIEW"]
        rows = []
        for event_id in range(400):
            event_time = self.moment()
            received_at = self.choice(
                [event_time + self.choice(TIME_OFFSETS), self.moment()]
            )
            rows.append(
                (
                    event_id,
                    received_at,
                    self.maybe([event_time]),
                    self.maybe([1, 1, 1, 2, 3, -4, MAX_BIGINT]),
                    self.maybe([*CUSTOMERS, 99]),
                    self.maybe(event_types),
                    self.maybe([1, 2, 3, 9]),
                    self.maybe(SKUS),
                    self.maybe(range(70)),
                    self.maybe(["", "/"]),
                    self.maybe(PAYLOADS * 3 + MALFORMED_JSON),
                )
            )
        return self.with_copies(rows)

    def partner_messages(self):
        rows = [
            (
                n,
                self.choice([1, 1, 2]),
                self.moment(),
                self.maybe(TIMESTAMPS),
                self.maybe(SKUS),
                1,
            )
            for n in range(40)
        ]
        return self.with_copies(rows)

    def landing_files(self):
        feeds = {
            "webshop/orders_v1": (".json", self._json_lines),
            "helpdesk/tickets_v1": (".csv", self._csv_lines),
            "website/access_v1": (".log", self._log_lines),
        }
        names = ["a", ".hidden", "_sub/b", "50% é/c:d", "x=1/[*]{e}", "%20", "f", "g"]
        files = {}
        for folder, (suffix, make_lines) in feeds.items():
            files |= {
                f"source/prod/{folder}/{n}{suffix}": self._text(make_lines())
                for n in names
            }
            files |= {
                f"source/prod/{folder}/empty{suffix}": b"",
                f"source/prod/{folder}/mark{suffix}": b"\xef\xbb\xbf",
                f"source/prod/{folder}/blank{suffix}": b"\n",
                f"source/prod/{folder}/copy{suffix}": files[
                    f"source/prod/{folder}/a{suffix}"
                ],
                f"source/prod/{folder}/a{suffix}.gz": b"not compressed",
                f"source/prod/{folder}/.a{suffix}.crc": b"no checksum",
                f"source/prod/{folder}0/a{suffix}": b"{}",
                f"source/dev/{folder}/a{suffix}": b"{}",
            }
        files |= {
            "shared/a": b"1",
            "test/out_test/_b": b"",
            "test/out_dev/c": b"1",
            "top": b"2",
        }
        arrival_cutoff = datetime(2024, 8, 15)
        return [
            (
                path,
                arrival_cutoff + timedelta(hours=self.choice([-100, -3, -1, 0, 1, 50])),
                content,
            )
            for path, content in files.items()
        ]

    def _text(self, lines):
        newline = self.choice(["\n", "\r\n", "\r"])
        text = (
            self.choice(["", "\ufeff"])
            + newline.join(lines)
            + self.choice(["", newline, newline * 2])
        )
        return (
            text.encode()
            .replace(b"nuit", b"nu\xff\xe2\x82t")
            .replace(b'"X"', b'"X\xc3"', 1)
        )

    def _json_lines(self):
        def make_json_line():
            names = [name for name in JSON_VALUES if self.random() < 0.9]
            names += self.sample(names, self.randint(0, 1))
            return (
                "{"
                + ",".join(f'"{n}":{self.choice(JSON_VALUES[n])}' for n in names)
                + "}"
            )

        return [
            make_json_line() if self.random() < 0.8 else self.choice(MALFORMED_JSON)
            for _ in range(25)
        ]

    def _log_lines(self):
        return [LOG_LINE.format(*map(self.choice, LOG_PARTS)) for _ in range(12)] + [
            "",
            "junk",
        ]

    def _csv_lines(self):
        header = self.sample(list(CSV_FIELDS), self.randint(6, 7))
        records = [[self.choice(CSV_FIELDS[name]) for name in header] for _ in range(8)]
        records += [records[0][:3], [*records[1], "extra"], []]
        return [",".join(fields) for fields in (header, *records)]
