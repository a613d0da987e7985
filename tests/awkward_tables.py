"""Small input tables with a high proportion of edge cases. All data is synthetic."""

import json
from random import Random

from tests.support import Rows, at

NAN, INF = float("nan"), float("inf")
ABSENT = object()

HOT_CITY = "07001"
CITIES = {
    HOT_CITY: (45.0, 1.0, "07"),
    "07002": (45.03, 1.04, "7"),
    "07003": (45.03, 1.04, "07"),
    "12001": (-12.5, -0.01, "12"),
    "7A001": (10.0, 179.999, "7A"),
    "99101": (89.995, 20.0, "991"),
    "05001": (None, None, "05"),
    "66001": (0.0, 0.0, "66"),
}
SOURCES = ["alpha", "alpha", "beta", "Beta", "", "unknown"]

# Loosely typed JSON values for each target type: simple cases first, then ambiguous and invalid ones.
NUMBER_VALUES = [
    "12.5",
    " 7 ",
    "+3e2",
    ".5",
    "5.",
    True,
    False,
    "nan",
    "-Inf",
    NAN,
    INF,
    -1,
    0,
    "",
    "1d",
    "64,5",
    [1],
    {},
]
INTEGER_VALUES = [
    3.0,
    "3",
    "3.0",
    " 4 ",
    "+2",
    3.7,
    "3.7",
    -1,
    0,
    True,
    2**31,
    -(2**31),
    1e12,
    NAN,
    "x",
    "",
]
BOOLEAN_VALUES = [1, 0, 1.0, 2, "yes", "OFF", "t", "0", "1.0", "non", "", []]
LETTER_VALUES = ["a", "H", "B ", "", 3, "AB"]
TEXT_VALUES = ["", "07001 ", 7001, True, ["x"], 'q"\\é😀']
TIMESTAMP_VALUES = [
    "2024-02-29",
    "2023-02-29",
    "2025-03-30 02:30:00",
    "2025-03-30T02:30:00.123456+02:00",
    "2025-01-01T10:00:00Z",
    "2025-01-01T24:00:00",
    "2025-01-01T10:00",
    "2025-1-1",
    "2025-01-01Z",
    "01/02/2024",
    "",
    "1700000000",
    1700000000,
    -5,
    1700000000.5,
    10**17,
    False,
]


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.1
    ) -> object:
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def loose(self, default: object, edge_cases: list) -> object:
        return self.mostly(default, [*edge_cases, None, ABSENT], 0.07)

    def time(self, step_seconds: int, steps: int):
        return at(
            step_seconds * self.random.randrange(steps)
            + self.mostly(0, [0.000001, -0.000001, 0.2, 59.5], 0.2)
        )

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-5, 3 * count), count)

    def city(self) -> str:
        return self.mostly(
            self.pick([HOT_CITY] * 4 + list(CITIES)), ["7001", "", "55555"], 0.06
        )

    def letter(self) -> str | None:
        return self.mostly(
            self.pick("ABCDDEFG"), [None, None, "a", "H", "", "unrated"], 0.15
        )

    def offer(self) -> dict:
        city = self.city()
        latitude, longitude, _ = self.mostly(
            CITIES.get(city, CITIES[HOT_CITY]), list(CITIES.values()), 0.05
        )
        if latitude is not None:
            step = self.pick([0, 1 / 1024, 0.000004, 0.003])
            latitude = min(latitude + step * self.random.randint(-3, 3), 90.0)
            longitude = (
                longitude + step * self.random.randint(-3, 3) + 180
            ) % 360 - 180
        is_rent = self.random.random() < 0.3
        price = self.pick([160.0, 170.0, 200.0, self.random.randint(100, 400)]) * (
            5 if is_rent else 1000
        )
        return {
            "is_rent": is_rent,
            "price": self.mostly(
                float(price), [0.0, 1.0, -5.0, 10.0 * price, NAN, INF]
            ),
            "area": self.mostly(
                self.pick([40.0, 50.0, 51.25, 62.5, 80.0]),
                [0.0, -1.0, 150.0, 33.3, NAN, INF],
            ),
            "latitude": self.mostly(latitude, [None, NAN, 91.0, INF], 0.05),
            "longitude": self.mostly(longitude, [None, NAN, -181.0], 0.03),
            "rooms_count": self.mostly(3, [None, 0, 2], 0.3),
            "energy_consumption": self.letter(),
            "ges": self.letter(),
            "city_insee_code": city,
        }

    def crawled_offer(self) -> dict:
        timestamp_strings = [
            value for value in TIMESTAMP_VALUES if isinstance(value, str)
        ]
        offer = self.offer() | {"publication_date": self.pick(timestamp_strings)}
        return {name: self.mostly(value, [None], 0.02) for name, value in offer.items()}

    def body(self, fields: dict) -> str | None:
        text = json.dumps(
            {name: value for name, value in fields.items() if value is not ABSENT},
            ensure_ascii=False,
        )
        invalid = [
            None,
            "",
            "null",
            "17",
            '"x"',
            "{}",
            f"[{text}]",
            text[:-4],
            text + "}",
            text + "]",
            f"{text},{text}",
        ]
        return self.mostly(
            text, [*invalid, text.replace('"', "'"), f" \n{text}\t"], 0.08
        )

    def ad_members(self) -> dict:
        offer = self.offer()
        return {
            "city_insee_code": self.loose(offer["city_insee_code"], TEXT_VALUES),
            **{
                name: self.loose(offer[name], NUMBER_VALUES)
                for name in ("price", "area", "latitude", "longitude")
            },
            "rooms_count": self.loose(3, INTEGER_VALUES),
            "building_type": self.loose(
                self.pick([1, 2]), [*INTEGER_VALUES, 9, 10, "HOUSE", "house"]
            ),
            "energy_consumption": self.loose(self.pick("ABCDEFG"), LETTER_VALUES),
            "ges": self.loose(self.pick("ABCDEFG"), LETTER_VALUES),
            "publication_date": self.mostly(
                "2025-01-02T03:04:05", [*TIMESTAMP_VALUES, None, ABSENT], 0.2
            ),
            "extras": self.mostly(ABSENT, [{"price": 1, "tags": ["NaN", "+INF"]}]),
        }

    def property_ads(self) -> Rows:
        ads = []
        for ad_id in self.ids(900):
            ad = self.offer() | {
                "building_type": self.mostly(self.pick([1, 2]), [4, 9])
            }
            ad |= {
                "is_rental": ad.pop("is_rent"),
                "publication_date": self.time(-30 * 86_400, 16),
            }
            if ads and self.random.random() < 0.4:
                overrides = {
                    name: ad[name]
                    for name in ("publication_date", "price")
                    if self.random.random() < 0.6
                }
                ad = self.pick([ads[0], ads[0], self.pick(ads)]) | overrides
            elif not ads:
                ad |= {
                    "city_insee_code": HOT_CITY,
                    "latitude": 45.0,
                    "longitude": 1.0,
                    "area": 50.0,
                    "price": 2e5,
                }
            ads.append(ad | {"ad_id": ad_id, "inserted_at": self.time(10 * 86_400, 10)})
        return ads

    def ad_messages(self) -> Rows:
        messages = []
        for offset in self.ids(900):
            topic = self.pick(
                ["dvf-property-ads"] * 4 + ["property-ads"] * 4 + ["DVF-property-ads"]
            )
            fields = self.ad_members()
            fields["last_seen"] = self.mostly(
                "2025-03-30 02:15:00.5", [*TIMESTAMP_VALUES, None, ABSENT], 0.3
            )
            if topic == "dvf-property-ads":
                fields["price"] = self.mostly(
                    fields["price"],
                    [200, 200.01, 5000, 5000.01, 9_999_999.99, 10_000_000],
                )
            else:
                fields["is_rent"] = self.loose(
                    self.random.random() < 0.2, BOOLEAN_VALUES
                )
                fields["building_type"] = self.mostly(
                    fields["building_type"], ["HOUSE", "APARTMENT", "LAND"], 0.6
                )
            is_resent = messages and self.random.random() < 0.1
            payload = (
                self.pick(messages[:20])["payload"] if is_resent else self.body(fields)
            )
            sent_at = self.time(
                self.pick([60, 60, 15 * 86_400]),
                6 if self.random.random() < 0.5 else 90,
            )
            message_key = {
                "topic": topic,
                "partition_id": self.pick([0, 0, 0, 1]),
                "msg_offset": offset,
            }
            messages.append(message_key | {"sent_at": sent_at, "payload": payload})
        return messages

    def raw_ads(self) -> Rows:
        def make_ad_data() -> dict:
            edge_case_types = ["SHOP", "2", " 3.0", "house", "12", None]
            return self.crawled_offer() | {
                "building_type": self.mostly("HOUSE", edge_case_types, 0.2)
            }

        return [
            {
                "doc_id": doc_id,
                "source_id": self.pick([*SOURCES, "uncrawled", None]),
                "property_ad_data": self.mostly(make_ad_data(), [None, {}], 0.04),
                "last_seen": self.mostly(self.time(600, 12), [None]),
            }
            for doc_id in self.ids(900)
        ]

    def crawl_events(self) -> Rows:
        events = []
        for _ in range(700):
            kind = self.mostly("item", ["opened", "closed", "Item"], 0.1)
            label = self.pick(
                [
                    "house",
                    "FLAT",
                    "Local_Commercial",
                    "entrepot",
                    " loft",
                    "",
                    "xyz",
                    None,
                ]
            )
            event = {
                "source_id": self.pick(SOURCES),
                "run_id": self.random.randint(1, 4),
                "event_kind": kind,
            }
            item = self.mostly(
                self.crawled_offer() | {"type_label": label}, [None, {}], 0.05
            )
            if (
                events
                and self.random.random() < 0.4
                and (earlier_item := self.pick(events[:12])["ad_item"])
            ):
                item = earlier_item | {
                    "price": self.pick([earlier_item["price"], 1.0, NAN])
                }
            events.append(event | {"event_time": self.time(600, 150), "ad_item": item})
        empty_run = {
            "source_id": "beta",
            "run_id": 0,
            "event_time": at(days=9),
            "ad_item": None,
        }
        return [
            *events,
            *events[:30],
            empty_run | {"event_kind": "opened"},
            empty_run | {"event_kind": "closed"},
        ]

    def schedule_marks(self) -> Rows:
        watermarks = [("alpha", at(600)), ("alpha", at(3000)), ("alpha", None)]
        watermarks += [("beta", at(days=1)), ("", None), ("gone", at())]
        return [
            {"source_id": source, "last_schedule_date": watermark}
            for source, watermark in watermarks * 2
        ]

    def record(self) -> object:
        def make_value(default: object, edge_cases: list) -> object:
            return self.loose(default, [*edge_cases, "None", "NAN", ""])

        sale_date = (
            f"{self.pick([2023, 2024])}-{self.pick(['01', '03', '04', '11'])}-15"
        )
        fields = {
            "id_mutation": make_value(f"deed-{self.random.randrange(25)}", [5]),
            "date_mutation": make_value(
                sale_date, ["2023-02-29", "15/01/2024", "2024-01-15 10:00:00", 20240115]
            ),
            "valeur_fonciere": make_value(
                str(self.pick([5000.0, 150000.0, 180000.0, 240000.5])), NUMBER_VALUES
            ),
            "id_parcelle": make_value(f"plot-{self.random.randrange(12)}", [5]),
            "type_local": make_value(
                self.pick(["Maison", "Appartement"]), ["maison", "Dépendance", 2]
            ),
            "surface_reelle_bati": make_value(
                self.pick(["50.0", "50", "80.0"]), NUMBER_VALUES
            ),
            "nombre_pieces_principales": make_value(
                "3.0", [*INTEGER_VALUES, "inf", "-3.9"]
            ),
            "longitude": make_value("1.5", NUMBER_VALUES),
            "latitude": make_value("45.5", NUMBER_VALUES),
        }
        return self.mostly(
            {name: v for name, v in fields.items() if v is not ABSENT},
            [None, 3, "x", [], {}],
            0.05,
        )

    def register_responses(self) -> Rows:
        communes = [HOT_CITY, HOT_CITY, "07002", "12001", "55555"]

        def make_feature(properties: dict) -> object:
            present = {
                name: value for name, value in properties.items() if value is not ABSENT
            }
            return self.mostly(
                {"properties": present}, [None, 7, {}, {"properties": []}]
            )

        def make_response_fields(kind: str) -> dict:
            indices = range(self.random.randrange(7))
            if kind == "mutations":
                return {
                    "mutations": self.loose([self.record() for _ in indices], [{}, "x"])
                }
            if kind == "communes":
                features = [
                    make_feature({"code": self.loose(self.pick(communes), TEXT_VALUES)})
                    for _ in indices
                ]
                return {"features": self.loose(features, [3])}
            section_keys = [
                {
                    "prefixe": self.pick(["0", None, ABSENT]),
                    "code": self.loose(self.pick("AB"), ["", 4, "Z"]),
                }
                for _ in indices
            ]
            return {
                "features": self.loose(
                    [make_feature(key) for key in section_keys], [{}]
                )
            }

        responses = []
        for response_id in self.ids(330):
            kind = self.pick(["communes"] + ["sections"] * 2 + ["mutations"] * 12)
            responses.append(
                {
                    "response_id": response_id,
                    "harvest_id": self.random.randint(1, 5),
                    "request_kind": kind,
                    "department_code": self.pick(["07", "07", "12", "05", "7", "66"]),
                    "commune_code": self.mostly(self.pick(communes), [None], 0.04),
                    "section_key": self.mostly(
                        self.pick(["A", "B", "0A", "0B"]), [None, ""], 0.05
                    ),
                    "http_status": self.mostly(200, [429, 404, 503, None], 0.25),
                    "fetched_at": self.time(600, 3),
                    "response_body": self.body(make_response_fields(kind)),
                }
            )
        return responses

    def run_reports(self) -> Rows:
        reasons = [
            None,
            "",
            " , ",
            "invalid_json",
            "a, b ,a",
            "A,unknown",
            "no_records",
        ]
        return [
            {
                "report_id": report_id,
                "report_kind": self.mostly(
                    self.pick(["fetching", "scheduling", "analysis"]),
                    ["Analysis"],
                    0.02,
                ),
                "success": self.random.random() < 0.4,
                "started_at": self.time(self.pick([60, 300, 300, 43_200]), 90),
                "ended_at": self.time(self.pick([60, 300]), 90),
                "duration_in_seconds": self.mostly(
                    self.random.randint(1, 40) / 8, [0.0, -1.0, NAN, INF], 0.2
                ),
                "source_name": self.pick([*SOURCES, None]),
                "fetch_type": 1,
                "item_processed_count": self.mostly(
                    self.random.randint(1, 20), [None, 0, -3, 2**31 - 1], 0.2
                ),
                "scheduled_ads_count": self.pick([None, 0, 5, 2**31 - 1]),
                "accepted": self.pick([True, False, None]),
                "discard_reason": self.pick(reasons),
                "inserted_at": self.time(600, 50),
            }
            for report_id in self.ids(700)
        ]

    def request_members(self, resource: str) -> dict:
        if resource == "property_ads":
            return self.ad_members() | {"is_rental": self.loose(False, BOOLEAN_VALUES)}
        if resource.endswith("_reports"):
            integer_fields = (
                "fetch_type",
                "item_processed_count",
                "scheduled_ads_count",
            )
            return {
                **{
                    name: self.loose(self.pick([True, False]), BOOLEAN_VALUES)
                    for name in ("success", "accepted")
                },
                **{
                    name: self.loose("2025-05-05T05:05:05.5", TIMESTAMP_VALUES)
                    for name in ("started_at", "ended_at")
                },
                **{name: self.loose(4, INTEGER_VALUES) for name in integer_fields},
                **{
                    name: self.loose("alpha", TEXT_VALUES)
                    for name in ("source_name", "discard_reason")
                },
                "duration_in_seconds": self.loose(self.random.random(), NUMBER_VALUES),
            }
        code_fields = (
            "city_insee_code",
            "department_insee_code",
            "region_insee_code",
            "capital_city_insee_code",
        )
        return {
            **{
                name: self.loose(self.place_code(), TEXT_VALUES) for name in code_fields
            },
            **{
                name: self.loose(self.random.random(), NUMBER_VALUES)
                for name in ("area", "latitude", "longitude")
            },
            **{
                name: self.loose(100, INTEGER_VALUES)
                for name in ("population", "zip_code")
            },
            "name": self.loose(f"Place {self.random.randrange(1000)}", TEXT_VALUES),
        }

    def place_code(self) -> str:
        return self.pick(["1", "01", "7", "07", HOT_CITY, "12001"])

    def query_params(self) -> dict:
        filters = {
            "city_insee_code": self.city(),
            "building_type": self.pick([1, 2, 5]),
            "is_rental": self.pick([True, False]),
            "energy_consumption": self.letter(),
            "min_price": self.pick(
                [160000.0, 0.0, -INF, NAN, 1000.0 * self.random.randint(100, 300)]
            ),
            "max_price": self.pick(
                [200000.0, INF, NAN, 1000.0 * self.random.randint(200, 400)]
            ),
            "min_area": self.pick([50.0, 51.0, 0.0, INF, NAN]),
        }
        filter_rate = self.pick([0, 0.2, 0.5])
        pagination = {
            "skip_rows": self.pick([None, None, -1, 0, 3, 31, 32, 200, 895, 2**31 - 1]),
            "page_size": self.pick([None, -1, 0, 1, 33, 2**31 - 1]),
        }
        return pagination | {
            name: value
            for name, value in filters.items()
            if self.random.random() < filter_rate
        }

    def api_requests(self) -> Rows:
        resources = [
            "regions",
            "departments",
            "cities",
            "fetching_reports",
            "scheduling_reports",
            "analysis_reports",
        ]
        requests = []
        for request_id in self.ids(2000):
            resource = self.mostly(
                self.pick(resources + ["property_ads"] * 4), ["other"], 0.01
            )
            method = self.mostly(
                self.pick(["GET", "GET", "GET", "POST", "PUT", "PUT", "PUT", "DELETE"]),
                ["put"],
                0.01,
            )
            target_ids = {
                "ad_id": self.random.randrange(150),
                "report_id": self.random.randrange(90),
                "geo_code": self.place_code(),
            }
            null_id_rate = 0.7 if method == "GET" else 0.05
            requests.append(
                {
                    "request_id": request_id,
                    "received_at": self.time(60, 80),
                    "http_method": method,
                    "resource_name": resource,
                    **{
                        name: self.mostly(target_id, [None], null_id_rate)
                        for name, target_id in target_ids.items()
                    },
                    "query_params": self.mostly(self.query_params(), [None]),
                    "request_body": self.body(self.request_members(resource)),
                }
            )
        return requests


def _geography_tables() -> dict[str, Rows]:
    regions = [("1", HOT_CITY), ("01", "12001"), ("2", "nowhere"), ("30", None)]
    departments = [
        ("7", "30", HOT_CITY),
        ("07", "1", HOT_CITY),
        ("12", "02", "07002"),
        ("7A", "88", None),
        ("991", "01", "nowhere"),
        ("5", "2", "66001"),
        ("40", "2", "05001"),
    ]
    return {
        "geo_regions": [
            {
                "region_insee_code": code,
                "region_name": f"Region {code}",
                "capital_city_insee_code": capital,
            }
            for code, capital in regions
        ],
        "geo_departments": [
            {
                "department_insee_code": code,
                "department_name": f"Department {code}",
                "region_insee_code": region,
                "capital_city_insee_code": capital,
                "area": 10.5,
            }
            for code, region, capital in departments
        ],
        "geo_cities": [
            {
                "city_insee_code": code,
                "city_name": f"City {code}",
                "zip_code": 1000,
                "latitude": latitude,
                "longitude": longitude,
                "population": 500 * index or None,
                "department_insee_code": department,
            }
            for index, (code, (latitude, longitude, department)) in enumerate(
                CITIES.items()
            )
        ],
    }


GEO_CSV_FILES = {
    "regions.csv": [
        "9,a header that looks like data,1,1,x",
        "01,North, 12.5 , 300 ,07001\r",
        "1,Repeated,1,1,x",
        "",
        "2,Bad area,nan,1,x",
        "2, Spaced ,1e3,+7,",
        "3,Too,many,1,1,x",
        "4,Too large,1,2147483648,x",
    ],
    "departments.csv": [
        "code,name",
        " 007,Seventh,.5,0,07001,01 ",
        "7A,Letters,1,1,x,1",
        "8,Fraction,1,1.0,x,1",
        "9,Short,1,1,x",
    ],
    "cities.csv": [
        "code,zip,name,latitude,longitude,department",
        "07001,1000,City 07001,45.0,1.0,07",
        "07002,01000,Renamed,45.03,1.04,7\r",
        "05001,1000,City 05001,,,05",
        "12001,1000,Blank coordinate, ,1,12",
        '88001,1,"Quoted, with comma",1,1,88',
        "88001,2,New,1e400,1,88",
        "88001,3,New, -1.5 ,,88",
        "88001,4,Later,1,1,88",
        ",5,No code,1,1,",
    ],
    "notes.csv": ["header", "1,Ignored,1,1,x"],
}


def awkward_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate edge-case rows for every input table."""
    generator = _TableGenerator(seed)
    csv_lines = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in GEO_CSV_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return {
        **_geography_tables(),
        "geo_csv_lines": csv_lines,
        "property_ads": generator.property_ads(),
        "ad_messages": generator.ad_messages(),
        "raw_ads": generator.raw_ads(),
        "crawl_events": generator.crawl_events(),
        "schedule_marks": generator.schedule_marks(),
        "register_responses": generator.register_responses(),
        "run_reports": generator.run_reports(),
        "api_requests": generator.api_requests(),
    }
