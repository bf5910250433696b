"""Small input tables populated with edge cases.

All names, codes and addresses are synthetic, and many values are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from itertools import product

from tests.support import at

NAN, INF = float("nan"), float("inf")
HOUR = timedelta(hours=1)

USERS = ["ana", "Ana", "", "a/b=c%d", "Ñ" * 150]
CODES = ["B1", "B2", " B1", "", None]
POINTS = ["T_ext", "t_ext", "Aula~1.TempFora", "", None]
READING_VALUES = ["21.5", " 21.5 ", "+7", "1e2", ".5", "5."]
READING_VALUES += ["1e999", "nan", "inf", "1d", "30,5", "3\n", "", None]
OBJECT_TYPES = ["analogInput", "analoginput", "file", "device", None]
NUMERIC_STRINGS = [
    "120.5",
    " 7 ",
    "-3",
    "0",
    "1,5",
    "1e3",
    "5.",
    "\t4",
    "4\n",
    "",
    None,
]


def build_tables() -> dict[str, list]:
    """Return the rows of every table, keyed by table name."""
    builders = (
        sheet_rows,
        landed_files,
        graph_elements,
        supplies,
        meter_readings,
        weather_obs,
        gather_state,
        raw_cells,
        topic_messages,
        device_points,
        poll_log,
        point_readings,
        service_responses,
    )
    return {builder.__name__: builder(random.Random(7)) for builder in builders}


def _with_random_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend unique IDs, including negative and widely spaced ones, and shuffle the rows."""
    ids = rng.sample(range(-len(rows), 2 * len(rows)), len(rows))
    id_rows = [
        (n * 2**41 if n % 3 == 0 else n, *row) for n, row in zip(ids, rows, strict=True)
    ]
    return rng.sample(id_rows, len(id_rows))


def sheet_rows(rng: random.Random) -> list[tuple]:
    towns = ["Reus (43201)", " Flix ", "X (a) (b)", "Y (", "(1)", "", None]
    delimited_lists = ["R1;", "R1;R2;R1;", "R2", ";", "é😀", "", None]
    dates = [
        "2021-11-15 00:00:00",
        "2021-11-20 23:30:00",
        "2021-02-30 00:00:00",
        "2021-11-15",
    ]
    dates += ["2021-11-15 24:00:00", "2021-1-5 00:00:00", " 2021-11-15 00:00:00", None]
    text = ["a", " b\n", "", None]
    inventory = [
        CODES,
        text,
        towns,
        text,
        text,
        delimited_lists,
        text,
        text,
        *[NUMERIC_STRINGS] * 4,
    ]
    inventory += [delimited_lists, text, text, delimited_lists]
    measures = [
        CODES[:2],
        *[text] * 5,
        NUMERIC_STRINGS,
        dates,
        dates[:3],
        NUMERIC_STRINGS,
        text,
        text,
    ]
    rows = [(99, 0, "measures", "only header.xls", "ana", ["x"])]
    for file_id, user in enumerate(USERS * 2):
        for offset, kind, columns in (
            (0, "inventory", inventory),
            (20, "measures", measures),
        ):
            for row_no in range(20):
                cells = [rng.choice(choices) for choices in columns][
                    : rng.choice([0, 3, *[16] * 8])
                ]
                rows.append(
                    (
                        file_id + offset,
                        row_no,
                        kind,
                        f"{file_id}/edició.xls",
                        user,
                        cells,
                    )
                )
    return rng.sample(rows, len(rows))


def _make_catalogue_files() -> list[tuple[str, bytes]]:
    points_csv = (
        "BACnet Name,BACnet Type,Object ID,Description\r\n"
        'T_ext,analog-input,"(analog-input, 1)","a, ""b"""\r\n\r\n'
        ',ANALOG INPUT," ( x , 2 ) ",Tub de 2" retorn\n'
        "back\\,binaryInput, 3 ,x,extra\nshort,o'neil a1b,4\nno id,analog-input,\n"
        "no type,--,5\nsigned,analog-input,-6\nhuge,analog-input,99999999999999999999\n \n"
        'f,file,1,""\ncut,analog-input,7,"never closed, '
    )
    export_csv = (
        'Value,NAME,TYPE,DESCR\n"47,78 °C",T_ext,a,\n" -3,5%",,a,x\n On ,t_ext,d,\noff,b,d,\n'
        f'"30,",c,a,\n12.5,twice,a,\n,twice,a,"{"long "" " * 20_000}"\n'
    )
    ede_csv = (
        "#x\n\n\n1\n2\n3\n4\ndescription;#keyname;object-instance;object-type\n"
        '"a;b";T_ext😀;1;0\n\n;dropped;2;8\n;float;3;0.0\nx;;?;19\nshort\n'
    )
    ede_le = b"\xff\xfe" + ede_csv.encode("utf-16-le")
    ede_be = b"\xfe\xff" + ede_csv.encode("utf-16-be")
    return [
        *(
            ("point_list", body)
            for body in (points_csv.encode(), points_csv.encode("utf-8-sig"), b"")
        ),
        ("point_list", points_csv.encode() + b"\xff"),
        ("point_list", b"BACnet Name,BACnet Type\na,b\n"),
        *(
            ("controller_export", body)
            for body in (export_csv.encode(), export_csv.encode("latin-1"))
        ),
        ("controller_export", b"\n\nTYPE,NAME,DESCR,Value\nt,T_ext,d,Off"),
        *(
            ("ede", body)
            for body in (ede_le, ede_be, ede_le[2:], ede_le[:-1], ede_le + b"\x3d\xd8")
        ),
    ]


def _make_documents(rng: random.Random) -> list[tuple[str, bytes]]:
    def make_agent(name, building, mask="255.255.240.0", **overrides):
        bacnet = {"ipAddress": "192.0.2.9", "dataProtocol": {"publicId": "bacnet-ip"}}
        data = {
            "publicId": name,
            "deviceId": building,
            "activeVpnSession": {"vpnAddress": "198.51.100.1"},
            "config": {"routerLan": {"network": "192.0.2.0", "netMask": mask}},
            "devices": [
                None,
                {"dataProtocol": None},
                bacnet,
                {**bacnet, "ipAddress": "second"},
            ],
        }
        return {"data": data | overrides}

    def make_log_line():
        fields = {
            "log_id": ["r1", "r2", None],
            "time": ["2022-04-01 10:00:00", "2022-04-01 09:00:00"],
            "log_type": ["gather", "store", "Gather", None],
            "message": ["finish", "failed once", "Failed", "é", None],
            "device": ["400", None],
            "frequency": ["data_1h"],
        }
        return json.dumps(
            {k: rng.choice(v) for k, v in fields.items()}, ensure_ascii=False
        )

    entries = [
        {"publicId": "g", "name": None},
        {"publicId": "g", "name": "2nd"},
        None,
        5,
        {},
    ]
    links = [
        {"rel": "A", "href": "1"},
        {"rel": "A"},
        {"href": "2"},
        {"rel": "a", "href": "3"},
        None,
    ]
    devices_without_ip = [{"dataProtocol": {"publicId": "bacnet-ip"}}]
    documents = [
        *(
            ("agent", make_agent(*args))
            for args in (("a", "b1"), ("a2", "b1"), ("b", "b2", "256.0.0.0"))
        ),
        *(
            ("agent", make_agent("c", "b3", **overrides))
            for overrides in ({}, {"activeVpnSession": None})
        ),
        ("agent", make_agent("d", "b3", devices=devices_without_ip)),
        ("agent", make_agent("e", "b3", config="text")),
        ("agent", [make_agent("f", "b3")]),
        *(
            ("agent_list", {"data": data})
            for data in (entries * 2, entries[1:], [], {}, None)
        ),
        ("discovery", {"links": links}),
        ("discovery", {"links": "none"}),
    ]
    bodies = [(kind, json.dumps(document).encode()) for kind, document in documents]
    malformed = [
        (kind, bad) for kind, body in bodies for bad in (body[:-2], body + b"]}", b"")
    ]
    logs = [
        "\r\n".join(make_log_line() for _ in range(60)).encode() + b'\n\n[]\n{"a":"\xc3'
        for _ in "ab"
    ]
    work_lists = [b'u\t"x\t n \\\textra\r\n\r\nshort\n\t\t\n \n', b"\xff\tbad"]
    return [
        *bodies,
        *malformed,
        *(("run_log", b) for b in logs),
        *(("work_list", b) for b in work_lists),
    ]


def landed_files(rng: random.Random) -> list[tuple]:
    def make_page():
        fields = {
            "num_cas": ["C1", "C2", "C3", "C4", "C5", "", None],
            "referencia_cadastral": ["R1", "R2", "", None],
            "data_entrada": ["2020-01-01", "2021-01-01", None],
            "qualificacio": ["A", "a", None],
            "odd.name": ["x"],
        }
        return json.dumps(
            [
                {k: rng.choice(v) for k, v in fields.items() if rng.random() < 0.8}
                for _ in range(3)
            ]
        ).encode()

    files = [
        (kind, "ana", building, None, None, body)
        for building in ("b1", None)
        for kind, body in _make_catalogue_files()
    ]
    files.append(("point_list", "ana", "b2", None, None, files[0][-1]))
    files += [
        (kind, "ana", None, None, None, body) for kind, body in _make_documents(rng)
    ]
    batches = {
        2: {-1: make_page(), 0: make_page(), 1: make_page(), 2: b"[]", 3: make_page()},
        5: {1: make_page()},
        6: {0: make_page(), 1: b'[{"num_cas":"C9"},7]'},
        7: {0: make_page(), 1: make_page()[:-1], None: make_page()},
        9: {0: make_page(), 1: make_page(), 3: make_page(), 2**31 - 1: make_page()},
        None: {0: make_page()},
    }
    for user, (batch_no, pages) in product(USERS[:3], batches.items()):
        if user or batch_no in (2, 5):
            files.append(("certificate_page", user, None, batch_no, 1, b"{}"))
            files += [
                ("certificate_page", user, None, batch_no, *item)
                for item in pages.items()
            ]
    return [
        (
            n,
            kind,
            f"in/{n}",
            user,
            building,
            building,
            batch,
            page_no,
            at("2022-04-01") + n * HOUR,
            body,
        )
        for n, (kind, user, building, batch, page_no, body) in enumerate(files)
    ]


def graph_elements(rng: random.Random) -> list[dict]:
    chain = ["root", *(f"deep{n}" for n in range(21))]
    cycle = [f"ring{n}" for n in range(5)]
    parent_child_pairs = [
        *zip(chain, chain[1:], strict=False),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        *(("root", "left"), ("root", "left"), ("root", "right"), ("left", "both")),
        *(
            ("right", "both"),
            ("root2", "both"),
            ("nameless", "right"),
            ("deep3", "deep9"),
        ),
        *(("left", "loop1"), ("loop1", "loop2"), ("loop2", "loop1"), ("self", "self")),
        *(
            ("ring2", "between"),
            ("between", "self"),
            ("ghost", "alone"),
            ("s0", "alone"),
        ),
    ]
    roots = {
        "root": ("ana", "https://a.example#x#y"),
        "root2": ("Ana", "https://b.example"),
    }
    org_ids = {org_id for pair in parent_child_pairs for org_id in pair} - {
        "ghost",
        "s0",
    }
    nodes = [
        {"element_id": org_id, "kind": "Organization"}
        | dict(zip(("user_id", "uri"), roots.get(org_id, ()), strict=False))
        for org_id in sorted(org_ids)
    ]
    source_orgs = [
        ("A", "deep20"),
        ("A", "both"),
        ("B", "loop2"),
        ("C", "root"),
        ("C", "ring0"),
        (None, "left"),
    ]
    nodes += [
        {"element_id": f"s{n}", "kind": "MeterSource", "username": username}
        for n, (username, _) in enumerate(source_orgs)
    ]
    coordinates = [
        ("41.5", "-0.0004"),
        ("41.4995", "0"),
        ("41.0625", "-2.0005"),
        ("41,5", "2"),
        (None, "2"),
    ]
    nodes += [
        {
            "element_id": f"w{n}",
            "kind": "WeatherStation",
            "latitude": lat,
            "longitude": lon,
        }
        for n, (lat, lon) in enumerate([*coordinates, ("1", "1")])
    ]
    spaces = [("B1", "S1"), ("B1", "S1"), ("B1", "S2"), ("B2", "S1"), (None, None)]
    nodes += [
        {
            "element_id": f"p{n}",
            "kind": "BuildingSpace",
            "building_code": code,
            "cups": cups,
        }
        for n, (code, cups) in enumerate(spaces)
    ]
    edges = [
        *(
            ("hasSubOrganization", *pair)
            for pair in [*parent_child_pairs, (None, "root")]
        ),
        *(
            ("hasSource", *rng.sample([f"s{n}", node], 2))
            for n, (_, node) in enumerate(source_orgs)
        ),
        *(("isObservedBy", *rng.sample([f"w{n}", f"p{n}"], 2)) for n in range(5)),
        ("isObservedBy", "w5", "root"),
    ]
    return nodes + [
        {"element_id": f"e{n}", "kind": kind, "src": src, "dst": dst}
        for n, (kind, src, dst) in enumerate(edges)
    ]


def supplies(rng: random.Random) -> list[tuple]:
    dates = [
        "2019/12/31",
        "2020/2/29",
        "2021/08/31",
        "2021/10/31",
        "2022/03/27",
        "2022/04/11",
    ]
    dates += [
        "2022/04/12",
        "2021/02/30",
        " 2021/01/01",
        "21/1/1",
        "2021-01-01",
        "",
        None,
    ]
    rows = [
        (
            rng.choice("ABCD"),
            f"X{n}",
            rng.choice(["1", "", None]),
            None,
            start,
            rng.choice(dates),
        )
        for n, start in enumerate(dates * 3)
    ]
    rows += [
        ("A", "X0", None, "5", "2021/1/31"),
        ("B", None, "2"),
        ("C", "", None, None, "2022/4/1"),
    ]
    rows += [
        ("A", "S1", "1", "5", "2021/10/01"),
        ("B", "S2", "1", "5", "2021/10/20", "2021/12/01"),
    ]
    return _with_random_ids(rng, rows)


def meter_readings(rng: random.Random) -> list[tuple]:
    def make_reading(provider, meter, data_type, ts, kwh, peaks=None):
        landed_at = at("2022-02-28") + rng.choice([0, 7, 15, 30, 90]) * 24 * HOUR
        return (
            provider,
            meter,
            data_type,
            ts,
            kwh,
            rng.choice(["Real", "Estimada", None]),
            peaks,
            landed_at,
        )

    rows = [
        make_reading(
            "distributor",
            meter,
            "data_1h",
            at("2021-10-25") + n * HOUR,
            rng.randrange(40) / 4,
        )
        for meter in ("S1", "S2")
        for n in range(45 * 24)
    ]
    times = [at("2022-03-26 22:00") + n * HOUR / 4 for n in range(12)]
    times += [
        at("1969-12-31 23:59:59.5"),
        at("2022-03-26 22:00:00.5"),
        at("2022-01-31"),
        None,
    ]
    times += [at("2022-04-10 22:00"), at("2021-12-01 23:00"), at("2021-09-30 22:00")]
    series = [
        ("distributor", "S1", data_type)
        for data_type in ("data_1h", "data_15m", "other")
    ]
    series += [
        ("platform", "400", data_type)
        for data_type in ("data_1h", "data_daily", "data_month")
    ]
    series += [("platform", "unknown", "data_1h"), ("distributor", "", "data_15m")]
    for key, ts in product(series, times):
        typical_kwh = 4.0 if key[2] == "data_1h" else 1.0
        for _ in range(rng.randint(1, 4)):
            rows.append(
                make_reading(
                    *key,
                    ts,
                    rng.choice([typical_kwh] * 15 + [1.5, -1.0, NAN, INF, None]),
                )
            )
    for n in range(11):
        rows.append(
            make_reading("distributor", "S2", "data_15m", times[n], 1.0 + n / 1000)
        )
        rows.append(make_reading("distributor", "S2", "data_1h", times[n], 4.0))
    for ts in times * 2:
        peaks = [
            (
                rng.choice([0, 1, 2, 6, 7, None]),
                rng.choice(times[-8:]),
                rng.choice([3.5, NAN, None]),
            )
            for _ in range(8)
        ]
        peaks = rng.choice([[*peaks, None], peaks, [], None])
        rows.append(make_reading("distributor", "S1", "max_power", ts, None, peaks))
    return _with_random_ids(rng, rows)


def weather_obs(rng: random.Random) -> list[tuple]:
    rows = [
        ("41.500~0.000", at("2021-10-25") + n * HOUR, n // 24 % 25 + rng.random())
        for n in range(45 * 24)
        if rng.random() < 0.9
    ]
    times = ["2021-12-31 23:00", "2022-01-01", "2022-04-11", "2022-04-11 01:00"]
    rows += [
        ("41.063~-2.001", at(ts), temperature)
        for ts, temperature in product(
            times, [1.0, 1.0, 4.0, 0.0, -0.0, NAN, INF, None]
        )
    ]
    return rows + rows[:200]


def gather_state(rng: random.Random) -> list[tuple]:
    def make_chunk(cups, data_type, start, end, seq, n_values=0, total=100, retries=2):
        bounds = (day and at(day) for day in (start, end))
        return (
            "meter",
            cups,
            data_type,
            f"{start}~{end}",
            seq,
            *bounds,
            n_values,
            total,
            retries,
        )

    return [
        make_chunk(
            "S1", "data_1h", "2021-10-01", "2021-12-01", 4, total=500, retries=40
        ),
        make_chunk("S1", "data_1h", "2021-11-01", "2021-11-10", 4, n_values=None),
        make_chunk("S1", "data_1h", "2021-11-10", "2021-11-01", 1),
        make_chunk("S1", "data_1h", None, "2021-11-01", 2, n_values=5),
        make_chunk(
            "S1", "data_1h", "2021-11-02", "2021-11-02", 3, n_values=-1, total=0
        ),
        make_chunk("S1", "data_15m", "2022-03-27", "2022-03-27", -7, total=None),
        make_chunk("S1", "other", "2022-03-01", "2022-05-01", 0),
        make_chunk("S2", "data_1h", "2021-10-20", "2021-12-20", 0, retries=0),
        make_chunk("S2", "data_1h", "1960-01-01", "2030-01-01", 0, retries=None),
        make_chunk("gone", "data_1h", "2022-03-01", "2022-05-01", 0),
        (
            "metering",
            "400",
            "data_1h",
            "",
            0,
            at("2021-01-01"),
            at("2021-12-31 13:30:00.25"),
        ),
        ("metering", "400", "data_1h", "old", 1, at("2020-01-01"), None),
        (
            "metering",
            "400",
            "data_daily",
            "",
            0,
            at("2020-01-01"),
            None,
            *[None] * 4,
            "old error",
        ),
        ("metering", "400", "data_month", "", 0, None, at("2020-02-29")),
        ("metering", "1000", "data_1h", "", 0, None, at("2022-04-10")),
        ("metering", "S1", "data_1h", "", 0, at("1950-01-01"), None),
        (
            "weather",
            "41.500~0.000",
            "hourly",
            "",
            0,
            at("2021-01-01"),
            at("2021-10-26"),
        ),
        ("weather", "41.500~0.000", "daily", "", 0, at("2020-01-01"), None),
        ("weather", "gone", "hourly", "", 0, None, at("2022-02-01")),
    ]


def raw_cells(rng: random.Random) -> list[tuple]:
    keys = [
        "1",
        "10",
        "100",
        "1000",
        "10000",
        "11",
        "12",
        "1é",
        "200",
        "400",
        "800",
        "8000",
        "",
    ]
    columns = {
        ("info", "nom"): ["a", "", "None"],
        ("meta", "nom"): ["m"],
        ("info", "meta:nom"): ["clash"],
        ("info", "id"): ["stale"],
        ("info", "info:origen"): ["o"],
        ("info", "tarifa"): ["T2", "T3", "t2"],
        ("info", "cups"): [" s1 ", "X1", "é" + "a" * 25, " "],
        ("info", "id_centres_consum"): ["400", "400.0", ""],
    }
    tables = [(user, "supplies") for user in USERS] + [
        (user, "buildings") for user in USERS[1:]
    ]
    rows = [
        (*table, key, *column, rng.choice(columns[column]))
        for table, key in product([*tables, ("ana", "solarpv"), ("ana", "other")], keys)
        for column in rng.choices(
            list(columns)[: 8 if table[1] == "supplies" else 4], k=5
        )
    ]
    rows += [("ana", "supplies", f"5{n}", "info", "nom", "n") for n in range(25)]
    rows += [("ana", "entities", str(n), "info", "nom", "n") for n in range(2001)]
    epochs = [
        "1648512000",
        "1648511999.9999999",
        "1648600000.1234567",
        "1649116800",
        "1e9",
        "",
        "9" * 30,
    ]
    point_keys = [f"b1~{point}~{epoch}" for point, epoch in product(POINTS, epochs)]
    rows += [
        (
            "ana",
            "point_data",
            key,
            *rng.choice([("v", "value"), ("info", "type")]),
            rng.choice("123"),
        )
        for key in [*point_keys, "b1~1648600000", "b1"] * 2
    ]
    times = [at("2021-12-31 23:59:59"), at("2021-06-01"), at("2022-01-01")]
    return _with_random_ids(rng, [(*row, rng.choice(times)) for row in rows])


def topic_messages(rng: random.Random) -> list[tuple]:
    def make_envelope():
        fields = {
            "id": ["1", "2", None],
            "cups": ["S1", "a~b", None],
            "nom": ["x", "y", "", None],
        }
        records = [{k: rng.choice(v) for k, v in fields.items()} for _ in range(3)]
        envelope_fields = {
            "user": ["ana"] * 5 + ["", None],
            "collection_type": ["buildings"] * 5 + [None],
            "source": ["distributor", "inventory", "platform", None],
            "row_keys": [["id"], ["cups", "id"], ["absent"], [], None],
            "logger": [{"log_id": "L1"}, {"log_id": "L2"}, {"log_id": "L3"}, {}, None],
            "message_part": [
                "1/1",
                "1/3",
                "03/3",
                "0/1",
                "4/3",
                "1/1234567",
                " 1/1",
                None,
            ],
            "data": [records] * 5 + [[*records, None], [], None, {"id": "1"}],
        }
        return {name: rng.choice(choices) for name, choices in envelope_fields.items()}

    payloads = [json.dumps(make_envelope()) for _ in range(250)]
    large_envelope = {
        "extra": {"kept": [1, 2.5, None]},
        "data": [{"id": str(n)} for n in range(2500)],
    }
    payloads += [
        json.dumps(large_envelope),
        '{"data":[{"a":"1"}]}',
        None,
        "",
        "[]",
        "null",
    ]
    payloads += [
        bad for text in payloads[:10] for bad in (text[:-1], text + "x", f"[{text}]")
    ]
    rows = [
        (
            offset,
            rng.choice(["store", "store", "harmonize", "harmonize", "other"]),
            rng.randrange(2),
            at("2022-04-01") + rng.choice([0, 1, 1.0001, 3]) * HOUR,
            payload,
        )
        for offset, payload in enumerate(payloads)
    ]
    return rows + rows[:40]


def device_points(rng: random.Random) -> list[tuple]:
    rows = [
        (
            building,
            rng.choice("XY"),
            point,
            rng.choice(OBJECT_TYPES),
            rng.choice([1, 2, 9, 10, None]),
        )
        for building, point in product(["b1", "b1", "b1", "b2", "b3"], POINTS)
    ]
    return _with_random_ids(rng, [*rows, ("b1", "X", "stuck", "analogInput", 1)])


def poll_log(rng: random.Random) -> list[tuple]:
    def make_attempts():
        entries = [(point, 1, "t", rng.choice([True, False, None])) for point in POINTS]
        return rng.choice([[], [*entries, None]])

    times = [at("2022-04-06 12:00") + n * HOUR / 2 for n in range(30)]
    times += [
        at("2022-04-07 23:59:59.9"),
        at("2022-04-08"),
        at("2022-03-27"),
        at("2021-04-06"),
    ]
    rows = [
        (
            rng.choice(["b1", "b2"]),
            rng.choice(["X", "x", "😀", "～", None]),
            ts,
            rng.random() < 0.5,
            make_attempts(),
        )
        for ts in rng.choices(times, k=130)
    ]
    rows += [("b3", "Half", at("2022-03-30"), n > 0, []) for n in range(800)]
    return _with_random_ids(rng, rows)


def point_readings(rng: random.Random) -> list[tuple]:
    starts = [
        at("2022-04-06 23:59:59"),
        at("2022-04-07"),
        at("2022-04-07 02:14:59"),
        at("2022-04-10"),
    ]
    rows = [
        (
            building,
            start,
            rng.choice(POINTS),
            rng.choice(OBJECT_TYPES),
            rng.choice([1, 2, 9, 10, None]),
            rng.choice(["d", None]),
            start.timestamp() + rng.choice([0, 0.0000005, 0.0078125, 0.9999996, 1.25]),
            value,
        )
        for building, start, value in product(
            ["b1", "b1", "b2", "b3", "b9"], starts, READING_VALUES
        )
    ]
    rows += [
        ("b1", starts[1], "stuck", "analogInput", 1, None, 1649289600.0 + n, "1")
        for n in range(20)
    ]
    rows += [("b1~Aula", starts[1], "1.TempFora", None, None, None, 1649289600.0, "z")]
    rows += [
        ("b9", starts[1], "T_ext", None, None, None, epoch, "1")
        for epoch in (-0.5, 1e14)
    ]
    return [
        *rows,
        *rows[:30],
        ("b1", at("2022-04-08"), None, None, None, None, 1649376000.0),
    ]


def service_responses(rng: random.Random) -> list[tuple]:
    days = [
        "2021-11-01",
        "2021-11-03",
        "2021-11-31",
        "2021-11-1",
        "9999-12-31",
        "",
        None,
    ]
    invoice_fields = {
        "id": ["1", "1~a", "2", "3", "4", "5", "", None],
        "d_mod": ["a~b", "b", "", None],
        "cups": ["S1", " s1", "S2", " ", None],
        "consum": NUMERIC_STRINGS,
        "data_inici": days,
        "data_fi": days,
    }
    times = [
        "2019-01-31 00:00:00",
        "2022-01-31 05:00:00",
        "2022-01-01 24:00:00",
        "2022-01-01",
    ]
    reading_fields = {"datetime": [*times, None], "value": NUMERIC_STRINGS}

    def make_responses(fields: dict[str, list]) -> list[tuple]:
        def make_body() -> str:
            records = [
                {name: rng.choice(fields[name]) for name in fields} for _ in range(30)
            ]
            return json.dumps([*records, {}])

        invalid_bodies = [make_body()[:-1], "[{}, 1]", '{"error":"quota"}', None]
        valid_responses = [(200, body) for body in (make_body(), make_body(), "[]")]
        return [
            *valid_responses,
            (502, make_body()),
            (None, None),
            *((200, body) for body in invalid_bodies),
        ]

    rows = [
        ("login", "ana", "", "", 0, 200, None),
        ("login", "Ana", "", "", 0, None, None),
    ]
    rows += [
        ("invoices", user, "", "", 0, *response)
        for user in USERS
        for response in make_responses(invoice_fields)
    ]
    for request in (
        ("data_1h", "2021-12-31"),
        ("data_month", "2021-03-01"),
        ("data_1h", "x"),
    ):
        rows += [
            ("metering", "400", *request, 0, *response)
            for response in make_responses(reading_fields)
        ]
    return _with_random_ids(rng, rows)
