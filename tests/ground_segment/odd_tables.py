"""Small input tables of edge-case rows. All data is synthetic, including the malformed files and messages."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests import avro_codec

CONFIG_TABLES = ("avro_schemas", "load_marks", "metadata_files")
LOADS = (-1, 2, 3, 10)

# DST transitions: in the tests' session time zone, 02:30 on 9 March does not exist and 01:30 on 2 November occurs twice.
TIMES = [
    None,
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 10),
    datetime(2025, 11, 2, 1, 30, 0, 1),
    *(
        datetime(2025, 12, 13) + timedelta(hours=16 * step, microseconds=step % 3 * 500)
        for step in range(9)
    ),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "2025-13-41T08:15:00",
        "2025-02-30 00:00:00",
        "2025-08-01",
        "2025-08-01T10:00:00Z",
        "2025-08-01T10:00",
    ),
    *(
        "2025-03-09T02:30:00",
        " 2025-04-01 00:00:00 ",
        "2025-06-30T23:59:59.999999",
        "2025-07-01T00:00:00",
    ),
    *("2025-05-05T05:05:05.123456789", "2025-05-05T24:00:00"),
]
NUMERIC_STRINGS = [
    *(None, "", "1.5", "-1.5", " 7 ", "+8", "1e2"),
    *("12,5", "NaN", "Infinity", "12d", "0x10", "1_0", "999", "\t3"),
]
NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -2.7,
    2.7,
    10000.0,
    10000.5,
    3e9,
    41.5,
]
WORDS = [
    *(None, "", " ", "ok", " OK", "Fault ", "fault", "warning\t"),
    *("Größe", "связь", "\N{ROCKET}", "\N{NO-BREAK SPACE}x"),
]

MALFORMED_JSON_RECORDS = [
    *(
        "",
        " \n\t",
        "null",
        "17",
        '[{"timestamp": 1}]',
        '{"timestamp": 1} x',
        '{"timestamp": 1}{"timestamp": 2}',
    ),
    *(
        "{'timestamp': 1}",
        '{"timestamp": 1, "iss_position": {"latitude": "1"',
        '{"id": "a\tb"}',
        "<html></html>",
    ),
]
CONTACT_FIELDS = {
    "contact_id": [
        "",
        "1",
        "2",
        "3",
        "4",
        "+5",
        "9007199254740993",
        "2.0",
        "99999999999999999999",
    ],
    "station": ["", "007", " Weißkarn ", '"a\tb;c"', "x\\", '""', "#1"],
    "antenna": ["", "127", "128", "-128", " 3 "],
    "band_mhz": ["", "32767", "32768"],
    "frames": ["", "1.5", "2.0", "1e3", "2147483648", "-4"],
    "elevation": ["", "1.5", "1,5", "NaN", "2", "1e1"],
    "megabytes": ["", "1", "2.25", "3e2"],
    "locked": ["", "true", "FALSE", "yes", "N", "1", "maybe"],
    "pass_date": ["", "2025-12-01", "2025-13-01", "2025-1-1", "2025"],
    "logged_at": [text or "" for text in TIMESTAMP_STRINGS],
    "checksum": ["", "0012", "1e5"],
    "remark": [""],
}
NOTICES = [
    '<notice id="1"><craft> 007 </craft><severity/><outage><minutes>1.5</minutes></outage></notice>',
    '<notice id="x"><issued_at>2025-03-09T02:30:00</issued_at><outage><minutes> 12 </minutes></outage></notice>',
    '<notice id="3"><body>a &amp; <![CDATA[</notice> <notice id="9">]]> &#233;</body><outage/></notice>',
    "<notice/>",
    '<notice id="1"><severity>HIGH É</severity><issued_at zone="utc">2025-03-09 02:30:00</issued_at></notice>',
    "<notice\n id='4' note=\"a > b/\"><issued_at>2025-12-01</issued_at><outage>long</outage></notice >",
    '<!-- <notice id="5"></notice> --><noticeboard>x</noticeboard>',
]
MALFORMED_NOTICES = [
    '<notice id="6"><craft>a</severity></notice>',
    '<notice id="7"><body>&bad;</body></notice>',
    "<< & </oops>",
]


def write_edge_case_tables(template_dir, output_dir, seed=7):
    """Write all input tables to ``output_dir``, using the schemas and configuration tables from ``template_dir``."""
    rng = random.Random(seed)
    schemas = pq.read_table(template_dir / "avro_schemas.parquet").to_pylist()
    tables = {
        "sensor_readings": _readings(rng),
        "spacecraft": _spacecraft(rng),
        "position_polls": _polls(rng),
        "stored_positions": _stored_positions(rng),
        "lineitem": _order_lines(rng),
        "position_files": _files(
            rng, ["positions_a", "positions_b"], 150, _position_file
        ),
        "contact_files": _files(
            rng, ["contacts", "contacts_export"], 30, _contact_file
        ),
        "notice_files": _files(rng, ["notices"], 30, _notice_file),
        "json_messages": _messages(
            rng, ["craft.status"] * 2 + ["craft.commands", "Craft.Status"], _json_value
        ),
        "avro_messages": _messages(
            rng, ["orbit.fixes", "orbit.burns", "orbit.mixed"], _avro_values(schemas)
        ),
    }
    _write(template_dir, output_dir, tables)
    return tables


def write_empty_tables(template_dir, output_dir):
    _write(
        template_dir,
        output_dir,
        dict.fromkeys(write_edge_case_tables(template_dir, output_dir), []),
    )


def _write(template_dir, output_dir, tables):
    for name in CONFIG_TABLES:
        pq.write_table(
            pq.read_table(template_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    for name, rows in tables.items():
        schema = pq.read_schema(template_dir / f"{name}.parquet").remove_metadata()
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=64,
        )


def _random_row(rng, **choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_fields(rng, **choices):
    fields = [
        field for field in _random_row(rng, **choices).items() if rng.random() < 0.85
    ]
    return dict(rng.sample(fields, len(fields)))


def _readings(rng):
    measures = [
        None,
        *({"value": number, "unit": rng.choice(WORDS)} for number in NUMBERS),
    ]
    rows = [
        _random_row(
            rng,
            reading_id=range(-5, 90),
            craft_id=[None, 1, 1, 1, 2, 3, 99],
            channel=WORDS,
            measure=measures,
            status=WORDS,
            flags=[None, [], [None], ["a", None, ""]],
            note=WORDS,
            measured_at=TIMES,
            ingested_at=TIMES[: 1 + 4 * index],
            load_no=[load_no],
        )
        for index, load_no in enumerate(LOADS)
        for _ in range(80)
    ]
    return rows + rng.sample(rows, 30) + [rows[100]] * 150


def _spacecraft(rng):
    names = [*WORDS, "a \t\r\n b\N{NO-BREAK SPACE} "]
    choices = {
        "craft_name": names,
        "fleet": WORDS[:5],
        "orbit_class": names,
        "launched_on": [None, date(2021, 1, 2)],
    }
    return [
        {"craft_id": craft_id, **_random_row(rng, **choices, updated_at=TIMES)}
        for craft_id in range(1, 25)
    ]


def _polls(rng):
    rows = []
    for index, load_no in enumerate(LOADS):
        is_clean_load = index in (0, 2)
        coordinates = [None, "1.5", " -2 "] if is_clean_load else NUMERIC_STRINGS
        days = [f"2025-0{5 + index}-0{day}T00:00:00" for day in (1, 2) if index]
        timestamps = [None] * 3 + days + ([] if is_clean_load else TIMESTAMP_STRINGS)
        positions = [
            None,
            *(
                _random_row(rng, latitude=coordinates, longitude=coordinates)
                for _ in range(12)
            ),
        ]
        keys = [
            None,
            0,
            -7,
            *range(65_476, 65_600 + 150 * index, 30),
            65_900 + 61 * index,
            2**45 * (index == 3),
        ]
        rows += [
            _random_row(
                rng,
                timestamp=keys,
                iss_position=positions,
                message=WORDS,
                ingested_at=timestamps,
                load_no=[load_no],
            )
            for _ in range(40)
        ]
    return rows + rows[:20]


def _stored_positions(rng):
    timestamps = [
        None,
        datetime(2025, 4, 1),
        datetime(2025, 6, 2),
        datetime(2025, 6, 30, 23, 59, 59, 999999),
        *TIMES[:5],
    ]
    degrees = [1.5, -2.0, 90.0, -90.0, 1.5, None, float("nan")]
    return [
        _random_row(
            rng,
            timestamp=[key],
            latitude=degrees,
            longitude=[*degrees, 180.0, -179.0],
            message=["success", *WORDS[:3]],
            ingested_at=timestamps,
            write_date=["2025-01-01 00:45:01"],
        )
        for key in (
            None,
            -7,
            0,
            -(2**50),
            2**50,
            4102444799,
            4102444800,
            1741487400,
            *range(65_446, 66_000, 15),
        )
    ]


def _order_lines(rng):
    keys = [None, 1, 2]
    choices = dict(
        l_linenumber=keys,
        l_partkey=keys,
        l_suppkey=keys,
        l_quantity=NUMBERS,
        l_extendedprice=NUMBERS,
    )
    return [
        _random_row(rng, l_orderkey=range(9), l_shipdate=TIMES[:2], **choices)
        for _ in range(120)
    ]


def _files(rng, folders, count, generate_content):
    rows = [
        _random_row(rng, folder=folders, load_no=LOADS, landed_at=TIMES[1:])
        for _ in range(count)
    ]
    return [
        {
            **row,
            "file_path": f"raw/{row['folder']}/file {index}%é",
            "content": generate_content(rng, row),
        }
        for index, row in enumerate(rows)
    ]


def _position_file(rng, file):
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_JSON_RECORDS)
    coordinates = [*NUMERIC_STRINGS, 12.5, 3, True]
    positions = [
        _random_fields(rng, latitude=coordinates, longitude=coordinates)
        for _ in range(6)
    ]
    record = _random_fields(
        rng,
        message=[*WORDS, 5, False],
        iss_position=[None, "north", *positions],
        timestamp=[None, "12", 12.5, 2**70, *range(12)],
        ingested_at=TIMESTAMP_STRINGS,
        nothing=[None, {}],
        growing=[None] if file["load_no"] < 3 else [{"list": [[1], [], [2.5]]}],
    )
    if file["load_no"] > 0:
        altitudes = [410, 411] if file["load_no"] < 3 else [410.5, None]
        pollers = (
            [None, {"name": "a"}]
            if file["load_no"] < 10
            else [{"attempt": 2, "Name": "b"}, {}]
        )
        record |= _random_fields(
            rng,
            altitude_km=altitudes,
            poller=pollers,
            cached=[True, False],
            visibility=WORDS,
        )
        edge_case_fields = {
            "Message": ["shouted"],
            "a.b c": [1, "1", [1]],
            "_rescued": [1],
            "OBJECT<`": [[]],
        }
        record |= _random_fields(rng, **edge_case_fields)
    return json.dumps(
        record, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _contact_file(rng, file):
    columns = list(CONTACT_FIELDS)
    separator, lines = "\t", []
    if file["folder"] == "contacts_export":
        columns = rng.choice([columns, columns, columns[::-1]])
        separator = ";"
        lines = [*rng.choice([[], ["", " "]]), ";".join(columns)]
    for _ in range(rng.randrange(6)):
        fields = [*(rng.choice(CONTACT_FIELDS[name]) for name in columns), "spare"][
            : rng.choice([3, 12, 12, 12, 13])
        ]
        lines += [separator.join(fields), *rng.choice([[], [""], [" \t"]])]
    return rng.choice(["\n", "\r\n"]).join([*lines, *rng.choice([[], [""]])])


def _notice_file(rng, file):
    content = (
        "<notices>"
        + "\n".join(rng.choices(NOTICES * 3 + MALFORMED_NOTICES, k=rng.randrange(6)))
        + "</notices>"
    )
    return content[: rng.randrange(len(content))] if rng.random() < 0.3 else content


def _messages(rng, topics, generate_value):
    rows, offset = [], 65_500
    for _ in range(240):
        offset += rng.choice([1, 1, 1, 1, 2**41 if len(rows) % 50 == 49 else 3])
        row = _random_row(
            rng,
            topic=topics,
            partition=[0, 0, 7],
            timestamp=TIMES[1:],
            key=[None, b"k"],
            timestamp_type=[0],
        )
        rows.append(
            {**row, "offset": offset, "value": generate_value(rng, row["topic"])}
        )
    return [
        *rows,
        {**rows[0], "topic": topics[0], "partition": 3, "timestamp": TIMES[1]},
    ]


def _json_value(rng, topic):
    if rng.random() < 0.25:
        return rng.choice(
            [
                None,
                b'{"id": "\xff"}',
                *(text.encode() for text in MALFORMED_JSON_RECORDS),
            ]
        )
    numbers = [None, 1, 2.5, 2.5, "2.5", "NaN", "", True, [1]]
    record = _random_fields(
        rng, id=[None, "a", "a", 7], craft=[*WORDS[:5], True], ID=["other"]
    )
    if topic == "craft.commands":
        record |= _random_fields(
            rng,
            topic=WORDS,
            offset=numbers,
            args=[None, {}, {"axis": "x"}, {"axis": 1}, "x"],
        )
        record |= _random_fields(rng, actions=[None, [], [None], ["a", None, "b"], "a"])
    else:
        power_values = [
            None,
            "",
            [],
            *(_random_fields(rng, volts=numbers, amps=numbers) for _ in range(6)),
        ]
        record |= _random_fields(
            rng,
            mode=WORDS[3:5],
            battery=numbers,
            power=power_values,
            sent_at=TIMESTAMP_STRINGS[5:9],
        )
    return json.dumps(record, ensure_ascii=False).encode()


def _avro_values(registered_schemas):
    def generate_value(rng, topic):
        topic_schemas = [
            entry
            for entry in registered_schemas
            if ("fixes" in entry["subject"]) == ("fixes" in topic)
        ]
        entry = rng.choice(
            registered_schemas
            if topic == "orbit.mixed" or rng.random() < 0.1
            else topic_schemas
        )
        epochs = [-(2**63), 2**63 - 1, 0]
        record = _random_row(
            rng,
            craft=WORDS[1:4],
            epoch=epochs,
            altitude_km=NUMBERS[1:],
            revolution=[-1, 70],
        )
        record |= _random_row(
            rng,
            source=WORDS,
            quality=WORDS[1:],
            burn_at=[-1, 1741487400000001],
            kind=["RAISE", "AVOID"],
        )
        record |= _random_row(rng, pulses=[[], [0.1, 0.2], [1.5] * 300])
        payload = avro_codec.encode(json.loads(entry["schema_json"]), record)
        valid = avro_codec.frame(entry["schema_id"], payload)
        malformed = [
            b"",
            valid[:3],
            valid[:5],
            valid[:-1],
            b"\x01" + valid[1:],
            avro_codec.frame(2**32 - 1, payload),
        ]
        return rng.choice(
            [None, *[valid] * 12, *(malformed if topic == "orbit.fixes" else [])]
        )

    return generate_value
