"""Row-by-row versions of the jobs whose result SQL cannot state. Each takes a function that reads a table."""

import json
import re
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

from tests import avro_codec
from tests.helpers import sort_rows

TYPES = (
    "string boolean byte short int bigint float double date timestamp binary".split()
)
PROCEDURES = ("lower_case_columns", "upper_case_columns", "strip_str_columns")
FIX_FIELDS = ("craft", "epoch", "altitude_km", "revolution", "source", "quality")
SOURCE_COLUMNS = {
    "position_polls": "timestamp iss_position iss_position.latitude iss_position.longitude message ingested_at load_no",
    "sensor_readings": "reading_id craft_id channel measure measure.value measure.unit status flags note "
    "measured_at ingested_at load_no",
    "spacecraft": "craft_id craft_name fleet orbit_class launched_on updated_at",
}


def bronze_kafka_avro_ingest(read):
    return [
        (*_metadata(message), *(record and record[name] for name in FIX_FIELDS))
        for message, _, record in _avro_records(
            read, "orbit.fixes", "orbit.fixes-value"
        )
    ]


def avro_subject_override(read):
    rows = []
    for message, _, burn in _avro_records(read, "orbit.burns", "flight.Burn"):
        payload = burn and (
            burn["craft"],
            burn["burn_at"],
            burn["kind"],
            len(burn["pulses"]),
            sum(burn["pulses"], 0.0),
        )
        rows.append((*_metadata(message), *(payload or [None] * 5)))
    return rows


def avro_schema_evolution_restart(read):
    return [
        (
            message["partition"],
            message["offset"],
            version,
            record["craft"],
            record["source"],
            record["quality"],
        )
        for message, version, record in _avro_records(
            read, "orbit.fixes", "orbit.fixes-value"
        )
        if record
    ]


def kafka_avro_to_silver(read):
    latest = {}
    records = _avro_records(read, "orbit.fixes", "orbit.fixes-value")
    for message, _, fix in sorted(records, key=lambda decoded: _metadata(decoded[0])):
        if fix:
            source = fix["source"] and fix["source"].lower().strip(" ")
            cleaned = fix | {"source": source, "quality": fix["quality"].upper()}
            latest[fix["craft"], fix["epoch"]] = (
                *(cleaned[name] for name in FIX_FIELDS),
                message["timestamp"],
            )
    return list(latest.values())


def avro_fail_fast(read):
    rows = []
    for topic in {message["topic"] for message in read("avro_messages")}:
        records = _avro_records(read, topic)
        bad = [
            (m["partition"], m["offset"])
            for m, _, record in records
            if not record and m["value"] is not None
        ]
        outcome = (
            ("failed", 0, len(bad), *min(bad))
            if bad
            else ("loaded", len(records), 0, None, None)
        )
        rows.append((topic, *outcome))
    return rows


def bronze_xml_ingest(read):
    def row(notice):
        text = {
            path: notice.findtext(path, "").strip() or None
            for path in ("craft", "severity", "issued_at", "body")
        }
        numbers = _try_parse_int(notice.get("id", "")), _try_parse_int(
            notice.findtext("outage/minutes", "")
        )
        return (
            numbers[0],
            text["craft"],
            text["severity"],
            _try_parse_timestamp(text["issued_at"]),
            numbers[1],
            text["body"],
        )

    return [
        row(notice)
        for file in read("notice_files")
        for notice in _elements(file["content"], "notice")
    ]


def onboard_feed_by_metadata(read):
    latest = {}
    for notice_id, craft, severity, issued_at, minutes, _ in bronze_xml_ingest(read):
        latest.setdefault(notice_id, []).append((issued_at, craft, severity, minutes))
    best = {
        notice_id: sort_rows(rows)[-1]
        for notice_id, rows in latest.items()
        if notice_id is not None
    }
    taken = {mark["contract_id"] for mark in read("load_marks")}
    taken |= {
        own
        for file in read("metadata_files")
        for own in re.findall(r'contract_id": "(\w+)"', file["content"])
    }
    free = next(str(n) for n in range(1, 99) if str(n) not in taken)
    return [
        (key, craft, word and word.lower(), at, outage, free)
        for key, (at, craft, word, outage) in best.items()
    ]


def json_schema_inference(read):
    def type_of(values):
        values = [value for value in values if value is not None]
        kinds = {
            (
                float
                if type(value) is int and not -(2**63) <= value < 2**63
                else type(value)
            )
            for value in values
        }
        if kinds == {list}:
            return f"array<{type_of([item for value in values for item in value])}>"
        known = [
            ({int}, "bigint"),
            ({float}, "double"),
            ({int, float}, "double"),
            ({bool}, "boolean"),
        ]
        return next((name for fitting, name in known if kinds == fitting), "string")

    def leaves(prefix, objects):
        for name in {name for record in objects for name in record}:
            values = [
                record[name] for record in objects if record.get(name) is not None
            ]
            if values and all(isinstance(value, dict) for value in values):
                yield from leaves(f"{prefix}{name}.", values)
            else:
                yield prefix + name, type_of(values)

    records = [_try_parse_json(file["content"]) for file in read("position_files")]
    return list(leaves("", [record for record in records if isinstance(record, dict)]))


def bronze_run_all_specs(read):
    specs = {}
    for path, document in _documents(read).items():
        if path.startswith("bronze/") and path.endswith(".json") and document:
            specs |= {
                spec["name"]: spec
                for spec in (document if isinstance(document, list) else [document])
            }
    rows = []
    for name, spec in specs.items():
        settings = spec["configuration"]
        target = f"{spec['catalog']}.{spec['schema']}.{settings['target_table']}"
        usable = "source_path" in settings or "kafka_topic" in settings
        outcome = (
            ("loaded", _row_count(read, spec["format"], settings))
            if usable
            else ("invalid", None)
        )
        rows.append((name, target, *outcome))
    return rows


def contract_validation(read):
    rows, earlier = [], []
    for position, contract in enumerate(_contracts(read), start=1):
        parameters, found = contract["parameters"], defaultdict(list)
        mappings = parameters["column_mapping"]
        destinations = [mapping["destination_column"] for mapping in mappings]
        procedures = parameters["quality_procedures"]
        cleaned = [
            name
            for procedure in PROCEDURES
            for name in _names(procedures.get(procedure, ""))
        ]
        used = [
            *_names(parameters["pk_columns"]),
            parameters["watermark_column"],
            parameters["ordering_column"],
        ]
        found["repeated_id"] = [
            other for other in earlier if other == contract["contract_id"]
        ]
        found["unknown_type"], found["unknown_source_column"] = (
            _find_unknown_types_and_columns(mappings, parameters["source"]["table"])
        )
        found["repeated_destination"] = [
            name for name in destinations if destinations.count(name) > 1
        ]
        found["unknown_procedure"] = [
            name for name in procedures if name not in PROCEDURES
        ]
        found["unmapped_column"] = [
            name for name in used + cleaned if name not in destinations
        ]
        not_text = [
            name
            for name, mapping in zip(destinations, mappings)
            if mapping["type"] != "string"
        ]
        found["not_string"] = [name for name in not_text if name in cleaned]
        findings = {
            (problem, subject)
            for problem, subjects in found.items()
            for subject in subjects
        }
        rows += [
            (position, contract["contract_id"], *finding)
            for finding in findings or [("none", "")]
        ]
        earlier.append(contract["contract_id"])
    return rows


def silver_run_all_jobs(read):
    contracts = {
        contract["contract_id"]: contract["parameters"]
        for contract in reversed(_contracts(read))
    }
    marks = {row["contract_id"]: row["watermark_value"] for row in read("load_marks")}
    rows = []
    for job in _documents(read).get("silver/jobs.json") or []:
        given = job["base_parameters"]
        contract, mark = contracts.get(given["data_contract_id"]), marks.get(
            given["data_contract_id"]
        )
        source = given["source_table"].split(".")[-1]
        if contract is None:
            outcome = "no_contract", 0, mark
        elif any(_find_unknown_types_and_columns(contract["column_mapping"], source)):
            outcome = "invalid", 0, mark
        else:
            written = [
                row[contract["watermark_column"]]
                for row in _silver_rows(read(source), contract, mark)
            ]
            outcome = (
                "loaded" if written else "no_new_data",
                len(written),
                max(filter(None, written), default=mark),
            )
        rows.append((job["name"], given["destination_table"], *outcome))
    return rows


def _silver_rows(source_rows, contract, mark):
    mappings = contract["column_mapping"]
    watermark = contract["watermark_column"]
    groups = defaultdict(list)
    for source_row in source_rows:
        row = {}
        for mapping in mappings:
            value = source_row
            for step in mapping["source_column"].split("."):
                value = value and value[step]
            is_time_text = mapping["type"] == "timestamp" and isinstance(value, str)
            row[mapping["destination_column"]] = (
                _try_parse_timestamp(value) if is_time_text else value
            )
        if mark is None or (row[watermark] or datetime.min) > mark:
            groups[tuple(row[key] for key in _names(contract["pk_columns"]))].append(
                row
            )
    order = contract["ordering_column"], watermark
    latest = [
        max(group, key=lambda row: [row[name] or datetime.min for name in order])
        for group in groups.values()
    ]
    required = [
        mapping["destination_column"] for mapping in mappings if not mapping["nullable"]
    ]
    return [row for row in latest if any(row[name] is not None for name in required)]


def _row_count(read, kind, settings):
    if kind.startswith("kafka"):
        messages = [
            row
            for row in read(f"{kind[6:]}_messages")
            if row["topic"] == settings["kafka_topic"]
        ]
        return (
            len(messages) if settings.get("kafka_starting_offsets") == "earliest" else 0
        )
    folder = settings["source_path"].split("/")[1]
    if kind == "parquet":
        return len(read(folder))
    files = [*read("position_files"), *read("contact_files"), *read("notice_files")]
    contents = [
        file["content"]
        for file in files
        if file["folder"] == folder and file["content"].strip()
    ]
    if kind == "xml":
        return sum(len(_elements(content, settings["row_tag"])) for content in contents)
    lines = sum(
        bool(line.strip()) for content in contents for line in content.split("\n")
    )
    return (
        len(contents)
        if kind == "json"
        else lines - len(contents) * (settings.get("header") == "true")
    )


def _avro_records(read, topic, subject=None):
    """Message, writer version and record, with the newest version's defaults. The record is None if undecodable."""
    entries = sorted(
        (e for e in read("avro_schemas") if subject in (None, e["subject"])),
        key=lambda e: e["version"],
    )
    schemas = {
        avro_codec.frame(e["schema_id"], b""): (
            e["version"],
            json.loads(e["schema_json"]),
        )
        for e in entries
    }
    defaults = {
        field["name"]: field.get("default")
        for field in json.loads(entries[-1]["schema_json"])["fields"]
    }
    decoded = []
    for message in (
        message for message in read("avro_messages") if message["topic"] == topic
    ):
        version, schema = schemas.get((message["value"] or b"")[:5], (None, None))
        record = schema and avro_codec.decode(schema, message["value"][5:])
        decoded.append((message, version, record and defaults | record))
    return decoded


def _metadata(message):
    return (
        message["timestamp"],
        message["topic"],
        message["partition"],
        message["offset"],
    )


def _elements(content, tag):
    parser = ElementTree.XMLPullParser(["end"])
    complete = []
    parser.feed(content)
    try:
        for _, element in parser.read_events():
            complete += [element] if element.tag == tag else []
    except ElementTree.ParseError:
        pass
    return complete


def _try_parse_json(text):
    def refuse(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=refuse)
    except ValueError:
        return None


def _documents(read):
    return {
        path: _try_parse_json(content)
        for path, content in sorted(
            tuple(row.values()) for row in read("metadata_files")
        )
    }


def _contracts(read):
    return (_documents(read).get("silver/contracts.json") or {}).get(
        "contract_list", []
    )


def _find_unknown_types_and_columns(mappings, source):
    columns = SOURCE_COLUMNS[source].split()
    types = [mapping["type"] for mapping in mappings if mapping["type"] not in TYPES]
    return types, [
        mapping["source_column"]
        for mapping in mappings
        if mapping["source_column"] not in columns
    ]


def _names(comma_list):
    return comma_list.replace(",", " ").split()


def _try_parse_int(text):
    return int(text) if re.fullmatch(r"\s*[+-]?\d{1,18}\s*", text) else None


def _try_parse_timestamp(text):
    if not re.fullmatch(r" *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)? *", text or ""):
        return None
    try:
        return datetime.fromisoformat(text.strip())
    except ValueError:
        return None
