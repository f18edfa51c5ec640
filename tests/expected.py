"""Expected outputs of the payload-parsing jobs, computed row by row from the tables in a data directory."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

from tests.brute_force import (
    build_archive_records,
    checked,
    chronology,
    decode_zone_messages,
    matches_field_type,
    filter_zone_messages,
    income_in_cents,
    classify_lines_for_erasure,
    load_archive_lines,
    find_schema_violations,
)
from tests.support import group_rows, mean, select_fields
from zonalog.schema import (
    FIELDS_BY_NAME,
    FIELD_NAMES,
    PARTITION_COLUMNS,
    PERSON_KEY,
    POSITION_COLUMNS,
    NON_TEXT_FIELDS,
)
from zonalog.vocabulary import ZONE_BY_TOPIC, ZONE_TOPICS


def _log(tables):
    return tables.rows("zone_messages")


def _payload_size(message):
    return None if message["msg_value"] is None else len(message["msg_value"])


def _non_null_ids(rows):
    return [row["id_persona"] for row in rows if row["id_persona"] is not None]


def finite_incomes(rows):
    return [
        row["ingreso_mensual"]
        for row in rows
        if row["ingreso_mensual"] is not None and math.isfinite(row["ingreso_mensual"])
    ]


def _nulls_first_key(text):
    return text is not None, text or ""


def _window_start(timestamp, minutes):
    return timestamp - (timestamp - datetime.min) % timedelta(minutes=minutes)


def _change_records(tables):
    return [
        row
        for row in build_archive_records(_log(tables))
        if row["demo_id"] is not None and (row["id_persona"] or 0) > 0
    ]


def _expected_id_counts(tables):
    runs_by_label = group_rows(tables.rows("producer_runs"), "demo_id")
    return {
        label: max(0, *(run["total_registros"] for run in runs))
        for (label,), runs in runs_by_label.items()
    }


def decode_messages(tables):
    return [
        select_fields(row, *POSITION_COLUMNS, *FIELD_NAMES)
        for row in decode_zone_messages(_log(tables))
    ]


def normalize_defaults(tables):
    return [
        select_fields(row, *POSITION_COLUMNS, *FIELD_NAMES)
        for row in build_archive_records(_log(tables))
    ]


def archive_stream(tables):
    return normalize_defaults(tables)


def reject_invalid_payloads(tables):
    return [
        {
            **select_fields(row, *POSITION_COLUMNS, "reason"),
            "value_bytes": _payload_size(row),
        }
        for row in checked(_log(tables))
        if row["reason"]
    ]


def repair_rejected_messages(tables):
    def coerce_value(name, value):
        if name == "activo" and type(value) is int and value in (0, 1):
            return bool(value)
        if not isinstance(value, str):
            return None
        if name == "activo":
            return {"true": True, "false": False}.get(value.lower())
        if FIELDS_BY_NAME[name].type == "double":
            return float(value) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) else None
        return (
            int(value)
            if re.fullmatch("-?[0-9]+", value) and matches_field_type(name, int(value))
            else None
        )

    rows = []
    for row in checked(_log(tables)):
        if row["reason"] == "wrong_type":
            raw_values = {name: row["members"].get(name) for name in NON_TEXT_FIELDS}
            coerced_values = {
                name: coerce_value(name, value)
                for name, value in raw_values.items()
                if value is not None and not matches_field_type(name, value)
            }
            values = {**raw_values, **coerced_values}
            values["ingreso_mensual"] = (
                None
                if values["ingreso_mensual"] is None
                else float(values["ingreso_mensual"])
            )
            rows.append(
                {
                    **select_fields(row, *POSITION_COLUMNS),
                    "repaired": None not in coerced_values.values(),
                    **values,
                }
            )
    return rows


def count_by_zone(tables):
    groups = sorted(
        group_rows(decode_zone_messages(_log(tables)), "zona", "topic_destino").items(),
        key=lambda group: list(map(_nulls_first_key, group[0])),
    )
    return [
        {
            "zona": zone,
            "topic_destino": topic,
            "total_registros": len(_non_null_ids(rows)),
            "place": rank,
        }
        for rank, ((zone, topic), rows) in enumerate(groups, 1)
    ]


def income_by_state(tables):
    state_stats = [
        {
            "estado": state,
            "promedio_ingreso": mean(finite_incomes(rows)),
            "total_personas": len(_non_null_ids(rows)),
        }
        for (state,), rows in group_rows(
            decode_zone_messages(_log(tables)), "estado"
        ).items()
    ]
    state_stats.sort(
        key=lambda row: (
            row["promedio_ingreso"] is None,
            -(row["promedio_ingreso"] or 0),
            _nulls_first_key(row["estado"]),
        )
    )
    return [{**row, "place": rank} for rank, row in enumerate(state_stats, 1)]


def both_live_results(tables):
    null_fields = dict.fromkeys(("zona", "topic_destino", "estado", "promedio_ingreso"))
    result_specs = (
        ("conteo_por_zona", count_by_zone, "total_registros"),
        ("ingresos_por_estado", income_by_state, "total_personas"),
    )
    return [
        {"result_name": name, **null_fields, "total": row.pop(count_col), **row}
        for name, job, count_col in result_specs
        for row in job(tables)
    ]


def live_analytics(tables):
    return [
        row
        for row in both_live_results(tables)
        if row["place"] <= (20 if row["result_name"] == "conteo_por_zona" else 10)
    ]


def default_bias_by_state(tables):
    live = group_rows(decode_zone_messages(_log(tables)), "estado")
    archive = group_rows(build_archive_records(_log(tables)), "estado")
    return [
        {
            "estado": state[0],
            "live_incomes": len(finite_incomes(live[state])),
            "live_mean": mean(finite_incomes(live[state])),
            "archive_incomes": len(finite_incomes(archive[state])),
            "archive_mean": mean(finite_incomes(archive[state])),
            "defaulted_incomes": sum(
                "ingreso_mensual" not in row["members"] for row in archive[state]
            ),
        }
        for state in {*live, *archive}
    ]


def routing_audit(tables):
    def check_routing(row):
        person_id = row["id_persona"]
        violations = {
            "wrong_route": person_id is not None
            and ZONE_TOPICS[(person_id - 1) % 5] != row["topic"],
            "wrong_key": person_id is not None
            and row["msg_key"] != str(person_id).encode(),
            "wrong_destination": row["topic_destino"] not in (None, row["topic"]),
            "wrong_zone": row["zona"] not in (None, ZONE_BY_TOPIC[row["topic"]]),
        }
        return {"messages": 1, **violations, "any_fault": any(violations.values())}

    return [
        {
            "topic": topic,
            **{
                name: sum(check_routing(row)[name] for row in rows)
                for name in check_routing(rows[0])
            },
        }
        for (topic,), rows in group_rows(
            decode_zone_messages(_log(tables)), "topic"
        ).items()
    ]


def payload_key_profile(tables):
    object_rows = [row for row in checked(_log(tables)) if row["members"] is not None]
    profile = []
    for key in {*FIELD_NAMES, *(key for row in object_rows for key in row["members"])}:
        rows_with_key = [row for row in object_rows if key in row["members"]]
        timestamps = [row["msg_time"] for row in rows_with_key]
        profile.append(
            {
                "key_name": key,
                "is_known": key in FIELD_NAMES,
                "present": len(rows_with_key),
                "absent": len(object_rows) - len(rows_with_key),
                "explicit_nulls": sum(
                    row["members"][key] is None for row in rows_with_key
                ),
                "first_seen": min(timestamps, default=None),
                "last_seen": max(timestamps, default=None),
            }
        )
    return profile


def table_fit_check(tables):
    return [
        {
            **select_fields(row, *POSITION_COLUMNS),
            "field_name": name,
            "problem": problem,
            "text_length": length,
        }
        for row in build_archive_records(_log(tables))
        for name, problem, length in find_schema_violations(row)
    ]


def upsert_personas(tables):
    changes_by_key = group_rows(
        (row for row in _change_records(tables) if not find_schema_violations(row)),
        *PERSON_KEY,
    )
    target_by_key = group_rows(tables.rows("personas_demo"), *PERSON_KEY)
    merged = [
        {**row, "merge_action": "kept"}
        for key, rows in target_by_key.items()
        if key not in changes_by_key
        for row in rows
    ]
    for key, rows in changes_by_key.items():
        latest = max(rows, key=chronology)
        action = "updated" if key in target_by_key else "inserted"
        merged.append(
            {
                **select_fields(latest, *FIELD_NAMES),
                "ingreso_mensual": income_in_cents(latest),
                "merge_action": action,
            }
        )
    return merged


def person_history(tables):
    versions = []
    for rows in group_rows(_change_records(tables), *PERSON_KEY).values():
        consecutive_groups = groupby(
            sorted(rows, key=chronology),
            lambda row: select_fields(
                row, "estado", "ciudad", "ocupacion", "ingreso_mensual", "activo"
            ),
        )
        runs = [(values, list(run)) for values, run in consecutive_groups]
        for version_no, (values, run) in enumerate(runs, 1):
            versions.append(
                {
                    **select_fields(run[0], *PERSON_KEY),
                    "version_no": version_no,
                    **values,
                    "valid_from": run[0]["msg_time"],
                    "valid_to": (
                        runs[version_no][1][0]["msg_time"]
                        if version_no < len(runs)
                        else None
                    ),
                    "messages": len(run),
                }
            )
    return versions


def sent_versus_counted(tables):
    label_by_run_id = {
        run["run_id"]: run["demo_id"] for run in tables.rows("producer_runs")
    }
    distinct_sends = {
        (send["run_id"], send["id_persona"], send["topic"])
        for send in filter_zone_messages(tables.rows("send_log"))
    }
    sent_counts = Counter(
        (label_by_run_id.get(run_id), topic) for run_id, _, topic in distinct_sends
    )
    messages = group_rows(decode_zone_messages(_log(tables)), "demo_id", "topic")
    return [
        {
            "demo_id": key[0],
            "topic": key[1],
            "sent": sent_counts[key],
            "counted": len(_non_null_ids(messages[key])),
            "distinct_ids": len(set(_non_null_ids(messages[key]))),
            "surplus": len(_non_null_ids(messages[key])) - sent_counts[key],
        }
        for key in {*sent_counts, *messages}
    ]


def missing_id_ranges(tables):
    messages = group_rows(decode_zone_messages(_log(tables)), "demo_id")
    ranges = []
    for label, expected_count in _expected_id_counts(tables).items():
        for is_present, id_range in groupby(
            range(1, expected_count + 1),
            set(_non_null_ids(messages[label,])).__contains__,
        ):
            ids = list(id_range)
            if not is_present:
                ranges.append(
                    {
                        "demo_id": label,
                        "first_id": ids[0],
                        "last_id": ids[-1],
                        "missing": len(ids),
                    }
                )
    return ranges


def blocking_messages(tables):
    messages_by_partition = group_rows(checked(_log(tables)), *PARTITION_COLUMNS)
    blocked = []
    for (group_id, *partition), commits in group_rows(
        tables.rows("offset_commits"), "group_id", *PARTITION_COLUMNS
    ).items():
        _, committed_offset = max(
            (commit["committed_at"], commit["next_offset"]) for commit in commits
        )
        backlog = sorted(
            (row["msg_offset"], row["reason"])
            for row in messages_by_partition[tuple(partition)]
            if row["msg_offset"] >= committed_offset
        )
        blocking_index = next(
            (
                index
                for index, (_, reason) in enumerate(backlog)
                if reason not in (None, "wrong_type")
            ),
            None,
        )
        if blocking_index is not None:
            blocked.append(
                {
                    "group_id": group_id,
                    **dict(zip(PARTITION_COLUMNS, partition)),
                    "blocking_offset": backlog[blocking_index][0],
                    "reason": backlog[blocking_index][1],
                    "messages_before": blocking_index,
                    "messages_behind": len(backlog) - blocking_index - 1,
                }
            )
    return blocked


def archive_per_subscriber(tables):
    rows = []
    for label, name in {
        (row["demo_id"], row["consumer_name"].strip().lower())
        for row in tables.rows("subscribers")
    }:
        records = build_archive_records(_log(tables), label)
        rows.append(
            {
                "demo_id": label,
                "subscriber": name,
                "group_id": f"grupo-{label}-{name}",
                "archive_name": f"dataset_demo_{label}_{name}",
                "records": len(records),
                "rejected": len(filter_zone_messages(_log(tables))) - len(records),
                "own_label_records": sum(
                    record["demo_id"] == label for record in records
                ),
            }
        )
    return rows


def load_json_archive(tables):
    return load_archive_lines(tables.rows("archive_lines"), "json")


def load_csv_archive(tables):
    return load_archive_lines(tables.rows("archive_lines"), "csv")


def load_sql_archive(tables):
    return load_archive_lines(tables.rows("archive_lines"), "sql")


def _valid_lines(tables, file_format):
    return [
        row
        for row in load_archive_lines(tables.rows("archive_lines"), file_format)
        if row["is_valid"]
    ]


def republish_archives(tables):
    messages = []
    for lines in group_rows(
        _valid_lines(tables, "json"), *(set(FIELD_NAMES) - {"topic_destino", "zona"})
    ).values():
        record = select_fields(lines[0], *FIELD_NAMES)
        if record["id_persona"] is not None:
            topic = ZONE_TOPICS[(record["id_persona"] - 1) % 5]
            record.update(
                topic_destino=topic,
                zona=ZONE_BY_TOPIC[topic],
                ingreso_mensual=mean(finite_incomes([record])),
            )
            messages.append(
                {"topic": topic, "msg_key": str(record["id_persona"]), **record}
            )
    return messages


def reconcile_archive_formats(tables):
    key_cols = ("archive_label", "subscriber", "id_persona")
    lines_by_format = {
        f"{name}_lines": group_rows(_valid_lines(tables, name), *key_cols)
        for name in ("json", "csv", "sql")
    }
    counts_by_key = {
        key: {
            name: len(groups.get(key, ())) for name, groups in lines_by_format.items()
        }
        for groups in lines_by_format.values()
        for key in groups
    }
    return [
        {**dict(zip(key_cols, key)), **counts}
        for key, counts in counts_by_key.items()
        if len(set(counts.values())) > 1
    ]


def compare_subscriber_archives(tables):
    lines_by_archive = group_rows(
        _valid_lines(tables, "json"), "archive_label", "subscriber"
    )
    records_by_archive = {
        archive: set(group_rows(lines, *FIELD_NAMES))
        for archive, lines in lines_by_archive.items()
    }
    rows = []
    for archive, records in records_by_archive.items():
        peer_records = set().union(
            *(
                other_records
                for other, other_records in records_by_archive.items()
                if other != archive and other[0] == archive[0]
            )
        )
        rows.append(
            {
                "archive_label": archive[0],
                "subscriber": archive[1],
                "valid_lines": len(lines_by_archive[archive]),
                "records": len(records),
                "replayed": len(lines_by_archive[archive]) - len(records),
                "missing": len(peer_records - records),
                "only_here": len(records - peer_records),
            }
        )
    return rows


def consolidate_archives(tables):
    return [
        {
            **select_fields(lines[0], "archive_label", *FIELD_NAMES),
            "copies": len(lines),
            "holders": len(group_rows(lines, "subscriber")),
        }
        for lines in group_rows(
            _valid_lines(tables, "json"), "archive_label", *FIELD_NAMES
        ).values()
    ]


def repair_archives(tables):
    def get_dedup_key(row):
        return tuple(
            None if row[name] in ("", "None") else row[name]
            for name in (*archive_cols, *FIELD_NAMES)
            if name != "activo"
        )

    archive_cols, repaired_rows, seen_keys = ("archive_label", "subscriber"), [], set()
    for file_format in ("json", "csv", "sql"):
        line_groups = group_rows(
            _valid_lines(tables, file_format), *archive_cols, *FIELD_NAMES
        ).values()
        repaired_rows += [
            {
                **select_fields(lines[0], *archive_cols, *FIELD_NAMES),
                "source_format": file_format,
                "line_no": min(line["line_no"] for line in lines),
            }
            for lines in line_groups
            if get_dedup_key(lines[0]) not in seen_keys
        ]
        seen_keys |= {get_dedup_key(lines[0]) for lines in line_groups}
    return repaired_rows


def erase_run_label(tables):
    def build_audit_row(table_name, file_key, outcomes):
        return {
            "source_table": table_name,
            **dict(zip(key_cols, file_key)),
            "rows_before": len(outcomes),
            "erased": outcomes.count("erased"),
            "set_aside": outcomes.count("set_aside"),
            "rows_after": outcomes.count("kept"),
        }

    key_cols = ("archive_label", "subscriber", "file_format")
    label = "presentacion_1"
    lines_by_file = group_rows(tables.rows("archive_lines"), *key_cols)
    person_outcomes = [
        "erased" if row["demo_id"] == label else "kept"
        for row in tables.rows("personas_demo")
    ]
    return [
        build_audit_row(
            "archive_lines", file_key, classify_lines_for_erasure(lines, label)
        )
        for file_key, lines in lines_by_file.items()
    ] + [build_audit_row("personas_demo", [None] * 3, person_outcomes)]


def ingest_progress(tables):
    rows = []
    for messages in group_rows(
        decode_zone_messages(_log(tables)), *PARTITION_COLUMNS
    ).values():
        latest = max(messages, key=lambda message: message["msg_offset"])
        rows.append(
            {
                **select_fields(latest, *PARTITION_COLUMNS),
                "received": len(messages),
                "last_offset": latest["msg_offset"],
                "last_time": latest["msg_time"],
                "last_id_persona": latest["id_persona"],
            }
        )
    return rows


def stream_zone_throughput(tables):
    windows = group_rows(
        (
            {**row, "start": _window_start(row["msg_time"], 1)}
            for row in decode_zone_messages(_log(tables))
        ),
        "topic",
        "start",
    )
    return [
        {
            "topic": topic,
            "window_start": start,
            "messages": len(rows),
            "with_id": len(_non_null_ids(rows)),
            "value_bytes": sum(_payload_size(row) or 0 for row in rows),
        }
        for (topic, start), rows in windows.items()
    ]


def stream_sliding_income(tables):
    windowed_rows = (
        {
            **row,
            "start": _window_start(row["msg_time"], 15)
            - timedelta(minutes=offset_minutes),
        }
        for row in decode_zone_messages(_log(tables))
        for offset_minutes in (0, 15, 30, 45)
    )
    return [
        {
            "window_start": start,
            "estado": state,
            "promedio_ingreso": mean(finite_incomes(rows)),
            "total_personas": len(_non_null_ids(rows)),
        }
        for (start, state), rows in group_rows(windowed_rows, "start", "estado").items()
    ]


def stream_current_income(tables):
    rows_by_person = group_rows(decode_zone_messages(_log(tables)), *PERSON_KEY)
    latest_rows = [
        max(rows, key=chronology)
        for key, rows in rows_by_person.items()
        if None not in key
    ]
    return [
        {
            "estado": state,
            "people": len(rows),
            "active_people": sum(row["activo"] is True for row in rows),
            "promedio_ingreso": mean(finite_incomes(rows)),
        }
        for (state,), rows in group_rows(latest_rows, "estado").items()
    ]


def stream_run_sessions(tables):
    sessions = []
    for (label,), rows in group_rows(
        decode_zone_messages(_log(tables)), "demo_id"
    ).items():
        for index, row in enumerate(
            sorted(rows, key=chronology) if label is not None else []
        ):
            if index == 0 or row["msg_time"] - sessions[-1][-1]["msg_time"] > timedelta(
                minutes=10
            ):
                sessions.append([])
            sessions[-1].append(row)
    return [
        {
            "demo_id": rows[0]["demo_id"],
            "first_time": rows[0]["msg_time"],
            "last_time": rows[-1]["msg_time"],
            "messages": len(rows),
            "lowest_id": min(_non_null_ids(rows), default=None),
            "highest_id": max(_non_null_ids(rows), default=None),
        }
        for rows in sessions
    ]


def stream_reject_alerts(tables):
    windows = group_rows(
        (
            {**row, "start": _window_start(row["msg_time"], 10)}
            for row in checked(_log(tables))
        ),
        "topic",
        "start",
    )
    rows = []
    for (topic, start), messages in windows.items():
        reasons = [message["reason"] for message in messages if message["reason"]]
        if reasons:
            rows.append(
                {
                    "topic": topic,
                    "window_start": start,
                    "messages": len(messages),
                    "rejected": len(reasons),
                    "wrong_type": reasons.count("wrong_type"),
                    "is_alert": len(messages) >= 20
                    and len(reasons) * 20 > len(messages),
                }
            )
    return rows


def stream_run_completion(tables):
    messages = group_rows(decode_zone_messages(_log(tables)), "demo_id")
    rows = []
    for label, expected_count in _expected_id_counts(tables).items():
        received_count = len(
            {
                person_id
                for person_id in _non_null_ids(messages[label,])
                if 1 <= person_id <= expected_count
            }
        )
        rows.append(
            {
                "demo_id": label,
                "expected": expected_count,
                "arrived": received_count,
                "surplus": len(messages[label,]) - received_count,
                "is_complete": received_count == expected_count,
            }
        )
    return rows


def person_identity_clusters(tables):
    def normalize_text(text):
        return (text or "").strip(" ").lower() or None

    def positive_or_none(number):
        return number if number is not None and number > 0 else None

    rows = [
        row
        for row in tables.rows("personas_demo")
        if row["demo_id"] is not None and positive_or_none(row["id_persona"])
    ]
    cluster_by_node = {node: {node} for node in group_rows(rows, *PERSON_KEY)}
    first_node_by_key = {}
    for row in rows:
        node, names = (row["demo_id"], row["id_persona"]), (
            normalize_text(row["nombre"]),
            normalize_text(row["apellido"]),
        )
        for match_key in (
            (*names, normalize_text(row["ciudad"]), positive_or_none(row["edad"])),
            (*names, positive_or_none(row["ingreso_mensual"])),
        ):
            matched_node = (
                node
                if None in match_key
                else first_node_by_key.setdefault(match_key, node)
            )
            if cluster_by_node[matched_node] is not cluster_by_node[node]:
                merged_cluster = cluster_by_node[node] | cluster_by_node[matched_node]
                cluster_by_node.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [
        dict(
            zip(
                (*PERSON_KEY, "cluster_demo_id", "cluster_id_persona", "cluster_size"),
                (*node, *min(members), len(members)),
            )
        )
        for node, members in cluster_by_node.items()
    ]
