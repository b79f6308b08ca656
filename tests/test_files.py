"""Tests for CSV extracts, the landing zone and label sidecars. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import broadcast, lit

from tests.counters import task_metrics
from tests.records import (
    FEB,
    JAN,
    NAN,
    at,
    dose,
    make_df,
    make_temperature_log,
    shipment,
    site,
    values,
)
from tests.studies import write_study
from vialtrace.feeds import DOSING_EVENTS, SHIPMENTS, SITES
from vialtrace.plans.loading import exports, queries
from vialtrace.plans.loading.exports import (
    export_feeds,
    export_labels,
    read_exported_feed,
)
from vialtrace.plans.loading.ingest import ingest, unread_files
from vialtrace.plans.loading.replay import replay_quarantine
from vialtrace.runtime import create_small_df
from vialtrace.sources.csv_format import parse_lines, read_csv, write_csv
from vialtrace.sources.landing import LandingZone
from vialtrace.sources.sidecars import (
    extract_embedded_labels,
    read_sidecar,
    write_sidecar,
)

DOSE_HEADER = ",".join(DOSING_EVENTS.record_schema.names)


def parse_feed_lines(spark, feed, *lines):
    lines_df = create_small_df(
        spark, [{"line_text": line} for line in lines], "line_text string"
    )
    return parse_lines(lines_df, feed.record_schema)


def test_fields_are_unquoted_but_never_trimmed(spark):
    df = parse_feed_lines(
        spark, SITES, ' #1 ,"","Korvath, ""Rep."" \\ 再",20,-3,2026-01-05,"2025-01-01'
    )
    assert values(df, *SITES.record_schema.names) == [
        (
            " #1 ",
            None,
            'Korvath, "Rep." \\ 再',
            20,
            -3,
            date(2026, 1, 5),
            date(2025, 1, 1),
        )
    ]


def test_unparseable_field_becomes_null_without_rejecting_line(spark):
    df = parse_feed_lines(
        spark,
        SITES,
        "1,t,c,n/a,about 40,2026-02-30,17/01/2026",
        "2,t,c,1.5,9999999999,2026-01-1,2026",
    )
    assert (
        values(df, *SITES.record_schema.names[3:], "rejected_line") == [(None,) * 5] * 2
    )
    flags_df = parse_feed_lines(
        spark,
        DOSING_EVENTS,
        *[f"e,p,t,,,{flag}" for flag in ("TRUE", "false", "unsure", "T", "")],
    )
    assert values(flags_df, "protocol_deviation_flag") == [
        False,
        True,
        None,
        None,
        None,
    ]


def test_rejects_wrong_field_count_and_skips_empty_and_header_lines(spark):
    malformed_lines = [
        " ",
        "e,p,t",
        'e,"p,t,,,True',
        "e,p,t,,,True,resent",
        "e," * 30_000,
    ]
    df = parse_feed_lines(spark, DOSING_EVENTS, None, "", DOSE_HEADER, *malformed_lines)
    assert values(df, "rejected_line", "event_id") == [
        (line, None) for line in sorted(malformed_lines)
    ]


def test_parses_utc_offsets_and_json_fields(spark):
    log = '"[null, {""timestamp"": ""2026-01-06T07:37:00.000001-05:00"", ""temp_c"": NaN}]"'
    timestamps = "2026-01-06T09:00:00+09:00,2026-01-06T01:00:00.250000Z,2026-01-06T0"
    df = parse_feed_lines(
        spark, SHIPMENTS, f's,t,o,d,c,{timestamps},{log},"[2.0, null]"'
    )
    assert values(
        df,
        "ship_timestamp",
        "expected_arrival",
        "actual_arrival",
        "required_temp_range",
    ) == [
        (
            datetime(2026, 1, 6, tzinfo=UTC),
            datetime(2026, 1, 6, 1, 0, 0, 250_000, UTC),
            None,
            [2.0, None],
        )
    ]
    log_exprs = (
        "temperature_log[0]",
        "temperature_log[1].timestamp",
        "isnan(temperature_log[1].temp_c)",
    )
    assert values(df, *log_exprs) == [
        (None, datetime(2026, 1, 6, 12, 37, 0, 1, UTC), True)
    ]


def test_malformed_json_becomes_null(spark):
    logs = [
        "logger not returned",
        '"[{""temp_c"": 1}, {""temp"',
        '"{""temp_c"": 1}"',
        "[] and more",
    ]
    df = parse_feed_lines(
        spark, SHIPMENTS, *[f's,t,o,d,c,,,,{log},"[2.0, ' for log in logs]
    )
    assert (
        values(df, "temperature_log", "required_temp_range", "rejected_line")
        == [(None,) * 3] * 4
    )


def write_extract(data_dir, feed, *lines: tuple[str, str]) -> str:
    """Write a study containing only the given (file name, line text) pairs and return its path."""
    records = [
        {
            "feed": feed.name,
            "batch_date": JAN,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, (file_name, text) in enumerate(lines, 1)
    ]
    return str(write_study(data_dir, {"extract_lines": records}))


def test_nested_field_is_null_unless_single_json_value_matching_schema(spark, tmp_path):
    entry = '{"timestamp": "2026-01-06T07:37:00Z", "temp_c": 4.4}'
    valid_cases = {
        (f" [ {entry} , null ] ", "[2, 8e0]"): (2, 8.0),
        ('[{"temp_c": NaN, "unit": "C]"}, {}]', "[null,-0.5]"): (2, -0.5),
        (f"[{', '.join([entry] * 25_000)}]", "[]"): (25_000, None),
    }
    invalid_cases = [
        (f"[{entry}] junk]", "[2.0, 8.0]]"),
        (f"[{entry}] [{entry.replace('4.4', '-999')}]", "[2.0, 8.0], [15, 25]"),
        (f"[{entry}, {entry.replace('4.4', json.dumps('warm'))}]", '["warm", 8.0]'),
        (f"[{entry.replace('-01-06T07:37:00Z', '')}]", "[2.0, 8.0,]"),
        (
            f"[{entry}, {entry.replace('01-06', '02-30')}]",
            '[2.0, 8.0], "value": [1, 2]',
        ),
        (f"[{entry}, 4.4]", "[02.0, 8.0]"),
    ]
    expected = valid_cases | dict.fromkeys(invalid_cases, (None, None))
    quoted_fields = [
        ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        for fields in expected
    ]
    lines = [
        ("a.csv", f"{i},t,o,d,c,,,,{fields}") for i, fields in enumerate(quoted_fields)
    ]
    df = queries.ingest_shipments(spark, write_extract(tmp_path, SHIPMENTS, *lines))
    assert [
        row[1:] for row in values(df, "shipment_id", "reading_count", "range_second")
    ] == list(expected.values())


def test_rejected_line_keeps_original_file_name(spark, tmp_path):
    file_names = sorted(["", "_a+b c~%2F*.csv", "sub/dir/再確認.csv", "long" * 2_000])
    data_dir = write_extract(
        tmp_path, DOSING_EVENTS, *[(name, "e,p") for name in file_names]
    )
    assert values(queries.rejected_lines(spark, data_dir), "file_name") == file_names


@pytest.mark.parametrize("commit", [2, 3, 4], ids=["audit", "publish", "ledger"])
def test_late_file_is_reported_then_loaded_exactly_once_after_crash(
    spark, warehouse, tmp_path, crash, commit
):
    landing_dir = tmp_path / "landing"
    (batch_dir := landing_dir / "feed=dosing_events" / f"batch_date={JAN}").mkdir(
        parents=True
    )

    def write_landing_file(file_name: str, *event_ids: str) -> None:
        (batch_dir / file_name).write_text(
            "".join(
                f"{event_id},p,t,2025-01-01,2025-01-01,True\n" for event_id in event_ids
            )
            + "cut,off\n"
        )

    def run_ingest(late_files: bool) -> list[tuple]:
        report_df = ingest(spark, str(landing_dir), warehouse.root, late_files)
        return values(
            report_df, "files", "unread_files", "published_count", "quarantined_count"
        )

    write_landing_file("a.csv", "kept", "twice", "twice")
    assert run_ingest(late_files=False) == [(1, 0, 1, 2)]
    write_landing_file("b.csv", "kept", "twice", "new")
    assert run_ingest(late_files=False) == [(1, 1, 1, 2)]
    assert values(
        unread_files(LandingZone(spark, str(landing_dir)), warehouse, DOSING_EVENTS),
        "file_name",
    ) == ["b.csv"]

    with crash(before_commit=commit):
        run_ingest(late_files=True)
    assert run_ingest(late_files=True) == run_ingest(late_files=True) == [(2, 0, 2, 4)]
    table = warehouse.bronze(DOSING_EVENTS)
    assert values(table.rejected_lines(), "file_name") == ["a.csv", "b.csv"]
    replay_quarantine(table, lambda df: df)
    assert values(table.main(), "event_id") == ["kept", "new", "twice"]


def test_line_over_a_million_characters_is_not_truncated(spark):
    log = ", ".join(
        ['{""timestamp"": ""2026-01-06T07:37:00Z"", ""temp_c"": 4.4}'] * 25_000
    )
    assert values(
        parse_feed_lines(spark, SHIPMENTS, f's,t,o,d,c,,,,"[{log}]",'),
        "size(temperature_log)",
    ) == [25_000]


def test_export_round_trips_unchanged(spark, tmp_path):
    texts = [
        " outer ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "dos\r\nlines",
        "back\\",
        "#hash",
        "再確認",
        '"NaN"',
        None,
    ]
    logs = [
        None,
        [],
        [None],
        make_temperature_log(
            (9.0000001, NAN), (None, float("-inf")), (1, None), (0, 1e-300)
        ),
    ]
    records = [
        *[
            shipment(shipment_id=text, carrier=text, actual_arrival=at(1.0000001))
            for text in texts
        ],
        *[
            shipment(
                temperature_log=log, required_temp_range=[None, NAN], batch_date=FEB
            )
            for log in logs
        ],
    ]
    source_df = make_df(spark, SHIPMENTS.schema, records)
    export_feeds(spark, {SHIPMENTS: source_df}, str(tmp_path))
    row_json = (
        "to_json(struct(*), map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    )
    assert values(
        read_exported_feed(spark, SHIPMENTS, str(tmp_path)), row_json
    ) == values(source_df, row_json)


def test_export_is_plain_csv_and_json_without_ground_truth(spark, tmp_path):
    df = make_df(
        spark,
        SHIPMENTS.schema,
        [shipment(temperature_log=make_temperature_log((0, NAN), (1, None)))],
    ).selectExpr(
        "ship_timestamp",
        "temperature_log",
        "true AS flag",
        "array('NaN') AS words",
        "true AS _ground_truth_breach",
    )
    write_csv(df, str(tmp_path / "new" / "folder"))
    (file,) = tmp_path.rglob("*.csv")
    assert list(csv.DictReader(file.read_text().splitlines())) == [
        {
            "ship_timestamp": "2025-01-06T00:00:00.000000+00:00",
            "temperature_log": '[{"timestamp":"2025-01-06T00:00:00.000000+00:00","temp_c":NaN},'
            '{"timestamp":"2025-01-06T00:01:00.000000+00:00","temp_c":null}]',
            "flag": "True",
            "words": '["NaN"]',
        }
    ]


def test_large_batch_written_by_one_task_is_read_in_multiple_partitions(
    spark, tmp_path
):
    ids_df = spark.range(1_400, numPartitions=1).selectExpr("string(id) AS shipment_id")
    payload_df = make_df(
        spark, SHIPMENTS.schema, [shipment(carrier="two\nlines" + "." * 100_000)]
    ).drop("shipment_id")
    export_feeds(
        spark, {SHIPMENTS: ids_df.crossJoin(broadcast(payload_df))}, str(tmp_path)
    )
    assert (
        max(file.stat().st_size for file in tmp_path.rglob("*.csv"))
        <= 128 * 1024 * 1024
    )
    actual = values(
        read_exported_feed(spark, SHIPMENTS, str(tmp_path)),
        "int(shipment_id)",
        "spark_partition_id()",
    )
    assert [shipment_id for shipment_id, _ in actual] == list(range(1_400))
    assert len({partition_id for _, partition_id in actual}) > 1


@pytest.mark.parametrize(
    "outsized",
    [
        {
            "temperature_log": make_temperature_log(
                *[(minute, 5.0) for minute in range(400)]
            )
        },
        {"carrier": '"\n' * 12_000},
    ],
    ids=["logs", "text"],
)
def test_adjacent_large_rows_do_not_cause_oversized_or_many_small_files(
    spark, tmp_path, outsized
):
    regular_records = [
        shipment(shipment_id=str(i), batch_date=(JAN, FEB)[i % 2]) for i in range(2_000)
    ]
    null_record = dict.fromkeys(SHIPMENTS.record_schema.names) | {"batch_date": JAN}
    source_df = make_df(
        spark,
        SHIPMENTS.schema,
        [*[shipment(**outsized)] * 30, null_record, *regular_records],
    ).coalesce(1)
    write_csv(
        source_df,
        str(export_dir := tmp_path / "export"),
        ["batch_date"],
        max_file_bytes=200_000,
    )
    file_sizes = [file.stat().st_size for file in export_dir.glob("batch_date=*/*.csv")]
    assert max(file_sizes) <= 200_000 and len(file_sizes) <= 30
    row_json = "to_json(struct(*))"
    assert values(
        read_csv(spark, str(export_dir), SHIPMENTS.schema), row_json
    ) == values(source_df, row_json)


@pytest.mark.parametrize("count", [0, 3])
def test_each_record_over_file_size_limit_is_written_intact_to_its_own_file(
    spark, tmp_path, count
):
    source_df = make_df(spark, SITES.schema, [site()] * count).coalesce(1)
    write_csv(
        source_df,
        str(export_dir := tmp_path / "export"),
        ["batch_date"],
        max_file_bytes=10,
    )
    assert len(list(export_dir.rglob("*.csv"))) == count
    assert [
        row.asDict() for row in read_csv(spark, str(export_dir), SITES.schema).collect()
    ] == [site()] * count


def test_export_writes_interleaved_batches_without_buffering_rows(spark, tmp_path):
    feed_dfs = {
        feed: make_df(
            spark, feed.schema, [make_record(batch_date=day) for day in (JAN, FEB) * 5]
        ).coalesce(1)
        for feed, make_record in {
            SITES: site,
            SHIPMENTS: shipment,
            DOSING_EVENTS: dose,
        }.items()
    }
    original_conf = spark.conf.getAll
    with task_metrics(spark) as tasks:
        export_feeds(spark, feed_dfs, str(tmp_path))
    assert [
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    ] == [0, 0, 0]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "batches", [0, 2, 5], ids=["empty", "all open", "more than may be open"]
)
def test_interleaved_duplicates_and_null_rows_round_trip_within_file_size_limit(
    spark, tmp_path, monkeypatch, batches
):
    monkeypatch.setattr(exports, "MAX_OPEN_FILES", 3)
    monkeypatch.setattr(exports, "write_csv", partial(write_csv, max_file_bytes=2_000))
    templates = [
        shipment(),
        shipment(carrier='two\n"lines"'),
        dict.fromkeys(SHIPMENTS.record_schema.names),
    ]
    records = [
        template | {"batch_date": JAN + timedelta(days)}
        for template in templates * 5
        for days in range(batches)
    ]
    source_df = make_df(spark, SHIPMENTS.schema, records).coalesce(1)
    export_feeds(spark, {SHIPMENTS: source_df}, str(tmp_path))
    assert all(file.stat().st_size <= 2_000 for file in tmp_path.rglob("*.csv"))
    row_json = "to_json(struct(*))"
    assert values(
        read_exported_feed(spark, SHIPMENTS, str(tmp_path)), row_json
    ) == values(source_df, row_json)


def test_reads_file_written_by_python_csv_module(spark, tmp_path):
    path = tmp_path / "sites.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, SITES.record_schema.names, extrasaction="ignore")
        writer.writeheader()
        writer.writerow(site(country='Bélvanie, "North"'))
    df = read_csv(spark, str(path), SITES.record_schema)
    assert values(df, "country", "enrollment_start_date") == [
        ('Bélvanie, "North"', date(2025, 1, 1))
    ]


def test_ingest_loads_plain_files_keeps_rejected_lines_and_skips_published_batches(
    spark, warehouse, tmp_path
):
    def write_landing_file(batch_date, file_name, *lines):
        batch_dir = (
            tmp_path / "landing" / "feed=dosing_events" / f"batch_date={batch_date}"
        )
        batch_dir.mkdir(parents=True, exist_ok=True)
        (batch_dir / file_name).write_bytes(
            "\r\n".join([f"\N{BOM}{DOSE_HEADER}", *lines, ""]).encode()
        )

    def run_ingest():
        report_df = ingest(spark, str(tmp_path / "landing"), warehouse.root)
        return values(
            report_df,
            "batch_date",
            "files",
            "rejected_lines",
            "quarantined_count",
            "main_rows",
        )

    write_landing_file(
        JAN,
        "one.csv",
        "a,p,t,2025-01-01,2025-01-01,True",
        "b,p,t,2025-01-01,2025-01-01,True",
    )
    write_landing_file(JAN, "two.csv", "b,p,t,2025-01-01,2025-01-01,True", "c,p")
    assert run_ingest() == [(JAN, 2, 1, 2, 1)]
    write_landing_file(FEB, "one.csv", "a,p,t,2025-01-01,2025-01-02,False")
    assert run_ingest() == [(JAN, 2, 1, 2, 1), (FEB, 1, 0, 0, 2)]
    table = warehouse.bronze(DOSING_EVENTS)
    assert values(table.main(), "event_id", "protocol_deviation_flag") == [
        ("a", False),
        ("a", True),
    ]
    assert values(table.rejected_lines(), "file_name", "rejected_line") == [
        ("two.csv", "c,p")
    ]


def test_ingesting_an_export_excludes_labels(spark, warehouse, tmp_path):
    labelled_df = make_df(spark, DOSING_EVENTS.schema, [dose()]).withColumn(
        "_ground_truth_deviation", lit(True)
    )
    export_dir = str(tmp_path / "export")
    export_feeds(spark, {DOSING_EVENTS: labelled_df}, export_dir)
    export_labels(
        spark,
        {DOSING_EVENTS: extract_embedded_labels(labelled_df, "event_id")},
        export_dir,
    )
    ingest(spark, export_dir, warehouse.root)
    assert (
        warehouse.bronze(DOSING_EVENTS).main().drop("_branch").first().asDict()
        == dose()
    )


def test_sidecars_are_keyed_by_id_and_support_multiline_json(spark, tmp_path):
    flags = {"at_risk": True, "data_defect": False}
    write_sidecar(
        make_df(spark, SITES.label_schema, [{"site_id": " é", **flags}]),
        "site_id",
        str(tmp_path / "out"),
    )
    (file,) = tmp_path.rglob("part-*")
    assert json.loads(file.read_text(encoding="utf-8")) == {" é": flags}

    (tmp_path / "whole.json").write_text(json.dumps({"a": flags, "b": flags}, indent=2))
    df = read_sidecar(spark, str(tmp_path / "whole.json"), one_object_per_file=True)
    assert values(df.filter("flag_value"), "record_id", "flag_name") == [
        ("a", "at_risk"),
        ("b", "at_risk"),
    ]
