"""History store, streaming ingestion and restarts, feed import and the CSV reader."""

from __future__ import annotations

import glob
import os

import pytest

from builders import data_dir, frame
from oracle import normalise
from railyard.operators import realtime as rt
from railyard.operators import quality
from railyard.plans import report
from railyard.plans.feed_import import (
    csv_feed_columns,
    import_csv_feed,
    import_feed,
    read_checked,
    read_imported,
)
from railyard.schemas import POLL_SCHEMA, TABLES
from railyard.sources.gtfs import cells_span_lines, cleaned, read_csv_table
from railyard.sources.polls import read_polls


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _land(polls, landing, name):
    polls.select(*[f.name for f in POLL_SCHEMA.fields]).write.parquet(os.path.join(landing, name))


def test_feed_import_refuses_faulty_tables(spark, scratch_dir):
    # Made-up feed: a trip without route and a repeated stop_times key are planted faults.
    tables = {
        "agency": frame(spark, "agency", [{"agency_id": "A", "agency_name": "N",
                                           "agency_url": "u", "agency_timezone": "UTC"}]),
        "routes": frame(spark, "routes", [{"route_id": "R1", "agency_id": "A", "route_type": "2"},
                                          {"route_id": "R2", "agency_id": "ZZ", "route_type": "3"}]),
        "trips": frame(spark, "trips", [{"trip_id": "T1", "route_id": "R1", "service_id": "S", "direction_id": "x"},
                                        {"trip_id": "T2", "service_id": "S"}]),
        "stop_times": frame(spark, "stop_times", [
            {"trip_id": "T1", "stop_sequence": "1", "departure_time": "08:00:00"},
            {"trip_id": "T1", "stop_sequence": "01", "departure_time": "08:01:00"}]),
    }
    out = os.path.join(scratch_dir, "feed")
    report = {r.table_name: r for r in import_feed(tables, out).collect()}
    assert report["trips"].null_violations == 1 and not report["trips"].written
    assert report["stop_times"].key_violations == 1 and not report["stop_times"].written
    assert report["routes"].written and report["routes"].bad_values == 0
    assert report["trips"].bad_values == 1
    assert report["routes"].orphans == 1
    assert report["feed_info"].written and report["feed_info"].rows_read == 0
    assert read_imported(spark, out, "routes").where("route_type = 2").count() == 1
    assert read_imported(spark, out, "feed_info").count() == 0
    assert not os.path.exists(os.path.join(out, "trips"))


def test_rows_with_few_columns_are_those_of_the_whole_table(spark, scratch_dir):
    # Made-up calls: one comes twice, and two hold the same cell in different columns.
    calls = [("t", "1", None), ("t", " 1 ", ""), ("t", None, "1"), ("u", "1", None)]
    spark.createDataFrame(calls, "trip_id string, pickup_type string, drop_off_type string").write.parquet(
        f"{scratch_dir}/stop_times.parquet")
    few = cleaned(spark, scratch_dir, "stop_times", columns=("trip_id",))
    assert few.columns == ["trip_id"]
    assert sorted(r.trip_id for r in few.collect()) == ["t", "t", "u"]


def test_csv_reader_by_header_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stops.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\ufeffstop_name,extra,stop_id\n")
        fh.write('"Gare ""Nord"", quai",x,S1\n')
        fh.write('"two\nlines",y,S2\n')
    df, absent = read_csv_table(spark, path, "stops")
    got = sorted((r.stop_id, r.stop_name, r.platform_code) for r in df.collect())
    assert got == [("S1", 'Gare "Nord", quai', None), ("S2", "two\nlines", None)]
    assert "extra" not in df.columns and "platform_code" in absent
    missing, absent = read_csv_table(spark, os.path.join(scratch_dir, "none.txt"), "transfers")
    assert missing.count() == 0 and len(absent) == 6


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_cells_over_several_lines_are_read_in_parallel(spark, scratch_dir, end):
    path = os.path.join(scratch_dir, "stops.txt")
    # Made-up names: each holds a line break, a blank line or a line that looks like a row.
    names = [f'Gare {i}{end}{end if i % 2 else ""}S{i},"x"{end}quai' if i % 3 else f"Gare {i}" for i in range(200)]
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(f"\ufeffstop_name,stop_id{end}")
        for i, name in enumerate(names):
            quoted = name.replace('"', '""')
            out.write(f'"{quoted}",S{i}{end}')
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        df, _ = read_csv_table(spark, path, "stops")
        assert df.where("stop_id is not null").rdd.getNumPartitions() > 4
        got = {r.stop_id: r.stop_name for r in df.collect()}
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert got == {f"S{i}": name.replace("\r\n", "\n") for i, name in enumerate(names)}


def test_landed_documents_read_whole_with_file_identity(spark, scratch_dir):
    from railyard.sources.polls import read_landed_documents

    folder = os.path.join(scratch_dir, "trip_updates")
    os.makedirs(folder)
    # Made-up landed documents: file names carry invented fetch instants in epoch milliseconds.
    docs = {
        "1741000000123.json": '{"entity": [\n {"tripUpdate": {"trip": {"tripId": "T1"},\n'
                              '  "stopTimeUpdate": [{"stopId": "A"}]}}]}',
        "1741000060456.json": "{}",
    }
    for name, body in docs.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    polls = read_landed_documents(spark, folder)
    got = {r.poll_id: r for r in polls.collect()}
    assert set(got) == {1741000000123, 1741000060456}
    assert got[1741000000123].body == docs["1741000000123.json"]
    assert got[1741000060456].fetched_at.timestamp() == pytest.approx(1741000060.456)
    updates = rt.stop_updates(rt.valid(rt.parse_trip_polls(polls))).collect()
    assert [(u.snapshot_id, u.trip_id, u.stop_id) for u in updates] == [(1741000000123, "T1", "A")]
    stream = read_landed_documents(spark, folder, stream=True)
    assert stream.isStreaming


def test_landed_documents_stream_whole_files(spark, scratch_dir):
    from railyard.sources.polls import read_landed_documents

    folder = os.path.join(scratch_dir, "alerts")
    os.makedirs(folder)
    # Made-up two-line alert document.
    with open(os.path.join(folder, "1741000000000.json"), "w", encoding="utf-8") as fh:
        fh.write('{"header": {"timestamp": 1741000000},\n "entity": [{"id": "A1"}]}')
    out = os.path.join(scratch_dir, "out")
    q = (read_landed_documents(spark, folder, stream=True).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", os.path.join(scratch_dir, "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows_ = spark.read.parquet(out).collect()
    assert len(rows_) == 1 and rows_[0].poll_id == 1741000000000
    assert rt.valid(rt.parse_alert_polls(spark.read.parquet(out))).count() == 1


def test_csv_folder_becomes_typed_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    os.mkdir(folder)
    files = {
        "agency": "agency_id,agency_name,agency_url,agency_timezone\na,Lines,http://x,Europe/Paris\n",
        "routes": "route_id,agency_id,route_type,route_desc\nr1,a,3,\"two\nlines\"\nr2,b,x,\n",
        "trips": "trip_id,route_id,service_id\nt1,r1,s\nt1,r2,s\n",
        "stop_times": "trip_id,stop_id,stop_sequence,departure_time\nt1,p,1,08:00:00\nt1,p,2,08:05:00\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.txt"), "w", encoding="utf-8") as out:
            out.write(text)
    store = os.path.join(scratch_dir, "typed")
    found = {r.table_name: r for r in import_csv_feed(spark, folder, store).collect()}
    assert found["stops"].written and found["stops"].rows_read == 0
    assert not found["trips"].written and found["trips"].key_violations == 1
    assert found["routes"].bad_values == 1
    assert found["routes"].rows_read == 2 and found["routes"].orphans == 1
    assert [r.stop_sequence for r in read_imported(spark, store, "stop_times").orderBy("stop_sequence").collect()] == [1, 2]
    assert found["stop_times"].orphans == 2


def test_import_checks_the_typed_rows(spark, scratch_dir):
    # Made-up faults: a sequence that is no number, and two spellings of one exception type.
    tables = {
        "stop_times": frame(spark, "stop_times", [{"trip_id": "T1", "stop_sequence": "x"},
                                                  {"trip_id": "T1", "stop_sequence": "1"}]),
        "calendar_dates": frame(spark, "calendar_dates", [
            {"service_id": "S", "date": "20250101", "exception_type": t} for t in ("1", "01", " 1 ")], distinct=False),
    }
    out = os.path.join(scratch_dir, "feed")
    report = {r.table_name: r for r in import_feed(tables, out).collect()}
    calls, dates = report["stop_times"], report["calendar_dates"]
    assert (calls.null_violations, calls.bad_values, calls.written) == (1, 1, False)
    assert (dates.rows_read, dates.rows_distinct, dates.key_violations, dates.written) == (3, 1, 0, True)
    assert read_checked(spark, out, "stop_times").count() == 2
    with pytest.raises(FileExistsError):
        import_feed(tables, out)


def test_csv_import_keeps_line_breaks_and_reports_each_column(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    os.mkdir(folder)
    # Made-up call with a headsign over two lines.
    with open(os.path.join(folder, "stop_times.txt"), "w", encoding="utf-8") as out:
        out.write('\ufeffstop_headsign,x_note,stop_sequence,trip_id\n"North\n""South""",1,1,T1\n,2,02,T1\n,3,2,T1\n')
    with open(os.path.join(folder, "stops.txt"), "w", encoding="utf-8") as out:
        out.write('stop_id,stop_name,stop_lat\nA,"Gare ""A""",1.50\nB,,1.5\nA,again,\n')
    assert cells_span_lines(spark, os.path.join(folder, "stop_times.txt"))
    assert not cells_span_lines(spark, os.path.join(folder, "stops.txt"))
    store = os.path.join(scratch_dir, "typed")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in csv_feed_columns(spark, folder, store).collect()}
    assert len(found) == sum(len(t.columns) for t in TABLES.values())
    assert found["stop_times", "stop_headsign"] == (True, True, 2, 1, 1)
    assert found["stop_times", "stop_sequence"] == (True, True, 2, 2, 2)
    assert found["stop_times", "stop_id"] == (True, True, 2, 0, 0)
    assert found["stops", "stop_lat"] == (True, False, 3, 2, 1)
    assert found["feed_info", "feed_id"] == (False, True, 0, 0, 0)
    headsigns = {r.stop_headsign for r in read_imported(spark, store, "stop_times").collect()}
    assert headsigns == {'North\n"South"', None}


def test_questions_over_the_imported_feed_equal_those_over_cleaned_tables(spark):
    root = data_dir("sf0.001")
    names = ("stop_times", "stops", "trips", "routes", "calendar_dates")
    direct = report.question_report({n: cleaned(spark, root, n) for n in names})
    assert rows(report.timetable_question_report(spark, root)) == rows(direct)


def test_history_rows_without_their_alert_are_reported(spark):
    alerts = spark.createDataFrame([(1, "a"), (2, "b")], "snapshot_id bigint, alert_id string")
    texts = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (1, None)], "snapshot_id bigint, alert_id string")
    found = quality.history_key_orphans({"alerts": alerts, "alert_texts": texts})
    assert rows(found) == [("alert_texts", "snapshot_id|alert_id", "1|b", 2)]
