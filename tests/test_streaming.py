"""Streaming and incremental loading: files arrive in several parts, some rows are
delivered twice, and jobs are restarted.  All rows are made up for the tests."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wardscope.sources.schemas import CHARTEVENTS, D_ITEMS, TRANSFERS
from wardscope.streaming import charting
from wardscope.streaming.merge import is_merged, merge_batch, stored_rows
from wardscope.streaming.sources import table_stream

BASE = datetime(2150, 1, 1)


def _chart_rows():
    rows = []
    for i in range(1, 61):
        hadm = 1 if i % 3 else 2
        item = 220045 if i % 2 else 220179
        chart = BASE + timedelta(hours=i)
        # Every fifth row is stored days after it was charted.
        store = chart + timedelta(days=3 if i % 5 == 0 else 0, minutes=5)
        value = None if i % 7 == 0 else float(i)
        rows.append((i, 9, hadm, None, item, chart, store, None, str(value), value, None,
                     None, None))
    return rows


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
          "double": pa.float64(), "timestamp_ntz": pa.timestamp("us")}


def _write_file(path, rows, schema):
    """One Parquet file, as a loader drops it into the arrival folder."""
    arrow_schema = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
    names = [f.name for f in schema.fields]
    pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in rows],
                                        schema=arrow_schema), path)


def _write_parts(spark, folder, rows, schema, parts):
    os.makedirs(folder, exist_ok=True)
    for k, part in enumerate(parts):
        _write_file(f"{folder}/part{k}.parquet", [rows[i] for i in part], schema)


def test_vital_stream_survives_restart_and_repeats(spark, scratch):
    rows = _chart_rows()
    src, out = f"{scratch}/src", f"{scratch}/out"
    items = spark.createDataFrame([(220045, "Pulse", None, "metavision", "chartevents",
                                    "Routine Vital Signs", None, "Numeric")], D_ITEMS)
    # First delivery: rows 1-40 with 10-14 twice.
    _write_parts(spark, src, rows, CHARTEVENTS, [range(0, 20), [*range(20, 40), *range(9, 14)]])
    stream = table_stream(spark, src, "chartevents", file_glob="*.parquet", max_files_per_trigger=1)
    first = charting.stream_vital_signs(stream, items, out, itemids=(220045, 220179))
    assert first.count() == 20
    # Restart after more files arrive, one of them re-sending old rows.
    _write_file(f"{src}/part9.parquet", [rows[i] for i in [*range(40, 60), *range(0, 5)]],
                CHARTEVENTS)
    stream = table_stream(spark, src, "chartevents", file_glob="*.parquet", max_files_per_trigger=1)
    final = charting.stream_vital_signs(stream, items, out, itemids=(220045, 220179))
    got = sorted(r.row_id for r in final.collect())
    assert got == [i for i in range(1, 61) if i % 2]
    # A restart with nothing new changes nothing.
    stream = table_stream(spark, src, "chartevents", file_glob="*.parquet")
    assert charting.stream_vital_signs(stream, items, out).count() == 30


def test_latest_values_stream(spark, scratch):
    rows = _chart_rows()
    src, out = f"{scratch}/src", f"{scratch}/out"
    _write_parts(spark, src, rows, CHARTEVENTS, [range(30, 60), [*range(0, 30), *range(30, 35)]])
    stream = table_stream(spark, src, "chartevents", file_glob="*.parquet", max_files_per_trigger=1)
    got = {(r.hadm_id, r.itemid): (r.last_charttime, r.last_value, r.n_values)
           for r in charting.stream_vital_latest(stream, out).collect()}
    expected = {}
    for r in rows:
        if r[9] is None:
            continue
        key = (r[2], r[4])
        last, value, n = expected.get(key, (None, None, 0))
        if last is None or (r[5], r[9]) > (last, value):
            last, value = r[5], r[9]
        expected[key] = (last, value, n + 1)
    assert got == expected


def test_unit_time_stream_counts_repeats_once(spark, scratch):
    rows = []
    for i in range(1, 21):
        start = BASE + timedelta(days=i)
        unit = ["MICU", "CCU", "NWARD", None][i % 4]
        out_time = None if i == 5 else start + timedelta(hours=12)
        rows.append((i, 9, 100 + i % 2, None, "metavision", "transfer", None, unit, None, 7,
                     start, out_time, 12.0))
    src, out = f"{scratch}/src", f"{scratch}/out"
    _write_parts(spark, src, rows, TRANSFERS, [range(0, 10), [*range(10, 20), *range(0, 10)]])
    stream = table_stream(spark, src, "transfers", file_glob="*.parquet", max_files_per_trigger=1)
    got = {(r.hadm_id, r.curr_careunit): r.unit_days
           for r in charting.stream_unit_time(stream, out).collect()}
    expected = {}
    for r in rows:
        if r[7] in (None, "NWARD"):
            continue
        key = (r[2], r[7])
        days = None if r[11] is None else 0.5
        prev = expected.get(key)
        expected[key] = days if prev is None else prev + (days or 0.0)
    assert got == expected


def test_merge_batches_is_idempotent(spark, scratch):
    rows = _chart_rows()
    table = f"{scratch}/merged"
    first = spark.createDataFrame(rows[:30] + rows[:3], CHARTEVENTS)
    second = spark.createDataFrame(rows[20:], CHARTEVENTS)
    assert merge_batch(spark, first, table, "b1")
    assert merge_batch(spark, second, table, "b2")
    assert not merge_batch(spark, second, table, "b2")
    # The same rows under a new batch id insert nothing either.
    assert merge_batch(spark, first, table, "b3")
    assert all(is_merged(spark, table, b) for b in ("b1", "b2", "b3")) and not is_merged(spark, table, "b4")
    merged = stored_rows(spark, table)
    assert merged.count() == 60
    assert sorted(r.row_id for r in merged.collect()) == list(range(1, 61))


def test_merge_by_blocks_matches_brute_force(spark, scratch):
    rows = _chart_rows()
    table = f"{scratch}/merged"
    batches = [rows[40:] + rows[40:45], rows[:25], rows[10:50], rows[55:] + rows[:5]]
    seen = {}
    for k, part in enumerate(batches):
        batch = spark.createDataFrame(part, CHARTEVENTS)
        assert merge_batch(spark, batch, table, f"b{k}", block_size=7)
        for r in part:
            seen.setdefault(r[0], r)
    merged = stored_rows(spark, table)
    assert merged.columns == CHARTEVENTS.fieldNames()
    got = sorted(tuple(r) for r in merged.collect())
    assert got == sorted(seen.values())


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_stored_as_file_or_folder(spark, scratch, data_root, parts):
    source = f"{data_root}/sf0.001"
    table = spark.read.parquet(f"{source}/transfers.parquet")
    folder = source
    if parts > 1:
        folder = scratch
        table.repartition(parts).write.parquet(f"{folder}/transfers.parquet")
    query = (table_stream(spark, folder, "transfers", max_files_per_trigger=1).writeStream.format("memory")
             .queryName(f"transfers_{parts}").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"transfers_{parts}").count() == table.count()
