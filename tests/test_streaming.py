"""Streaming jobs, fed with made-up arrivals in two runs (a stop and a
restart from the same checkpoint)."""

import datetime as dt
import json
import os
import random

import golden
import pytest

from spendlake.operators import star
from spendlake.schemas import CLAIM_DOCUMENTS, CLAIM_LINES
from spendlake.streaming import claims as streams


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _two_runs(spark, rows, schema, workdir, start):
    landing, checkpoint = f"{workdir}/landing", f"{workdir}/checkpoint"
    half = len(rows) // 2
    _land(spark, rows[:half], schema, landing)
    start(landing, checkpoint).awaitTermination()
    _land(spark, rows[half:], schema, landing)
    start(landing, checkpoint).awaitTermination()


def _lines(spark):
    rows = golden.claim_rows()
    return rows + [rows[0], rows[3]]


def test_stream_fact_upsert_equals_batch_fact(spark, workdir):
    rows = _lines(spark)
    _two_runs(spark, rows, CLAIM_LINES, workdir,
              lambda landing, cp: streams.stream_fact_upsert(streams.claim_line_stream(spark, landing), workdir, cp))
    want = {tuple(r) for r in star.expense_fact(spark.createDataFrame(rows, CLAIM_LINES)).collect()}
    assert {tuple(r) for r in streams.streamed_fact(spark, workdir).collect()} == want


def test_compacted_fact_reads_the_same_and_keeps_streaming(spark, workdir):
    rows = _lines(spark)
    def start(landing, cp):
        return streams.stream_fact_upsert(streams.claim_line_stream(spark, landing), workdir, cp)

    _two_runs(spark, rows, CLAIM_LINES, workdir, start)
    before = {tuple(r) for r in streams.streamed_fact(spark, workdir).collect()}
    streams.compact_fact(spark, workdir)
    assert {tuple(r) for r in streams.streamed_fact(spark, workdir).collect()} == before
    # A crash before the last batch was committed makes the stream run it again.
    commits = f"{workdir}/checkpoint/commits"
    last = max(int(c) for c in os.listdir(commits) if c.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    start(f"{workdir}/landing", f"{workdir}/checkpoint").awaitTermination()
    assert {tuple(r) for r in streams.streamed_fact(spark, workdir).collect()} == before
    extra = list(golden.claim_rows()[0])
    extra[-1] = dt.datetime(2018, 2, 1)
    _land(spark, [tuple(extra)], CLAIM_LINES, f"{workdir}/landing")
    start(f"{workdir}/landing", f"{workdir}/checkpoint").awaitTermination()
    after = {tuple(r) for r in streams.streamed_fact(spark, workdir).collect()}
    want = {tuple(r) for r in star.expense_fact(spark.createDataFrame(rows + [tuple(extra)], CLAIM_LINES)).collect()}
    assert after == want


def test_stream_dedup_keeps_one_copy(spark, workdir):
    rows = _lines(spark)
    sink = f"{workdir}/distinct"
    _two_runs(spark, rows, CLAIM_LINES, workdir,
              lambda landing, cp: streams.stream_distinct_lines(streams.claim_line_stream(spark, landing), sink, cp))
    got = sorted(map(repr, (tuple(r) for r in streams.streamed_distinct_lines(spark, sink).collect())))
    assert got == sorted(map(repr, set(rows)))


@pytest.mark.parametrize("remembered", ["7 days", "1 second"])
def test_stream_dedup_keeps_lines_that_come_late(spark, workdir, remembered):
    """Made-up lines that come newest first, years apart, then all again."""
    base = golden.claim_rows()[0]
    times = [dt.datetime.now().replace(microsecond=0), *(dt.datetime(2023 - i, 5, 1) for i in range(5)), None]
    rows = [(*base[:-1], t) for t in times]
    landing, sink = f"{workdir}/landing", f"{workdir}/distinct"
    for part in (rows[:3], rows[2:], rows):
        _land(spark, part, CLAIM_LINES, landing)
        lines = streams.claim_line_stream(spark, landing)
        streams.stream_distinct_lines(lines, sink, f"{workdir}/checkpoint", remembered).awaitTermination()
    got = [tuple(r) for r in streams.streamed_distinct_lines(spark, sink).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, rows))


def test_stream_monthly_spend_skips_late_lines(spark, workdir):
    rows = _lines(spark)
    late = list(rows[1])
    late[-1] = dt.datetime(2019, 6, 1)
    rows.append(tuple(late))
    _two_runs(spark, rows, CLAIM_LINES, workdir,
              lambda landing, cp: streams.stream_monthly_spend(streams.claim_line_stream(spark, landing), workdir, cp))
    got = {(r.numeroDeputadoID, r.ano, r.mes): (str(r.net_amount), r.lines) for r in streams.streamed_monthly_spend(spark, workdir).collect()}
    assert got[(1, 2017, 1)] == ("275.00", 6)
    assert got[(2, 2017, 1)] == ("100.00", 2)


def test_stream_alerts_fire_once_with_arrival_time(spark, workdir):
    base = golden.claim_rows()[0]
    idx = {c: i for i, c in enumerate(f.name for f in CLAIM_LINES.fields)}

    def line(amount, hour):
        r = list(base)
        r[idx["valorLiquido"]] = amount
        r[idx["loaded_at"]] = dt.datetime(2018, 1, 1, hour)
        return tuple(r)

    rows = [line(15000.0, 1), line(4000.0, 2), line(3000.0, 3), line(-500.0, 4)]
    _two_runs(spark, rows, CLAIM_LINES, workdir,
              lambda landing, cp: streams.stream_supplier_alerts(streams.claim_line_stream(spark, landing), workdir, cp))
    got = [(r.supplier_id, str(r.final_net), r.alert_time) for r in streams.streamed_alerts(spark, workdir).collect()]
    assert got == [("J012345678", "21500.00", dt.datetime(2018, 1, 1, 3))]
    alerts = spark.read.parquet(f"{workdir}/alerts").count()
    assert alerts == 1


def test_stream_alerts_over_many_groups_need_no_state(spark, workdir):
    """Made-up lines in three batches, refunds and equal arrival times included, against a plain loop."""
    rng = random.Random(5)
    base = golden.claim_rows()[0]
    at = {c: i for i, c in enumerate(f.name for f in CLAIM_LINES.fields)}
    rows = []
    for i in range(600):
        r = list(base)
        r[at["numeroDeputadoID"]], r[at["mes"]] = rng.randrange(12), rng.randrange(1, 4)
        r[at["valorLiquido"]] = rng.choice([1500.25, 2500.0, 4000.5, -3000.0])
        r[at["loaded_at"]] = dt.datetime(2018, 1, 1) + dt.timedelta(hours=i // 3)
        rows.append(tuple(r))
    totals, times = {}, {}
    for i, r in enumerate(rows):
        key = r[at["numeroDeputadoID"]], r[at["mes"]]
        totals[key] = totals.get(key, 0) + r[at["valorLiquido"]]
        same_time = [q for q in rows[i + 1 : i + 3 - i % 3] if (q[at["numeroDeputadoID"]], q[at["mes"]]) == key]
        if not same_time and totals[key] > 20000:
            times.setdefault(key, r[at["loaded_at"]])
    for part in range(3):
        _land(spark, rows[part * 201 : (part + 1) * 201], CLAIM_LINES, f"{workdir}/landing")
        query = streams.stream_supplier_alerts(streams.claim_line_stream(spark, f"{workdir}/landing"), workdir, f"{workdir}/checkpoint")
        query.awaitTermination()
        assert not any(p["stateOperators"] for p in query.recentProgress)
        if part == 1:
            streams.compact_supplier_alerts(spark, workdir)
    got = {(r.numeroDeputadoID, r.mes): (float(r.final_net), r.alert_time) for r in streams.streamed_alerts(spark, workdir).collect()}
    assert got == {k: (total, times[k]) for k, total in totals.items() if total > 20000}
    assert spark.read.parquet(f"{workdir}/alerts").count() == len(times)


def test_stream_documents_first_delivery_only(spark, workdir):
    doc = {"dados": [{"ano": 2017, "idDocumento": 1, "numeroDeputadoID": 9}]}
    again = {"dados": [{"ano": 2017, "idDocumento": 2, "numeroDeputadoID": 9}]}
    rows = [
        ("a.json", dt.datetime(2023, 7, 1), json.dumps(doc)),
        ("bad.json", dt.datetime(2023, 7, 2), '{"dados": ['),
        ("a.json", dt.datetime(2023, 8, 1), json.dumps(again)),
        ("b.json", dt.datetime(2023, 8, 2), json.dumps(again)),
    ]
    _two_runs(spark, rows, CLAIM_DOCUMENTS, workdir,
              lambda landing, cp: streams.stream_claim_documents(streams.claim_document_stream(spark, landing), workdir, cp))
    got = sorted((r.file_name, r.idDocumento) for r in streams.streamed_claims(spark, workdir).collect())
    assert got == [("a.json", 1), ("b.json", 2)]
    quarantined = [r.file_name for r in spark.read.parquet(f"{workdir}/quarantine").collect()]
    assert quarantined == ["bad.json"]


def test_stream_documents_from_landed_files(spark, workdir):
    import time

    landing = os.path.join(workdir, "landing-files")
    os.makedirs(os.path.join(landing, "first"))
    os.makedirs(os.path.join(landing, "again"))
    doc = {"dados": [{"ano": 2017, "idDocumento": 1, "numeroDeputadoID": 9}]}
    with open(os.path.join(landing, "first", "a.json"), "w") as fh:
        json.dump(doc, fh)

    def run():
        streams.stream_claim_documents(streams.claim_document_file_stream(spark, landing), workdir, f"{workdir}/cp").awaitTermination()

    run()
    time.sleep(1.1)
    with open(os.path.join(landing, "again", "a.json"), "w") as fh:
        json.dump({"dados": [{"ano": 2017, "idDocumento": 2, "numeroDeputadoID": 9}]}, fh)
    with open(os.path.join(landing, "again", "b.json"), "w") as fh:
        json.dump({"dados": [{"ano": 2018, "idDocumento": 3, "numeroDeputadoID": 9}]}, fh)
    run()
    got = sorted((r.file_name, r.idDocumento) for r in streams.streamed_claims(spark, workdir).collect())
    assert got == [("a.json", 1), ("b.json", 3)]
