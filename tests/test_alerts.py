"""Fraud alerts on landing files: the same whatever arrives together, and after stops."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import quote

import pytest

from fraudscope.operators import feed
from fraudscope.operators.features import ScalerFit
from fraudscope.plans.balanced_model import KeptLogistic, score_with_kept
from fraudscope.sources.tables import feed_lines
from fraudscope.streaming import alerts

MODEL = KeptLogistic(-0.5, {"V2": 0.4, "V14": -0.6, "Amount": 0.3}, ScalerFit(("Amount",), (80.0,), (200.0,)))


@pytest.fixture(scope="module")
def files(spark, small_dir):
    """The text of every delivered file, and a late one that repeats known transactions with other values."""
    by_name = defaultdict(list)
    for r in feed_lines(spark, small_dir).select("file_name", "line_no", "line").collect():
        by_name[r.file_name].append((r.line_no, r.line))
    texts = {name: "".join(f"{line}\n" for _, line in sorted(lines)) for name, lines in sorted(by_name.items())}
    accepted = feed.accepted_records(feed.classify(feed_lines(spark, small_dir))).orderBy("txn_id").limit(40).collect()
    # Made-up corrections: the same transactions with V2 and V14 turned to the other side.
    turned = [
        ",".join("" if v is None else str(-v * 9 if c in ("V2", "V14") else v) for c, v in r.asDict().items()
                 if c not in ("file_name", "line_no"))
        for r in accepted
    ]
    return texts | {"zz_corrections.csv": "".join(f"{line}\n" for line in turned)}


@pytest.fixture(scope="module")
def expected(spark, files):
    """First accepted line of each transaction, where the model finds it suspicious."""
    rows = [(n, i, line) for n, text in files.items() for i, line in enumerate(text[:-1].split("\n"), 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    records = feed.accepted_records(feed.classify(lines))
    first = {}
    for r in sorted(score_with_kept(records, MODEL).collect(), key=lambda r: (r.file_name, r.line_no)):
        first.setdefault(r.txn_id, r)
    corrected = {r.txn_id for r in records.filter("file_name = 'zz_corrections.csv'").collect()}
    assert len(corrected) > 30 and all(first[i].file_name != "zz_corrections.csv" for i in corrected)
    found = {(r.txn_id, r.file_name, r.line_no, r.fraud_probability) for r in first.values()
             if r.fraud_probability is not None and r.fraud_probability > 0.5}
    assert 0 < len(found) < len(first)
    return found


def _land(folder, name, text):
    own = folder / f"file_name={quote(name, safe='')}"
    own.mkdir(parents=True)
    (own / "part.txt").write_text(text, encoding="utf-8", newline="")


def _found(spark, job):
    rows = job.alerts(spark).collect()
    assert len(rows) == len({r.txn_id for r in rows})
    return {(r.txn_id, r.file_name, r.line_no, r.fraud_probability) for r in rows}


@pytest.mark.parametrize("together", [2, 100])
def test_alerts_do_not_depend_on_what_arrives_together(spark, tmp_path, files, expected, together):
    job = alerts.FraudAlertJob(str(tmp_path / "landing"), str(tmp_path / "out"), MODEL)
    assert job.alerts(spark).columns == alerts.ALERT_SCHEMA.fieldNames() and job.alerts(spark).count() == 0
    names = list(files)
    for start in range(0, len(names), together):
        for name in reversed(names[start:start + together]):
            _land(tmp_path / "landing", name, files[name])
        before = _found(spark, job)
        job.run_available(spark)
        assert before <= _found(spark, job)
    job.run_available(spark)
    assert _found(spark, job) == expected


def test_stop_between_the_two_tables_loses_and_repeats_nothing(spark, tmp_path, files, expected, monkeypatch):
    job = alerts.FraudAlertJob(str(tmp_path / "landing"), str(tmp_path / "out"), MODEL)
    for name, text in files.items():
        _land(tmp_path / "landing", name, text)
    merge = alerts.merge_new_keys

    def stopped(session, folder, rows):
        if folder == job.judged_dir:
            raise OSError("stopped")
        merge(session, folder, rows)

    monkeypatch.setattr(alerts, "merge_new_keys", stopped)
    with pytest.raises(Exception, match="stopped"):
        job.run_available(spark)
    monkeypatch.setattr(alerts, "merge_new_keys", merge)
    assert _found(spark, job) == expected
    job.run_available(spark)
    assert _found(spark, job) == expected
