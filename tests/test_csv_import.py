"""CSV import of small made-up files: exact text, typed values and kept rejects."""

import os

from retention.sources.csv_import import import_csv, read_csv_text

# Made up for the test: quotes, breaks, blanks and words that look like missing values.
TEXTS = ["a,b", 'say "hi"', "two\nlines", "cr\r\nlf", "  padded  ", "NA", "null", "", None, "Ünï 漢字", "back\\slash"]


def _cell(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def _write(path, header, rows):
    with open(path, "w", newline="") as f:
        f.write(header + "\n" + "".join(r + "\n" for r in rows))
    return str(path)


def test_text_comes_back_unchanged(spark, tmp_path):
    path = _write(tmp_path / "t.csv", "n,text", [f"{k},{_cell(t)}" for k, t in enumerate(TEXTS)])
    got = {int(r["n"]): r["text"] for r in read_csv_text(spark, path).collect()}
    assert [got[k] for k in range(len(TEXTS))] == TEXTS


def test_rejected_values_are_reported_and_kept(spark, tmp_path):
    rows = [
        'u1,t1,2024-03-01 10:00:00+02:00,5.50,plan,2024-03-01 08:00:00.123456',
        'u1,t2,2024-03-01 08:00:00+00:00,5.5,plan,2024-03-01 08:00:00.123457',
        'u2,,"",n/a,,2024-03-02 08:00:00.000000',
        'u3,t3,2024-02-30 08:00:00+00:00,NaN,"",2024-03-02 08:00:00.000000',
        "u4,t4,,,,2024-03-02 08:00:00.000000",
    ]
    path = _write(tmp_path / "p.csv", "user_id,transaction_id,purchase_time,purchase_amount_dollars,purchase_type,received_at", rows)
    out = str(tmp_path / "imported")
    report = {r["column_name"]: tuple(r)[2:] for r in import_csv(spark, {"purchases": path}, out).collect()}
    assert report == {
        "user_id": (5, 5, 0, 4),
        "transaction_id": (5, 4, 0, 4),
        "purchase_time": (5, 2, 2, 1),
        "purchase_amount_dollars": (5, 2, 2, 1),
        "purchase_type": (5, 3, 0, 2),
        "received_at": (5, 5, 0, 3),
    }
    kept = {tuple(r) for r in spark.read.parquet(os.path.join(out, "rejected")).collect()}
    assert kept == {
        ("purchases", "purchase_time", ""), ("purchases", "purchase_time", "2024-02-30 08:00:00+00:00"),
        ("purchases", "purchase_amount_dollars", "n/a"), ("purchases", "purchase_amount_dollars", "NaN"),
    }


def test_empty_file_reports_zeros(spark, tmp_path):
    path = _write(tmp_path / "s.csv", "user_id,churn_status,split", [])
    report = import_csv(spark, {"subscribers": path}, str(tmp_path / "imported")).collect()
    assert [tuple(r)[2:] for r in report] == [(0, 0, 0, 0)] * 3
