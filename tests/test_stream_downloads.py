"""Batches of manifest lines from a stream. All lines and answers are made up."""

import os

from mirrorlake.streaming.sync import apply_lines, synced_rows

ANSWERS = "url string, answers array<struct<status:int,error:string,millis:int>>, body binary"


def batch(spark, *lines):
    return spark.createDataFrame([(m, i, f"https://h/{name}") for i, (m, name) in enumerate(lines)], "manifest string, line_no bigint, line string")


def test_a_batch_logs_each_failed_line_once_without_earlier_lines(spark, tmp_path):
    state, mirror = str(tmp_path / "state"), str(tmp_path / "mirror")
    held = spark.createDataFrame([("h/held", 1)], "path string, size_bytes bigint")
    responses = spark.createDataFrame([
        ("https://h/good", [(200, None, 1)], bytearray(b"x")), ("https://h/bad", [(500, "broken", 1)], None)], ANSWERS)

    def logged(batch_id):
        rows = spark.read.parquet(os.path.join(state, "failure_log", f"run_id={batch_id}")).collect()
        return sorted((r.manifest, r.url, r.attempts, r.error) for r in rows)

    apply_lines(batch(spark, ("a.txt", "good"), ("a.txt", "bad"), ("a.txt", "held")), 0, held, responses, state, mirror)
    assert logged(0) == [("a.txt", "https://h/bad", 3, "broken")]
    rows = tmp_path / "state/rows/batch_id=0"
    saved = {f: f.read_bytes() for f in rows.glob("*.parquet")}
    for f in saved:
        f.write_bytes(b"made up for this test: a later batch must not read these lines")
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    second = batch(spark, ("a.txt", "bad"), ("b.txt", "bad"), ("b.txt", "good"), ("b.txt", "gone"))
    for _ in range(2):  # a batch that is replayed logs the same
        apply_lines(second, 1, held, responses, state, mirror)
        assert logged(1) == [("b.txt", "https://h/bad", 3, "broken"), ("b.txt", "https://h/gone", 3, None)]
    for f, data in saved.items():
        f.write_bytes(data)
    assert {(r.manifest, r.path, r.action, r.attempts) for r in synced_rows(spark, state, held).collect()} == {
        ("a.txt", "h/good", "fetched", 1), ("a.txt", "h/bad", "failed", 3), ("a.txt", "h/held", "skipped", 0),
        ("b.txt", "h/good", "fetched", 1), ("b.txt", "h/bad", "failed", 3), ("b.txt", "h/gone", "failed", 3)}
