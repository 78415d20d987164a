"""Loading rows out of archives, and bundles with empty members. All rows are made up."""

import datetime as dt
import os
import zipfile
from mirrorlake.sources.archives import archive_record, load_archives, loaded_rows

SCHEMA = "symbol string, ts timestamp_ntz, price double, note string"
HEAD = "ts,symbol,price,note,more\n"


def pack(folder, name, *members):
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(os.path.join(folder, name), "w", zipfile.ZIP_DEFLATED) as z:
        for i, text in enumerate(members):
            z.writestr(f"{i}.csv", text)


def rows(spark, table):
    return sorted((tuple(r) for r in loaded_rows(spark, table, SCHEMA).collect()), key=str)


def test_archives_load_once_and_new_versions_replace_old_ones(spark, tmp_path):
    mirror, table = str(tmp_path / "mirror"), str(tmp_path / "table")
    at = dt.datetime(2027, 1, 1, 0, 0, 0, 123456)
    pack(f"{mirror}/a", "one.zip", HEAD + f'{at},A,0.1,"x, ""y""\n z ",1\n{at},"",1e-320,"",\n', HEAD + ",,,,\n")
    pack(f"{mirror}/b", "empty.zip", HEAD)
    pack(f"{mirror}/b", "wrong.zip", HEAD + f"{at},A,1,fine,\n{at},A,dear,x,\n")
    with open(f"{mirror}/b/cut.zip", "wb") as f:
        f.write(b"PK\x03\x04 cut short")
    first = {os.path.basename(r.archive): (r["rows"], r.error is None) for r in load_archives(spark, mirror, table, SCHEMA).collect()}
    assert first == {"one.zip": (3, True), "empty.zip": (0, True), "wrong.zip": (0, False), "cut.zip": (0, False)}
    want = sorted([("A", at, 0.1, 'x, "y"\n z '), ("", at, 1e-320, ""), (None, None, None, None)], key=str)
    assert rows(spark, table) == want

    assert load_archives(spark, mirror, table, SCHEMA).count() == 0 and rows(spark, table) == want

    pack(f"{mirror}/a", "one.zip", HEAD + f"{at},B,2,,\n{at},B,2,,\n")
    pack(f"{mirror}/b", "cut.zip", HEAD + f"{at},C,3,whole now,\n")
    os.makedirs(f"{table}/load=99991231T000000-stopped")  # what a load leaves that was stopped
    assert load_archives(spark, mirror, table, SCHEMA).count() == 2
    assert rows(spark, table) == [("B", at, 2.0, None)] * 2 + [("C", at, 3.0, "whole now")]
    assert archive_record(spark, table, SCHEMA).where("error is not null").count() == 1


def test_an_empty_folder_loads_nothing(spark, tmp_path):
    os.makedirs(tmp_path / "mirror")
    assert load_archives(spark, str(tmp_path / "mirror"), str(tmp_path / "table"), SCHEMA).count() == 0
    assert rows(spark, str(tmp_path / "table")) == []
