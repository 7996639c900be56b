"""Merging into a persistent table, and loading text logs in several runs."""

from larkspur.plans import rawlogs
from larkspur.sources.sinks import merge_new_rows, read_merged, write_console


def test_merge_adds_only_new_rows_in_separate_calls(spark, tmp_path):
    path, far = str(tmp_path / "clean"), 5 << 20
    rows = [(1, "a"), (1, "a"), (2, "b"), (far, "c")]
    first = spark.createDataFrame(rows, "seq long, v string")
    assert merge_new_rows(first, path) == 3
    assert merge_new_rows(first.where("seq = 2"), path) == 0
    assert merge_new_rows(spark.createDataFrame([(far, "c"), (3, "d")], first.schema), path) == 1
    assert merge_new_rows(first.where("seq < 0"), path) == 0
    assert sorted(r.seq for r in read_merged(spark, path).collect()) == [1, 2, 3, far]


def test_second_load_takes_new_files_only(spark, tmp_path):
    for log in rawlogs.LOGS:
        (tmp_path / "logs" / log).mkdir(parents=True)
    login = tmp_path / "logs" / "login"
    (login / "a.txt").write_text("7, 10.0.0.1, fail, 86400\n\nnot a line\n")
    rawlogs.load_raw_logs(spark, str(tmp_path / "logs"), str(tmp_path / "tables"))
    (login / "b.txt").write_text("7,10.0.0.1,success,86401\n7,10.0.0.1,success,172800\n")
    for _ in range(2):
        rawlogs.load_raw_logs(spark, str(tmp_path / "logs"), str(tmp_path / "tables"))
    got = {(r.log, str(r.day)): r.lines for r in rawlogs.loaded_lines_daily(spark, str(tmp_path / "tables")).collect()}
    assert got == {("login", "None"): 2, ("login", "1970-01-02"): 2, ("login", "1970-01-03"): 1}


def test_console_prints_tables_and_streams(spark, tmp_path, capsys):
    spark.range(3).write.parquet(str(tmp_path / "numbers"))
    write_console(spark.range(2), "batch")
    query = write_console(spark.readStream.schema("id long").parquet(str(tmp_path / "numbers")), "stream")
    query.processAllAvailable()
    query.stop()
    printed = capsys.readouterr().out
    assert printed.count("|batch|") == 2 and printed.count("|stream|") == 3
