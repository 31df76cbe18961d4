import os

from skyledger.sources.text import read_delivered_lines


def test_line_numbers_across_splits(spark, workdir):
    files = {}
    for k in range(3):
        # made-up lines; some end with a carriage return as CR-LF files do
        lines = [f"{k},line {i}," + "x" * (i % 50) + ("\r" if i % 7 == 0 else "") for i in range(1, 2001)]
        path = os.path.join(workdir, f"ontime_{k}.csv")
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        files[f"ontime_{k}.csv"] = lines
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_delivered_lines(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == sum(len(v) for v in files.values())
    for r in got:
        assert files[r.file_name][r.line_no - 1] == r.line


def test_numbering_lines_does_not_shuffle_their_text(spark, workdir):
    with open(os.path.join(workdir, "ontime.csv"), "w") as fh:  # larger than a broadcast may be
        fh.write(("1" * 999 + "\n") * 12_000)
    plan = read_delivered_lines(spark, workdir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert read_delivered_lines(spark, workdir, numbered=False).where("line_no is not null").isEmpty()
