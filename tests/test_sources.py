"""Readers: numbered text lines across splits, CSV with quoted multi-line fields."""

from tallyflow.sources import read_csv, read_numbered_lines


def test_numbered_lines_across_splits(spark, tmp_path):
    # Made-up text for the test, long enough to be cut into many splits.
    texts = {
        "a.txt": [f"line {i} of a" + (" pad" * (i % 17)) for i in range(1, 3001)],
        "b.txt": ["", "  indented", "tab\there", "last"],
    }
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_numbered_lines(spark, str(tmp_path))
        got = {(r["file"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in df.collect()}
        parts = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, start=1)}
    assert parts > 5
    assert got == want


def test_csv_with_quoted_newlines(spark, tmp_path):
    # Made-up rows for the test.
    path = tmp_path / "c.csv"
    path.write_text('id,name,note\n1,"Acme, Inc.","two\nlines"\n2,"Say ""hi""",plain\n')
    df = read_csv(spark, str(path), schema="id int, name string, note string", multiline=True)
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "Acme, Inc.", "two\nlines"), (2, 'Say "hi"', "plain")]
