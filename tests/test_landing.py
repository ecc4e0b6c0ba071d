from fleetsnap.sources.landing import feed_names, parse_lines, probe_files
from fleetsnap.operators.schema import infer_types, text_rows

BOM = "﻿"
P1 = "/data/landing/2025_04/2025_04_29/Feed_A_20250429.000a.txt"
P2 = "/data/landing/2025_04/2025_04_29/Feed_A_20250429.000b.txt"
P3 = "/data/landing/2025_04/2025_04_29/Feed_A_20250429.000c.txt"
P4 = "/data/landing/2025_04/2025_04_29/Feed_A_20250429.000d.txt"
LINES = [(P1, 1, BOM + "ID|Amt|Flag"), (P1, 2, "0001|.50| "), (P1, 3, "0002||"), (P1, 4, "0003|1.25"),
         (P1, 5, "0004|2|Y|extra"),
         (P2, 1, "flag|ID|AMT"), (P2, 2, "N|0005|-3.10"),
         (P3, 1, "ID|AMT|FLAG")]  # P3 is header-only; P4 has no lines at all


def test_parse_lines_by_header(spark):
    df = spark.createDataFrame(LINES, "FILE_PATH string, LINE_NO int, LINE string")
    got = {(r.FILE_PATH, r.LINE_NO, r.COLUMN_NAME): (r.VALUE, r.FIELD_COUNT, r.HEADER_COUNT)
           for r in parse_lines(df).collect()}
    assert got[(P1, 2, "ID")] == ("0001", 3, 3)
    assert got[(P1, 2, "FLAG")] == (" ", 3, 3)
    assert got[(P1, 3, "AMT")] == (None, 3, 3)
    assert got[(P1, 4, "FLAG")] == (None, 2, 3)
    assert got[(P1, 5, "FLAG")] == ("Y", 4, 3)
    assert got[(P2, 2, "FLAG")] == ("N", 3, 3)
    assert not any(k[0] == P3 for k in got)


def test_columns_match_by_name_not_position(spark):
    df = spark.createDataFrame(LINES, "FILE_PATH string, LINE_NO int, LINE string")
    rows = {r.ID: r for r in text_rows(df, ["ID", "AMT", "FLAG"]).collect()}
    assert rows["0005"].AMT == "-3.10" and rows["0005"].FLAG == "N"
    assert rows["0004"]._WELL is False and rows["0001"]._WELL is True


def test_inference_per_delivery(spark):
    df = spark.createDataFrame(LINES, "FILE_PATH string, LINE_NO int, LINE string")
    got = {r.COLUMN_NAME: (r.POSITION, r.DATA_TYPE) for r in infer_types(df).collect()}
    assert got == {"ID": (1, "string"), "AMT": (2, "decimal(3,2)"), "FLAG": (3, "string")}


def test_probe_and_feed_names(spark):
    lines = spark.createDataFrame(LINES, "FILE_PATH string, LINE_NO int, LINE string")
    files = spark.createDataFrame([(P1, 10), (P3, 5), (P4, 0)], "FILE_PATH string, SIZE_BYTES bigint")
    got = {r.FILE_PATH: (r.LINE_COUNT, r.COLUMN_COUNT, r.DATA_ROWS, r.ENABLE_IND)
           for r in probe_files(files, lines).collect()}
    assert got == {P1: (5, 3, 4, "Y"), P3: (1, 3, 0, "Y"), P4: (0, 0, 0, "N")}
    reg = spark.createDataFrame([("FEED_A", False)], "BASE_NAME string, DELTA_IND boolean")
    r = feed_names(files, reg).where(f"FILE_PATH = '{P1}'").first()
    assert (r.BASE_NAME, r.RAW_TABLE, r.HIST_TABLE, r.REGISTERED) == (
        "FEED_A", "FEED_A_20250429_RAW", "FEED_A_HIST", True)


def test_read_seed_quoted_multiline_by_name(spark, scratch):
    import os
    from pyspark.sql.types import DecimalType, StringType, StructField, StructType
    from fleetsnap.sources.tables import read_seed
    os.makedirs(scratch)
    # Made-up export rows: a quoted comma, an escaped quote and a line break inside a field.
    with open(f"{scratch}/seed.csv", "w") as fh:
        fh.write('amount,Name\n"1,5","A ""quoted"" name"\n.25,"two\nlines"\n')
    schema = StructType([StructField("NAME", StringType()), StructField("AMOUNT", StringType()),
                         StructField("MISSING", DecimalType(5, 2))])
    got = sorted(tuple(r) for r in read_seed(spark, f"{scratch}/seed.csv", schema).collect())
    assert got == [('A "quoted" name', "1,5", None), ("two\nlines", ".25", None)]


def test_real_files_listing_and_line_numbers(spark, scratch):
    import os
    from fleetsnap.sources.landing import read_text_landing
    day = f"{scratch}/2025_04/2025_04_30"
    os.makedirs(day)
    # Made-up delivery files: a BOM header, a lone-space field, an empty file.
    with open(f"{day}/Feed_A_20250430.txt", "w", encoding="utf-8") as fh:
        fh.write(BOM + "ID|AMT\n" + "".join(f"{i:04d}| \n" for i in range(1, 2001)))
    open(f"{day}/Feed_B_20250430.txt", "w").close()
    # Small splits, so one file is read by several tasks.
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        files, lines = read_text_landing(spark, scratch)
        got = {r.LINE_NO: r.LINE for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    sizes = {os.path.basename(r.FILE_PATH): r.SIZE_BYTES for r in files.collect()}
    assert sizes["Feed_B_20250430.txt"] == 0 and sizes["Feed_A_20250430.txt"] > 0
    # The reader drops the byte-order mark; header parsing removes it either way.
    assert len(got) == 2001 and got[1].lstrip(BOM) == "ID|AMT" and got[2] == "0001| " and got[2001] == "2000| "
