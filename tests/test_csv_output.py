from itertools import product

import pyarrow as pa

from fieldtally.sources.csv_output import read_csv, write_csv
from tests.builders import read_dataset
from tests.comparing import assert_same_rows

# Characters that some CSV readers or writers treat specially.
SPECIAL_CHARS = [
    ",",
    '"',
    "\\",
    "\r",
    "\n",
    " ",
    "\t",
    "#",
    "\0",
    "\x1a",
    "\x85",
    chr(0x2028),
    chr(0xFEFF),
    "🌱",
    "a",
]


def test_special_characters_round_trip_in_spark_and_other_readers(spark, tmp_path):
    strings = [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product(SPECIAL_CHARS, repeat=length)
    ]
    rows = [(text, str(n), text) for n, text in enumerate(strings)]
    columns = ["first", "n", "last"]
    write_csv(
        spark.createDataFrame(pa.table(list(zip(*rows)), names=columns)),
        str(tmp_path),
        "append",
    )
    assert_same_rows(read_csv(spark, str(tmp_path), columns), rows)
    assert sorted(map(tuple, read_dataset(tmp_path)[1:])) == sorted(rows)


def test_writes_nulls_and_empty_strings_as_empty_fields_and_numbers_without_exponent(
    spark, tmp_path
):
    df = spark.sql(
        "SELECT string(NULL) AS absent, '' AS empty, 1.5e7 AS large, double(NULL) AS unknown"
    )
    write_csv(df, str(tmp_path), "append")
    assert [part.read_text() for part in tmp_path.glob("*.csv")] == [
        "absent,empty,large,unknown\n,,15000000.0,\n"
    ]
