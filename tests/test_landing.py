"""Tests that bytes and records round-trip through the landing folder. All CSV data is synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.sources import schemas
from larder.sources.inputs import read_input
from larder.sources.landing import (
    LandingFolderError,
    file_inventory,
    land_files,
    read_exports,
    read_text_lines,
)
from tests.helpers import assert_same_rows, create_df, sorted_rows

AISLES_CSV_LINES = [
    "aisle_id,aisle",
    *[f'{n},"é {n}, ""x"""' for n in range(40)],
    "",
    "\t",
    "aisle_id,aisle",
]


def as_text_lines(spark, exports: dict[str, list[str]]):
    rows = [
        (name, line_no, line)
        for name, lines in exports.items()
        for line_no, line in enumerate(lines, 1)
    ]
    random.Random(0).shuffle(rows)
    return create_df(spark, rows, schemas.RAW_CSV_LINES)


def test_export_with_large_line_numbers_is_written_as_single_file(spark, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "5"})
    text_lines = as_text_lines(spark, {"raw/aisles.csv": AISLES_CSV_LINES})
    landing_dir = land_files(text_lines.withColumn("line_no", F.col("line_no") * 10**7))
    (path,) = Path(landing_dir, "raw").glob("aisles*")
    assert path.read_bytes() == ("\n".join(AISLES_CSV_LINES) + "\n").encode()


def test_line_numbers_are_preserved_across_input_splits(spark, awkward_dir, configure):
    text_lines = read_input(spark, awkward_dir, "raw_csv_lines")
    landing_dir = land_files(text_lines)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_same_rows(read_text_lines(spark, landing_dir), text_lines)


def test_inventory_counts_match_loaded_records(spark):
    exports = {
        "raw/a b/aisles.csv": [*AISLES_CSV_LINES, "\f", " \x01"],
        "raw/c/aisles.csv": AISLES_CSV_LINES[:1],
    }
    landing_dir = land_files(as_text_lines(spark, exports))
    inventory = dict(
        file_inventory(spark, landing_dir).select("source_file", "records").collect()
    )
    assert inventory == {"raw/a b/aisles.csv": 43, "raw/c/aisles.csv": 0, "TOTAL": 43}
    records = read_exports(spark, landing_dir, ["aisles.csv"])
    assert (records.count(), records.filter("aisle_id >= 0").count()) == (43, 40)


def test_header_is_skipped_once_across_input_splits(spark, tmp_path, configure):
    content = "\r\n".join(AISLES_CSV_LINES).encode()
    (tmp_path / "aisles.csv").write_bytes(content)
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    inventory = file_inventory(spark, str(tmp_path)).drop("size_mb")
    assert sorted_rows(inventory) == [
        ("TOTAL", len(content), 41),
        ("aisles.csv", len(content), 41),
    ]
    assert read_exports(spark, str(tmp_path), ["aisles.csv"]).count() == 41


def test_land_files_prevents_path_traversal(spark):
    landing_dir = land_files(
        as_text_lines(spark, {"../../aisles.csv": AISLES_CSV_LINES[:2]})
    )
    assert len(list(Path(landing_dir).rglob("aisles.csv"))) == 1
    records = read_exports(spark, landing_dir, ["aisles.csv"])
    assert sorted_rows(records) == [(0, 'é 0, "x"', "../../aisles.csv")]


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    expected_by_line = {
        '1,"Tray 5"", Steel",2,3': (1, 'Tray 5", Steel', 2, 3),
        "+2, back\\slash\\,n/a,3,surplus": (2, " back\\slash\\", None, 3),
        '"3","", 2,9223372036854775808': (3, None, None, None),
        '4,5" by 7" card,1.0': (4, '5" by 7" card', None, None),
        '5,"""",-0,007': (5, '"', 0, 7),
        "#6,null,1,1": (None, "null", 1, 1),
    }
    (tmp_path / "products.csv").write_text("\n".join(["a,b,c,d", *expected_by_line]))
    products = read_exports(spark, str(tmp_path), ["products.csv"]).drop("source_file")
    assert sorted_rows(products) == list(expected_by_line.values())


def test_missing_landing_folder_raises_error(spark, tmp_path):
    with pytest.raises(LandingFolderError, match="does not exist"):
        file_inventory(spark, str(tmp_path / "nowhere"))
