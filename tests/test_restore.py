import uuid
from contextlib import closing
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import input_file_name

from tallyworks import cli
from tallyworks.plans.rentals import restore
from tallyworks.sources import database
from tallyworks.sources.catalog import read_table
from tallyworks.sources.table import Table
from tallyworks.sources.text_export import read_export, write_export
from tests.support import collect_rows, collect_sorted_rows

ROW_SCHEMA = (
    "id int, text string, list array<string>, amount decimal(12,2), time timestamp_ntz"
)
LOANS_SCHEMA = "id bigint, due timestamp_ntz"
IDS = [-(2**63), -5, *range(10**15, 10**15 + 400), 2**63 - 1]


def test_edge_case_tables_round_trip_and_are_preserved_after_failed_restore(
    spark, awkward_dir, tmp_path
):
    source_dfs = {name: read_table(spark, awkward_dir, name) for name in restore.TABLES}
    restore.export_database(spark, source_dfs, f"{tmp_path}/export")
    restore.restore_database(spark, f"{tmp_path}/export", f"{tmp_path}/tables")

    (tmp_path / "export" / "actor" / "more.txt").write_text("7\tonly two fields\n")
    with pytest.raises(Exception, match="expected 3 fields"):
        restore.restore_database(spark, f"{tmp_path}/export", f"{tmp_path}/tables")
    for name, source_df in source_dfs.items():
        assert collect_sorted_rows(
            Table(spark, f"{tmp_path}/tables/{name}").read()
        ) == collect_sorted_rows(source_df)


def test_writes_and_reads_text_export_format(spark, frame, tmp_path):
    row = (
        1,
        "a\tb\\n\n",
        ['x"y', None, "NULL"],
        None,
        datetime(2022, 3, 13, 2, 30, 0, 1),
    )
    write_export(frame(ROW_SCHEMA, [row]), f"{tmp_path}/out")
    expected_line = "\t".join(
        [
            "1",
            r"a\tb\\n\n",
            r'{"x\\"y",NULL,"NULL"}',
            r"\N",
            "2022-03-13 02:30:00.000001",
        ]
    )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("out/part-*"))
        == expected_line + "\n"
    )

    (tmp_path / "dump.txt").write_text('2\t\t{Noir,"Folk Tale",null}\t1.5\t\\N\n')
    assert collect_rows(read_export(spark, f"{tmp_path}/dump.txt", ROW_SCHEMA)) == [
        (2, "", ["Noir", "Folk Tale", None], Decimal("1.50"), None)
    ]


@pytest.mark.parametrize(
    ("place", "text"),
    [
        (0, "1.5"),
        (0, ""),
        (0, "2147483648"),
        (1, "a\tb"),
        (2, '{"open}'),
        (2, "a,b"),
        (3, "1e10"),
        (4, "2022-02-30 00:00:00"),
        (0, " 1"),
        (1, "caf\xe9"),
        (1, r"\351"),
        (1, r"\777"),
        (1, "end\\"),
        (3, "1.005"),
        (3, "0.004"),
        (3, "."),
        (4, "2022"),
        (4, "2022-01-01 00:00:00-05"),
        (4, "2022-01-01 00:00:00.1234567"),
    ],
)
def test_read_export_raises_on_invalid_value(spark, tmp_path, place, text):
    fields = ["1", "text", "{}", "1.00", "2022-01-01 00:00:00"]
    fields[place] = text
    (tmp_path / "dump.txt").write_text("\t".join(fields), "latin-1")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        read_export(spark, str(tmp_path), ROW_SCHEMA).collect()


def test_byte_escapes_and_padded_numbers_are_read_exactly(spark, tmp_path):
    fields = [
        "+1",
        r"\101\x41\303\251\\101\q\b\0é",
        "{}",
        "1.500",
        "2022-01-01T00:00:00.1234560",
    ]
    (tmp_path / "dump.txt").write_text("\t".join(fields))
    assert collect_rows(read_export(spark, str(tmp_path), ROW_SCHEMA)) == [
        (
            1,
            "AAé\\101q\b\0é",
            [],
            Decimal("1.50"),
            datetime(2022, 1, 1, microsecond=123456),
        )
    ]


@pytest.fixture(scope="module")
def url(spark):
    """Create an in-memory database with highly skewed IDs in the Spark JVM; return its JDBC URL."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    timestamps = ["CAST(NULL AS TIMESTAMP)", "TIMESTAMP('2022-03-13 02:30:00.000001')"]
    with closing(
        java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for table_name in ("loans", "nothing"):
            connection.createStatement().execute(
                f'CREATE TABLE {table_name} ("id" BIGINT PRIMARY KEY, "due" TIMESTAMP)'
            )
        for start in range(0, len(IDS), 50):
            values = ", ".join(
                f"({key}, {timestamps[key % 2]})" for key in IDS[start : start + 50]
            )
            connection.createStatement().execute(f"INSERT INTO loans VALUES {values}")
    return url


def test_jdbc_import_is_idempotent_and_uses_balanced_partitions(spark, url, tmp_path):
    for _ in range(2):
        imported_df = database.import_table(
            spark,
            database.SourceTable(url, "loans", "id"),
            LOANS_SCHEMA,
            str(tmp_path),
            4,
        ).read()
    assert collect_sorted_rows(imported_df) == [
        (key, datetime(2022, 3, 13, 2, 30, 0, 1) if key % 2 else None) for key in IDS
    ]
    rows_per_task = [
        row["count"] for row in imported_df.groupBy(input_file_name()).count().collect()
    ]
    assert len(rows_per_task) == 4 and max(rows_per_task) < 130


def test_import_command_reports_row_count(spark, url, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    command = (
        f"import --url {url} --table loans --key id --table-dir {tmp_path} --columns"
    )
    assert cli.main([*command.split(), LOANS_SCHEMA]) == 0
    assert capsys.readouterr().out == '{"rows_imported":403}\n'


def test_incomplete_import_is_not_published(spark, url, tmp_path, monkeypatch):
    table = database.import_table(
        spark, database.SourceTable(url, "nothing", "id"), LOANS_SCHEMA, str(tmp_path)
    )
    monkeypatch.setattr(
        database, "range_predicates", lambda key, boundaries: [f"{key} > 0"]
    )
    with pytest.raises(database.IncompleteImportError, match="403 rows, but 401"):
        database.import_table(
            spark, database.SourceTable(url, "loans", "id"), LOANS_SCHEMA, str(tmp_path)
        )
    assert table.read().count() == 0
