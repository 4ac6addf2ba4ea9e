import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from quern.sources import files
from quern.sources.arff import read_arff, unpivot_text_attributes
from quern.sources.csv_files import read_csv, read_named_csv, write_csv
from quern.sources.json_files import read_json_arrays, write_json_arrays
from quern.sources.kafka import to_log_records
from quern.sources.stored import AppendTable, KeyedTable, MergeRule
from quern.workspace import create_scratch_folder, get_shared_folder
from tests.support import assert_rows, timestamp_at

COUNTS_SCHEMA = "key string, n bigint"


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path, separator):
    texts = [
        'A "Quoted", B; C',
        " padded ",
        "back\\slash\\",
        '\\"',
        '"',
        "#hash",
        "Été",
        "",
        None,
    ]
    rows = list(zip(texts, range(len(texts))))
    write_csv(table(COUNTS_SCHEMA, *rows), str(tmp_path / "out"), separator)
    assert_rows(read_csv(spark, str(tmp_path / "out"), COUNTS_SCHEMA, separator), rows)


def test_named_csv_normalises_headers_and_raises_on_missing_column_or_file(
    spark, tmp_path
):
    path = tmp_path / "in.csv"
    path.write_text(",SibSp,Name\n0,2,x\n")
    df = read_named_csv(spark, str(path), {"sib_sp": "int"})
    assert_rows(df.select("sib_sp", "Name"), [(2, "x")])
    with pytest.raises(ValueError, match="fare not present"):
        read_named_csv(spark, str(path), {"fare": "double"})
    with pytest.raises(FileNotFoundError, match="CSV input"):
        read_named_csv(spark, str(tmp_path / "none.csv"), {})


def test_write_json_arrays_limits_rows_per_file_preserves_order_and_overwrites(
    spark, tmp_path
):
    def read_part_files():
        return [
            json.loads(part.read_text())
            for part in sorted((tmp_path / "out").glob("part-*"))
        ]

    df = spark.range(0, 25, 1, 2).withColumn("title", when(col("id") > 0, "Æ\n"))
    write_json_arrays(df, str(tmp_path / "out"), rows_per_file=10)
    assert max(map(len, read_part_files())) == 10
    assert sum(read_part_files(), []) == [row.asDict() for row in df.collect()]
    write_json_arrays(df.where("id < 0"), str(tmp_path / "out"))
    assert read_part_files() and not any(read_part_files())


def test_null_array_elements_are_skipped(spark, tmp_path):
    (tmp_path / "in.json").write_text(
        '[null, {"key": "a", "n": 1}, null, {"n": 2}]', encoding="utf-8-sig"
    )
    assert_rows(
        read_json_arrays(spark, str(tmp_path / "in.json"), COUNTS_SCHEMA),
        [("a", 1), (None, 2)],
    )


@pytest.mark.parametrize("indent", [None, 2])
def test_large_json_array_is_read_in_splits(spark, tmp_path, indent):
    texts = ["}", '{"}', "\\", '\\"}}', "]", "Æ"]
    records = [
        {"key": texts[n % 6], "more": {"deep": [{}, "}"]}, "n": n} for n in range(300)
    ]
    (tmp_path / "a.json").write_text(
        json.dumps([None, *records, None], indent=indent), encoding="utf-8-sig"
    )
    (tmp_path / "b.json").write_text("[]")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    result_df = read_json_arrays(
        small_split_session, str(tmp_path), COUNTS_SCHEMA, whole_file_bytes=100
    )
    assert_rows(result_df, [(row["key"], row["n"]) for row in records])


def test_arff_types_comments_and_missing_values(spark, tmp_path):
    lines = [
        "% about",
        "@RELATION things",
        "@attribute id integer",
        "@Attribute 'page rank' { -1, 0,1 }",
        "@ATTRIBUTE size NUMERIC",
        "@attribute colour {red,'sea, green'}",
        "",
        "@data",
        "5000000000, -1, 2.5, 'sea, green'",
        "  % a comment, with commas",
        "  ",
        "2,?,?,red",
    ]
    (tmp_path / "in.arff").write_text("\r\n".join(lines))
    df = read_arff(spark, str(tmp_path / "in.arff"))
    assert df.dtypes == [
        ("id", "bigint"),
        ("page rank", "int"),
        ("size", "double"),
        ("colour", "string"),
    ]
    assert_rows(df, [(5000000000, -1, 2.5, "sea, green"), (2, None, None, "red")])


def test_arff_parses_single_and_double_quoted_strings(spark, tmp_path):
    lines = [
        "@attribute id integer",
        r"""@attribute "the \"a.b\" name" string""",
        "@attribute 'x y' string",
        "@data",
        r"""1," It's, 100% \"Été\" \\", '\\n \' " \n' """,
        """2,"?",?""",
        "3, bare words ,''",
    ]
    (tmp_path / "in.arff").write_text("\n".join(lines), encoding="utf-8")
    rows = [
        (1, ' It\'s, 100% "Été" \\', "\\n ' \" \n"),
        (2, "?", None),
        (3, "bare words", ""),
    ]
    expected = [
        (n, name, text)
        for n, *texts in rows
        for name, text in zip(['the "a.b" name', "x y"], texts)
    ]
    assert_rows(
        unpivot_text_attributes(read_arff(spark, str(tmp_path / "in.arff"))), expected
    )


# These ARFF lines are intentionally malformed.
@pytest.mark.parametrize(
    "line", ["1", "1,a,b", "one,a", "1,'open", "1,a,'open", "1,'a'b"]
)
def test_malformed_arff_line_fails_job(spark, tmp_path, line):
    (tmp_path / "in.arff").write_text(
        f"@attribute n integer\n@attribute s string\n@data\n{line}"
    )
    with pytest.raises(PySparkException, match="Malformed ARFF line"):
        read_arff(spark, str(tmp_path / "in.arff")).collect()


def test_arff_input_must_exist_and_have_a_header(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ARFF input"):
        read_arff(spark, str(tmp_path / "none.arff"))
    (tmp_path / "plain.arff").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="Not an ARFF"):
        read_arff(spark, str(tmp_path / "plain.arff"))


def test_append_table_ignores_uncommitted_and_replayed_batches(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    table(COUNTS_SCHEMA, ("crashed", 1)).write.options(**no_marker_options).parquet(
        append_table.folder(0)
    )
    assert_rows(append_table.read(), [])
    append_table.append(table(COUNTS_SCHEMA, ("retried", 1)), 0)
    append_table.append(table(COUNTS_SCHEMA, ("replayed", 1)), 0)
    assert_rows(append_table.read(), [("retried", 1)])


def test_keyed_table_upsert_is_idempotent_across_compaction(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(COUNTS_SCHEMA),
        MergeRule(["key"], sums=["n"]),
        fan_in=2,
    )
    for batch_id in [0, 1, 1, 2, 3, 0, 4, 5, 6]:
        keyed_table.upsert(table(COUNTS_SCHEMA, ("all", 10**batch_id)), batch_id)
    assert_rows(keyed_table.read(), [("all", 1_111_111)])
    assert (
        len(list(tmp_path.glob("*/batch-*"))) - len(keyed_table.retired_folders()) == 3
    )


def test_upsert_file_listing_does_not_grow_with_batch_count(
    spark, table, tmp_path, monkeypatch
):
    def write_success_marker(generation, _, batch_id):
        files.write_text(spark, f"{generation.folder(batch_id)}/_SUCCESS", "")

    def spy_on_matching(*args, original_matching=files.matching):
        listed_path_counts[-1] += len(paths := original_matching(*args))
        return paths

    empty_df = table(COUNTS_SCHEMA)
    listed_path_counts = []
    monkeypatch.setattr(AppendTable, "append", write_success_marker)
    monkeypatch.setattr(AppendTable, "read", lambda *_: empty_df)
    monkeypatch.setattr(files, "matching", spy_on_matching)
    keyed_table = KeyedTable.shaped_like(
        empty_df, str(tmp_path), MergeRule(["key"], sums=["n"])
    )
    for batch_id in range(501):
        listed_path_counts.append(0)
        keyed_table.upsert(empty_df, batch_id)
    assert listed_path_counts[500] == listed_path_counts[40] == 0
    assert (
        keyed_table.retired_folders()
        == KeyedTable.open(spark, str(tmp_path)).retired_folders()
    )


def test_converts_kafka_rows_to_log_records(table):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = to_log_records(
        table(
            schema,
            (b"K", b"a", 0, 7, timestamp_at(0)),
            (None, None, 1, 7, timestamp_at(1)),
        )
    )
    assert_rows(
        records_df,
        [(7, "K", b"a", timestamp_at(0)), (2**48 + 7, None, None, timestamp_at(1))],
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = create_scratch_folder(spark, "work")
    second_path = create_scratch_folder(spark, "work")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("write", [write_csv, write_json_arrays])
def test_writers_overwrite_only_previous_output(spark, tmp_path, write):
    output_dir, df = tmp_path / "out", spark.range(3)
    write(df, str(output_dir))
    write(df, str(output_dir))
    (output_dir / "notes.txt").write_text("mine")
    files_before = sorted(output_dir.iterdir())
    for existing_path in (tmp_path, output_dir, output_dir / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(df, str(existing_path))
    assert (
        sorted(output_dir.iterdir()) == files_before
        and (output_dir / "notes.txt").read_text() == "mine"
    )
