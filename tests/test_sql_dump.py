"""Parsing SQL dumps into typed tables. All dumps, including the malformed ones, are synthetic."""

import gzip
import random
from datetime import datetime

import pytest
from plangauge.sources.schemas import SCHEMAS, SourceError
from plangauge.sources.sql_dump import read_dump
from tests.comparison import assert_same_rows
from tests.sample_data import EDGE_CASE_STRINGS, make_typed_rows

ESCAPES = str.maketrans(
    {
        "\\": "\\\\",
        "'": "\\'",
        '"': '\\"',
        "\n": "\\n",
        "\r": "\\r",
        "\0": "\\0",
        "\x1a": "\\Z",
    }
)
REGIMES_TABLE = "tipos_modalidades"

# The column order differs from the declared schema, and one column is not in the schema at all.
REGIMES_DDL = """\
CREATE TABLE `tipos_modalidades` (
  `id` char(36) NOT NULL,
  `deleted_at` timestamp NULL DEFAULT NULL,
  `exige_assinatura` tinyint NOT NULL DEFAULT '0' COMMENT 'sim (1) ou não (0)',
  `nome` varchar(256) DEFAULT NULL,
  `descricao` text,
  PRIMARY KEY (`id`),
  KEY `por_nome` (`nome`)
) ENGINE=InnoDB DEFAULT CHARSET=utf8mb4;
"""


def literal(value):
    if value is None:
        return "NULL"
    if isinstance(value, (str, datetime)):
        return f"'{str(value).translate(ESCAPES)}'"
    return str(int(value) if isinstance(value, bool) else value)


def make_dump_text(table, rows):
    columns = "".join(f"  `{name}` text,\n" for name in SCHEMAS[table].names)
    tuples = [f"({','.join(map(literal, row.values()))})" for row in rows]
    batches = (
        ",".join(tuples[start : start + 50]) for start in range(0, len(tuples), 50)
    )
    inserts = "".join(f"INSERT INTO `{table}` VALUES {batch};\n" for batch in batches)
    return f"CREATE TABLE `{table}` (\n{columns}  PRIMARY KEY (`id`)\n);\n{inserts}"


def save_dump(tmp_path, text):
    path = tmp_path / "dump.sql"
    path.write_bytes(text.encode())
    return str(path)


def read_regimes(spark, path):
    return read_dump(spark, path, [REGIMES_TABLE])[REGIMES_TABLE].collect()


def test_edge_case_strings_round_trip(spark, tmp_path):
    rng = random.Random(8)
    texts = ["".join(rng.choices(EDGE_CASE_STRINGS[:-1], k=4)) for _ in range(3000)]
    rows = make_typed_rows(
        REGIMES_TABLE, [{"nome": text, "descricao": text[::-1]} for text in texts]
    )
    restored = read_regimes(
        spark, save_dump(tmp_path, make_dump_text(REGIMES_TABLE, rows))
    )
    assert_same_rows(restored, (row.values() for row in rows))


@pytest.mark.parametrize("packing", ["split", "windows", "gzip"])
def test_parses_common_dump_syntax_and_file_formats(spark, tmp_path, packing):
    column_list = "`nome`, id, descricao, deleted_at"
    text = rf"""-- INSERT INTO `tipos_modalidades` VALUES ('comment',NULL,0,'a','b');
/*!40101 SET NAMES utf8mb4 */;
CREATE TABLE `feriados` (
  `dia` int
);
INSERT INTO `feriados` VALUES (1),(2);
{REGIMES_DDL}LOCK TABLES `tipos_modalidades` WRITE;
INSERT INTO `tipos_modalidades` VALUES ('1','0000-00-00 00:00:00',1,'it''s','a\tb\q\%');
REPLACE INTO base.tipos_modalidades ({column_list}) VALUES('NULL', '2', NULL, null) ;
UNLOCK TABLES;
/*!50003 CREATE TRIGGER `copia` AFTER INSERT ON `feriados` FOR EACH ROW BEGIN
  INSERT INTO `tipos_modalidades` VALUES (NEW.dia,NULL,0,'a','b');
END */;;
"""
    session = spark.newSession()
    path = tmp_path / "dump.sql"
    if packing == "split":
        session.conf.set("spark.sql.files.maxPartitionBytes", "90")
        path.write_bytes(text.encode())
    elif packing == "windows":
        path.write_bytes(text.replace("\n", "\r\n").encode("utf-8-sig"))
    else:
        path = path.with_suffix(".sql.gz")
        path.write_bytes(gzip.compress(text.encode()))
    expected = [("1", "it's", "a\tbq\\%", None), ("2", "NULL", None, None)]
    assert_same_rows(read_regimes(session, str(path)), expected)


@pytest.mark.parametrize("split_bytes", ["150", "1m"])
def test_parses_inserts_at_any_position_except_in_comments_and_triggers(
    spark, tmp_path, split_bytes
):
    def make_insert(row_id, prefix="INSERT INTO"):
        return f"{prefix} `tipos_modalidades` VALUES ('{row_id}',NULL,0,'/*;','# -- ');"

    text = f"""{REGIMES_DDL}/* It's a longer comment;
{make_insert("commented")}
DELIMITER ;;
that ends here */ /* and another
{make_insert("commented again")} */
   {make_insert(1)}
/* c */ {make_insert(2)} -- {make_insert("trailing")} /*
LOCK TABLES `tipos_modalidades` WRITE; {make_insert(3)}{make_insert(4)} UNLOCK TABLES;
# {make_insert("hashed")}
DELIMITER ;;
CREATE TRIGGER `copia` AFTER INSERT ON `feriados` FOR EACH ROW BEGIN
INSERT INTO `tipos_modalidades` VALUES (NEW.id,NULL,0,'a','b');
CREATE TABLE `tipos_modalidades` (
  `other` int
);
INSERT INTO
{make_insert("in a trigger")}
END;;
DELIMITER ;
{make_insert(5, "INSERT LOW_PRIORITY INTO")}
{make_insert("*/")}
{make_insert(6, "insert /* c */ ignore")} /* to the end
{make_insert("cut")}
"""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    expected = [(row_id, "/*;", "# -- ", None) for row_id in (*"123456", "*/")]
    assert_same_rows(read_regimes(session, save_dump(tmp_path, text)), expected)


def test_skips_large_number_of_unrequested_tables(spark, tmp_path):
    columns = "".join(f"  `c{i}` int,\n" for i in range(22))
    other_tables_ddl = "".join(
        f"CREATE TABLE `t{i}` (\n{columns});\n" for i in range(9200)
    )
    text = f"{other_tables_ddl}{REGIMES_DDL}INSERT INTO tipos_modalidades VALUES ('1',NULL,b'1','a','b');"
    assert_same_rows(
        read_regimes(spark, save_dump(tmp_path, text)), [("1", "a", "b", None)]
    )


@pytest.mark.parametrize("start", ["INSERT INTO\n", "/*\n*/ INSERT "])
def test_rejects_insert_with_unresolved_target_table(spark, tmp_path, start):
    with pytest.raises(SourceError, match="an INSERT after byte 0 of .*dump.sql"):
        read_regimes(
            spark,
            save_dump(tmp_path, f"{REGIMES_DDL}{start}tipos_modalidades VALUES (1);"),
        )


def test_table_without_inserts_is_empty(spark, tmp_path):
    assert read_regimes(spark, save_dump(tmp_path, REGIMES_DDL)) == []


@pytest.mark.parametrize("text", [REGIMES_DDL, "-- nothing here\n"])
def test_missing_table_error_includes_table_name(spark, tmp_path, text):
    with pytest.raises(SourceError, match="table unidades is missing"):
        read_dump(spark, save_dump(tmp_path, text), ["unidades"])


@pytest.mark.parametrize(
    ("ending", "message"),
    [
        ("VALUES ('1',NULL,0,'a','b'),('2',NULL,0,'cut", "cut off"),
        ("VALUES ('1',NULL,0,'a','b'),", "cut off"),
        ("VALUES ('1',NULL,0,'a','b')", "cut off"),
        ("VALUES", "cut off"),
        ("VAL", "cut off"),
        (
            "VALUES (NEW.id,NULL,0,'a','b');",
            "tipos_modalidades is not a literal: NEW.id",
        ),
        ("VALUES ('1',NULL,0,'a');", "one value for each"),
        (
            "VALUES ('1','soon',0,'a','b');",
            "tipos_modalidades.deleted_at cannot hold 'soon'",
        ),
        (
            "(id, nome, deleted_at) VALUES ('1','a',NULL);",
            "tipos_modalidades.descricao is missing",
        ),
    ],
)
def test_rejects_malformed_dump(cluster_like, tmp_path, ending, message):
    path = save_dump(tmp_path, f"{REGIMES_DDL}INSERT INTO `tipos_modalidades` {ending}")
    with pytest.raises(Exception, match=message):
        read_regimes(cluster_like, path)
