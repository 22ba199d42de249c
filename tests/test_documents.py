"""Tests for declared table schemas and bulk document loading."""

from decimal import Decimal

import pytest

from forecourt.metadata import parse_table_specs
from forecourt.sources.documents import REJECTS_TABLE, create_table, load_documents
from forecourt.sources.replies import add_messages, explode_rosters
from tests.helpers import assert_rows_equal, parse_utc, make_df

NOW = parse_utc("2025-07-04 02:00")
TABLES = parse_table_specs(
    {
        "items": {
            "id": "INTEGER",
            "code": "varchar(2) default 'xx'",
            "price": "NUMERIC(10, 2)",
            "added": "TIMESTAMPTZ DEFAULT CURRENT_TIMESTAMP",
        }
    }
)


def load(lake, *documents, **options):
    documents_df = make_df(
        lake.spark, enumerate(documents), "source int, document string"
    )
    return load_documents(lake, documents_df, TABLES, load_time=NOW, **options)["items"]


def test_missing_fields_use_defaults_and_explicit_nulls_are_preserved(lake):
    loaded_df = load(
        lake,
        """{"items": [[1], [2, null, null, null], [3, "d'", 12345678.90], [4, -0]]}""",
    )
    price = Decimal("12345678.90")
    expected = [
        (1, "xx", None, NOW),
        (2, None, None, None),
        (3, "d'", price, NOW),
        (4, "-0", None, NOW),
    ]
    assert_rows_equal(loaded_df, expected)


def test_quarantines_only_invalid_rows_with_raw_text(lake):
    loaded_df = load(
        lake,
        '{"items": [[1, "abc", 1.500], [2, "abc"], [3000000000], [4, "🚗é"]]}',
        '{"items": [[5]',
    )
    assert_rows_equal(loaded_df.select("id"), [(4,)])
    assert_rows_equal(
        lake.read(REJECTS_TABLE),
        [
            (0, "items", 1, "bad_value", "price", '["1","abc","1.500"]'),
            (0, "items", 2, "too_long", "code", '["2","abc"]'),
            (0, "items", 3, "bad_value", "id", '["3000000000"]'),
            (1, None, None, "bad_document", None, '{"items": [[5]'),
        ],
    )


def test_reload_appends_unless_overwrite_is_set(lake):
    counts = [
        load(lake, '{"items": [[1]]}', overwrite=overwrite).count()
        for overwrite in (False, False, True)
    ]
    assert counts == [1, 2, 1]


def test_loads_all_rows_of_large_document(lake):
    rows = ", ".join(f'["{number}", "\\"\\\\"]' for number in range(30_000))
    assert load(lake, f'{{"items": [{rows}, [1]]}}').count() == 30_001


def test_table_enforces_length_limits_and_defaults(lake):
    create_table(lake, TABLES["items"])
    lake.sql("INSERT INTO {source}.items (id) VALUES (1)")
    create_table(lake, TABLES["items"])
    assert_rows_equal(
        lake.read("source.items").selectExpr("code", "added IS NOT NULL"),
        [("xx", True)],
    )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        lake.sql("INSERT INTO {source}.items (code) VALUES ('abc')")


def test_rejects_unknown_column_type():
    with pytest.raises(ValueError, match="GEOMETRY"):
        parse_table_specs({"t": {"shape": "GEOMETRY"}})


def test_fallback_roster_and_greeting_are_configurable(spark):
    responses_df = make_df(
        spark, [(1, 503, "busy")], "id_resposta long, status_http int, corpo string"
    )
    people_df = explode_rosters(
        responses_df, [{"name": "A", "craft": "X"}, {"name": "B", "craft": "Y"}]
    )
    assert_rows_equal(
        add_messages(people_df, "Hi").select(
            "list_position", "reported_number", "message"
        ),
        [
            (1, 2, "A is currently in space flying on the X! Hi"),
            (2, 2, "B is currently in space flying on the Y! Hi"),
        ],
    )
