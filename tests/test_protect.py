"""Tests for encryption, masking and key rotation. All tax IDs are synthetic."""

import base64
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull

from forecourt.functions.crypto import Cipher, new_key
from forecourt.operators.protect import decrypt_columns, encrypt_columns
from forecourt.plans.bronze import rotate_key
from forecourt.queries.customers import mask_customer_columns
from forecourt.sources.dataset import load
from tests.helpers import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

TAX_IDS = [
    "123.456.789-00",
    "123.456.789-00",
    "",
    "",
    " ",
    None,
    "é🚗\r\n\x00",
    "x" * 500,
]
ROWS = list(enumerate(TAX_IDS))
SCHEMA = "id int, tax_id string"


@pytest.fixture
def people(spark):
    return make_df(spark, ROWS, SCHEMA)


def test_tokens_are_unique_printable_and_decrypt_to_original(lake, people):
    key = new_key()
    stored_df = lake.write(
        encrypt_columns(people, ["tax_id", "id"], key), "silver.people"
    )
    tokens = [
        token
        for row in collect_sorted_rows(stored_df)
        for token in row
        if token is not None
    ]
    assert len(set(tokens)) == 2 * len(TAX_IDS) - 1
    assert all(re.fullmatch(r"[!-~]+", token) for token in tokens)
    assert_rows_equal(
        decrypt_columns(stored_df, ["tax_id", "id"], key),
        [(str(row_id), value) for row_id, value in ROWS],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.none() | st.text(), min_size=20),
    key_size=st.sampled_from([16, 24, 32]),
)
def test_encryption_round_trips_arbitrary_text(spark, texts, key_size):
    rows = list(enumerate(texts))
    key = new_key()[:key_size]
    assert_rows_equal(
        decrypt_columns(
            encrypt_columns(make_df(spark, rows, SCHEMA), ["tax_id"], key),
            ["tax_id"],
            key,
        ),
        rows,
    )


def test_decryption_fails_for_wrong_key_or_tampered_token(spark, people):
    key = new_key()
    ciphertext = base64.b64decode(
        encrypt_columns(people, ["tax_id"], key).first().tax_id
    )
    tampered = [
        ciphertext[:i] + bytes([ciphertext[i] ^ 1]) + ciphertext[i + 1 :]
        for i in range(len(ciphertext))
    ]
    invalid_tokens = [
        base64.b64encode(raw).decode() for raw in [*tampered, ciphertext[:20], b""]
    ] + ["not base64!"]
    invalid_df = make_df(spark, [(token,) for token in invalid_tokens], "token string")
    assert_rows_equal(
        invalid_df.select(Cipher(spark, key).try_decrypt(col("token"))).distinct(),
        [(None,)],
    )
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        decrypt_columns(
            encrypt_columns(people, ["tax_id"], key), ["tax_id"], new_key()
        ).collect()


def test_query_plans_contain_no_encryption_key_or_python_udf(people):
    key = new_key()
    result_df = decrypt_columns(
        encrypt_columns(people, ["tax_id"], key), ["tax_id"], key
    )
    result_df.collect()
    plans = (
        result_df._jdf.queryExecution().toString() + get_physical_plan(result_df)
    ).lower()
    assert key.hex() not in plans and "python" not in plans


@pytest.mark.parametrize(
    ("columns", "key"),
    [(["tax_id"], None), (["tax_id"], b"short"), (["taxid"], bytes(32))],
)
def test_invalid_key_or_unknown_column_fails_fast(people, columns, key):
    with pytest.raises(ValueError):
        encrypt_columns(people, columns, key)


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_key_rotation_is_idempotent_and_leaves_table_unchanged_on_failure(
    lake, people, partition_by
):
    original_key, rotated_key = new_key(), new_key()
    lake.write(
        encrypt_columns(people, ["tax_id"], original_key),
        "bronze.people",
        partition_by=partition_by,
    )
    with pytest.raises(Exception, match="neither the old key nor the new one"):
        rotate_key(lake, "bronze.people", ["tax_id"], new_key(), rotated_key)
    assert_rows_equal(
        decrypt_columns(lake.read("bronze.people"), ["tax_id"], original_key).select(
            "id", "tax_id"
        ),
        ROWS,
    )
    for _ in range(2):
        rotated_df = rotate_key(
            lake, "bronze.people", ["tax_id"], original_key, rotated_key
        )
        assert_rows_equal(
            decrypt_columns(rotated_df, ["tax_id"], rotated_key).select("id", "tax_id"),
            ROWS,
        )


def test_masking_preserves_nulls_and_generates_unique_tokens(spark, awkward_dir):
    masked_columns = ["cpf_cnpj", "cliente", "endereco"]
    original_df = load(spark, awkward_dir, "clientes")
    masked_dfs = [mask_customer_columns(spark, awkward_dir) for _ in range(2)]

    def collect_with_null_flags(df):
        return collect_sorted_rows(
            df.withColumns({name: isnull(name) for name in masked_columns})
        )

    def collect_non_null_values(df):
        return [
            value
            for row in collect_sorted_rows(df.select(*masked_columns))
            for value in row
            if value is not None
        ]

    tokens = collect_non_null_values(masked_dfs[0]) + collect_non_null_values(
        masked_dfs[1]
    )
    assert collect_with_null_flags(masked_dfs[0]) == collect_with_null_flags(
        original_df
    )
    assert len(set(tokens) - set(collect_non_null_values(original_df))) == len(tokens)
