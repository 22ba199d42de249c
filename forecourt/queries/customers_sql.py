"""DuckDB reference SQL defining the expected results of :mod:`forecourt.queries.customers`."""

from forecourt.queries.terms_sql import select_latest_records


def _normalize_whitespace(expr: str, pattern: str = r"[ \t\r\n]+") -> str:
    return f"nullif(trim(regexp_replace({expr}, '{pattern}', ' ', 'g'), ' '), '')"


_WHITESPACE_PATTERN = r"[ \t\r\n\x{A0}]+"
_TAX_ID_DIGITS = "nullif(regexp_replace(cpf_cnpj, '[^0-9]', '', 'g'), '')"
_IS_VALID_TAX_ID = f"length({_TAX_ID_DIGITS}) IN (11, 14) AND {_TAX_ID_DIGITS} != repeat({_TAX_ID_DIGITS}[1], length({_TAX_ID_DIGITS}))"
_NORMALIZED_NAME = _normalize_whitespace("lower(cliente)")
_NORMALIZED_ADDRESS = f"CASE WHEN regexp_matches(endereco, '[0-9]') THEN {_normalize_whitespace('lower(endereco)')} END"

STANDARDIZED_CUSTOMERS = f"""
    SELECT id_clientes, {_normalize_whitespace("cliente", _WHITESPACE_PATTERN)} AS nome_cliente,
           {_normalize_whitespace("endereco", _WHITESPACE_PATTERN)} AS endereco, {_TAX_ID_DIGITS} AS tax_digits,
           CASE WHEN tax_digits IS NULL THEN 'missing' WHEN NOT ({_IS_VALID_TAX_ID}) THEN 'invalid'
                WHEN length(tax_digits) = 11 THEN 'cpf' ELSE 'cnpj' END AS tax_kind
    FROM clientes
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE tokens AS (
        SELECT DISTINCT id_clientes,
               unnest([CASE WHEN {_IS_VALID_TAX_ID} THEN {_TAX_ID_DIGITS} END, {_NORMALIZED_NAME} || chr(10) || {_NORMALIZED_ADDRESS}]) AS token
        FROM clientes WHERE id_clientes IS NOT NULL
    ), links AS (
        SELECT DISTINCT one.id_clientes AS here, other.id_clientes AS there
        FROM tokens one JOIN tokens other USING (token)
    ), reach AS (
        SELECT id_clientes, id_clientes AS reached FROM tokens
        UNION SELECT id_clientes, there FROM reach JOIN links ON here = reached
    )
    SELECT id_clientes, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
    FROM reach GROUP BY id_clientes
"""

# DuckDB computes Levenshtein distance on bytes, so each name pair is first re-encoded with one byte per character.
NEAR_DUPLICATES = f"""
    WITH people AS (
        SELECT id_clientes, string_split({_NORMALIZED_NAME}, '') AS letters, {_NORMALIZED_ADDRESS} AS address FROM {select_latest_records("clientes")}
    ), pairs AS (
        SELECT one.id_clientes AS id_a, other.id_clientes AS id_b, one.letters AS a, other.letters AS b,
               list_distinct(one.letters || other.letters) AS alphabet
        FROM people one JOIN people other USING (address)
        WHERE one.id_clientes < other.id_clientes AND one.letters IS NOT NULL AND other.letters IS NOT NULL
    ), measured AS (
        SELECT id_a, id_b, levenshtein(
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a], ''),
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b], ''))::INTEGER AS edit_distance
        FROM pairs
    )
    FROM measured WHERE edit_distance <= 2
"""
