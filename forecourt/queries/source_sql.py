"""Expected results for the queries in :mod:`forecourt.queries.source`, in DuckDB SQL."""

from forecourt.network import TABLES
from forecourt.queries.terms_sql import parse_text, total


def _parse_value(position: int, column) -> str:
    return parse_text(f"texts[{position}]", column.data_type.simpleString())


def _validation_error_case(table: str) -> str:
    columns = list(enumerate(TABLES[table].columns, start=1))
    cases = [f"WHEN len(texts) > {len(columns)} THEN ['too_many_values', NULL]"]
    cases += [
        f"WHEN texts[{position}] IS NOT NULL AND {_parse_value(position, column)} IS NULL THEN ['bad_value', '{column.name}']"
        for position, column in columns
    ]
    cases += [
        f"WHEN length(texts[{position}]) > {column.max_length} THEN ['too_long', '{column.name}']"
        for position, column in columns
        if column.max_length
    ]
    return f"WHEN '{table}' THEN CASE {' '.join(cases)} END"


_CHECKED_ROWS = f"""
    WITH objects AS (
        SELECT id_carga, CASE WHEN json_valid(documento) THEN documento::JSON END AS content FROM cargas_json
    ), entries AS (
        SELECT id_carga, entry.key AS table_name, entry.value AS items
        FROM objects, json_each(content) AS entry WHERE json_type(content) = 'OBJECT'
    ), items AS (
        SELECT id_carga, table_name, unnest(items -> '$[*]') AS item,
               generate_subscripts(items -> '$[*]', 1)::INTEGER AS row_position
        FROM entries
    ), bad_documents AS (
        SELECT id_carga FROM objects WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
        UNION SELECT id_carga FROM entries WHERE json_type(items) IS DISTINCT FROM 'ARRAY'
        UNION SELECT id_carga FROM items WHERE json_type(item) IS DISTINCT FROM 'ARRAY'
    ), checked AS (
        SELECT *, CASE table_name {" ".join(map(_validation_error_case, TABLES))} ELSE ['unknown_table', NULL] END AS fault
        FROM (SELECT *, item ->> '$[*]' AS texts FROM items ANTI JOIN bad_documents USING (id_carga))
    )
"""


def loaded_rows(table: str) -> str:
    """Return SQL for the rows that the bulk-load documents insert into ``table``."""
    values = [
        (
            f"if(len(texts) < {position}, TIMESTAMPTZ '2025-07-04 02:00:00+00', {_parse_value(position, column)})"
            if column.defaults_to_now
            else _parse_value(position, column)
        )
        for position, column in enumerate(TABLES[table].columns, start=1)
    ]
    columns = ", ".join(
        f"{value} AS {name}"
        for value, name in zip(values, TABLES[table].schema.names, strict=True)
    )
    return f"{_CHECKED_ROWS} SELECT {columns} FROM checked WHERE table_name = '{table}' AND fault IS NULL"


LOADED_SALES = loaded_rows("vendas")

LOAD_REJECTS = f"""
    {_CHECKED_ROWS}
    SELECT id_carga, table_name, row_position, fault[1] AS reason, fault[2] AS column_name
    FROM checked WHERE fault IS NOT NULL
    UNION ALL SELECT id_carga, NULL, NULL, 'bad_document', NULL FROM bad_documents
"""

EXPORTED_CUSTOMERS = """
    SELECT id_clientes::VARCHAR AS id_clientes, nullif(cpf_cnpj, '') AS cpf_cnpj, nullif(cliente, '') AS cliente,
           nullif(endereco, '') AS endereco, id_concessionarias::VARCHAR AS id_concessionarias,
           strftime(timezone('UTC', data_inclusao), '%Y-%m-%d %H:%M:%S.%f+00:00') AS data_inclusao,
           strftime(timezone('UTC', data_atualizacao), '%Y-%m-%d %H:%M:%S.%f+00:00') AS data_atualizacao
    FROM clientes
"""

EXPORTED_INCREMENTS = f"""
    SELECT run_number::INTEGER AS run_number, count(due) AS row_count, {total("valor_pago")} AS revenue,
           max(data_atualizacao) AS last_update
    FROM range(1, 5) AS runs(run_number) LEFT JOIN (
        SELECT *, CASE WHEN data_atualizacao IS NULL OR data_atualizacao < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
                       WHEN data_atualizacao < TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 2
                       WHEN data_atualizacao < TIMESTAMPTZ '2025-07-04 00:00:00+00' THEN 4 END AS due
        FROM vendas
    ) ON due = run_number
    GROUP BY run_number
"""

ROSTER_MESSAGES = """
    WITH bodies AS (
        SELECT id_resposta, CASE WHEN status_http < 400 AND json_valid(corpo) THEN corpo::JSON END AS body
        FROM respostas_api
    ), judged AS (
        SELECT *, NOT coalesce(
            json_type(body, '$.number') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.people') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(body, '$.people[*]')), false) AS used_fallback
        FROM bodies
    ), rosters AS (
        SELECT id_resposta, used_fallback,
               CASE WHEN used_fallback THEN '{"number":1,"people":[{"name":"Unknown","craft":"Unknown"}]}'::JSON
                    ELSE body END AS roster
        FROM judged
    ), people AS (
        SELECT id_resposta, generate_subscripts(roster -> '$.people[*]', 1)::INTEGER AS list_position,
               (roster ->> '$.number')::BIGINT AS reported_number, used_fallback,
               unnest(roster -> '$.people[*]') AS person
        FROM rosters
    )
    SELECT * EXCLUDE (person), person ->> '$.name' AS name, person ->> '$.craft' AS craft,
           name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message
    FROM people
"""
