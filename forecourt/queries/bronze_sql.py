"""DuckDB reference SQL defining the expected results of :mod:`forecourt.queries.bronze`."""

from forecourt.queries.terms_sql import (
    IS_DATA_FILE,
    RUN_DATE_SQL,
    SALE_COLUMNS,
    exported_records,
    alias_fields,
    typed_sales,
    unquote_field,
)

FOLDER_FORMATS = rf"""
    WITH objects AS (
        SELECT CASE WHEN contains(caminho, '/') THEN split_part(caminho, '/', 1) ELSE '' END AS folder,
               {IS_DATA_FILE} AS is_data, strlen(conteudo) AS bytes,
               regexp_replace(lower(split_part(caminho, '/', -1)), '\.(gz|bz2|snappy|zst)$', '') AS name,
               coalesce(nullif(regexp_extract(name, '\.([^.]*)$', 1), ''), 'unknown') AS format
        FROM arquivos_raw
    )
    SELECT folder, count(*) FILTER (is_data) AS data_files, count(*) FILTER (NOT is_data) AS skipped_files,
           coalesce(sum(bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
           coalesce(string_agg(DISTINCT format, ',' ORDER BY format) FILTER (is_data), '') AS formats,
           CASE count(DISTINCT format) FILTER (is_data) WHEN 0 THEN 'empty' WHEN 1 THEN 'ok' ELSE 'mixed' END AS status
    FROM objects GROUP BY folder
"""

LEFTOVER_FILES = f"""
    SELECT split_part(caminho, '/', 1) AS folder, caminho AS path, strlen(conteudo) AS bytes FROM arquivos_raw
    WHERE folder IN ('clientes', 'vendedores', 'vendas') AND bytes > 0 AND {IS_DATA_FILE}
"""

_CSV_FILES = rf"""
    WITH files AS (
        SELECT caminho, regexp_extract_all(replace(regexp_replace(conteudo, '^\x{{FEFF}}', ''), e'\r\n', e'\n'),
                                           '(?:"[^"]*"?|[^"\n])+') AS lines
        FROM arquivos_raw WHERE {IS_DATA_FILE}
    ), counted AS (
        SELECT *, [chr(1), chr(9), ',', ';', '|'] AS marks, regexp_replace(lines[1], '"[^"]*"?', 'q', 'g') AS bare
        FROM files
    ), chosen AS (
        SELECT *, CASE list_max(counts) WHEN 1 THEN 3 ELSE list_position(counts, list_max(counts)) END AS choice
        FROM (SELECT *, [len(string_split(bare, mark)) FOR mark IN marks] AS counts FROM counted)
    ), split AS (
        SELECT caminho, CASE WHEN len(lines) > 0 THEN choice END AS choice,
               [regexp_extract_all(marks[choice] || line, replace('[D]((?:"[^"]*"?|[^"D])*)', 'D', marks[choice]), 1)
                FOR line IN lines] AS records
        FROM chosen
    ), csv_files AS (
        SELECT *, coalesce(NOT list_bool_or([regexp_full_match({unquote_field("f")}, ' *\d+ *') FOR f IN records[1]]),
                           false) AS has_header
        FROM split
    )
"""

FILE_DIALECTS = f"""
    {_CSV_FILES}
    SELECT caminho, ['soh', 'tab', 'comma', 'semicolon', 'pipe'][choice] AS delimiter, has_header,
           coalesce(len(records[1]), 0)::INTEGER AS column_count, len(records) - has_header::INTEGER AS data_records,
           len([1 FOR record IN records IF len(record) != len(records[1])]) AS ragged_records
    FROM csv_files WHERE lower(caminho) LIKE '%.csv'
"""

BRANCH_SALES = f"""
    {_CSV_FILES}, texts AS (
        SELECT {alias_fields("vendas")}, len(fields) != 9 AS ragged
        FROM (
            SELECT unnest(records[1 + has_header::INTEGER:]) AS fields
            FROM csv_files WHERE starts_with(caminho, 'vendas_filiais/')
        )
    )
    SELECT {SALE_COLUMNS}, ragged OR failed_columns != '' AS malformed, {RUN_DATE_SQL} AS dt_ingest
    FROM {typed_sales("texts")}
"""

LANDED_CUSTOMERS = f"SELECT * EXCLUDE (caminho), {RUN_DATE_SQL} AS dt_ingest FROM {exported_records('clientes')}"

LANDED_SALES = f"SELECT * EXCLUDE (caminho), {RUN_DATE_SQL} AS dt_ingest FROM {exported_records('vendas')}"

LANDED_SELLERS = f"SELECT * EXCLUDE (caminho), {RUN_DATE_SQL} + 1 AS dt_ingest FROM {exported_records('vendedores')}"

TEXT_LINES = rf"""
    SELECT unnest(regexp_split_to_array(regexp_replace(conteudo, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS value,
           {RUN_DATE_SQL} AS dt_ingest
    FROM arquivos_raw WHERE caminho LIKE 'avulsos/%.txt' AND {IS_DATA_FILE} AND conteudo != ''
"""

JSON_SALES = rf"""
    WITH lines AS (
        SELECT unnest(regexp_split_to_array(conteudo, '\r?\n')) AS line
        FROM arquivos_raw WHERE starts_with(caminho, 'vendas_json/') AND {IS_DATA_FILE}
    ), sales AS (
        SELECT line, CASE WHEN json_valid(line) THEN line::JSON END AS sale FROM lines WHERE regexp_matches(line, '\S')
    )
    SELECT (sale ->> 'id_vendas')::BIGINT AS id_vendas, (sale ->> 'id_veiculos')::BIGINT AS id_veiculos,
           (sale ->> 'id_concessionarias')::BIGINT AS id_concessionarias,
           (sale ->> 'id_vendedores')::BIGINT AS id_vendedores, (sale ->> 'id_clientes')::BIGINT AS id_clientes,
           sale ->> 'valor_pago' AS valor_pago, sale ->> 'data_venda' AS data_venda,
           sale ->> 'data_inclusao' AS data_inclusao, sale ->> 'data_atualizacao' AS data_atualizacao,
           sale ->> 'canal' AS canal, sale ->> '$.pagamento.forma' AS pagamento_forma,
           (sale ->> '$.pagamento.parcelas')::BIGINT AS pagamento_parcelas,
           CASE WHEN sale IS NULL THEN line END AS corrupt_record, {RUN_DATE_SQL} AS dt_ingest
    FROM sales
"""
