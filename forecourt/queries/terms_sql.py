"""DuckDB SQL for the terms that many expected results share. The jobs themselves never use it."""

from forecourt.network import CUSTOMERS_SCHEMA, SALES_SCHEMA, TABLES, UPDATED_AT

SALE_COLUMNS = ", ".join(SALES_SCHEMA.names)
CUSTOMER_COLUMNS = ", ".join(CUSTOMERS_SCHEMA.names)
ALL_CUSTOMER_ROWS = (
    f"(FROM clientes UNION ALL SELECT {CUSTOMER_COLUMNS} FROM clientes_lotes)"
)
RUN_DATE_SQL = "DATE '2025-07-04'"
IS_DATA_FILE = "NOT regexp_matches(caminho, '(^|/)[_.]|/$')"

_TYPE_PATTERNS = {
    "bigint": r"-?\d{1,18}",
    "decimal(10,2)": r"-?\d{1,8}(\.\d{1,2})?",
    "timestamp": r"(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(\.\d{1,6})?[+-]((0\d|1[0-7])(:[0-5]\d)?|18(:00)?)",
}


def day(instant: str) -> str:
    """The UTC day of an instant."""
    return f"timezone('UTC', {instant})::DATE"


def month(instant: str) -> str:
    """The first day of the UTC month of an instant."""
    return f"date_trunc('month', {day(instant)})::DATE"


def total(amount: str) -> str:
    """The exact sum of money."""
    return f"sum({amount})::DECIMAL(20, 2)"


def select_latest_records(table: str, rows: str | None = None) -> str:
    """The last updated row per non-null id of ``table``, or of other ``rows`` with its columns."""
    key, *others = TABLES[table].schema.names
    order = ", ".join(f"{column} DESC NULLS LAST" for column in [UPDATED_AT, *others])
    ranked = f"row_number() OVER (PARTITION BY {key} ORDER BY {order})"
    return f"(FROM {rows or table} WHERE {key} IS NOT NULL QUALIFY {ranked} = 1)"


def parse_text(text: str, type_name: str) -> str:
    """The value of well-formed text, else null."""
    if type_name == "string":
        return text
    target = "TIMESTAMPTZ" if type_name == "timestamp" else type_name
    return f"CASE WHEN regexp_full_match({text}, ' *{_TYPE_PATTERNS[type_name]} *') THEN TRY_CAST(trim({text}) AS {target}) END"


def parse_sale_column(column: str) -> str:
    """The value of one column of a text sale."""
    return parse_text(column, SALES_SCHEMA[column].dataType.simpleString())


def is_unparseable(column: str) -> str:
    """Whether a column of a text sale has content but no value."""
    return f"coalesce(trim({column}, ' ') != '' AND {parse_sale_column(column)} IS NULL, false)"


def concat_matching_labels(conditions: dict[str, str]) -> str:
    """The labels whose condition holds, joined by commas."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


def typed_sales(rows: str = "vendas_lotes") -> str:
    """Text sales in their types, with ``failed_columns``."""
    values = ", ".join(
        f"{parse_sale_column(column)} AS {column}" for column in SALES_SCHEMA.names
    )
    failed = concat_matching_labels(
        {column: is_unparseable(column) for column in SALES_SCHEMA.names}
    )
    return f"(SELECT * REPLACE ({values}), {failed} AS failed_columns FROM {rows})"


def figures(sales: str) -> str:
    """The sales figures of each customer."""
    return f"""(
        SELECT id_clientes, count(id_vendas) AS qtd_vendas, sum(valor_pago)::DOUBLE AS valor_total_gasto,
               sum(valor_pago)::DOUBLE / nullif(count(valor_pago), 0) AS ticket_medio,
               min(data_venda) AS primeira_compra, max(data_venda) AS ultima_compra,
               count(DISTINCT id_vendedores) AS qtd_vendedores_diferentes
        FROM {sales} WHERE id_clientes IS NOT NULL GROUP BY id_clientes
    )"""


def summary(customers: str, sales: str) -> str:
    """Every customer row with its figures."""
    return f"""
        SELECT id_clientes, cliente AS nome_cliente, cpf_cnpj, endereco, id_concessionarias,
               coalesce(qtd_vendas, 0) AS qtd_vendas, valor_total_gasto, ticket_medio, primeira_compra, ultima_compra,
               coalesce(qtd_vendedores_diferentes, 0) AS qtd_vendedores_diferentes
        FROM {customers} LEFT JOIN {figures(sales)} USING (id_clientes)
    """


def unquote_field(field: str) -> str:
    """A CSV field without its quotes."""
    return f"""CASE WHEN {field} LIKE '"%"' THEN replace({field}[2:-2], '""', '"') ELSE {field} END"""


def alias_fields(table: str) -> str:
    """The list ``fields`` as the text columns of ``table``."""
    names = enumerate(TABLES[table].schema.names, start=1)
    return ", ".join(
        f"nullif({unquote_field(f'fields[{position}]')}, '') AS {name}"
        for position, name in names
    )


def exported_records(table: str) -> str:
    """The path and text fields of every record in the exported files of ``table``."""
    return rf"""(
        SELECT caminho, {alias_fields(table)}
        FROM (
            SELECT caminho, regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1) AS fields
            FROM (
                SELECT caminho, unnest(regexp_extract_all(conteudo, '(?:"[^"]*"|[^"\n])+')[2:]) AS record
                FROM arquivos_raw WHERE starts_with(caminho, '{table}/') AND {IS_DATA_FILE}
            )
        )
    )"""
