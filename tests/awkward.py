"""Small versions of the dealership network's tables, covering every edge case the source allows.

All names, addresses, tax IDs and malformed strings are synthetic test data.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from forecourt.network import CUSTOMERS_SCHEMA, SALES_SCHEMA, TABLES
from forecourt.sources.dataset import SCHEMAS
from tests.helpers import make_arrow_table, parse_utc

# Timestamps around day, month and year boundaries, and exactly 30 days apart.
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2023-01-01 00:00:00",
        "2023-01-31 00:00:00",
        "2023-01-30 23:59:59.999999",
        "2023-04-01 13:30:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-02-29 12:00:00.000001",
        "2024-08-15 08:00:00",
        "2024-12-31 23:00:00",
        "2025-01-01 00:00:00",
        "2025-06-01 00:00:00",
        "2025-07-04 00:00:00",
        "2025-07-08 23:59:59",
    )
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-5.10", "0.01", "95", "100", "105", "48000.55", "99999999.99")
]
NAMES = [
    *(
        "Zor Vel",
        "zor  vel ",
        "Zor Val",
        "Zôr Vél",
        "Zo\u0302r Vel",
        "Zor\tVel",
        "Zor\u00a0Vel",
        "Zo Vl 🚗",
        "Zo Vl",
    ),
    *("", " ", "NULL", "#1", 'diz "oi"', '"', "a,b", "barra\\", 'x\\"y'),
    *("l1\nl2", "l1\r\nl2", "cr\rcr", "\n", "é" * 255),
]
ADDRESSES = [
    "Rua Kel, 1",
    "RUA  KEL, 1 ",
    "Rua Kel, 2",
    "Rua Tri,\r\n9",
    "sem número",
    "",
]
TAX_IDS = [
    "123.456.789-00",
    "12345678900",
    "01.234.567/0001-00",
    "000.000.000-00",
    "123",
    "isento",
    "",
    "１２３",
]
EDGE_CASE_STRINGS = {
    "bigint": [
        "",
        " ",
        " 7 ",
        "0007",
        "7.0",
        "+7",
        "-3",
        "7\n",
        "9" * 18,
        "9" * 19,
        "N/D",
        "٧",
    ],
    "decimal(10,2)": [
        "",
        " 12.5 ",
        "12,50",
        "12.505",
        ".5",
        "12.",
        "1e3",
        "NaN",
        "123456789",
        "-0.00",
    ],
    "timestamp": [
        *(
            "",
            "ontem",
            "2025-02-30 00:00:00+00",
            "2025-07-01 24:00:00+00",
            "0000-01-01 00:00:00+00",
        ),
        *("2025-07-01 10:00:00", "2025-07-01T10:00:00Z"),
        *(
            " 2025-07-01 22:00:00.5-03 ",
            "2025-07-01 00:00:00+18:00",
            "2025-07-01 00:00:00+18:01",
        ),
    ],
}
DELIVERY_DATES = [date(2025, 7, day) for day in (5, 6, 8, 10)]
ID_COUNTS = dict(zip(TABLES, (150, 60, 12, 6, 6, 4, 3), strict=True))

_SALE_CSV_ROW = "1,2,3,4,5,10.50,2025-03-06 00:00:00+00,2025-03-06 00:00:00.25-03,2025-03-06 00:00:00+00:00"
_SALE_HEADER = ",".join(SALES_SCHEMA.names)
_CUSTOMER_HEADER = ",".join(CUSTOMERS_SCHEMA.names)

FILES = {
    "clientes/a.csv": f'{_CUSTOMER_HEADER}\n1,123,"Zor, ""Vel""","l1\r\nl2\n\nl3",4,t,t\n'
    '\n2,,"", x\\,4\n3,1,2,3,4,5,6,7,8\n',
    "clientes/um espaço+%20/b.csv": f"\n{_CUSTOMER_HEADER}\n  \n#4,123,NULL,\\N,,,\n{_CUSTOMER_HEADER}\n,,,,,,",
    "clientes/again.csv": f"{_CUSTOMER_HEADER}\n1,123,Zor,Rua,4,t,t\n1,123,Zor,Rua,4,t,t\n",
    "clientes/empty.csv": "",
    "clientes/header.csv": f"{_CUSTOMER_HEADER}\n",
    "clientes/placeholder/": "",
    "clientes/_temporary/0/c.csv": f"{_CUSTOMER_HEADER}\n9,9,9,9,9,9,9\n",
    "clientes/_attempt=1/d.csv": f"{_CUSTOMER_HEADER}\n9,9,9,9,9,9,9\n",
    "vendedores/a.csv": "id_vendedores,nome,id_concessionarias,data_inclusao,data_atualizacao\n1, Zor ,2,t,t\n\n2\n",
    "vendedores/.b.csv.crc": "crc",
    "vendas/dia=1/a.csv": f"{_SALE_HEADER}\n{_SALE_CSV_ROW}\n\t\n",
    "vendas/b.CSV": f"{_SALE_HEADER}\n{_SALE_CSV_ROW}\n{_SALE_CSV_ROW}",
    "vendas/x/_SUCCESS": "",
    "vendas/_rows=2.json": "{}",
    "vendas_filiais/_attempt=1/a.csv": "9\n",
    "vendas_json/_attempt=1/a.json": "{}",
    "vendas_filiais/bom.csv": f"\ufeff{_SALE_HEADER}\r\n{_SALE_CSV_ROW}\r\n\r\n{_SALE_HEADER}\n{_SALE_CSV_ROW}\n".replace(
        ",", ";"
    ),
    "vendas_filiais/bom_bare.csv": f"\ufeff{_SALE_CSV_ROW}\n{_SALE_CSV_ROW}\n,,,,,,,,\n   \n".replace(
        ",", "\t"
    ),
    "vendas_filiais/quoted.csv": '"a;b;c;d"|"x"\n" 1 "|"2"|3|4|5|"1|5"|||\n1|2\n',
    "vendas_filiais/soh.csv": f"\n\n{_SALE_HEADER.upper()}\n{_SALE_CSV_ROW},surplus\n{_SALE_CSV_ROW}".replace(
        ",", "\x01"
    ),
    "vendas_filiais/comma.CSV": f'"7",x,3,4,5,"12,50",ontem, ,\n{_SALE_CSV_ROW}\n',
    "vendas_filiais/blank.csv": "\r\n\n",
    "vendas_json/old.json": '{"id_vendas":1,"valor_pago":"1.50","data_inclusao":"t"}\r\n'
    ' \n\n{"id_vendas":2,"valor_pa\r\n{}',
    "vendas_json/new.json": '{"pagamento":{"parcelas":3,"forma":"p\\u00e9"},"canal":"","id_vendas":null}\n'
    "{'id_vendas':4}\n"
    '{"id_vendas":5} tail\n{"id_vendas":6}{"id_vendas":7}\n',
    "avulsos/tie.csv": 'a;b,c\n1;2\n"open,\n1,2\n',
    "avulsos/one.csv": 'cidade\n""\n"a\nb"\n',
    "avulsos/data.CSV.GZ": "",
    "avulsos/a.b/none": "é",
    "avulsos/dot.": "x",
    "avulsos/note.txt": "um, dois\r\n\n três \n",
    "pendentes/_SUCCESS": "",
    "solto.csv": "1|2\n",
}

_LOADED_SALE = [
    1,
    2,
    3,
    4,
    5,
    "10.50",
    "2025-03-06 00:00:00.25-03",
    "2025-03-06 00:00:00+00",
    None,
]
DOCUMENTS = [
    json.dumps(
        {
            "vendas": [_LOADED_SALE] * 2 + [[2, None, 3, 9, 5], []],
            "clientes": [[5, "", 'l1\r\n"l2"', 7]],
        }
    ),
    json.dumps(
        {
            "clientes": [
                [" 005 ", "123", "é" * 255],
                [6, "1", "é" * 256],
                ["x", "1", "é" * 256],
                [7, True],
            ]
        },
        indent=1,
    ),
    json.dumps(
        {"vendas": [[*_LOADED_SALE, None], [1, "", "x"], [1, 2, 3, 4, 5, "1,5"]]}
    ),
    json.dumps({"estados": [[1, "Kel", "KEL"]]}),
    '{"vendas": [[3, 1, 1, 1, 5, 12345678.25], [4.0], [true]], "Vendas": [[1], []], "vendedores": []}',
    *(
        "",
        "{}",
        "[]",
        "null",
        '{"vendas": [[1]]} x',
        '{"vendas": [[1], [2',
        '{"vendas": [[01]]}',
        "{'vendas': [[1]]}",
    ),
    *(
        '{"vendas": [[1], null]}',
        '{"vendas": [[1]], "x": null}',
        '{"vendas": [[1], 2]}',
        '{"vendas": {}}',
    ),
]

_PEOPLE = [
    {"name": " Zor é", "craft": "K%s"},
    {"name": "Vel"},
    {"Name": "x", "craft": None},
]
_ROSTER = json.dumps({"number": 3, "people": _PEOPLE})
API_RESPONSES = [
    *((status, _ROSTER) for status in (200, 399, 400, None)),
    *(
        (200, body)
        for body in (
            None,
            "",
            _ROSTER[:-2],
            _ROSTER + "}",
            f"[{_ROSTER}]",
            '{"number": 0, "people": []}',
        )
    ),
    *(
        (200, f'{{"number": {number}, "people": [{{}}]}}')
        for number in ("-1", "1.0", '"1"', "null", "true")
    ),
    *(
        (200, f'{{"number": 1, "people": {people}}}')
        for people in ("[null]", "[1]", "{}", "null", '[""]', "[[]]")
    ),
]


def _generate_value(rng: random.Random, column: str, type_name: str) -> object:
    if rng.random() < 0.08:
        return None
    if type_name == "bigint":
        # ID 1 is a hot key with a third of the rows, both as a primary key and as a foreign key.
        return (
            1
            if rng.random() < 1 / 3
            else rng.randint(-1, ID_COUNTS[column.removeprefix("id_")])
        )
    if column in ("cpf_cnpj", "endereco") and rng.random() < 0.6:
        return f"{rng.randint(1, 200):011d}"
    pools = {
        "cpf_cnpj": TAX_IDS,
        "endereco": ADDRESSES,
        "timestamp": TIMESTAMPS,
        "decimal(10,2)": AMOUNTS,
    }
    return rng.choice(pools.get(column) or pools.get(type_name) or NAMES)


def _generate_rows(rng: random.Random, table: str, count: int) -> list[tuple]:
    fields = TABLES[table].schema.fields
    rows = [
        tuple(
            _generate_value(rng, field.name, field.dataType.simpleString())
            for field in fields
        )
        for _ in range(count)
    ]
    return [*rows, *rng.choices(rows, k=count // 5), (None,) * len(fields)]


def _to_noisy_strings(rng: random.Random, sale: tuple) -> tuple:
    texts = [None if value is None else str(value) for value in sale]
    return tuple(
        (
            rng.choice(EDGE_CASE_STRINGS[field.dataType.simpleString()])
            if rng.random() < 0.08
            else text
        )
        for text, field in zip(texts, SALES_SCHEMA, strict=True)
    )


LARGE_FILE = (
    ",".join(TABLES["clientes"].schema.names)
    + '\n1,,Aro 17","é\n\n2,""x""\r\n"\n\n3,,,,,,y\r,surplus' * 5
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables."""
    rng = random.Random(seed)
    tables = {
        table: _generate_rows(rng, table, 2 * count)
        for table, count in ID_COUNTS.items()
    }
    tables["vendas"] += [
        (9, 1, 1, 1, 1, AMOUNTS[4], TIMESTAMPS[3], TIMESTAMPS[3], TIMESTAMPS[3])
    ] * 60
    raw_sales = [
        _to_noisy_strings(rng, sale)
        for sale in _generate_rows(rng, "vendas", 200) + tables["vendas"][:30]
    ]
    return tables | {
        "clientes_lotes": [
            (*row, rng.choice(DELIVERY_DATES))
            for row in _generate_rows(rng, "clientes", 80)
        ],
        "vendas_lotes": [
            (*row, rng.choice(DELIVERY_DATES)) for row in raw_sales + raw_sales[:40]
        ],
        "arquivos_raw": [
            (path, TIMESTAMPS[-1] + timedelta(days=rng.randint(0, 30)), content)
            for path, content in FILES.items()
        ],
        "blocos_raw": [
            (offset, LARGE_FILE[offset : offset + 7])
            for offset in range(0, len(LARGE_FILE), 7)
        ],
        "cargas_json": list(enumerate([*DOCUMENTS, DOCUMENTS[0]], start=-1)),
        "respostas_api": [
            (index, TIMESTAMPS[-1], *response)
            for index, response in enumerate(API_RESPONSES)
        ],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write ``tables`` to ``folder`` as Parquet files; omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table, []), schema), folder / f"{table}.parquet"
        )
    return str(folder)
