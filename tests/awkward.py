"""Generate small edge-case tables for the birth register. All data is synthetic and deliberately corrupted.

Values are sampled from short lists, so ties, duplicates and skewed keys are common.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from tests.support import INVALID_ROW, VALID_CELLS, GOOD_ROW, HEADERS, workbook

NAN, INF = float("nan"), float("inf")
DATES = [
    date(2023, 11, 5),
    date(2023, 12, 5),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
]
NULL_LIKE_VALUES = [
    None,
    None,
    "",
    " ",
    "\xa0\t",
    "NA",
    " NA ",
    "null",
    "Null",
    "#N/A",
    "-",
]
EDGE_CASE_NUMBERS = [
    *[
        "34.0",
        "34.5",
        " 3.4E1",
        "+21",
        "-0.5",
        ".5",
        "25.",
        "1e30",
        "1e-3",
        "34 años",
        "2,019",
        "inf",
        "0021",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "9007199254740993",
        "9007199254740992",
    ],
]
LEVELS = [
    "NINGUNO",
    " Básica Primaria.",
    "basica  primaria",
    "TÉCNICA",
    "Posgrado",
    "sin dato",
    "3",
]
PLACES = [
    "Villa Uno",
    "VILLA ÚNO",
    "Villa Dos",
    "Vila Uno",
    "Villa Duo",
    "Río",
    "Ri",
    "x",
    "Lejos de aquí",
]
NOTES = [
    'dijo "sí", y',
    "a\r\nb",
    "a\rb",
    "a\n\nb",
    "c:\\x\\",
    '\\"',
    '"',
    '""',
    "#uno",
    "👶",
]
CELLS = {
    "ano": ["2022", "2023", "2023", "2023.9", "2000", "2035", "202.3e1"],
    "periodo_de_reporte": ["1", "2", "02", "12", "13", *EDGE_CASE_NUMBERS[:4]],
    "sexo": ["MASCULINO", "masculino ", "Femenino", "Ｆemenino", "FEMENINO", "日本"],
    "fecha_nacimiento": [
        *[
            "2023-02-28",
            "2023-02-29",
            "2023-03-01 10:00:00",
            "2023-03-01T10:00",
            " 2022-01-31 ",
            "2024-02-29 \n x",
        ],
        *[
            "1/3/2023",
            "06/03/2023",
            "7/3/2023",
            "31/4/2023",
            "1/13/2023",
            "1/1/1899",
            "2100-01-01",
            "2023-3-1",
        ],
        *["44986", "00001", "00002", "73050", "73051", "4498", "ayer"],
    ],
    "edad_madre": ["10", "15", "19", "20", "34", "34.0", "49", "50", "60.5", "34 años"],
    "municipio_residencia": PLACES,
    "edad_padre": ["9", "10", "35", "35", "41", "90", "91", "999", *EDGE_CASE_NUMBERS],
    "nivel_educativo_madre": LEVELS,
    "nivel_educativo_padre": LEVELS,
    "profesion_certificador": ["MÉDICO", "medico.", "ENFERMERO(A)"],
    "tipo_parto": ["CESÁREA", "Espontáneo"],
    "observaciones": [*NOTES, "larga " * 4000],
}
MEASURES = {
    "peso_gramos": [299.0, 300.0, 2499.5, 2500.0, 3200.0, 3200.0, 7000.0, 3.2, 9999.0],
    "talla_cm": [48.5, 50.0, 51.0, 0.0, -0.0],
    "semanas_gestacion": [20.0, 36.0, 37.0, 39.0, 40.0, 45.0, 99.0],
    "consultas_prenatales": [0.0, 3.0, 7.0, 30.0, 31.0, -1.0],
}
EDGE_CASE_HEADERS = [
    None,
    "",
    " ",
    "#",
    "Unnamed: 3",
    "unnamedx",
    "Sexo ",
    "Sexos",
    "Anio",
    "EDAD-MADRE",
    "№ Cama",
    "Row No",
]
FILE_NAMES = ["Nacimientos.xlsx"] * 4 + [
    "nacimientos.xlsx",
    "año 100%.xlsx",
    "_SUCCESS",
    "",
]


def _moment(random: Random) -> datetime:
    hours = random.choice([0, 2, 24, 26])
    seconds = random.choice([0, 0, 1, 3599])
    return datetime(2024, 3, 10) + timedelta(hours=hours, seconds=seconds)


def _make_birth_rows(random: Random) -> list[dict]:
    rows = []
    for row_id in random.sample(range(-500, 5000), 1500):
        row = {
            name: random.choice(values if random.random() < 0.85 else NULL_LIKE_VALUES)
            for name, values in CELLS.items()
        }
        row |= {
            name: random.choice([*values, *values, None, NAN])
            for name, values in MEASURES.items()
        }
        row["hospital_id"] = random.choice([1, 1, 2, 3, 99])
        row["numero_certificado"] = random.choice(
            [7, None, *random.sample(range(-50, 700), 3)]
        )
        row["id_madre"] = random.choice([None, 5, random.randrange(40)])
        if rows and random.random() < 0.3:
            changed_column = random.choice(
                ["sexo", "edad_padre", "numero_certificado", "hospital_id"]
            )
            row = random.choice(rows) | {changed_column: row[changed_column]}
        row |= {
            "row_id": row_id,
            "extract_id": random.randrange(5, 70),
            "received_at": _moment(random),
        }
        row["ingest_date"] = random.choice(DATES)
        rows.append(row)
    for row in random.sample(rows, 12):
        row["semanas_gestacion"] = random.choice([38.5, INF, -INF, 2.0**63, -(2.0**63)])
    for row in random.sample(rows, 40):
        row["ingest_date"] = random.choice(DATES[1:3])
        row["ano"] = random.choice(["1999", "2036", "2023"])
        row["edad_madre"] = (
            random.choice(["9.9", "61", "1e2"])
            if row["ingest_date"] == DATES[1]
            else "30"
        )
    return rows


def _make_headers(random: Random) -> list:
    headers = [header for header in HEADERS if random.random() < 0.96]
    headers += random.sample(
        [*EDGE_CASE_HEADERS, "Nivel Educativo Madre", "Peso (g)"], random.randrange(4)
    )
    return random.sample(headers, len(headers))


def _make_extracts(random: Random) -> list[dict]:
    return [
        {
            "extract_id": extract_id,
            "hospital_id": random.choice([1] * 10 + [2, 3, 99]),
            "ingest_date": random.choice(DATES),
            "received_at": _moment(random),
            "declared_rows": random.choice([None, -1, 0, 10, 20, 23]),
            "headers": random.choice([None, [], HEADERS, *[_make_headers(random)] * 6]),
        }
        for extract_id in range(65)
    ]


def _make_sheet(random: Random) -> list[list]:
    headers = _make_headers(random)
    edge_cases = [*NULL_LIKE_VALUES, "2023.5", "30.5", "sin dato", *NOTES]

    def make_row() -> list:
        return [
            (
                random.choice(edge_cases)
                if random.random() < 0.2
                else VALID_CELLS.get(header, "x")
            )
            for header in headers
        ]

    return [
        headers,
        *[
            make_row() if random.random() < 0.9 else [None] * len(headers)
            for _ in range(random.randrange(5))
        ],
    ]


def _make_workbooks(random: Random) -> list[dict]:
    valid_xlsx = workbook(HEADERS, GOOD_ROW)
    contents = [
        valid_xlsx,
        valid_xlsx,
        b"",
        b"",
        valid_xlsx[:-30],
        workbook(),
        workbook(HEADERS, sheet_name="Hoja1"),
    ]
    contents += [
        workbook([], HEADERS, GOOD_ROW),
        workbook(HEADERS, [*GOOD_ROW, None, "suelta"]),
    ]
    contents += [
        workbook(HEADERS, *[GOOD_ROW] * 1200),
        workbook(HEADERS, *[GOOD_ROW] * 700, [1999]),
    ]
    contents += [
        workbook(HEADERS, [1999], INVALID_ROW),
        *[workbook(*_make_sheet(random)) for _ in range(70)],
    ]
    return [
        {
            "source_path": f"/drop/{i}/{random.choice(FILE_NAMES)}",
            "modified_at": _moment(random),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def _make_csv_exports(random: Random) -> list[dict]:
    def to_csv(rows: list[list]) -> str:
        records = []
        for row in rows:
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(row)
            records.append(
                buffer.getvalue()[:-2] + random.choice(["\n", "\r\n", "\r", "\n\n"])
            )
        return (
            random.choice(["", "\ufeff", "\r\n"])
            + "".join(records)[: random.choice([None, -1])]
        )

    valid_csv = to_csv([HEADERS, GOOD_ROW]) + "\n"
    contents = [
        "",
        "\n\n",
        "\ufeff",
        '""',
        "solo\n \nuna",
        valid_csv + '"open',
        valid_csv + "1,2",
        valid_csv + " \n",
    ]
    contents += [
        valid_csv + '"a"b,,,,,,',
        valid_csv + ',,a"b,\\, "c",,',
        to_csv([HEADERS, *[GOOD_ROW] * 1200]),
    ]
    contents += [
        to_csv([HEADERS, GOOD_ROW, INVALID_ROW]),
        valid_csv.replace("Edad Madre", "EDAD-MADRE"),
    ]
    contents += [to_csv(_make_sheet(random)) for _ in range(70)]
    return [
        {
            "file_id": file_id,
            "dataset_id": random.choice([1, 1, random.randrange(8)]),
            "ingest_date": random.choice(DATES),
            "received_at": _moment(random),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _make_run_requests(random: Random, workbooks: list[dict]) -> list[dict]:
    valid_dates = [str(DATES[0]), str(DATES[0]), f"\xa0{DATES[1]}\n", None, "", " \t"]
    invalid_dates = [
        "2023-02-29",
        "2023-1-5",
        "hoy",
        "../2023-11-05",
        "0000-01-01",
        "NA",
    ]
    requests = [
        {
            "request_id": request_id,
            "dataset_id": random.choice(
                [1, random.randrange(12), random.randrange(12)]
            ),
            "requested_at": _moment(random),
            "ingest_date_text": random.choice(valid_dates * 4 + invalid_dates),
            "source_path": random.choice(["", "", "/gone"])
            + random.choice(workbooks)["source_path"],
        }
        for request_id in range(220)
    ]
    return requests + random.sample(requests, 40)


def _make_zone_entries(random: Random, workbooks: list[dict]) -> list[dict]:
    days = [*DATES[:2], *DATES[:2], "2024-03-10", "2023-02-29", "2023-11-05\n", "hoy"]
    partition_dirs = [f"ingest_date={day}" for day in days]
    return [
        {
            "dataset_id": random.choice([1, *random.sample(range(12), 4)]),
            "layer": random.choice(["raw", "raw", "silver", "RAW"]),
            "folder": random.choice([*partition_dirs, "copia"]),
            "entry_name": random.choice(
                [None, "_SUCCESS", "_SUCCESS", ".parcial", "_temporary", *FILE_NAMES]
            ),
            "size_bytes": random.choice(
                [None, len(random.choice(workbooks)["content"])]
            ),
            "modified_at": _moment(random),
        }
        for _ in range(900)
    ]


def _rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    workbooks = _make_workbooks(random)
    rules = [
        *[
            ("required", name, None, None)
            for name in ("ano", "ANO", "row_id", "unnamed_18", "otra")
        ],
        *[
            ("range", "edad_madre", low, high)
            for low, high in ((10, 60), (10, 60), (NAN, 20), (20.5, NAN), (50, 10))
        ],
        *[("range", name, None, 50) for name in ("talla_cm", "sexo", "row_id", "otra")],
        *[
            ("integral", name, 1, 2)
            for name in ("ano", "talla_cm", "semanas_gestacion")
        ],
        ("Range", "ano", 0, 1),
    ]
    hospitals = [
        (1, "Uno", 1, 3),
        (2, "Dos", None, None),
        (3, "Tres", 404, 1),
        (4, "Sin envíos", 2, 2),
    ]
    municipalities = [
        (1, "Villa Uno", "Norte", 1000),
        (2, "Villa Dos", "Sur", 0),
        (3, "Río", "Norte", None),
    ]
    municipalities += [
        (4, "RIO", "Sur", 10),
        (-1, " NA ", "Sur", 50),
        (6, "NA", "Este", -5),
        (7, "#", "Este", 7),
    ]
    return {
        "birth_rows": _make_birth_rows(random),
        "extracts": _make_extracts(random),
        "workbooks": workbooks,
        "csv_exports": _make_csv_exports(random),
        "run_requests": _make_run_requests(random, workbooks),
        "zone_entries": _make_zone_entries(random, workbooks),
        "quality_rules": _rows_to_dicts(
            "rule_id kind column_name low high",
            [(n, *rule) for n, rule in enumerate(rules)],
        ),
        "hospitals": _rows_to_dicts(
            "hospital_id hospital_name municipality_id care_level", hospitals
        ),
        "municipalities": _rows_to_dicts(
            "municipality_id municipality_name department population", municipalities
        ),
    }
