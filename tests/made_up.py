"""Small test tables covering edge cases. All patients, purchases and malformed lines are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.domains import patients, purchases, wines
from tabwright.domains.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 11, 1, 22)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Three patient profiles and one outlier, with values in feature order.
PATIENT_PROFILES = [
    (50, 0, 200, 0, 55, 0, 250_000, 1, 140, 1, 0, 220),
    (62, 0, 2_500, 1, 30, 0, 380_000, 1.5, 137, 1, 1, 140),
    (80, 1, 300, 0, 35, 1, 190_000, 3, 128, 0, 0, 40),
]
OUTLIER_PATIENT = (110, 1, 10_000, 1, 90, 1, 1_000_000, 15, 160, 0, 1, 400)

# Includes the same word in NFC and NFD form, and two characters whose UTF-16 order differs from code point order.
UNKNOWN_LABELS = [
    "Eletrônicos",
    "Eletrônicos",
    "",
    "pix",
    "PIX ",
    "Casa, Jardim",
    "￮",
    "\U0001f377",
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(field, ARROW_TYPES[dtype]) for field, dtype in fields])
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def odd_tables() -> dict[str, list[dict]]:
    red = generate_wine_samples(90, seed=1)
    white = generate_wine_samples(240, seed=2)
    return {
        "patients": generate_patient_records(240),
        "patient_requests": patient_requests(),
        "patient_prototypes": prototypes(),
        "red_wines": red,
        "white_wines": white,
        "wine_requests": wine_requests(white),
        "purchases": purchase_records(600),
        "purchase_requests": purchase_requests(),
        "label_domains": label_domains(),
        "past_predictions": past_predictions(),
        "upload_lines": upload_lines(),
    }


def make_patient(values=PATIENT_PROFILES[0], **changes) -> dict:
    return {**dict(zip(patients.FEATURES.names, values)), **changes}


def generate_patient_records(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate patient records, a third of them with identical features, and append edge cases."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        profile_idx = rng.integers(3) if i % 3 else 0
        row = make_patient(
            PATIENT_PROFILES[profile_idx],
            death_event=int(rng.random() < 0.1 + 0.35 * profile_idx),
        )
        for name in patients.FEATURES.scaled if i % 3 else ():
            value = row[name] * (
                1 + rng.normal(0, 0.01 if name == "serum_sodium" else 0.08)
            )
            row[name] = round(value, 2) if name == "serum_creatinine" else round(value)
        rows.append(row)
    edge_cases = [
        {"age": None},
        {"age": NAN},
        {"platelets": INF},
        {"smoking": None},
        {"sex": 2},
        {"age": -0.0},
    ]
    rows += [make_patient(death_event=1, **overrides) for overrides in edge_cases] + [
        make_patient(death_event=None)
    ]
    return [{"patient_id": 2**40 - 7 * i, **row} for i, row in enumerate(rows)]


def prototypes() -> list[dict]:
    """Build centroid sets: k=3 has an empty cluster, k=4 a duplicate centroid and k=5 a non-finite centroid."""
    first, second, third = PATIENT_PROFILES
    non_finite = (INF, *third[1:])
    centroids_by_k = {
        2: [first, third],
        3: [first, OUTLIER_PATIENT, third],
        4: [first, second, second, third],
        5: [first, non_finite],
    }
    rows = [
        make_patient(values, k=k, cluster_no=i)
        for k, centroids in centroids_by_k.items()
        for i, values in enumerate(centroids)
    ]
    return [{"prototype_id": i, **row} for i, row in enumerate(reversed(rows))]


def make_requests(rows: list[dict]) -> list[dict]:
    """Add request IDs and timestamps that span midnight, then duplicate every fifth row to simulate redelivery."""
    requests = [
        {
            "request_id": i,
            "sent_at": START_TIME + timedelta(hours=i * 5 % 31),
            "received_at": START_TIME + timedelta(9),
            **row,
        }
        for i, row in enumerate(rows)
    ]
    return requests + requests[::5]


def patient_requests() -> list[dict]:
    edge_cases = [
        {"age": 18},
        {"age": 110},
        {"age": 110.01},
        {"age": 17, "smoking": None},
        {"anaemia": 0.5, "platelets": NAN},
        {"sex": INF, "time_days": -INF},
        {"diabetes": -0.0},
        dict.fromkeys(patients.FEATURES.names),
    ]
    rows = [
        {name: row[name] for name in patients.FEATURES.names}
        for row in generate_patient_records(60, seed=5)
    ]
    rows += [
        make_patient(OUTLIER_PATIENT),
        *(make_patient(**overrides) for overrides in edge_cases),
    ]
    person_ids = [
        None if i % 11 == 0 else 0 if i % 3 == 0 else i % 31 for i in range(len(rows))
    ]
    return make_requests(
        [{"person_id": person_id, **row} for person_id, row in zip(person_ids, rows)]
    )


def generate_wine_samples(n_rows: int, seed: int) -> list[dict]:
    """Generate wine samples with constant density. A third have identical features but varying quality grades."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        values = rng.normal(5, 1, 11).round(1) if i % 3 else np.full(11, 5.0)
        grade = np.clip(round(2 * values[-1] - 4 + rng.normal(0, 0.4)), 4, 8)
        rows.append(
            {
                **dict(zip(wines.MEASUREMENTS, values.tolist())),
                "density": 0.1,
                "quality": int(grade),
            }
        )
    edge_cases = [
        {"ph": None},
        {"ph": NAN},
        {"ph": INF},
        {"ph": 0.0},
        {"ph": -0.0},
        {"quality": None},
        {"quality": 9 + seed},
    ]
    return [
        {"sample_id": i, **row}
        for i, row in enumerate(
            rows + [{**rows[1], **overrides} for overrides in edge_cases]
        )
    ]


def make_wine_record(sample: dict, tipo=1, **changes) -> dict:
    return {
        **{key: sample[name] for name, key in wines.MEASUREMENTS.items()},
        "tipo": tipo,
        **changes,
    }


def _invalid_json_variants(text: str) -> list[str | None]:
    return [
        None,
        "",
        "null",
        "[]",
        "7",
        text[:-1],
        text + " x",
        text + text,
        f"[{text}]",
        text.replace('"', "'"),
    ]


def wine_requests(labelled_samples: list[dict]) -> list[dict]:
    records = [
        make_wine_record(sample)
        for sample in labelled_samples[:8] + generate_wine_samples(40, seed=3)[:40]
    ]
    edge_cases = [{"tipo": tipo} for tipo in (1.0, 2, "1", None, True)] + [
        {"pH": "3.1", "alcohol": None}
    ]
    edge_cases += [
        {"chlorides": [1]},
        {"região": {"pH": 1}, "Lote": "a\nb", "payload": 1, "": 0},
    ]
    records += [
        make_wine_record(labelled_samples[1], **overrides) for overrides in edge_cases
    ]
    valid_json = json.dumps(records[1])
    payloads = [
        *map(json.dumps, records),
        json.dumps(records[2], indent=2, sort_keys=True),
        valid_json.replace("pH", "PH"),
    ]
    return make_requests(
        [
            {"payload": payload}
            for payload in [*payloads, "{}", *_invalid_json_variants(valid_json)]
        ]
    )


def purchase_records(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate skewed purchases, with a third in one store. Labels are strongly correlated with the features."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        occupation = rng.integers(21)
        city = rng.integers(3)
        quantity = rng.integers(1, 6)
        rows.append(
            {
                "store_id": (
                    [0, None, i][i % 3] if i < 30 else int(i % 3 and rng.integers(1, 9))
                ),
                "gender": "MF"[rng.integers(2)],
                "city_category": "ABC"[city],
                "occupation": int(occupation),
                "stay_years": 2,
                "marital_status": int(rng.integers(2)),
                "purchase_amount": float(
                    rng.choice([99.9, 199.9, round(rng.lognormal(6, 0.6), 2)])
                ),
                "quantity": int(quantity),
                "product_category": purchases.LABELS["product_category"][quantity],
                "payment_method": purchases.LABELS["payment_method"][city],
                "age_group": purchases.LABELS["age_group"][occupation // 3],
            }
        )
    edge_cases = [
        {"purchase_amount": amount}
        for amount in (None, NAN, INF, -12.5, 0.0, -0.0, 1e-300, 0.1 + 0.2)
    ]
    edge_cases += [
        {"gender": None},
        {"gender": "F "},
        {"city_category": ""},
        {"occupation": None},
        {"occupation": -1},
    ]
    edge_cases += [
        {"product_category": label, "payment_method": label} for label in UNKNOWN_LABELS
    ]
    edge_cases += [{"age_group": f"stray {i}"} for i in range(25)] + [
        {"age_group": None},
        {"age_group": "PIX"},
    ]
    edge_cases += [
        {"note": note}
        for note in (
            "NA",
            "",
            ' a,"b"\\ \r\nc\n',
            "\r",
            '""',
            "#",
            "\U0001f377" * 20_000,
        )
    ]
    rows += [{**rows[40], **overrides} for overrides in edge_cases]
    return [
        {"purchase_id": 3 * i - 100, "sold_at": START_TIME, **row}
        for i, row in enumerate(rows)
    ]


def purchase_requests() -> list[dict]:
    records = [
        {name: row[name] for name in purchases.FEATURES.names}
        for row in purchase_records(45, seed=4)[:45]
    ]
    edge_cases = [
        {"gender": gender}
        for gender in (None, "m", "F ", "", 1, True, "$M", "\u041c", {"gender": "M"})
    ]
    edge_cases += [
        {"stay_years": "4+"},
        {"quantity": "2"},
        {"quantity": None},
        {"gender": "X", "city_category": "D"},
    ]
    records += [
        {**records[0], **overrides}
        for overrides in [
            *edge_cases,
            {"buyer": {"gender": "X", "note": 'say "a": "b'}},
        ]
    ]
    valid_json = json.dumps(records[0])
    payloads = [
        *map(json.dumps, records),
        valid_json.replace("gender", "Gender"),
        "{}",
        *_invalid_json_variants(valid_json),
    ]
    return make_requests([{"payload": payload} for payload in payloads])


def label_domains() -> list[dict]:
    """Build label domain rows with non-contiguous ``label_no`` values shared by pairs of labels."""
    labels_by_target = {
        **purchases.LABELS,
        "quality": [str(grade) for grade in wines.GRADES],
    }
    return [
        {"target": target, "label": label, "label_no": 10 * (i // 2)}
        for target, labels in labels_by_target.items()
        for i, label in enumerate(labels)
    ]


def past_predictions() -> list[dict]:
    rng = np.random.default_rng(6)
    labels = {
        "quality": ["5", "6", "7", "6 ", "10"],
        "payment_method": ["PIX", "Boleto", *UNKNOWN_LABELS],
        "size": "SML",
    }
    cases = []
    for i in range(360):
        target = list(labels)[rng.integers(3)]
        actual, predicted = (
            labels[target][j] for j in rng.integers(len(labels[target]), size=2)
        )
        run_id = int(i % 3 and rng.integers(1, 6))
        cases.append(
            (
                run_id,
                target,
                int(rng.integers(3)),
                actual,
                actual if rng.random() < 0.5 else predicted,
            )
        )
    cases += [
        (7, "quality", model_no, "5", predicted)
        for model_no in (0, 1)
        for predicted in ("5", "6")
    ]
    cases += [
        (8, "quality", 0, "x", "y"),
        (8, "quality", 1, "x", "x"),
        (9, "quality", 0, None, "5"),
    ]
    columns = ("run_id", "target", "model_no", "actual", "predicted")
    rows = [
        {
            "prediction_id": i,
            **dict(zip(columns, case)),
            "scored_at": START_TIME + timedelta(hours=i % 50),
        }
        for i, case in enumerate([*cases, (0, "quality", 0, None, "6")])
    ]
    return rows + rows[::7]


def upload_lines() -> list[dict]:
    files = []
    layouts = {
        "patients": patients.CSV_LAYOUT,
        "red": wines.CSV,
        "white": wines.CSV,
        "purchases": purchases.CSV,
    }
    for feed, layout in layouts.items():
        join, headers = layout.separator.join, list(layout.headers.values())
        valid_row = [
            purchases.LABELS[name][0] if name in purchases.LABELS else str(i)
            for i, name in enumerate(headers)
        ]
        edge_cases = [
            "",
            "NA",
            '"NaN"',
            "?",
            " 1",
            "1d",
            '"1,5"',
            "-.5e+3",
            "5.",
            "١",
            '"7"',
            "1" * 19,
            "0x1",
            "Infinity",
        ]
        body = [join(valid_row)] * 30 + [
            join([*valid_row[:-1], value]) for value in edge_cases
        ]
        body += [
            None,
            "",
            join(valid_row[:-1]),
            join([*valid_row, ""]),
            join(headers),
            join([*valid_row[:-2], "a", "b"]),
        ]
        long_quoted_field = '"say ""hi""' + layout.separator * 3 + "x" * 20_000 + '"'
        files += [
            (feed, [join(headers), *body]),
            (
                feed,
                [
                    join(f'"{name}"' for name in reversed(headers)),
                    join(reversed(valid_row)),
                ],
            ),
            (
                feed,
                [
                    join([' a "b"', *headers[1:], '"x""y"']),
                    join([*valid_row, long_quoted_field]),
                ],
            ),
            (feed, [None, join(valid_row)]),
            (feed, [join(headers)]),
            (feed, [""]),
        ]
    files.append(("other", ["a,b,c,", "1,,x,", "+2,3,4,"]))
    return [
        {"file_id": file_id, "line_no": line_no, "feed": feed, "line": line}
        for file_id, (feed, lines) in enumerate(files)
        for line_no, line in enumerate(lines)
    ]
