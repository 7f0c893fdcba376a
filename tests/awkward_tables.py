"""Small edge-case tables with nulls, extreme values, ties, duplicates and hot keys.

All people, accounts and malformed lines here are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from riskframe.schema import APPLICATION_SCHEMA, ATTRIBUTES, FEATURES, RISK_LEVEL_NAMES

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
HOT_ID = 7

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "all",
    "café",
    "café",
    "Ｃ",
    "🚚",
    'it\'s \\ "x"',
]
STATUSES = ["0", "1", "2", "3", "4", "5", "C", "X", "c", " 1", "01", "", None]
TYPICAL_VALUES = {
    "cnt_children": [0, 0, 1, 2, 5, 6],
    "amt_income_total": [2.0, 10.0, 100.0, 55.5, 60.0],
    "days_birth": [-20000, -9000, -12000, -15000],
    "days_employed": [0, -364, -365, -2189, -2190, -4014, -4015, -7664, -7665, 99999],
    "cnt_fam_members": [1.0, 2.0, 6.0, 6.5],
}
EXTREME_VALUES = {
    "int": [None, -1, 10, INT_MIN, INT_MAX],
    "double": [None, nan, inf, -inf, 0.0, 1e15],
}

HISTORY_FILES = [
    [
        "",
        "ID,MONTHS_BALANCE,STATUS",
        "1,0,1",
        "1,0,1",
        " 2 ,+0, 1",
        "",
        " ",
        "3,-1",
        "3",
        ",,",
        '"4","-2","a ""b"", c"',
        '"NA",<NA>,"null"',
        '5,-1,""',
        '5,-1,""""',
        "5, NA,1",
        "5,1.0,1",
        "5,1e1,1",
        "5,\t1,1",
        "5,١,1",
        "5,2147483648,1",
        "5,-2147483648,5",
        "9223372036854775808,0,1",
        "9223372036854775807,0,5",
        "6,0,1,",
        '6,0,"open',
        '6,0,in"side',
        '6,0,"closed"early',
        '6,x,1,"a"b',
        "6,x,1,2",
        "ID,MONTHS_BALANCE,STATUS",
    ],
    [
        '"NOTE","STATUS",ID,"MONTHS_BALANCE",NOTE',
        '"' + 'x"",' * 5000 + '",01,7,-3',
        "n,3,7,0,n",
    ],
    ["ID;MONTHS_BALANCE;STATUS", "1;0;5", ""],
    ["ID,MONTHS_BALANCE,STATUS,ID", "1,0,5,1"],
    ["id,months_balance,status", "1,0,5"],
    ['ID,MONTHS_BALANCE,STATUS,"NOTE', "1,0,5"],
    ["ID,MONTHS_BALANCE,STATUS"],
    ["", ""],
]


def _random_attributes(rng, strings):
    def random_value(name, dtype):
        if dtype == "string":
            return rng.choice([*strings, None])
        return rng.choice(
            EXTREME_VALUES[dtype]
            if rng.random() < 0.15
            else TYPICAL_VALUES.get(name, [0, 0, 1])
        )

    return {name: random_value(name, dtype) for name, dtype in ATTRIBUTES.items()} | {
        "flag_mobil": None
    }


def _random_timestamp(rng):
    midnight = datetime(2024, 3, 2, tzinfo=UTC)
    return midnight + timedelta(
        days=rng.randrange(3), microseconds=rng.choice([-1, 0, 10**9])
    )


def _random_account_id(rng, max_id):
    return rng.choice(
        [HOT_ID, HOT_ID, None, *(rng.randint(-2, max_id) for _ in range(3))]
    )


def _random_history_row(rng, max_id):
    month = rng.choice([0, 0, -1, -1, -2, -5, -60, 1, 2, None, INT_MIN, INT_MAX])
    return _random_account_id(rng, max_id), month, rng.choice(STATUSES)


def _make_file_lines(files, rng):
    rows = [
        (file_id, 2 * n + 1, line)
        for file_id, lines in enumerate(files)
        for n, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_application_file():
    incomes = [
        "1",
        "1.",
        ".5",
        "-1.5e3",
        " 2.5 ",
        "1e999",
        "inf",
        "Infinity",
        "1d",
        "0x10",
        "nan",
    ]
    lines = [",".join(APPLICATION_SCHEMA).upper()]
    for account_id, income in enumerate(incomes):
        fields = {name: "1" for name in APPLICATION_SCHEMA}
        lines.append(
            ",".join(
                (fields | {"id": str(account_id), "amt_income_total": income}).values()
            )
        )
    return lines


def _generate_samples(rng):
    duplicate_features = [1] * len(FEATURES)
    for sample_id in rng.sample(range(-200, 200), 90):
        values = (
            duplicate_features
            if rng.random() < 0.35
            else [rng.randrange(3) for _ in FEATURES]
        )
        yield sample_id, *values, rng.choice(
            [RISK_LEVEL_NAMES[1], RISK_LEVEL_NAMES[2], RISK_LEVEL_NAMES[2]]
        )
    yield 2**62, *[10**6] * len(FEATURES), RISK_LEVEL_NAMES[0]


def _generate_predictions(rng):
    scores = [0.0, 0.25, 0.5, 0.5, 0.5 + 1e-15, 1.0, 1e-300, -0.5, 2.0] * 3 + [
        None,
        nan,
        inf,
    ]
    classes = [0, 1, 2, 2, 2, None, 3, -1]
    for case_id in range(150):
        outcome = rng.choice([0, 1, 9, None]), rng.choice(classes), rng.choice(classes)
        model = rng.choice(["m", "m", "M", "", "🚚"])
        yield case_id, model, *outcome, *rng.choices(scores, k=3), _random_timestamp(
            rng
        )
    yield 1, "no scores", 0, 1, 2, None, None, None, _random_timestamp(rng)
    yield 1, "one class", 0, 1, 1, 0.1, 0.8, 0.1, _random_timestamp(rng)
    yield 1, "no outcome", 0, None, 1, 0.1, 0.8, 0.1, _random_timestamp(rng)


def build_edge_case_tables():
    rng = random.Random(1)
    boundary_rows = [
        (101, 0, "1"),
        (101, -2, "X"),
        (101, -5, "1"),
        (102, 0, "3"),
        (102, -1, "1"),
    ]
    updates = [
        (n, *_random_history_row(rng, 40), _random_timestamp(rng))
        for n in rng.sample(range(500), 80)
    ]
    requests = [
        {
            "request_id": n,
            "submitted_at": _random_timestamp(rng),
            **_random_attributes(rng, [*EDGE_CASE_STRINGS, "new"]),
        }
        for n in range(40)
    ]
    return {
        "applications": [
            {
                "row_id": n - 5,
                "id": _random_account_id(rng, 35),
                **_random_attributes(rng, EDGE_CASE_STRINGS),
            }
            for n in range(120)
        ],
        "credit_history": [
            *(_random_history_row(rng, 30) for _ in range(300)),
            *boundary_rows,
            (103, 0, "4"),
        ],
        "application_lines": _make_file_lines(
            [_make_application_file(), ["ID,CODE_GENDER", "1,F"]], rng
        ),
        "history_lines": _make_file_lines(HISTORY_FILES, rng),
        "history_updates": updates + updates[:1] * 30 + updates[:10],
        "scoring_requests": requests + requests[:1] * 20 + requests[:5],
        "training_samples": list(_generate_samples(rng)),
        "prediction_log": list(_generate_predictions(rng)),
        "weight_schemes": [
            ("four", "4", 4.0),
            ("four", "1", 1.0),
            ("signed", "C", -0.25),
            ("signed", "", 3.5),
            ("unusable", "1", nan),
            ("unusable", "2", inf),
            ("unusable", "3", None),
            ("unmatched", "W", 9.0),
        ],
    }
