"""Small input tables packed with edge cases.

All values are synthetic, including the malformed strings. The data is skewed (one series holds a
third of the sales), quantities often tie, and the third week of December is missing entirely.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NUM_PARTS = 3
DAY, TIME = pa.date32(), pa.timestamp("us")

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
STORES = ["7", "007", "7.0", "10", "9", "", "a|b", "x" * 300, "\uff21", "\U0001f3ea"]
PRODUCTS = ["kit", "KIT", "", "açaí", "p;q", 'say "hi"', "a\\b", "two\r\nlines", "p|q"]
PRODUCTS += [str(code) for code in range(20)]
PADDING = [" ", "\t", "\r\n", "\u00a0", "\u3000", "\u0085", "\u2028"]
BAD_DATES = [
    None,
    "",
    "2022-02-30",
    "0000-01-01",
    "2022-1-5",
    "2022-06",
    "2022-06-1 ",
    "20220601",
]
BAD_DATES += ["2022-06-011", "31/12/2022", "2022-06-01\t10:00", "+2022-6-01"]
BAD_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "2,5",
    "1d",
    "0x1p3",
    "1_0",
    ".",
]
QUANTITIES = [1.0] * 8 + [2.0, 2.0, 3.0, 0.5, 2.5, 0.0, -1.0, -3.5, 12.25, 400.0]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
MONDAYS = [date(2023, 1, 2) + timedelta(weeks=step) for step in range(4)]
HEADER = "Semana;PDV;Produto;Quantidade"


class RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def padded(self, text):
        return self.mostly("", PADDING) + text + self.mostly("", PADDING)

    def series(self):
        if self.random() < 1 / 3:
            return "7", "kit"
        return self.choice(STORES), PRODUCTS[int(len(PRODUCTS) * self.random() ** 2)]

    def series_id(self):
        return self.mostly(
            "|".join(self.series()), [None, "7", "", "|", " 7|kit", "7|kit "]
        )

    def moment(self):
        ts = datetime(2021, 11, 20) + timedelta(minutes=self.randrange(440 * 24 * 60))
        return (
            self.moment()
            if date(2022, 12, 12) <= ts.date() < date(2022, 12, 19)
            else ts
        )

    def units(self):
        return self.mostly(self.choice(QUANTITIES), NOT_FINITE)

    def planned_week(self):
        invalid_weeks = [date(2022, 12, 26), date(2023, 1, 3), date(2023, 1, 30)]
        return self.mostly(self.choice(MONDAYS), invalid_weeks, 0.2)


def build_tables() -> dict[str, pa.Table]:
    dice = RandomDataGenerator(11)
    string = pa.string()
    float64 = pa.float64()
    int64 = pa.int64()

    def build_table(n_rows, make_row, **types):
        rows = [
            dict(zip(types, make_row(dice, index), strict=True))
            for index in range(n_rows)
        ]
        dice.shuffle(rows)
        return pa.Table.from_pylist(rows, pa.schema(types))

    lines = _make_submission_lines(dice)
    id_types = {"internal_store_id": string, "internal_product_id": string}
    return {
        "raw_transactions": build_table(
            4000,
            _make_transaction,
            **id_types,
            transaction_date=string,
            reference_date=string,
            quantity=string,
            loaded_at=TIME,
        ),
        "raw_transactions_depot": build_table(
            60,
            _make_depot_line,
            **dict.fromkeys(id_types, int64),
            reference_date=TIME,
            quantity=float64,
        ),
        "long_series": build_table(
            4500, _make_observation, ds=TIME, id=string, y=float64
        ),
        "raw_stores": build_table(
            30,
            _make_store,
            row_no=int64,
            pdv=string,
            categoria_pdv=string,
            premise=string,
            zipcode=string,
        ),
        "raw_products": build_table(
            45,
            _make_product,
            row_no=int64,
            produto=string,
            subcategoria=string,
            categoria=string,
        ),
        "raw_skus": build_table(
            40,
            _make_sku,
            row_no=int64,
            id_sku=string,
            sku=int64,
            category=string,
            departamento=string,
        ),
        "weekly_plans": build_table(
            400,
            _make_plan_entry,
            entry_id=int64,
            semana=DAY,
            pdv=string,
            produto=string,
            quantidade=float64,
        ),
        "partner_forecasts": build_table(
            600, _make_partner_row, model=string, id=string, dt=string, y_pred=float64
        ),
        "submission_lines": build_table(
            len(lines),
            lambda _, n: (n, *lines[n]),
            line_id=int64,
            file_id=int64,
            line_text=string,
        ),
        "lineitem": build_table(
            900,
            _make_order_line,
            l_partkey=int64,
            l_suppkey=int64,
            l_shipdate=TIME,
            l_quantity=float64,
        ),
        "part": build_table(
            5,
            lambda _, n: (n, ["tin", " tin\t", "TIN", "", None][n]),
            p_partkey=int64,
            p_type=string,
        ),
    }


def write_parts(table: pa.Table, folder: Path, parts=range(NUM_PARTS)) -> None:
    """Split a table into NUM_PARTS slices and write the selected ones as Parquet part files."""
    folder.mkdir(parents=True, exist_ok=True)
    part_size = math.ceil(len(table) / NUM_PARTS)
    for part in parts:
        pq.write_table(
            table.slice(part * part_size, part_size), folder / f"part-{part}.parquet"
        )


def _make_transaction(dice, _):
    sold_at = dice.moment()
    units = dice.choice(QUANTITIES)
    day = dice.mostly(f"{sold_at:%Y-%m-%d}", ["1970-01-01", "2099-12-31"], 0.01)
    day += dice.mostly(
        "", [" 23:59:59", "T23:30:00-03:00", "T00:10:00+09:00", "T", " x\ny"], 0.2
    )
    quantity = dice.mostly(
        f"{units:g}", [f"{units:+}", f"{units:e}", ".5", "3.", "1E2"], 0.2
    )
    return (
        *(dice.mostly(dice.padded(code), [None], 0.02) for code in dice.series()),
        dice.mostly(dice.padded(day), BAD_DATES),
        f"{sold_at:%Y-%m}-01",
        dice.mostly(dice.padded(quantity), BAD_NUMBERS),
        sold_at + timedelta(days=dice.mostly(1, [-2, 7, 14, 15, 40], 0.3)),
    )


def _make_depot_line(dice, _):
    values = (dice.randrange(-2, 12), 10**15 + dice.randrange(3), dice.moment())
    return (*(dice.mostly(value, [None]) for value in values), dice.units())


def _make_observation(dice, _):
    edge_cases = [
        None,
        datetime(2021, 12, 31, 23, 59),
        datetime(2022, 1, 1),
        datetime(2023, 1, 1),
    ]
    edge_cases += [
        datetime(2022, 12, 31, 23, 59, 59, 999999),
        datetime(2022, 9, 11, 0, 30),
    ]
    return dice.mostly(dice.moment(), edge_cases), dice.series_id(), dice.units()


def _make_store(dice, index):
    known_id = dice.mostly(dice.padded(dice.choice(STORES[:-1])), [None])
    store_id = known_id if index % 5 else f"new {index}"
    category = dice.choice(["bar", "bar", "bar", "Bar ", "", None])
    return (
        3 * index,
        store_id,
        category,
        dice.choice(["On Site", None]),
        dice.choice(["00123", None]),
    )


def _make_product(dice, index):
    product_id = dice.mostly(dice.padded(dice.choice([*PRODUCTS, "unsold"])), [None])
    return (
        index,
        product_id,
        "range",
        dice.choice(["beer", "Beer", "wine;port", "water", "", None]),
    )


def _make_sku(dice, index):
    sku = dice.mostly(dice.randrange(9), [None], 0.2)
    return index, f"s{index}", sku, "ignored", dice.choice(["soft", " Soft", None])


def _make_plan_entry(dice, index):
    values = (
        dice.planned_week(),
        *dice.mostly(dice.series(), [(" 7", "kit"), ("new", "#1")]),
    )
    return (
        index,
        *(dice.mostly(value, [None], 0.03) for value in values),
        dice.units(),
    )


def _make_partner_row(dice, _):
    day = f"{dice.planned_week()}{dice.choice(['', ' 00:00:00', 'T23:00:00-03:00'])}"
    model = dice.choice(["arima", "Arima", "a/b=c", "", None, "zé"])
    malformed_dates = [None, "week 9", " 2023-01-02", "2023-01-02\n", "2023-01-021"]
    return model, dice.series_id(), dice.mostly(day, malformed_dates), dice.units()


def _make_order_line(dice, _):
    ship_date = datetime(dice.choice([2019, 2020]), 10, 20) + timedelta(
        days=dice.randrange(85)
    )
    values = (dice.randrange(6), dice.randrange(12), ship_date)
    return (*(dice.mostly(value, [None]) for value in values), dice.units())


def _make_submission_lines(dice):
    def make_valid_lines():
        series = [("7", "kit"), (dice.choice(STORES[:5]), "KIT")]
        return [
            f"{day};{s};{p};{dice.randrange(9)}" for day in MONDAYS for s, p in series
        ]

    invalid_lines = [
        None,
        "",
        "2023-01-02;7;kit",
        "2023-01-02;7;kit;1;",
        "2023-01-02;;kit;1",
        HEADER,
    ]
    invalid_lines += [
        f"2023-01-09;9;kit;{units}" for units in ("-1", "1.5", "", "1\n", "1234567890")
    ]
    invalid_lines += [
        f"2023-{day};9;kit;1" for day in ("01-03", "01-30", "02-30", "01-02T")
    ]
    valid_file = [HEADER, *make_valid_lines()]
    files = [
        [HEADER, invalid_line, *make_valid_lines()] for invalid_line in invalid_lines
    ]
    files += [
        valid_file,
        valid_file,
        valid_file + make_valid_lines(),
        valid_file[:-2],
        [HEADER],
        [None],
        make_valid_lines(),
        [HEADER.lower()],
    ]
    return [(file_id, line) for file_id, lines in enumerate(files) for line in lines]
