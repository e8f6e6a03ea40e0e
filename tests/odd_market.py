"""A small market dataset with every kind of data quality issue. All names, values and corruptions are synthetic."""

import datetime
import math
import random
from collections.abc import Sequence

from navforge import datasets
from navforge.datasets import NUMBER, Dataset
from tests.builders import (
    EDGE_CASE_STRINGS,
    compound,
    csv_text,
    day,
    make_landed_file,
    make_response,
)

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1,250",
    "1d",
    "NaN",
    "inf",
    "1e999",
    "0x10",
    "1.2%",
    "--",
    "1 2",
    "+",
    ".",
]
INVALID_DATES = [None, "", "2024-02-30", "0000-01-01", "2024-1-5"]
INVALID_DATES += [" 2024-01-05", "2024-01-5 ", "2024-01-05\n", "05/01/2024"]

FUND_CODES = list(range(1, 17))
DAYS = [day(n) for n in range(-1200, 1, 3)]
MONTHS = [f"{year}-{month:02}" for year in (2022, 2023) for month in range(1, 13)]
INDEX_BETAS = {
    "NIFTY50": 1,
    "NIFTY100": 1,
    "MIDTIER120": 1.1,
    "SMALLTIER300": 1.2,
    "LONGBOND12": -0.1,
    "CASHLINE1": 0,
}

# One fund has a constant NAV and one a strictly increasing NAV. Others have a single price, launched recently,
# closed early or have sparse prices. The last fund has no prices.
FLAT, RISING = 9, 10
PARTIAL_HISTORIES = {
    11: slice(1),
    12: slice(-30, None),
    13: slice(-33, None),
    14: slice(20),
    15: slice(0, None, 7),
}


class EdgeCaseMarketGenerator:
    """Generates rows for the twelve raw tables from a random seed."""

    def __init__(self, seed: int = 7):
        self.chance = random.Random(seed)
        self.market = [self.chance.gauss(0.0005, 0.015) for _ in DAYS[1:]]
        self.histories = {
            code: self.walk(self.chance.uniform(-0.3, 1.3), 0.004)
            for code in FUND_CODES[:-1]
        }
        self.histories[FLAT] = [(date, 10.0) for date in DAYS]
        self.histories[RISING] = [
            (date, round(10 * 1.001**n, 4)) for n, date in enumerate(DAYS)
        ]
        for code, history_slice in PARTIAL_HISTORIES.items():
            self.histories[code] = self.histories[code][history_slice]

    def tables(self) -> dict[str, list[dict]]:
        prices = self.prices()
        funds = self.funds()
        holdings = self.holdings()
        return {
            "fund_master": funds,
            "nav_history": self.with_repeats(prices),
            "investor_transactions": self.with_repeats(
                [self.transaction() for _ in range(3000)]
            ),
            "benchmark_indices": self.with_repeats(
                [row for name in INDEX_BETAS for row in self.closes(name)]
            ),
            "portfolio_holdings": self.with_repeats(holdings),
            "scheme_performance": [
                self.supplied_figures(code) for code in [*FUND_CODES[2:], None, 99, 5]
            ],
            "aum_by_fund_house": self.assets(),
            "monthly_sip_inflows": self.with_repeats(
                self.monthly(datasets.SIP_INFLOWS, MONTHS)
            ),
            "industry_folio_count": self.with_repeats(
                self.monthly(datasets.FOLIO_COUNTS, MONTHS[::3])
            ),
            "category_inflows": self.category_inflows(),
            "nav_payloads": self.with_repeats(self.responses()),
            "transaction_files": self.with_repeats(
                [self.file(file_id) for file_id in range(30)]
            ),
        }

    def prices(self) -> list[dict]:
        rows = [
            {
                "amfi_code": self.code(code),
                "date": self.date(date),
                "nav": self.amount(nav),
            }
            for code, history in self.histories.items()
            for date, nav in history
        ]
        corrections = [
            row | {"nav": 7.0}
            for row in self.chance.choices(rows, k=80)
            if row["amfi_code"] != FLAT
        ]
        min_date_row = {"amfi_code": 2, "date": "0001-01-01", "nav": 90.0}
        return [
            *rows,
            *corrections,
            min_date_row,
            {"amfi_code": 99, "date": "1999-09-09", "nav": 1.0},
        ]

    def funds(self) -> list[dict]:
        choice = self.chance.choice
        category_pairs = [
            ("Equity", "Large Cap"),
            ("Debt", "Mid Cap"),
            (" Hybrid ", None),
            (None, "Small Cap\xa0"),
            ("equity", ""),
        ]
        return [
            {
                **self.figures(datasets.FUND_MASTER),
                "amfi_code": code,
                "fund_house": choice(["Alder", " Alder\t", "Birch, Ltd", "alder"]),
                "scheme_name": choice(
                    [
                        "Same",
                        'The "Very" Long, Long Name of a Fund',
                        "Two\nLines",
                        "𝔘" * 30,
                    ]
                ),
                **dict(zip(["category", "sub_category"], choice(category_pairs))),
                "plan": choice(EDGE_CASE_STRINGS),
                "launch_date": choice(["2020-02-29", " 2019-01-01 ", *INVALID_DATES]),
                "benchmark": choice(["NIFTY100", " NIFTY50", "UNKNOWN", None]),
                "risk_category": choice(["Calm", " Calm", "calm", "Bold", " ", None]),
            }
            for code in [*FUND_CODES, None, 3, 4]
        ]

    def holdings(self) -> list[dict]:
        rng = self.chance
        portfolios = [
            {f"S{n}": f"{rng.uniform(5, 20):.2f}" for n in rng.sample(range(14), 8)}
            for _ in range(4)
        ]
        return [
            {
                **self.figures(datasets.HOLDINGS),
                "amfi_code": self.code(code),
                "stock_symbol": self.mostly(
                    stock, [f" {stock} ", stock.lower(), "", None]
                ),
                "stock_name": f"{stock}, Ltd",
                "sector": rng.choice(["Banks", " Banks", "banks", "Power", None]),
                "weight_pct": self.mostly(weight, [*INVALID_NUMBERS, "-3"]),
                "portfolio_date": self.date(day(day_offset)),
            }
            for code in FUND_CODES
            for day_offset in rng.sample([-180, -90, 0], 2)
            for stock, weight in rng.choice(portfolios).items()
        ]

    def transaction(self) -> dict:
        rng, choice = self.chance, self.chance.choice
        edge_case_amounts = [0.005, 1.0000125, 123456789012.34]
        return {
            "investor_id": choice(
                ["POOL"] * 10 + [f"I{n}" for n in range(20)] + ["", " I1"]
            ),
            "transaction_date": self.date(day(rng.randint(-700, 20))),
            "amfi_code": self.code(choice([1] * 8 + FUND_CODES)),
            "transaction_type": choice(
                ["SIP"] * 9
                + ["LUMPSUM", "REDEMPTION", " redemption\xa0", "switch", " ", None]
            ),
            "amount_inr": self.amount(
                self.mostly(round(rng.lognormvariate(7, 1), 2), edge_case_amounts)
            ),
            "state": choice(EDGE_CASE_STRINGS),
            "city": choice(EDGE_CASE_STRINGS),
            "city_tier": choice(["T30", "B30", "t30", None]),
            "age_group": choice(["18-24", "60+", None]),
            "annual_income_lakh": self.number(1, 50),
            "payment_mode": choice(["Auto", "Paper", None]),
            "kyc_status": choice(
                ["Verified", " Verified ", "verified", "Pending", None]
            ),
        }

    def closes(self, index_name: str) -> list[dict]:
        return [
            {
                "date": self.date(date),
                "index_name": self.mostly(
                    index_name, [f" {index_name}", index_name.lower(), " ", None]
                ),
                "close_value": self.mostly(str(close), [None, "x", "0"], 0.01),
            }
            for date, close in self.walk(INDEX_BETAS[index_name], 0.002)
        ]

    def supplied_figures(self, code: int | None) -> dict:
        return {
            **self.figures(datasets.SCHEME_PERFORMANCE),
            "amfi_code": code,
            "risk_grade": self.chance.choice(EDGE_CASE_STRINGS),
            "scheme_name": self.chance.choice(EDGE_CASE_STRINGS),
            "morningstar_rating": self.chance.choice(
                ["4", "4.0", "3.5", "1e1", "2147483648", None]
            ),
        }

    def assets(self) -> list[dict]:
        return [
            {
                **self.figures(datasets.AUM),
                "date": self.date(day(-45 * n)),
                "fund_house": fund_house,
                "num_schemes": self.chance.choice(["17.0", "17.5"]),
            }
            for n in range(20)
            for fund_house in self.chance.sample(
                ["Alder", " Alder", "Birch", "birch", "", None], 3
            )
        ]

    def monthly(self, dataset: Dataset, months: Sequence[str]) -> list[dict]:
        return [
            self.figures(dataset) | {"month": self.month(month)} for month in months
        ]

    def category_inflows(self) -> list[dict]:
        inflows = ["0.1", "0.2", "-7", "n.a."]
        return [
            {
                "month": self.month(month),
                "category": category,
                "net_inflow_crore": self.chance.choice(inflows),
            }
            for month in MONTHS
            for category in ["Large", " Large", "mid", "Mid", " "]
        ]

    def responses(self) -> list[dict]:
        return [
            make_response(
                n,
                code,
                self.chance.randint(0, 3),
                self.body(code),
                self.mostly(200, [None, 404, 503], 0.15),
            )
            for n, code in enumerate(self.chance.choices([*FUND_CODES, 99], k=70))
        ]

    def body(self, code: int) -> object:
        nav_by_date = dict(self.histories.get(code, []))
        dates = map(day, range(9, -13, -3))
        records = [
            (date, self.mostly(nav_by_date.get(date, 99.5), [0, "junk", 101.25], 0.2))
            for date in dates
        ]
        invalid_records = '{"data": [3, null, {"date": null}, {"nav": 2.5}, {"date": "30-02-2024", "nav": "1"}]}'
        malformed_bodies = [None, "<html>", '{"data": [{"date": "01', "{}"]
        malformed_bodies += ['{"data": 3}', '{"data": []}', '{"data": [{"nav": 1}]}']
        return self.mostly(
            [*records, (day(9), 55.0)], [invalid_records, *malformed_bodies], 0.4
        )

    def file(self, file_id: int) -> dict:
        header = self.chance.sample([*datasets.TRANSACTIONS.columns, "note"], 14)
        records = [self.transaction() for _ in range(self.chance.randint(0, 9))]
        text = csv_text(
            records, header, lineterminator=self.chance.choice(["\n", "\r\n"])
        )
        variants = [None, "", chr(0xFEFF) + text, f"\n{text}\n\n", text + "too,few"]
        variants += [text.replace("gender", "sex"), text.rstrip("\r\n")]
        return make_landed_file(
            file_id, self.mostly(text, variants, 0.6), self.chance.randint(0, 5)
        )

    def walk(self, beta: float, noise_std: float) -> list[tuple[datetime.date, float]]:
        navs = compound(
            beta * market_return + self.chance.gauss(0.0003, noise_std)
            for market_return in self.market
        )
        return [(date, round(nav, 4)) for date, nav in zip(DAYS, navs)]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.chance.choices(rows, k=len(rows) // 10 + 1)

    def mostly(
        self, value: object, replacements: Sequence, rate: float = 0.04
    ) -> object:
        return (
            self.chance.choice(replacements) if self.chance.random() < rate else value
        )

    def figures(self, dataset: Dataset) -> dict:
        return {
            name: self.number(-1, 6)
            for name, column_type in dataset.columns.items()
            if column_type is NUMBER
        }

    def number(self, low: float, high: float) -> str | None:
        text = f"{self.chance.uniform(low, high):.2f}"
        return self.mostly(
            text, [*INVALID_NUMBERS, f"\t{text}\xa0", "5.", ".5", "+4e0", "-0"], 0.15
        )

    def code(self, value: int) -> int | None:
        return self.mostly(value, [None, 99, -(2**63)], 0.01)

    def date(self, value: datetime.date) -> str | None:
        return self.mostly(value.isoformat(), INVALID_DATES, 0.02)

    def month(self, value: str) -> str | None:
        return self.mostly(
            value,
            [None, f"{value}-15", f"{value}-32", "2023-13", "Total", f" {value}"],
            0.2,
        )

    def amount(self, value: float) -> float | None:
        return self.mostly(
            value, [None, math.nan, math.inf, -math.inf, 0.0, -value], 0.02
        )
