"""Synthetic dataset dense in edge cases: nulls, zeros, negatives, ties and duplicates."""

from datetime import datetime, timedelta
from itertools import product
from random import Random

from paytide.functions.systems import SYSTEM_NAMES
from paytide.operators.indicator_sheets import INDICATOR_LABELS
from tests.support.builders import MONTHLY_HEADER, make_indicator_row, month

_FIGURES = [None, 0, 0.01, 1, 2, 2, 8, 8, 10.01, 10.02, 200, -8, 3_000_000]
_NUMBERS = [
    None,
    "",
    "-",
    "nan",
    "1d",
    "(5)",
    "1e3",
    "7",
    "7",
    "26.75",
    "1.25",
    "-3",
    "₹1,23,456.785",
    "\t8\xa0",
    "0",
]
_MONTHS = [
    "March-2024",
    " april-2024\xa0",
    "MAY-2024",
    "June-2024",
    "July-2024",
    "Mar-2024",
    "Total",
    None,
]
_SYSTEMS = [*SYSTEM_NAMES, "upi", "UPI ", ""]
_DATES = [
    "2023-05-04",
    "May 4, 2023",
    "4 JUN 2023",
    "\xa031 July 2023\n",
    "31 June 2023",
    "2023-5-4",
    "unknown",
    None,
]
_WORDS = [
    "Fake QR",
    "PHISHING",
    "number portability",
    "sim  swap",
    "refund (bogus)",
    "धोखाधड़ी",
    "a ring b",
    "🙂",
    "",
]
_START = datetime(2024, 1, 28, 2, 30)


def make_edge_case_feeds(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    def make_figures() -> tuple:
        return choice([None, 5, 5, 5, 6]), choice(_FIGURES), choice(_FIGURES)

    def make_timestamp(days: int) -> datetime:
        return _START + timedelta(days=rng.randrange(days))

    def make_headline() -> str | None:
        return choice([None, *[f"{choice(_WORDS)} {choice(_WORDS)}".strip()] * 8])

    def make_payment(payment_id: int) -> tuple:
        paid_at = choice([None, *[make_timestamp(70)] * 9])
        sender = (
            choice([*_SYSTEMS, None, "UPI", "UPI"]),
            choice([None, "", "a", "A", "b"]),
            choice([None, 1, 2, 3]),
        )
        return (
            payment_id,
            rng.randrange(3),
            paid_at,
            make_timestamp(100),
            *sender,
            choice(_FIGURES),
        )

    def make_revision(revision_id: int) -> tuple:
        key = rng.randrange(-1, 8), choice([None, *map(month, range(5))])
        return (
            revision_id,
            *key,
            make_timestamp(3),
            rng.random() < 0.25,
            *choice([(5, 1, 1), make_figures()]),
        )

    def make_article(article_id: int) -> tuple:
        url = choice([None, "", "/a", "/A", "/b", f"/{article_id}"])
        source = choice([None, "é" * 50, "x" * 51])
        return (
            article_id,
            make_headline(),
            choice(_DATES),
            url,
            source,
            choice([None, make_timestamp(2)]),
            choice([None, "phishing", "ring"]),
        )

    return {
        "monthly_figures": [
            (market, month(offset), *make_figures())
            for market in range(60)
            for offset in range(choice([1, 2, 5, 5, 16, 30]))
            if rng.random() < 0.9
        ],
        "system_figures": [
            (market, report_month, system, choice(_FIGURES), choice(_FIGURES))
            for market in range(50, 70)
            for report_month in [None, *map(month, range(8, 15))]
            for system in rng.sample(_SYSTEMS, rng.randrange(7))
        ],
        "monthly_revisions": add_duplicates([make_revision(i) for i in range(200)]),
        "payments": add_duplicates([make_payment(i) for i in range(500)]),
        "news_articles": [make_article(i) for i in range(200)],
        "known_events": [(month(3), "Fair"), (month(12), "")],
        "fraud_taxonomy": [
            (2**40, "late", ["fake qr", "PHISH"]),
            (-1, "ring", [None, "", " RING ", "Refund (Bogus)", "धोखा"]),
            (5, "ring", ["portability", "number"]),
            (6, "none", None),
            (7, "none", []),
        ],
        "sheet_rows": add_duplicates(_make_sheet_rows(rng)),
        "report_tables": add_duplicates(_make_report_tables(rng)),
        "workbook_files": [
            (name, 1, _START, content)
            for name, content in [
                ("PSI/PSI upi Monthly.xlsx", b"x"),
                ("upi/Monthly.xlsx", None),
                ("PAYMENTSYSTEM.XLSX", b""),
                ("a/psi.xlsx", b"xyz"),
            ]
        ],
    }


def _make_sheet_rows(rng: Random) -> list[tuple]:
    choice, rows = rng.choice, []
    for file_no in range(40):
        path = f"{choice('aZé')}{file_no}/{choice(['upi_Monthly.xlsx', 'x upi Monthly 2.xlsx', 'UPI_Monthly.xlsx'])}"
        body = [
            [
                choice(_MONTHS),
                *(choice(_NUMBERS) for _ in range(choice([1, *[3] * 30, 4]))),
            ]
            for _ in range(rng.randrange(7))
        ]
        header = MONTHLY_HEADER[: choice([3, 4, 4, 4])]
        rows += [
            (path, file_no % 4, 0, "Data", True, row_no, cells)
            for row_no, cells in enumerate([header, *body], 1)
        ]
        rows.append(
            (
                path,
                file_no % 4,
                1,
                "Notes",
                False,
                2,
                ["March-2020", "1", "1", "1", "1"],
            )
        )
    for file_no in range(50):
        path = f"{file_no}/{choice(['PSI1.XLSX', 'PSI1.xlsx', 'PAYMENTSYSTEM.XLSX', 'PAYMENTSYSTEM.xlsx', 'PSI.Xlsx'])}"
        sheet_names = [
            choice(["May 2024", "JUNE 2024", "july 2024", "May 2024 ", "Sheet1"]),
            "August 2024",
        ]
        active_index = choice([0, 0, 0, 1, None])
        for index, name in list(enumerate(sheet_names))[choice([0, 0, 0, 0, 1]) :]:
            for row_no in rng.sample(range(50, 66), rng.randrange(1, 10)):
                label = choice(["", " ", "\u2003", "x"]) + choice(
                    list(INDICATOR_LABELS)
                )
                cells = make_indicator_row(label, choice(_NUMBERS), choice(_NUMBERS))[
                    : choice([1, 6, 10, 10, 10])
                ]
                rows.append(
                    (
                        path,
                        file_no % 5,
                        index,
                        name,
                        index == active_index,
                        row_no,
                        cells,
                    )
                )
    return rows


def _make_report_tables(rng: Random) -> list[tuple]:
    choice = rng.choice
    cell_values = [
        *_NUMBERS,
        'say "no", twice',
        "two\r\nlines",
        "back\\slash\\",
        " padded ",
    ]

    def make_table() -> list | None:
        header = choice(
            [
                None,
                [],
                ["a", "a", None, ""],
                *[["\xa0MONTH", "Value", "Volume (Mn)", "volume 2"]] * 4,
            ]
        )
        body = [
            choice(
                [
                    None,
                    *[
                        [
                            choice(_MONTHS),
                            *(choice(cell_values) for _ in range(rng.randrange(5))),
                        ]
                    ]
                    * 6,
                ]
            )
            for _ in range(rng.randrange(4))
        ]
        return choice([None, [], *[[header, *body]] * 6])

    table_keys = list(product(("primary", "fallback", "x"), (None, 1, 2), (0, 300)))
    file_names = [
        "A b.pdf",
        "a_b.pdf",
        "x.pdf.pdf",
        "y.PDF",
        "É/z=1.pdf",
        *(f"{file_no}.pdf" for file_no in range(20)),
    ]
    return [
        (name, *key, make_table())
        for name in file_names
        for key in rng.sample(table_keys, choice([1, 3, 12]))
    ]
