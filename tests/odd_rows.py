"""Synthetic edge-case rows for every input table. Malformed rows are intentional."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan

from tests.builders import make_line, make_message

EDGE_CASE_LINES = [
    # Boundary and out-of-range numeric values.
    *(
        make_line("odd1", f"7{n}", price=price)
        for n, price in enumerate([nan, inf, -inf, None, 0.0, -0.0, -1.0])
    ),
    *(
        make_line("odd2", f"7{n}", price=price)
        for n, price in enumerate([1.005, 0.001, 0.00004, 0.00495, 1234567.891])
    ),
    *(
        make_line("odd3", f"7{n}", quantity=quantity)
        for n, quantity in enumerate([None, 0, -(2**31), 2**31 - 1, 1 - 2**31])
    ),
    *(
        make_line("odd4", customer=customer_id)
        for customer_id in [
            nan,
            inf,
            None,
            2.0**31,
            2.0**31 - 0.5,
            -(2.0**31),
            -0.9,
            12.9,
        ]
    ),
    # Slightly malformed dates, and timestamps in a DST gap or overlap.
    *(
        make_line(f"odd5{n}", when=date_str)
        for n, date_str in enumerate(
            [
                None,
                "",
                "2/30/2024 9:00",
                "2/29/2023 9:00",
                "1/2/2024 24:00",
                "1/2/2024 9:5",
                "1/2/24 9:05",
            ]
            + [
                "001/2/2024 9:05",
                " 1/2/2024 9:05",
                "1/2/2024 9:05\n",
                "1/2/2024  9:05",
                "1/2/2024 9:05:00",
            ]
            + [
                "2/29/2024 0:00",
                "3/10/2024 2:30",
                "11/3/2024 1:30",
                "12/31/2024 23:59",
                "01/01/2025 00:00",
            ]
        )
    ),
    # A month followed by a gap, and a month whose only line is superseded by a later version.
    make_line("odd6", when="11/5/2022 9:00", customer=2),
    make_line("odd7", when="1/5/2023 9:00", customer=2),
    make_line("odd7", when="6/5/2023 9:00", customer=2),
    # Null keys, exact duplicates, and versions that differ only in string columns.
    *[make_line(None, None, customer=3, description=None, country=None)] * 3,
    *(
        make_line("odd8", customer=4, description=text)
        for text in [None, "b", "B", "", "\U0001f319", "～"]
    ),
    *(
        make_line("odd9", customer=4, country=country)
        for country in [None, "aland", " Aland", ""]
    ),
    make_line("odd10", customer=4, country=None),
    make_line("", "", customer=4, description="   "),
    *(
        make_line("odd11", code, customer=5)
        for code in ["post", "POSTX", "XBANK", "DBANK", " D", "M", "C1", "5_1", "5%1"]
    ),
    *(
        make_line(f"odd12{n}", "800", description=text)
        for n, text in enumerate([" é  mug ", "É MUG", "CUP", "CUP", None])
    ),
    make_line("odd13", "801", quantity=9000, price=99.0, description="\U0001f319" * 30),
    make_line("odd13", "802", quantity=9000, price=99.0, description="\U0001f319" * 31),
    # A customer whose line totals all round to 0.00 and who has the latest sale.
    make_line(
        "odd14", "803", "5/20/2025 8:00", price=0.001, customer=6, country="Nowhere"
    ),
    # Returns in the same minute as the sale, exceeding it, preceding it, and with a null stock code.
    make_line(None, "804", "3/1/2025 9:00", customer=7),
    make_line("odd15", "804", "3/1/2025 9:00", quantity=2, customer=7),
    make_line("Codd1", "804", "3/1/2025 9:00", quantity=-2, customer=7),
    make_line("Codd2", "804", "3/2/2025 0:01", quantity=-3, customer=7),
    make_line("Codd3", "804", "3/1/2025 8:59", quantity=-1, customer=7),
    make_line(None, None, "3/1/2025 9:00", quantity=-1, customer=3),
]

_NOON = datetime(2025, 6, 2, 12)
_TIMELY_LINES = [
    # Corrections that empty a month, change a customer's country, are stale, or are no-ops.
    make_line("odd6", when="5/25/2025 9:00", customer=2),
    make_line("odd14", "803", "6/20/2025 8:00", price=0.001, customer=6),
    make_line("odd10", when="5/13/2025 9:00", customer=4, country="Borduria"),
    make_line("odd7", when="6/4/2023 9:00", quantity=50, customer=2),
    make_line(None, None, customer=3, description=None, country=None),
    # Inactivity gaps of 30 and 31 minutes, and one spanning the hour skipped by DST.
    *(
        make_line(f"odd2{n}", when=_NOON + timedelta(minutes=n), customer=8)
        for n in [0, 30, 61]
    ),
    *(
        make_line(None, when=f"3/9/2025 {time_str}", customer=8)
        for time_str in ["1:50", "2:15", "3:10"]
    ),
    # Returns exactly one week after the sale, and one minute past that boundary.
    make_line("odd30", "805", _NOON, customer=9),
    *(
        make_line("Codd4", "805", _NOON + timedelta(minutes=n), quantity=-1, customer=9)
        for n in [-1, 0, 10080, 10081]
    ),
]

EDGE_CASE_MESSAGES = [
    *(make_message(message_id, line) for message_id, line in enumerate(_TIMELY_LINES)),
    *[
        make_message(
            100, make_line("odd31", when=_NOON), timedelta(hours=24), channel="web"
        )
    ]
    * 3,
    make_message(
        101,
        make_line("odd31", when=_NOON),
        timedelta(hours=24, milliseconds=1),
        channel="phone",
    ),
    make_message(
        102, make_line("odd32", when="12/24/2025 10:00"), sent_at=datetime(2025, 5, 13)
    ),
    make_message(104, make_line("odd34", when=_NOON), sent_at=datetime(1969, 12, 31)),
    *[make_message(103, make_line("odd33", when=None, price=nan), sent_at=_NOON)] * 2,
]

_EDGE_CASE_RECORDS = [
    '1,"2,3","say ""hi""",4,1/2/2024 9:05,.5,7.,さくら',
    '"1","2","","+4","","-0.50","007",""',
    ",,,,,,,",
    "#1, 2 ,back\\slash,-2147483648,never,1,2, Aland ",
    "1,2,3,2147483648,4,5,6,7",
    "1,2,3,1.5,4,5,6,7",
    "1,2,3,4,5,1d,6,7",
    '1,2,3,4,5,"1,000",6,7',
    "1,2,3,4,5,6,7",
    "1,2,3,4,5,6,7,8,",
    "   ",
    "\t",
    "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country",
    "INVOICE_NO,stock_code,description,quantity,invoice_date,unit_price,customer_id,country",
]

EDGE_CASE_TABLES = {
    "invoice_lines": EDGE_CASE_LINES,
    "invoice_feed": EDGE_CASE_MESSAGES,
    "invoice_csv_records": [
        {
            "record_id": record_id,
            "file_name": ["007", "a b/c=d%.csv", "_é*.csv", ""][record_id % 4],
            "raw_text": text,
        }
        for record_id, text in enumerate(_EDGE_CASE_RECORDS)
    ],
    "category_rules": [
        {
            "rule_id": -1,
            "match_kind": "contains",
            "match_text": "%",
            "category_name": "it's ${odd}",
        },
        {
            "rule_id": 2**40,
            "match_kind": "prefix",
            "match_text": "80",
            "category_name": "",
        },
        {
            "rule_id": 1,
            "match_kind": "Prefix",
            "match_text": "1",
            "category_name": "Unusable",
        },
    ],
    "segment_rules": [
        {"rule_id": -2, "score_code": "511\n", "segment_name": "Unusable"},
        {"rule_id": -1, "score_code": "511", "segment_name": None},
    ],
}
