"""Synthetic sales data for model tests, simulating customer acquisition, churn and product preferences."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.builders import make_line

PRODUCT_TYPES = (
    "TEA CUP",
    "GARDEN LANTERN",
    "WIND CHIME",
    "SOAP DISH",
    "LETTER RACK",
    "EGG TIMER",
    "PLANT POT",
    "BOOT JACK",
)
COLOURS = {"A": "RED", "B": "DUSK BLUE", "E": "GREEN", "K": "AMBER"}

_START_DATE = datetime(2023, 9, 1)
_NUM_DAYS = 627


def simulate_lines(num_customers: int = 600, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    lines = []
    for customer_id in range(1000, 1000 + num_customers):
        day = rng.uniform(0, _NUM_DAYS - 30)
        last_day = min(day + rng.expovariate(1 / 400), _NUM_DAYS)
        mean_gap_days = rng.lognormvariate(3.7, 0.7)
        max_quantity = rng.randint(1, 12)
        preferred_type = rng.randrange(len(PRODUCT_TYPES))
        country = rng.choice(["Aland", "Aland", "Borduria", None])
        while day < last_day:
            invoice_no = str(len(lines))
            invoice_date = _START_DATE + timedelta(
                days=int(day), minutes=rng.randint(480, 1020)
            )
            for _ in range(rng.randint(1, 7)):
                product_type = (
                    preferred_type
                    if rng.random() < 0.8
                    else rng.randrange(len(PRODUCT_TYPES))
                )
                model_no = min(rng.randrange(10), rng.randrange(10))
                colour_code = rng.choice(list(COLOURS))
                fields = {
                    "description": f"{COLOURS[colour_code]} {PRODUCT_TYPES[product_type]}",
                    "country": country,
                    "price": 1.5 + model_no,
                }
                stock_code = f"5{product_type}{model_no}{colour_code}"
                lines.append(
                    make_line(
                        invoice_no,
                        stock_code,
                        invoice_date,
                        quantity=rng.randint(1, max_quantity),
                        customer=customer_id,
                        **fields,
                    )
                )
            day += rng.expovariate(1 / mean_gap_days)
    return lines
