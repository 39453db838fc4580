"""Small hand-made marketplace tables for tests, as the loader delivers them:
every column text, NULL for an empty field.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def minimal_tables() -> dict[str, list[tuple]]:
    """Customer c1 buys p1 from s1 twice in January 2018; both orders arrive on time."""
    return {
        "shop_orders": [
            ("o1", "c1", "delivered", "2018-01-05 10:00:00", "2018-01-05 11:00:00", "2018-01-06 10:00:00",
             "2018-01-10 14:00:00", "2018-01-15 00:00:00"),
            ("o2", "c1", "delivered", "2018-01-10 09:00:00", "2018-01-10 10:00:00", "2018-01-11 09:00:00",
             "2018-01-15 14:00:00", "2018-01-20 00:00:00"),
        ],
        "order_items": [
            ("o1", "1", "p1", "s1", "2018-01-08 10:00:00", "100.00", "10.00"),
            ("o2", "1", "p1", "s1", "2018-01-13 09:00:00", "150.00", "12.00"),
        ],
        "payments": [
            ("o1", "1", "credit_card", "1", "110.00"),
            ("o2", "1", "credit_card", "1", "162.00"),
        ],
        "reviews": [
            ("r1", "o1", "5", None, "muito bom", "2018-01-11 00:00:00", "2018-01-12 10:00:00"),
            ("r2", "o2", "4", None, None, "2018-01-16 00:00:00", "2018-01-17 10:00:00"),
        ],
        "customers": [("c1", "u1", "01001", "sao paulo", "SP")],
        "sellers": [("s1", "01001", "sao paulo", "SP")],
        "products": [("p1", "utilidades", "40", "300", "2", "500", "20", "10", "15")],
        "category_translation": [("utilidades", "housewares")],
    }
