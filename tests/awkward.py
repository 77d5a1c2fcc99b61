"""Small synthetic input tables covering the edge cases that the data contracts allow.

The data is heavily skewed: one stock position, day, store, purchase order and duplicated row each account for a large
share of their table. Ids are negative, very large and out of date order, timestamps tie, and every nullable column
contains some nulls.
"""

import random

from tests.support import day, make_timestamp, write_inputs

NAMES = [
    "Pá",
    "  CABO-fino azul ",
    "NA",
    "",
    " ",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf",
    "📦 caixa",
    "x" * 40_000,
]
CATEGORIES = ["Ótica", "Ótica ", "óTICA", "Jardim", "Ab", ""]
CURVES = ["A", "A", "B", "C", "B ", "a", "D", ""]
SKUS = [1, 2, 3, 4, 5, 6, 7, 12345, -3, 9_000_000_000]
WAREHOUSES = [1, 2, 3, 99]
STORES = [1, 2, 3, 4, 5, 77]
BUSY_DAY = 40


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def maybe(self, value):
        return None if self.random.random() < 0.07 else value

    def pick(self, values):
        """Return the first value with probability 1/3, otherwise a uniformly chosen value."""
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def between(self, low, high):
        return self.random.randint(low, high)

    def day_number(self):
        return self.pick(
            [
                BUSY_DAY,
                self.between(-8, 45),
                self.between(325, 372),
                self.between(1, 365),
            ]
        )

    def quantity(self, high):
        return self.maybe(
            self.random.choice(
                [0, -4, *(self.between(1, high) for _ in range(12)), 2, 4, 6, 10 * high]
            )
        )

    def ids(self, count):
        ids = [
            *range(-20, count - 60),
            *(self.between(2**40, 2**62) for _ in range(40)),
        ]
        self.random.shuffle(ids)
        return ids

    def with_copies(self, rows):
        rows_with_duplicates = [
            *rows,
            *self.random.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 2),
        ]
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def purchase(self):
        order_day = self.day_number()
        ordered_qty = self.quantity(30)
        return (
            self.maybe(self.pick([1, 2, 3, 4, 50])),
            self.pick(SKUS),
            self.pick(WAREHOUSES),
            day(order_day),
            self.maybe(day(order_day + self.between(-2, 20))),
            self.maybe(day(order_day + self.between(-3, 30))),
            ordered_qty,
            self.pick([ordered_qty, self.quantity(30)]),
        )

    def sale(self, order_id):
        order_day = self.day_number()
        recorded_at = make_timestamp(
            order_day + self.pick([0, 0, 0, -1, 2, 3, 20]),
            minutes=15 * self.between(0, 30),
        )
        return (
            order_id,
            self.pick(SKUS),
            self.maybe(self.pick(STORES)),
            self.pick(WAREHOUSES),
            day(order_day),
            self.quantity(12),
            self.maybe(day(order_day + self.between(-1, 5))),
            recorded_at.replace(microsecond=self.pick([0, 0, 1])),
        )

    def report(self, event_id, sales):
        order_id, _, _, _, order_date, *_ = self.pick(sales)
        ship_day = (order_date - day(0)).days + self.between(-1, 2)
        return (
            event_id,
            order_id if self.random.random() < 0.97 else -5000 - self.between(0, 9),
            self.maybe(self.pick([1, 2, 3, 99])),
            self.maybe(day(ship_day)),
            self.maybe(self.maybe(day(ship_day + self.between(-1, 9)))),
            self.maybe(
                self.random.choice(
                    [
                        -1.0,
                        0.0,
                        100.0,
                        200.0,
                        399.9,
                        799.0,
                        self.between(200, 9000) / 10,
                    ]
                )
            ),
            make_timestamp(ship_day + self.between(0, 7), hours=self.pick([0, 23])),
        )

    def change(self, change_id, purchases):
        po_id, *fields = self.pick(purchases)
        operation = self.pick(["update", "update", "insert", "delete"])
        fields = self.pick(
            [
                fields,
                [self.maybe(field) for field in self.purchase()],
                [*fields[:5], None, 9, None],
            ]
        )
        changed_at = make_timestamp(
            375 + self.between(0, 2), minutes=20 * self.between(0, 5)
        )
        po_id = po_id if self.random.random() < 0.9 else -900 - self.between(0, 5)
        return (
            change_id,
            operation,
            changed_at,
            po_id,
            *([] if operation == "delete" or change_id % 31 == 0 else fields),
        )

    def masters(self):
        maybe, choice = self.maybe, self.random.choice
        costs = [1.005, 2.675, 0.0, None, 499.99, 0.125, 10.0, 33.333, 7.5]
        weights = [25.0, 0.0125, -2.0, None, 300.0, 0.0, 12.34, 90.5, 1.0]
        catalog_skus = [*SKUS[:-2], 500]
        supplier_ids = [1, 1, 2, 3, 4, 50, None, 5, 2]
        return {
            "suppliers": [
                (supplier_id, choice(NAMES), maybe("Sul"), score, lead_time)
                for supplier_id, (score, lead_time) in enumerate(
                    [(0.9, 6), (0.5, 365), (None, None), (0.7, 0), (0.8, 2**40)], 1
                )
            ],
            "products": [
                (sku_id, maybe(name), maybe(choice(CATEGORIES)), *fields)
                for sku_id, name, *fields in zip(
                    catalog_skus,
                    NAMES[1:],
                    supplier_ids,
                    costs,
                    weights,
                    [*CURVES, None],
                )
            ],
            "warehouses": [
                (1, "Norte", "Sul", 4000),
                (2, " ", None, None),
                (3, NAMES[5], "", 0),
                (4, None, "Sul", 900),
            ],
            "stores": [
                (store_id, NAMES[store_id], choice(["Sul", "sul ", None]), warehouse_id)
                for store_id, warehouse_id in enumerate([1, 1, 2, None, 99, 3], 1)
            ],
            "carriers": [
                (1, "Veloz", 0.9),
                (2, NAMES[6], None),
                (3, None, 0.5),
                (4, "", 0.7),
            ],
        }


def write_edge_case_tables(output_dir, seed=7):
    """Write the edge-case tables to ``output_dir`` and return its path."""
    gen = _EdgeCaseGenerator(seed)
    purchases = [(po_id, *gen.purchase()) for po_id in gen.ids(450)]
    sales = [gen.sale(order_id) for order_id in gen.ids(1500)]
    count_keys = {
        (gen.pick([*SKUS, 500]), gen.pick(WAREHOUSES), day(gen.day_number()))
        for _ in range(900)
    }
    positions = [
        (sku_id, warehouse_id)
        for sku_id in [*SKUS[:-1], 500]
        for warehouse_id in WAREHOUSES[:3]
    ]
    return write_inputs(
        output_dir,
        **gen.masters(),
        opening_stock=[(*position, gen.quantity(120)) for position in positions],
        purchase_orders=gen.with_copies(
            [*purchases, (-800, 1, 600, 1, day(-30), None, None, None, None)]
        ),
        sales_orders=gen.with_copies(
            [*sales, (-800, 601, None, 2, day(400), None, None, make_timestamp(400))]
        ),
        count_observations=gen.with_copies(
            [
                (*key, gen.quantity(60), make_timestamp(370))
                for key in sorted(count_keys)
            ]
        ),
        delivery_events=gen.with_copies(
            [gen.report(event_id, sales) for event_id in gen.ids(2500)]
        ),
        po_changes=gen.with_copies(
            [gen.change(change_id, purchases) for change_id in gen.ids(400)]
        ),
        store_lanes=gen.with_copies(
            [
                (store_id, warehouse_id, gen.maybe(50.0 * gen.between(-1, 9)))
                for store_id in STORES[1:]
                for warehouse_id in [*WAREHOUSES, 4]
            ]
        ),
        supplier_costs=[
            (1, 300.0, 5.0, 0.2),
            (2, 0.0, 0.0, 0.3),
            (3, None, -1.0, -1.0),
            (60, 150.0, 4.0, None),
        ],
    )
