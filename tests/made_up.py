"""Small synthetic source tables with deliberate data quality issues.

Codes have low cardinality to produce duplicate keys, tied quantities, and alias chains and cycles.
Every column that is nullable in its source contains occasional nulls.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_ITEMS = ["I1", "I2", "I3", "I4", "007", "i1", "\U0001f600", "\uff5e"]
_SKUS = ["W1", "W1", "W2", "WO", "W0"]
_LOTS = [None, None, "L1", "L1", "L2", "INIT-0001"]
_RARE_LOTS = [
    "L11",
    "LL1",
    "1",
    "l1",
    "Lé",
    "L\U0001f600",
    "n/a",
    'a,"b"\\',
    "x\r\ny",
    "9" * 300,
    "9" * 299 + "8",
]
_DEPOTS = ["100", "100", "150", "150", "200", "400", "400", "300", "500"]
_LOCATIONS = ["STOCK", "STOCK", "STOCK", "NDISP", "DEF", "DES", "RETOUR", "UNMAPPED"]
_QUALITIES = ["STD", "STD", "STD", "CAT", "RET", "BLO", "DEF", "XXX", "std"]
_PADDING = [" ", "\t", "\r\n", "\u00a0", "\u3000", "\x1d", "\u200b"]
_QUANTITIES = [1, 1, 2, 2, 3, 5, 5, 8, 0, -2, "0.5", "2.75"]
_QUANTITY_TEXTS = [
    "1",
    "2",
    " 2.000000 ",
    "+3",
    "3E+00",
    ".5",
    "-1.",
    "1,5",
    "NaN",
    "5d",
    "1e12",
    "0.0000005",
    None,
]

# Two items that share an alias and have a guaranteed surplus, so there is always plenty of stock to withdraw.
_OVERSTOCKED_LOTS = [None, 'a,"b"\\', "x\r\ny"]
_OVERSTOCKED_POSITIONS = [
    (item, "100", "STOCK", lot) for item in ("P1", "P2") for lot in _OVERSTOCKED_LOTS
]
_OVERSTOCKED_HOLDINGS = [
    ("ACT", "S1", "020", "WP", "STD", lot) for lot in _OVERSTOCKED_LOTS
]


class _RandomDataGenerator(random.Random):
    def code(self, codes):
        """Return a random code, occasionally padded or replaced with null or a placeholder."""
        code, draw = self.choice(codes), self.random()
        if code is None or draw < 0.04:
            return self.choice([None, None, "", " ", "N/A", "None", "nan"])
        return (
            code + self.choice(_PADDING)
            if draw < 0.10
            else self.choice(_PADDING) + code if draw < 0.13 else code
        )

    def lot(self):
        return self.code(_RARE_LOTS if self.random() < 0.25 else _LOTS)

    def quantity(self):
        return None if self.random() < 0.05 else self.choice(_QUANTITIES)

    def position(self):
        return self.code(_ITEMS), self.code(_DEPOTS), self.code(_LOCATIONS), self.lot()

    def holding(self):
        scope = (
            self.code(["ACT"] * 9 + ["OTH"]),
            self.code(["S1", "S2"]),
            self.code(["020", "200"] * 5 + ["20"]),
        )
        return (
            *scope,
            self.code([*_SKUS, "W00000000", "007", "\uff5e"]),
            self.code(_QUALITIES),
            self.lot(),
        )

    def time(self):
        return START_TIME + timedelta(
            minutes=30 * self.randrange(150), microseconds=self.choice([0, 0, 0, 1])
        )

    def redelivered(self, rows):
        """Return the rows in random order, with some duplicated to simulate redelivery."""
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all ten source tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    positions = _OVERSTOCKED_POSITIONS * 3 + [rng.position() for _ in range(500)]
    holdings = _OVERSTOCKED_HOLDINGS + [rng.holding() for _ in range(200)]
    max_quantity_row = ("I1", "500", "STOCK", "L9", "999999999999.999999")
    item_types = [
        (rng.code(_ITEMS), rng.code(["A01", "A01", "A06", "Z90"])) for _ in range(14)
    ]
    movements = _generate_movements(rng, holdings)
    return {
        "erp_location": rng.redelivered(
            [(*position, rng.quantity()) for position in positions]
            + [max_quantity_row] * 2
        ),
        "erp_alias": _generate_aliases(rng),
        "erp_item": [("P1", "A01"), ("P2", "A01"), *item_types],
        "erp_po": [(rng.code(["150", "150", "100"]), rng.lot()) for _ in range(20)],
        "wms_unit": rng.redelivered(
            [(*holding, rng.quantity()) for holding in holdings]
        ),
        "erp_snapshot": _generate_archive(
            rng, [_generate_archived_position(rng) for _ in range(120)], missing_day=5
        ),
        "wms_snapshot": _generate_archive(
            rng, [_generate_archived_holding(rng) for _ in range(30)], missing_day=2
        ),
        "wms_movement": rng.redelivered(movements),
        "erp_change": rng.redelivered(_generate_changes(rng, positions, movements)),
        "erp_upload": _generate_uploads(rng, positions),
    }


def _generate_aliases(rng):
    shared_aliases = [
        ("I1", "W1"),
        ("I2", "W1"),
        ("I3", "W00000000"),
        ("P1", "WP"),
        ("P2", "WP"),
    ]
    cycles = [("A", "B"), ("B", "A"), ("C", "A"), ("D", "D")]
    links = (
        shared_aliases
        + cycles
        + [(rng.code(_ITEMS), rng.code(_SKUS + _ITEMS[:2])) for _ in range(8)]
    )
    noise_rows = [
        (item, rng.choice([2, 3, None]), rng.choice(["EAN", "WMS ", None]), "X")
        for item in _ITEMS
    ]
    return rng.redelivered(
        [(item, 3, "WMS", alias) for item, alias in links] + noise_rows
    )


def _generate_archived_position(rng):
    item, depot, location, lot = rng.position()
    return (item, rng.code(["A01", "A06"]), depot, location, lot), rng.code(
        [*_SKUS, None]
    )


def _generate_archived_holding(rng):
    return (rng.code(_SKUS), rng.code(_QUALITIES)), rng.lot()


def _generate_archive(rng, stock, missing_day):
    """Generate nightly snapshots with mostly unchanged quantities. Quantity is the second-to-last column."""
    quantities = [rng.choice(_QUANTITY_TEXTS) for _ in stock]
    rows = []
    for day in sorted({1, 2, 3, 5, 6, 7, 10, 11} - {missing_day}):
        quantities = [
            qty if rng.random() < 0.85 else rng.choice(_QUANTITY_TEXTS)
            for qty in quantities
        ]
        sample_fraction = 0.5 if day == 3 else 0.93
        snapshot_date = date.min if day == 1 else date(2025, 2, day)
        snapshot_rows = [
            (snapshot_date, *head, qty, tail)
            for (head, tail), qty in zip(stock, quantities)
        ]
        rows += [row for row in snapshot_rows if rng.random() < sample_fraction]
    return rng.sample(rows, len(rows)) + rows[:3]


def _generate_movements(rng, holdings):
    moved_holdings = holdings[:25] + [rng.holding() for _ in range(10)]
    delays = [
        timedelta(0),
        timedelta(minutes=-1),
        timedelta(hours=6),
        timedelta(hours=6, microseconds=1),
    ]
    return [
        (
            movement_id,
            event_time,
            event_time + rng.choice(delays),
            *rng.choice(moved_holdings),
            rng.choice([-9, -4, "-0.5", 0, 3, 8, None]),
        )
        for movement_id, event_time in enumerate(rng.time() for _ in range(300))
    ]


def _generate_changes(rng, positions, movements):
    changed_positions = positions[:60] + [rng.position() for _ in range(20)]
    lags = [
        timedelta(minutes=5),
        timedelta(hours=1),
        timedelta(hours=-1),
        timedelta(hours=1, microseconds=1),
    ]
    changes = []
    for change_id in range(400):
        movement_id, _, logged_at, *_ = rng.choice(movements)
        changed_at = logged_at + rng.choice([*lags, timedelta(days=2)])
        posted_movement_id = rng.choice([movement_id] * 8 + [None, 10**9])
        changes.append(
            (
                change_id,
                changed_at,
                rng.choice("IUUDd"),
                *rng.choice(changed_positions),
                rng.quantity(),
                posted_movement_id,
            )
        )
    return changes


def _generate_uploads(rng, positions):
    lines = [
        None,
        "",
        " \t",
        "CONO,WHLO,ITNO,WHSL,BANO,STQI,STAG,BREM,RSCD",
        "100;100;I1",
        '100,1,I,S,,1,2,a"b,X',
    ]
    for _ in range(200):
        item, depot, location, lot = rng.choice([*positions[12:30], rng.position()])
        units = rng.choice(
            [0, 1, 1, 1, 2, 3, 7, " 02", "-1", "1.0", "9" * 12, "9" * 13]
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        )
        writer.writerow(
            [
                rng.code(["100"]),
                depot,
                item,
                location,
                lot,
                units,
                2,
                'said "no", twice',
                "X01",
            ]
        )
        lines.append(buffer.getvalue())
    files = [(f"file{i}.csv", START_TIME + timedelta(days=i % 2)) for i in range(4)]
    return [(line_id, *rng.choice(files), line) for line_id, line in enumerate(lines)]
