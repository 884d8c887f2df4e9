"""Generate a small dataset covering every edge case that the table constraints allow.

All names, addresses, phone numbers and corrupted strings are synthetic. Values are sampled from
small pools, so ties, duplicate keys and orphaned references are common. The data is skewed: one
supplier, one order and one base invoice reference each account for about a third of the rows.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from orderloom.model import (
    EXTRACT_SCHEMA,
    FEED_COLUMNS,
    FEED_SCHEMA,
    TABLE_SPECS,
    UPDATE_SCHEMA,
)
from orderloom.sources.data_folder import TABLE_FILES
from tests.support import create_arrow_table

SCHEMAS = {
    "order_feed": FEED_SCHEMA,
    "feed_csv": EXTRACT_SCHEMA,
    "feed_updates": UPDATE_SCHEMA,
    **{f"po_{TABLE_FILES[spec.name]}": spec.schema() for spec in TABLE_SPECS},
    **{
        f"draft_{TABLE_FILES[spec.name]}": spec.schema("decimal(18,0)")
        for spec in TABLE_SPECS
    },
}

ORDER_REFS = [f"PO{number:010d}" for number in range(1, 61)]
MALFORMED_ORDER_REFS = [
    "PO7",
    "po0000000002",
    "PO00000000📦1",
    "PO00000000ｚ1",
    " PO000000003",
    "PO0000000001X",
]
NAMES = [
    "O'NEIL-TECH co.ltd 24X7",
    "Émile & Fils",
    "émile  & fils ",
    "(Zeta)\nWorks",
    "📦 Box",
    "ｚ Wide",
]
NAMES += ['A, "B"', "--", *(f"Firm {letter}" for letter in "ABCDEFGH")]
PHONES = [
    "s78.4 i266, 2o2 6OOO",
    "57841266,2026000",
    "4123350",
    ",2026000",
    "2026000,202,6001",
    "12345",
    "+230-555",
]
VALID_AMOUNT_STRINGS = [
    "1,2SO",
    "s,i00",
    "-12.5",
    "9,999.50",
    ".5",
    "5.",
    " 7 ",
    "25e-1",
    "1E3",
    ",",
    "0",
    "9999999999.4",
]
INVALID_AMOUNT_STRINGS = [
    "12x",
    "1 2",
    " ",
    "9999999999.5",
    "１２",
    "NaN",
    "5\n",
    "1E11",
]
VALID_DATE_STRINGS = [
    "03-JAN-2017",
    "3 january 2017",
    " 31.8.2017 ",
    "01/09/2017",
    "29-02-2016",
    "15_Jun_2017",
    "31-12-2016",
]
INVALID_DATE_STRINGS = [
    "29-02-2017",
    "2017-01-03",
    "03-JAN-17",
    "03012017",
    " ",
    "01-01-0000",
    "3-Sept-2017",
]
INVOICE_STATUSES = [
    "Paid",
    "PAID",
    "Pending",
    "pending",
    "Pending ",
    "Disputed",
    "",
    None,
]
DESCRIPTIONS = [
    "2 x copy paper",
    "2 X COPY PAPER ",
    "Laptop",
    'a "b", c\\d',
    "two\r\nlines",
    " ",
    "",
    None,
    "📦" * 200,
]
AMOUNTS = [
    100,
    100,
    100,
    250,
    5_000,
    5_000,
    10_000,
    0,
    -40,
    125_000,
    600_000,
    9_999_999_999,
    None,
]
DAYS = [
    date(2016, 12, 31) + timedelta(days)
    for days in (0, 1, 8, 16, 170, 182, 243, 244, 274, 275, 305, 335, 380)
]


def generate_input_rows(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    stored_tables = generator.stored_tables()
    return {
        "order_feed": [
            {"src_row": 3 * position} | row
            for position, row in enumerate(generator.feed(700))
        ],
        "feed_csv": generator.extract(400),
        "feed_updates": generator.updates(600),
        **{f"po_{name}": rows for name, rows in stored_tables.items()},
        **{
            f"draft_{name}": generator.draft(rows)
            for name, rows in stored_tables.items()
        },
    }


def write_input_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table to Parquet in random row order. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        pq.write_table(
            create_arrow_table(schema, Random(0).sample(rows, len(rows))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class _RandomDataGenerator(Random):
    def mostly(
        self, default: object, *alternatives: object, chance: float = 0.05
    ) -> object:
        return self.choice(alternatives) if self.random() < chance else default

    def skewed(self, values: list) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def order_ref(self) -> str:
        return self.mostly(self.skewed(ORDER_REFS), *MALFORMED_ORDER_REFS)

    def invoice_base(self, order_ref: str) -> str:
        base = self.mostly("INV_", "CRN_", "inv_", chance=0.1) + self.mostly(
            order_ref, *ORDER_REFS, chance=0.08
        )
        return self.mostly(base, "INV", "INV_", chance=0.02)

    def feed(self, n_rows: int) -> list[dict]:
        rows = [self.feed_row() for _ in range(n_rows)]
        duplicates = [
            {name: value or self.choice(["", None]) for name, value in row.items()}
            for row in rows[:30]
        ]
        return self.sample(rows + duplicates, n_rows + len(duplicates))

    def feed_row(self) -> dict:
        def sample_amount() -> str:
            return self.mostly(
                self.choice(VALID_AMOUNT_STRINGS), *INVALID_AMOUNT_STRINGS
            )

        def sample_date() -> str:
            return self.mostly(
                self.choice(VALID_DATE_STRINGS),
                "",
                None,
                *INVALID_DATE_STRINGS,
                chance=0.2,
            )

        order_ref = self.order_ref()
        name = self.skewed(NAMES)
        is_line = self.random() < 0.75
        line_suffix = self.mostly(
            f"-{self.randint(1, 12)}", "", "-", "-07", "-1a", "/1", "-1234567890"
        )
        payment_suffix = self.mostly(
            f".{self.randint(1, 3)}", "", ".", ".02", ".10", "-1", ".1b", chance=0.2
        )
        conflict_rate = 0.3 if name in NAMES[-2:] else 0
        return {
            "order_ref": self.mostly(
                order_ref + line_suffix if is_line else order_ref, "", None, chance=0.02
            ),
            "order_date": sample_date(),
            "supplier_name": self.mostly(name, "", None, " ", "n" * 51),
            "supp_contact_name": self.mostly(
                "Ann Lee", "", None, "é" * 51, chance=0.02
            ),
            "supp_address": self.mostly(
                "1, Port Road", "é" * 200, chance=conflict_rate
            ),
            "supp_contact_number": self.mostly(
                PHONES[NAMES.index(name) % len(PHONES)], ". ", None, chance=0.02
            ),
            "supp_email": self.mostly(
                "sales@firm.example",
                "",
                None,
                "Sales@firm.example",
                chance=conflict_rate,
            ),
            "order_total_amount": self.mostly(sample_amount(), "", None),
            "order_description": self.mostly(
                self.choice(DESCRIPTIONS), "d" * 201, chance=0.02
            ),
            "order_status": self.mostly(
                self.choice(["Open", "Closed", ""]), "Backordered", chance=0.02
            ),
            "order_line_amount": (
                sample_amount() if is_line else self.choice(["", None])
            ),
            "invoice_reference": self.mostly(
                self.invoice_base(order_ref) + payment_suffix, "", None, chance=0.15
            ),
            "invoice_date": sample_date(),
            "invoice_status": self.mostly(
                self.choice(INVOICE_STATUSES), "Partly paid", chance=0.02
            ),
            "invoice_hold_reason": self.mostly(
                None, "Price", "", "h" * 100, "h" * 101, chance=0.1
            ),
            "invoice_amount": self.mostly(sample_amount(), "", None),
            "invoice_description": self.choice(DESCRIPTIONS),
        }

    def extract(self, n_rows: int) -> list[dict]:
        def format_csv_field(value: str | None) -> str:
            text = (value or "").replace("\r\n", "\t")
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if "," in text or '"' in text else self.mostly(text, quoted)

        lines = [",".join(FEED_COLUMNS).upper()]
        for row in self.feed(n_rows):
            line = ",".join(map(format_csv_field, row.values()))
            lines.append(
                self.mostly(
                    line,
                    "",
                    None,
                    line[:40],
                    line + ",",
                    '"' + line,
                    line.replace('"', "", 1),
                )
            )
        return [
            {
                "line_no": line_no,
                "file_name": f"extract_{line_no // 100}.csv",
                "line_text": line,
            }
            for line_no, line in enumerate(lines, start=1)
        ]

    def updates(self, n_rows: int) -> list[dict]:
        rows = []
        for update_id, row in enumerate(self.feed(n_rows)):
            hours = self.choice([0, 1, 2, 3, 336, 337, 338, 700])
            changed_at = datetime(2018, 3, 1, tzinfo=UTC) + timedelta(
                hours=hours, microseconds=self.choice([0, 0, 1])
            )
            delay = timedelta(seconds=self.choice([-0.5, 4, 3600.9, 3601, 800_000]))
            rows.append(
                {
                    "update_id": update_id,
                    "changed_at": changed_at,
                    "received_at": changed_at + delay,
                }
                | row
            )
        return rows + self.choices(rows, k=n_rows // 5)

    def stored_tables(self) -> dict[str, list[dict]]:
        suppliers = [
            {
                "supplier_id": 2 * i + 1,
                "supplier_name": name,
                "contact_name": "Ann Lee",
                "address": "1, Port Road",
                "contact_number": self.mostly(f"55500{i:02d}", *PHONES, chance=0.5),
                "email": self.mostly(
                    None, "sales@firm.example", " Sales@firm.example", " ", chance=0.4
                ),
            }
            for i, name in enumerate([*NAMES[:11], NAMES[9], NAMES[7]])
        ]
        orders = [
            {
                "order_ref": order_ref,
                "supplier_id": self.mostly(
                    self.skewed(suppliers[:-1])["supplier_id"], 404
                ),
                "order_date": self.mostly(self.choice(DAYS), None, chance=0.1),
                "total_amount": self.choice(AMOUNTS),
                "ord_description": self.choice(DESCRIPTIONS),
                "ord_status": self.choice(["Open", "Closed", "On\nhold", None]),
            }
            for order_ref in ORDER_REFS[:40] + MALFORMED_ORDER_REFS
        ]
        lines, invoices = [], []
        for line_seq in range(1, 301):
            order_ref = self.order_ref()
            invoice_key = {
                "inv_seq": 2 * line_seq,
                "inv_reference": self.invoice_base(order_ref),
            }
            invoices.append(
                invoice_key
                | {
                    "inv_ref_pay": self.choice(
                        [None, -1, 0, 1, 1, 2, 3, 7, 10, self.randint(1, 10**12)]
                    ),
                    "inv_date": self.mostly(self.choice(DAYS), None, chance=0.1),
                    "inv_status": self.choice(INVOICE_STATUSES),
                    "inv_hold_reason": self.mostly(
                        None, "Price", "PRICE ", "Écart", " ", "", chance=0.4
                    ),
                    "inv_amount": self.choice(AMOUNTS),
                    "inv_description": self.choice(DESCRIPTIONS),
                }
            )
            shared_key = {
                name: invoices[self.randrange(min(line_seq, 3))][name]
                for name in invoice_key
            }
            edge_case_keys = (
                dict.fromkeys(invoice_key),
                invoice_key | {"inv_seq": None},
                invoice_key | {"inv_seq": 1},
                shared_key,
            )
            lines.append(
                {
                    "ord_line_seq": line_seq,
                    "order_ref": order_ref,
                    "order_ref_line_id": self.randint(1, 8),
                    "line_description": self.choice(DESCRIPTIONS),
                    "line_status": self.choice(
                        ["Open", "Closed", "cancelled", "Cancelled ", None]
                    ),
                    "line_amount": self.choice(AMOUNTS),
                }
                | self.mostly(invoice_key, *edge_case_keys, chance=0.3)
            )
        return {
            "suppliers": suppliers,
            "orders": orders,
            "lines": lines,
            "invoices": invoices,
        }

    def draft(self, stored_rows: list[dict]) -> list[dict]:
        def corrupt_value(name: str, value: object) -> object:
            if name.endswith("amount"):
                return self.choice([None, 7, 10**10, -(10**17)])
            if isinstance(value, str):
                return self.choice([None, "", " ", value + "x", "é" * 201])
            return self.choice([None, value + 1]) if isinstance(value, int) else None

        rows = [
            row
            for row in stored_rows
            for _ in range(self.mostly(1, 0, 2, 3, chance=0.15))
        ]
        rows = [
            {
                name: self.mostly(value, corrupt_value(name, value), chance=0.04)
                for name, value in row.items()
            }
            for row in rows
        ]
        return rows + rows[-1:] * (len(rows) // 2)
