"""Generate small test feeds with a high rate of edge cases and invalid data.

All values are synthetic, including phone numbers and addresses. Low-cardinality keys and timestamps
produce ties, late-arriving rows, cycles and duplicate names. Each feed is skewed, with one hot key
holding about a third of its rows.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
STRING_TYPE = pa.string()

# Maps each column name to its data type and the values to sample from.
ColumnSpecs = Mapping[str, tuple[pa.DataType, Sequence]]


def _with_hot_key(values: Sequence) -> list:
    return [*values, *[values[0]] * (len(values) // 2), None]


def _decimals(*values: str) -> list[Decimal | None]:
    return [*map(Decimal, values), None]


_MONTH_STARTS = [
    datetime(2024 + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
    for month in range(9, 40, 3)
]
_TIMES = [
    *_MONTH_STARTS,
    *(timestamp - timedelta(microseconds=1) for timestamp in _MONTH_STARTS),
]
_FLAGS = [True, False, None]
_MOSTLY_FALSE_FLAGS = [False] * 8 + [True, None]
_WORDS = [
    "north",
    "North",
    " north ",
    "south",
    "",
    " ",
    "a,b",
    'say "hi"',
    "é",
    "\U0001f6d2",
    "Ａ",
    None,
]

_ACCOUNTS = _with_hot_key([f"A{number}" for number in range(24)] + ["", "a1", "A1 "])
_PRODUCTS = _with_hot_key(
    [f"P{number}" for number in range(14)] + ["", " ", "p1", "\t"]
)
_DEALS = [f"Deal {letter}" for letter in "abcdefghij"] + [
    " deal a ",
    "Deal a\t",
    "Straße",
    "",
    "  ",
    "x" * 70,
    None,
]
_TYPOS = [
    "Deal",
    "Deal ",
    "Deall a",
    "Dael a",
    "STRASSE",
    "q",
    "x" * 69,
    "x" * 71,
    "x" * 63 + "y" + "x" * 6,
]
_NUMBERS = ["1", "2", "3", "40", "599"] * 5 + [
    "0",
    "-2",
    "12.99",
    "-0.5",
    " 3 ",
    "+2",
    "1.2E+3",
    ".5",
    "5.",
    "46500",
]
_INVALID_NUMBERS = ["1,299", "NaN", "two", "", "1d", "0x10", "٣", "2147483648", None]
_POS_TIMESTAMPS = [
    timestamp.strftime("%d-%b-%Y %I.%M.%S %p") for timestamp in _TIMES
] * 2 + [
    "05-jan-2026 12.30.00 am",
    "06-JAN-2026 01.30.00 PM",
    "20-Dec-2024 09.00.00 AM",
    "01-Jan-2031 09.00.00 AM",
    "30-Feb-2026 10.15.00 AM",
    "14-Mar-2026 17.05.00 PM",
    " 5-Jan-2026 01.30.00 PM",
    "unknown",
    None,
]

_SALES_COLUMNS: ColumnSpecs = {
    "transaction_id": (
        STRING_TYPE,
        _with_hot_key([f"T{number}" for number in range(90)] + [""]),
    ),
    "opportunity_name": (STRING_TYPE, _with_hot_key(_DEALS + _TYPOS)),
    "product_id": (STRING_TYPE, [*_PRODUCTS, "unlisted"]),
    "store_id": (STRING_TYPE, _with_hot_key(["S1", "S2", "s1", ""])),
    **{
        name: (STRING_TYPE, _NUMBERS * 2 + _INVALID_NUMBERS)
        for name in ("quantity", "selling_price", "discount_amount")
    },
    "transaction_timestamp": (STRING_TYPE, _POS_TIMESTAMPS),
    "payment_mode": (
        STRING_TYPE,
        ["UPI", "Card", "Cash", "Net Banking", "cash", "Cheque", None],
    ),
    "sales_channel": (
        STRING_TYPE,
        ["Store", "Store", "Online", "online", "", 'Fair, "A"', None],
    ),
}
_ACCOUNT_COLUMNS: ColumnSpecs = {
    "id": (STRING_TYPE, _ACCOUNTS),
    "isdeleted": (pa.bool_(), _MOSTLY_FALSE_FLAGS),
    "name": (STRING_TYPE, _WORDS),
    "type": (STRING_TYPE, _WORDS),
    "parentid": (STRING_TYPE, [*_ACCOUNTS[1:27], "gone", None, None, None]),
    **{
        f"{address_type}{field}": (STRING_TYPE, _WORDS)
        for address_type in ("billing", "shipping")
        for field in ("street", "city", "state", "postalcode", "country")
    },
    "phone": (
        STRING_TYPE,
        [f"{prefix}{n}" for n in range(10) for prefix in ("+999 0", "999-0")]
        + ["n/a", "", None],
    ),
    "website": (
        STRING_TYPE,
        [f"{prefix}{n}.example" for n in range(12) for prefix in ("w", " W")]
        + ["99901", " ", None],
    ),
    "industry": (STRING_TYPE, _WORDS),
    "annualrevenue": (pa.decimal128(18, 2), _decimals("0", "-1", "125000.50")),
    "numberofemployees": (pa.int32(), [0, 7, 300, None]),
    "description": (STRING_TYPE, ["two\nlines", "long " * 400, None]),
    "lastmodifieddate": (TIMESTAMP_TYPE, _TIMES),
}
_OPPORTUNITY_COLUMNS: ColumnSpecs = {
    "id": (STRING_TYPE, _with_hot_key([f"O{number}" for number in range(26)] + [""])),
    "isdeleted": (pa.bool_(), _MOSTLY_FALSE_FLAGS),
    "accountid": (STRING_TYPE, [*_ACCOUNTS, "gone"]),
    "name": (STRING_TYPE, _DEALS),
    "description": (STRING_TYPE, _WORDS),
    "stagename": (
        STRING_TYPE,
        ["Prospecting", "Closed Won", "Closed Lost", "closed won", None],
    ),
    "amount": (
        pa.decimal128(18, 2),
        _decimals("0", "-5", "24999", "99999.99", "100000"),
    ),
    "probability": (pa.float64(), [0.0, 35.5, 100.0, -1.0, 100.5, float("nan"), None]),
    "closedate": (pa.date32(), [date(2026, 5, 5), None]),
    **{name: (STRING_TYPE, _WORDS) for name in ("type", "nextstep", "leadsource")},
    "isclosed": (pa.bool_(), [True, *_FLAGS]),
    "iswon": (pa.bool_(), _FLAGS),
    "forecastcategory": (STRING_TYPE, _WORDS),
    "ownerid": (STRING_TYPE, ["U1", "U2", None]),
    "createddate": (TIMESTAMP_TYPE, _TIMES),
    "lastmodifieddate": (TIMESTAMP_TYPE, _TIMES),
}
_PRODUCT_COLUMNS: ColumnSpecs = {
    "product_id": (STRING_TYPE, _PRODUCTS),
    "product_name": (
        STRING_TYPE,
        ["hi-fi TV", " élan  pack ", "o'neil 3D", "MUG"] * 3 + [" ", None],
    ),
    **{name: (STRING_TYPE, _WORDS) for name in ("category", "subcategory", "brand")},
    "unit_price": (
        pa.decimal128(18, 3),
        _decimals("0.004", "-1.005", "12.345", "5000", "5000.001", "10000.004"),
    ),
    "supplier_name": (STRING_TYPE, _WORDS),
    "is_active": (pa.bool_(), [True] * 8 + _FLAGS),
    "launch_date": (pa.date32(), [date(2024, 1, 1), date(2026, 1, 1)] * 5 + [None]),
    "updated_at": (TIMESTAMP_TYPE, _TIMES),
}
_INVENTORY_COLUMNS: ColumnSpecs = {
    "inventory_id": (pa.int64(), _with_hot_key([2**40, -1, *range(14)])),
    "product_id": (STRING_TYPE, _PRODUCTS),
    "store_id": (STRING_TYPE, ["S1", " ", None]),
    "stock_quantity": (pa.int32(), [-(2**31), -3, 0, 4, 5, 80, None]),
    "reorder_level": (pa.int32(), [5, 5, 5, 2**31 - 1, None]),
    "warehouse_location": (STRING_TYPE, _WORDS),
    "last_stock_update": (TIMESTAMP_TYPE, _TIMES),
}
_RECEIPTS = _with_hot_key([f"T{number}" for number in range(12)] + ["", "t1"])
_JOURNAL_COLUMNS: ColumnSpecs = {
    **_SALES_COLUMNS,
    "transaction_id": (STRING_TYPE, _RECEIPTS),
    "product_id": (STRING_TYPE, ["P1"] * 6 + ["p1", None]),
    "quantity": (
        STRING_TYPE,
        ["1", "3", "40", "0", "-0.5", "-1", "-1", "-2", "-2147483648", "two", None],
    ),
    "line_no": (pa.int64(), range(1, 5)),
    "original_transaction_id": (STRING_TYPE, _RECEIPTS),
    "original_line_no": (pa.int64(), [1, 1, 2, 3, 4, 9, None]),
}
_FILE_NAMES = [
    "_hidden.csv",
    ".dot.csv",
    "a b+c%20.csv",
    "sub/dir:1.csv",
    "packed.gz",
    "[x]*.csv",
    "é.csv",
    "Z.csv",
]


def write_edge_case_feeds(output_dir: Path, seed: int, scale: int = 1) -> str:
    """Write all feeds to ``output_dir`` as Parquet. A scale of 0 writes the schemas with no rows."""
    rng = random.Random(seed)
    arrival_columns: ColumnSpecs = {"received_at": (TIMESTAMP_TYPE, _TIMES)}

    def write_feed(name: str, columns: ColumnSpecs, rows: list[dict]) -> None:
        schema = pa.schema(
            [(column, data_type) for column, (data_type, _) in columns.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    transaction_columns: ColumnSpecs = {
        **_SALES_COLUMNS,
        "source_file": (STRING_TYPE, ["a.csv", "a.csv", "B.csv", "c.csv"]),
        **arrival_columns,
    }
    rows = _generate_rows(rng, transaction_columns, 500 * scale)
    redelivered_rows = [
        {**row, "received_at": rng.choice(_TIMES), "source_file": "again.csv"}
        for row in rows[::20]
    ]
    write_feed(
        "pos_transactions", transaction_columns, rows + rows[::15] + redelivered_rows
    )

    change_feeds = {
        "crm_accounts": _ACCOUNT_COLUMNS,
        "crm_opportunities": _OPPORTUNITY_COLUMNS,
        "product_catalog": _PRODUCT_COLUMNS,
        "inventory_updates": _INVENTORY_COLUMNS,
    }
    for name, columns in change_feeds.items():
        rows = _generate_rows(rng, columns, 150 * scale)
        rows += rows[::9]
        rng.shuffle(rows)
        rows = [
            {**row, "delivery_no": delivery_no, "received_at": rng.choice(_TIMES)}
            for delivery_no, row in enumerate(rows)
        ]
        write_feed(
            name,
            {**columns, "delivery_no": (pa.int64(), ()), **arrival_columns},
            rows + rows[::7] + rows[:1] * 20,
        )

    for name, columns, key in (
        ("crm_account_export", _ACCOUNT_COLUMNS, "id"),
        ("inventory_snapshot", _INVENTORY_COLUMNS, "inventory_id"),
    ):
        rows_by_key = {
            row[key]: row
            for row in _generate_rows(rng, columns, 30 * scale)
            if row[key] is not None
        }
        write_feed(name, columns, list(rows_by_key.values()))

    files = [
        {
            "file_name": name,
            "received_at": rng.choice(_MONTH_STARTS[6:9]),
            "content": _generate_csv(rng, file_index),
        }
        for file_index, name in enumerate(_FILE_NAMES if scale else [])
    ]
    write_feed(
        "pos_files",
        {
            "file_name": (STRING_TYPE, ()),
            **arrival_columns,
            "content": (STRING_TYPE, ()),
        },
        files,
    )

    rows = [
        {**row, "delivery_no": delivery_no}
        for delivery_no, row in enumerate(
            _generate_rows(rng, _JOURNAL_COLUMNS | arrival_columns, 150 * scale)
        )
    ]
    write_feed(
        "pos_journal",
        {**_JOURNAL_COLUMNS, "delivery_no": (pa.int64(), ()), **arrival_columns},
        rows + rows[::7],
    )
    return str(output_dir)


def _generate_rows(rng: random.Random, columns: ColumnSpecs, count: int) -> list[dict]:
    return [
        {name: rng.choice(values) for name, (_, values) in columns.items()}
        for _ in range(count)
    ]


def _generate_csv(rng: random.Random, file_index: int) -> str:
    """Generate the contents of a POS CSV file. File 0 is empty and file 1 has only a header."""
    if file_index == 0:
        return ""
    header = rng.sample(
        [*_SALES_COLUMNS, "Coupon Code", "till.no", "source_file", "it's `odd`", ""], 13
    )
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff", "\n \t\n"]))
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, 0, csv.QUOTE_ALL]),
    )
    writer.writerow([name.upper() for name in header] if file_index % 2 else header)
    for row in _generate_rows(rng, _SALES_COLUMNS, 0 if file_index == 1 else 12):
        fields = [row[name] if name in row else rng.choice(_WORDS) for name in header]
        writer.writerow(
            rng.choice(
                [fields] * 6 + [fields[:4], [*fields, ""], [*fields, "surplus"], header]
            )
        )
        buffer.write(rng.choice(["", "", "", "\n", "  \r\n"]))
    return buffer.getvalue().rstrip("\r\n") if file_index % 3 else buffer.getvalue()
