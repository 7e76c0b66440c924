"""Generate small synthetic source tables with deliberately dirty data.

Values are sampled from short lists, so key collisions, tied quantities, zero balances and boundary
timestamps occur far more often than in real data.
"""

import random
from datetime import datetime, timedelta

PARTS = (
    [f"HK{i}7-1" for i in range(6)]
    + [f"P{i}" for i in range(18)]
    + ["O'R%_", "ｚ7-😀", "𝒜7-é", "p1", ""]
)
CMS = ["A", "A", "A", "B", "", "😀"]
WAREHOUSES = [
    "W1",
    "W1",
    "W2",
    "W3",
    "QC",
    "WA",
    "WB",
    "WC",
    "WD",
    "WE",
    "XX",
    "w1",
    "",
]
MONTHS = ["202401", "202402", "202403", "202403"] * 4 + [
    "202312",
    "202404",
    "202413",
    "",
]
INVALID_DATES = [
    "20240230",
    "2024031",
    "202403",
    "20240300",
    "2024-03-05",
    "202403055",
    "2024030A",
    "00000000",
    "99999999",
]
INVALID_DATES += [
    "",
    "00010101",
    "15821010",
    "２０２４０３０５",
    "20240305\n",
    "2024022",
]
VALIDITY_BOUNDS = [
    "",
    "20231201",
    "20240101",
    "20240227",
    "20240301",
    "20240302",
    "2024031",
    "20240320",
    "20240321",
    "99999999",
]
COUNTS = [
    "3",
    "5",
    " 12 ",
    "\t7\n",
    "1,234.5",
    "1e3",
    "-2.5E-2",
    "1e999",
    "12 pcs",
    "inf",
    "NaN",
    "１２",
    "",
    ".5",
    "7.",
    ".",
]
COUNTS += [
    "+4",
    "-0.00005",
    "1,,2",
    ",5",
    "1.2,3",
    "2147483648",
    "-2147483648",
    "9" * 24,
    "9" * 25,
    "1d",
    "0x1F",
    "+-1",
]
MODELS = [f"M{i}" for i in range(14)] + ["ｚ", "𝒜", "m1", ""]
TYPES = ["F01X", "F01X", "F01X", "F01Y", "F02", "😀é1x", "AB", "PACKING", "SPECIAL", ""]
PALLETS = [
    "7",
    "007",
    "0",
    "+42",
    "-5",
    "12.0",
    "T77",
    "3000000000",
    "2147483647",
    "-2147483648",
    "-0",
    "\t9",
    "",
]
SITES = ["HQ", "HQ", "DC", "R1", "R2", "hq", ""] + [f"D{i}" for i in range(25)]
HOURS = [0, 0, 1, 2, 2.5, 3, 3 + 1e-9, 12, 24 - 1e-9]
EDGE_CASE_TIMESTAMPS = [datetime(1, 1, 8), datetime(1582, 10, 10), datetime.max]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def one_of(*values):
        return lambda: rng.choice(values)

    def make_rows(
        count: int, required: tuple[str, ...] = (), **generators
    ) -> list[dict]:
        rows = [
            {
                name: add_noise(gen(), name in required)
                for name, gen in generators.items()
            }
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 10)
        rng.shuffle(rows)
        return rows

    def add_noise(value, is_required: bool):
        sample = rng.random()
        if sample < 0.04 and not is_required:
            return None
        if isinstance(value, str) and sample > 0.8:
            return rng.choice([f"{value}  ", f"{value} ", f" {value}"])
        return value

    def random_date() -> datetime:
        boundary_date = datetime(
            2024, *rng.choice([(1, 1), (2, 1), (3, 1), (3, 10), (3, 20), (4, 1)])
        )
        uniform_date = datetime(2023, 12, 28) + timedelta(rng.randrange(100))
        return (
            boundary_date + timedelta(rng.randint(-1, 1))
            if rng.random() < 0.5
            else uniform_date
        )

    def random_timestamp() -> datetime:
        if rng.random() < 0.004:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        return random_date() + timedelta(hours=rng.choice(HOURS))

    def random_booking_date() -> str:
        return (
            rng.choice(INVALID_DATES)
            if rng.random() < 0.06
            else f"{random_date():%Y%m%d}"
        )

    def random_quantity():
        outlier = rng.choice([0.5, 12.3456, 400, 3_000_000_000, -2_147_483_648])
        return (
            outlier
            if rng.random() < 0.03
            else rng.choice([-2, -1, 0, 1, 1, 2, 2, 3, 3, 5])
        )

    def make_transfer_lines() -> list:
        lines = make_rows(
            rng.randrange(4),
            model=one_of(*MODELS),
            pallet_type=pallet_type,
            qty=random_quantity,
        )
        return [line if rng.random() < 0.9 else None for line in lines]

    def make_bom_lines(count: int, parent_kind: str, parent_generator) -> list[dict]:
        return make_rows(
            count,
            parent_kind=one_of(*[parent_kind] * 20, parent_kind.lower()),
            parent=parent_generator,
            parent_cm=one_of("A", "A", ""),
            part_no=part,
            cm=one_of("A", "A", ""),
            qty=one_of(-1, 0, 0.0001, 0.3333, 0.5, 1, 1, 1, 2, 3),
            start_ymd=start_ymd,
            end_ymd=one_of(*VALIDITY_BOUNDS, *["99999999"] * 20),
        )

    price = one_of(-1, 0, 0.0001, 1.5, 2.3333, 70)
    priced_at = one_of(datetime(2024, 3, 1), datetime(2024, 5, 1))
    part = one_of(*PARTS)
    cm = one_of(*CMS)
    warehouse = one_of(*WAREHOUSES)
    model = one_of(*MODELS)
    division = one_of("D1", "D1", "D2", "")
    company = one_of("MAIN", "MAIN", "MAIN", "MAIN", "OTHER", "main")
    start_ymd = one_of(*VALIDITY_BOUNDS[:-1])
    end_ymd = one_of(*VALIDITY_BOUNDS, *["99999999"] * 6)
    pallet_type = one_of("WOOD", "STEEL")
    delivery_key = {
        "invoice_no": one_of(
            *(f"{prefix}{i}" for prefix in "ELe" for i in range(7)), ""
        ),
        "order_no": one_of(*"1234", ""),
    }
    return {
        "part_movements": make_rows(
            2500,
            ("ledger", "posted_at"),
            slip_no=lambda: rng.randrange(150),
            ledger=one_of(*["ISSUE"] * 10, *["RECEIPT"] * 7, "EXTRA", "EXTRA", "issue"),
            part_no=part,
            cm=cm,
            warehouse=warehouse,
            move_ymd=random_booking_date,
            qty=random_quantity,
            reject_flag=one_of("R", "r", "", None),
            posted_at=random_timestamp,
        ),
        "part_openings": make_rows(
            1200,
            ("book",),
            ym=one_of(*MONTHS),
            book=one_of(*["TOTAL"] * 4, *["WAREHOUSE"] * 5, "REJECT", "total"),
            part_no=part,
            cm=cm,
            division=division,
            warehouse=warehouse,
            opening_qty=random_quantity,
            count_text=one_of(*COUNTS),
        ),
        "part_master": make_rows(
            90,
            part_no=part,
            cm=cm,
            status_code=one_of(*"012333", ""),
            stop_ymd=one_of(*VALIDITY_BOUNDS),
            description=one_of("it's", "a\tb\n", "ボルト", ""),
            **{f"loc{i}": one_of(f"R{i}", "") for i in range(1, 9)},
        ),
        "part_units": make_rows(
            110,
            part_no=part,
            unit=one_of("PC", "KG"),
            start_ymd=start_ymd,
            end_ymd=end_ymd,
            version_flag=one_of(*"1112", ""),
        ),
        "supplier_shares": make_rows(
            300,
            part_no=part,
            division=division,
            vendor_code=one_of("1017", "204", "31", "9", ""),
            vendor_abbr=one_of("ACME", "Acme", "ｚ", "𝒜"),
            ratio=one_of(0, -10, 33.3333, 50, 50, 50, 100),
            start_ymd=start_ymd,
            end_ymd=end_ymd,
        ),
        "models": make_rows(
            70,
            model_code=one_of(*"abc"),
            model=model,
            model_type=one_of(*TYPES),
            status=one_of(*["ACTIVE"] * 5, "RETIRED"),
        ),
        "stock_balance": make_rows(
            250,
            company=company,
            ym=one_of(*MONTHS),
            site=one_of(*SITES[:4]),
            model=model,
            **dict.fromkeys(
                ["opening_qty", "in_qty", "out_qty", "closing_qty"], random_quantity
            ),
        ),
        "assortments": make_rows(
            900,
            company=company,
            moved_at=random_timestamp,
            direction=one_of("IN", "IN", "OUT", "OUT", "in"),
            model=model,
            pallet_type=pallet_type,
            pallet_no=one_of(*PALLETS),
            qty=random_quantity,
        ),
        "delivery_headers": make_rows(
            170,
            **delivery_key,
            company=company,
            delivery_at=random_timestamp,
            updated_at=random_timestamp,
        ),
        "delivery_lines": make_rows(
            1100,
            ("book",),
            **delivery_key,
            book=one_of(*["ITEM"] * 5, *["DETAIL"] * 4, "item"),
            model=model,
            pallet_type=pallet_type,
            **dict.fromkeys(["qty", "allocated_qty", "picked_qty"], random_quantity),
            confirm_flag=one_of(*"FFFN"),
            interface_flag=one_of(*"FFUN"),
            updated_at=random_timestamp,
        ),
        "delivery_loads": make_rows(200, **delivery_key, loaded_at=random_timestamp)
        + make_rows(
            150,
            invoice_no=one_of("E1"),
            order_no=one_of("1", "2"),
            loaded_at=random_timestamp,
        ),
        "transfers": make_rows(
            130,
            transfer_no=lambda: f"T{rng.randrange(100)}",
            from_site=one_of(*SITES),
            to_site=one_of(*SITES),
            transfer_status=one_of(*["Transfered"] * 6, "Transferred"),
            receive_status=one_of(*["Received"] * 6, "Open"),
            received_at=random_timestamp,
            transfer_lines=make_transfer_lines,
        ),
        "standard_costs": make_rows(110, part_no=part, cm=cm, unit_cost=price),
        "receipt_prices": make_rows(
            6000,
            slip_no=lambda: rng.randrange(150),
            part_no=part,
            cm=cm,
            unit_price=price,
            priced_at=priced_at,
        ),
        "bill_of_materials": make_bom_lines(70, "MODEL", model)
        + make_bom_lines(190, "PART", part),
    }
