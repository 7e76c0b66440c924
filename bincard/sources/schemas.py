"""Declared schemas for all source tables."""

from pyspark.sql.types import StructType

SCHEMAS = {
    "part_movements": """
        slip_no bigint, ledger string, part_no string, cm string, warehouse string, move_ymd string,
        qty decimal(18,4), reject_flag string, posted_at timestamp_ntz""",
    "part_openings": """
        ym string, book string, part_no string, cm string, division string, warehouse string,
        opening_qty decimal(18,4), count_text string""",
    "part_master": """
        part_no string, cm string, status_code string, stop_ymd string,
        loc1 string, loc2 string, loc3 string, loc4 string, loc5 string, loc6 string, loc7 string,
        loc8 string, description string""",
    "part_units": "part_no string, unit string, start_ymd string, end_ymd string, version_flag string",
    "supplier_shares": """
        part_no string, division string, vendor_code string, vendor_abbr string, ratio decimal(18,4),
        start_ymd string, end_ymd string""",
    "models": "model_code string, model string, model_type string, status string",
    "stock_balance": """
        company string, ym string, site string, model string, opening_qty decimal(18,4),
        in_qty decimal(18,4), out_qty decimal(18,4), closing_qty decimal(18,4)""",
    "assortments": """
        company string, moved_at timestamp_ntz, direction string, model string, pallet_type string,
        pallet_no string, qty decimal(18,4)""",
    "delivery_headers": """
        invoice_no string, order_no string, company string, delivery_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "delivery_lines": """
        invoice_no string, order_no string, book string, model string, pallet_type string,
        qty decimal(18,4), allocated_qty decimal(18,4), picked_qty decimal(18,4),
        confirm_flag string, interface_flag string, updated_at timestamp_ntz""",
    "delivery_loads": "invoice_no string, order_no string, loaded_at timestamp_ntz",
    "transfers": """
        transfer_no string, from_site string, to_site string, transfer_status string,
        receive_status string, received_at timestamp_ntz,
        transfer_lines array<struct<model: string, pallet_type: string, qty: decimal(18,4)>>""",
    "standard_costs": "part_no string, cm string, unit_cost decimal(18,4)",
    "receipt_prices": """
        slip_no bigint, part_no string, cm string, unit_price decimal(18,4), priced_at timestamp_ntz""",
    "bill_of_materials": """
        parent_kind string, parent string, parent_cm string, part_no string, cm string, qty decimal(18,4),
        start_ymd string, end_ymd string""",
}

# If a part names source is configured, descriptions come from it instead of the part master.
PART_NAMES_TABLE = "part_names"
OPTIONAL_SCHEMAS = {PART_NAMES_TABLE: "part_no string, description string"}


def schema_differences(
    expected_schema: StructType, actual_schema: StructType
) -> list[str]:
    """Return one message per missing column, unexpected column or type mismatch.

    The comparison is case-insensitive and ignores column order.
    """
    expected = _types_by_name(expected_schema)
    actual = _types_by_name(actual_schema)
    differences = [
        f"column {name} is missing" for name in expected if name not in actual
    ]
    differences += [
        f"column {name} is not declared" for name in actual if name not in expected
    ]
    differences += [
        f"column {name} is {actual[name]}, not {expected_type}"
        for name, expected_type in expected.items()
        if actual.get(name, expected_type) != expected_type
    ]
    return differences


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {
        field.name.lower(): field.dataType.simpleString().lower() for field in schema
    }
