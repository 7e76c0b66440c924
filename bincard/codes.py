"""Key columns and code values used by the source systems."""

# A part is keyed by its number and an opaque secondary key; a delivery by its invoice and order.
PART_KEY = ("part_no", "cm")
LOCATION_KEY = (*PART_KEY, "warehouse")
DELIVERY_KEY = ("invoice_no", "order_no")

# Ledgers in part_movements. EXTRA is a second issue ledger that only affects per-warehouse balances.
RECEIPT = "RECEIPT"
ISSUE = "ISSUE"
EXTRA = "EXTRA"
STOCK_LEDGERS = (RECEIPT, ISSUE)
REJECT_FLAG = "R"

# Book codes in part_openings.
TOTAL = "TOTAL"
WAREHOUSE = "WAREHOUSE"
REJECT = "REJECT"

# Warehouses with a dedicated column in the stock position.
WAREHOUSE_COLUMNS = {
    "QC": "qc",
    "W1": "wh1",
    "W2": "wh2",
    "W3": "wh3",
    "WA": "wha",
    "WB": "whb",
    "WC": "whc",
    "WD": "whd",
    "WE": "whe",
}

# Stock in this warehouse is awaiting inspection and cannot be used.
INSPECTION_WAREHOUSE = "QC"

# Status codes in part_master, their labels, and the flag for unit versions that all jobs skip.
OBSOLETE, DEAD_STOCK, STOPPED = "1", "2", "3"
STATUS_LABELS = {OBSOLETE: "OBSOLETE", DEAD_STOCK: "DEAD STOCK", STOPPED: "NOT USE"}
SKIPPED_VERSION = "2"

# Product master codes. Model types are prefixed with a factory code, except for non-product types.
ACTIVE = "ACTIVE"
NON_PRODUCT_TYPES = ("PACKING", "SPECIAL")
FACTORY_CODE_LENGTH = 3

# Directions of a pallet movement or a transfer.
INBOUND, OUTBOUND = "IN", "OUT"

# Book codes in delivery_lines (order lines and picking records), sale flags, and the export invoice prefix.
ITEM, DETAIL = "ITEM", "DETAIL"
EXPORT_SALE_FLAGS = {"confirm_flag": ("F",), "interface_flag": ("F", "U")}
DOMESTIC_SALE_FLAGS = {"confirm_flag": ("F",), "interface_flag": ("F",)}
EXPORT_PREFIX = "E"

# Statuses of a transfer that was sent and received. The spelling matches the warehouse system.
COMPLETED_TRANSFER = {
    "transfer_status": ("Transfered",),
    "receive_status": ("Received",),
}

# Parent types in bill_of_materials: a finished model, or an assembly that is stocked as a part.
MODEL_PARENT, PART_PARENT = "MODEL", "PART"
