"""Column layouts of the guest-check data.

The flat table ``check_rows`` holds one row per check x detail line x tax.
Its 63 columns, in order, are the extraction day and store, the 28 check
scalars (``rvcNum`` holds the line's revenue center), the five tax fields, the
19 other line scalars, the five menu-item fields and the four optional payload
columns as JSON text. The lake adds ``year``, ``month`` and ``day``.
"""

from __future__ import annotations

MONEY = "decimal(18,6)"
SENTINEL = "Not Provided"

# Document envelope keys.
ENVELOPE_KEYS = ["curUTC", "locRef", "guestChecks"]

# The 28 scalar fields of a guest check, in document order, with their types.
CHECK_SCALARS = [
    ("guestCheckId", "bigint"), ("chkNum", "bigint"), ("opnBusDt", "date"),
    ("opnUTC", "timestamp_ntz"), ("opnLcl", "timestamp_ntz"), ("clsdBusDt", "date"),
    ("clsdUTC", "timestamp_ntz"), ("clsdLcl", "timestamp_ntz"),
    ("lastTransUTC", "timestamp_ntz"), ("lastTransLcl", "timestamp_ntz"),
    ("lastUpdatedUTC", "timestamp_ntz"), ("lastUpdatedLcl", "timestamp_ntz"),
    ("clsdFlag", "boolean"), ("gstCnt", "bigint"), ("subTtl", MONEY),
    ("nonTxblSlsTtl", MONEY), ("chkTtl", MONEY), ("dscTtl", MONEY), ("payTtl", MONEY),
    ("balDueTtl", MONEY), ("rvcNum", "bigint"), ("otNum", "bigint"), ("ocNum", "bigint"),
    ("tblNum", "bigint"), ("tblName", "string"), ("empNum", "bigint"),
    ("numSrvcRd", "bigint"), ("numChkPrntd", "bigint"),
]

# The tax fields, in flat-table order.
TAX_FIELDS = [("taxNum", "bigint"), ("txblSlsTtl", MONEY), ("taxCollTtl", MONEY),
              ("taxRate", MONEY), ("type", "bigint")]
# Keys whose presence marks a list element as a tax.
TAX_SHAPE_KEYS = ["taxNum", "txblSlsTtl", "taxCollTtl"]

# The 20 documented scalar fields of a detail line (``type`` is optional).
LINE_SCALARS = [
    ("guestCheckLineItemId", "bigint"), ("rvcNum", "bigint"), ("dtlOtNum", "bigint"),
    ("dtlOcNum", "bigint"), ("lineNum", "bigint"), ("dtlId", "bigint"),
    ("detailUTC", "timestamp_ntz"), ("detailLcl", "timestamp_ntz"),
    ("lastUpdateUTC", "timestamp_ntz"), ("lastUpdateLcl", "timestamp_ntz"),
    ("busDt", "date"), ("wsNum", "bigint"), ("dspTtl", MONEY), ("dspQty", MONEY),
    ("aggTtl", MONEY), ("aggQty", MONEY), ("chkEmpId", "bigint"), ("chkEmpNum", "bigint"),
    ("svcRndNum", "bigint"), ("seatNum", "bigint"), ("type", "string"),
]
LINE_REQUIRED = [name for name, _ in LINE_SCALARS if name != "type"]

MENU_ITEM_FIELDS = [("miNum", "bigint"), ("modFlag", "boolean"), ("inclTax", MONEY),
                    ("activeTaxes", "string"), ("prcLvl", "bigint")]

PAYLOAD_KINDS = ["menuItem", "discount", "serviceCharge", "tenderMedia", "errorCode"]
OPTIONAL_PAYLOADS = ["discount", "serviceCharge", "tenderMedia", "errorCode"]

CHECK_REQUIRED = [name for name, _ in CHECK_SCALARS] + ["detailLines"]

# The 63 flat columns with their types, in order.
FLAT_SCHEMA = (
    [("curUTC", "date"), ("locRef", "string")]
    + CHECK_SCALARS
    + TAX_FIELDS
    + [f for f in LINE_SCALARS if f[0] not in ("rvcNum", "type")]
    + MENU_ITEM_FIELDS
    + [(p, "string") for p in OPTIONAL_PAYLOADS]
)
FLAT_COLUMNS = [name for name, _ in FLAT_SCHEMA]
LAKE_PARTITIONS = [("year", "int"), ("month", "int"), ("day", "int")]
LAKE_COLUMNS = FLAT_COLUMNS + [name for name, _ in LAKE_PARTITIONS]

assert len(FLAT_COLUMNS) == 63

# Type families for schema checks of the flat table.
DATE_COLUMNS = {"curUTC", "opnBusDt", "clsdBusDt", "busDt"}
BOOLEAN_COLUMNS = {"clsdFlag", "modFlag"}
STRING_COLUMNS = {"locRef", "tblName", "activeTaxes"} | set(OPTIONAL_PAYLOADS)
DECIMAL_COLUMNS = {name for name, t in FLAT_SCHEMA if t == MONEY}


def flat_family(column: str) -> str:
    """The declared type family of a flat column."""
    if column in DATE_COLUMNS:
        return "date"
    if column.endswith("UTC") or column.endswith("Lcl"):
        return "timestamp"
    if column in BOOLEAN_COLUMNS:
        return "boolean"
    if column in STRING_COLUMNS:
        return "string"
    if column in DECIMAL_COLUMNS:
        return "decimal"
    return "int"


# API endpoints of the back-office service, as documented.
API_ENDPOINTS = ["/bi/getFiscalInvoice", "/res/getGuestChecks", "/org/getChargeBack",
                 "/trans/getTransactions", "/inv/getCashManagementDetails"]
