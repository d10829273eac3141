"""Declared schemas and logical keys of the warehouse tables.

The warehouse does not enforce these keys: any column may be null, and keys or entire rows may be
duplicated. Timestamps are TIMESTAMP_NTZ in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(9, 4)

ACCOUNT_KEY = ("internal_mid",)
MERCHANT_KEY = ("merchant_mid",)
FEE_KEY = ("internal_mid", "period", "fee_id")
PNL_KEY = ("internal_mid", "period")
CATEGORY_COLUMNS = ("category_l1", "category_l2", "category_l3")
LINEAGE_COLUMNS = ("file_name", "load_ts", "validation_errors")
# Optional partition column for raw tables: the date part of `load_ts`.
LOAD_DATE = "load_date"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINEAGE_FIELDS = {
    "file_name": STRING,
    "load_ts": TIMESTAMP_NTZ,
    "validation_errors": STRING,
}
_ACCOUNT_FIELDS = {
    "internal_mid": STRING,
    "parent_mid": STRING,
    "merchant_mid": STRING,
    "account_type": STRING,
}
_FEE_FIELDS = {
    "internal_mid": STRING,
    "period": STRING,
    "fee_id": LONG,
    "fee_value": MONEY,
}
_PNL_FIELDS = {"internal_mid": STRING, "period": STRING, "value": MONEY}
_MANAGER_FIELDS = {"manager_id": STRING, "name": STRING, "team": STRING}
_CATEGORY_FIELDS = dict.fromkeys(CATEGORY_COLUMNS, STRING)

INPUT_SCHEMAS = {
    "raw_accounts": build_schema(
        **_ACCOUNT_FIELDS,
        external_mid=STRING,
        sort_code=STRING,
        open_closed=STRING,
        test_account=BOOLEAN,
        rate_change_ts=TIMESTAMP_NTZ,
        industry_code=STRING,
        manager_id=STRING,
        **_LINEAGE_FIELDS,
    ),
    "raw_fees": build_schema(**_FEE_FIELDS, **_LINEAGE_FIELDS),
    "raw_pnl": build_schema(**_PNL_FIELDS, **_LINEAGE_FIELDS),
    "raw_managers": build_schema(**_MANAGER_FIELDS, **_LINEAGE_FIELDS),
    "raw_members": build_schema(external_mid=STRING, **_LINEAGE_FIELDS),
    "fee_dimension": build_schema(fee_id=LONG, **_CATEGORY_FIELDS),
    "stage_accounts": build_schema(
        **_ACCOUNT_FIELDS,
        sort_code=STRING,
        settlement_flag=BOOLEAN,
        previous_mid_type=STRING,
        current_mid_type=STRING,
    ),
    "stage_fees": build_schema(
        **_FEE_FIELDS,
        **_CATEGORY_FIELDS,
        **_LINEAGE_FIELDS,
        insert_ts=TIMESTAMP_NTZ,
        update_ts=TIMESTAMP_NTZ,
    ),
    "stage_pnl": build_schema(**_PNL_FIELDS),
    "stage_merchant_status": build_schema(
        merchant_mid=STRING, rate_change_date=DATE, update_ts=TIMESTAMP_NTZ
    ),
    "stage_tariffs": build_schema(
        internal_mid=STRING, is_member=BOOLEAN, service_rate=RATE
    ),
    "landing_files": build_schema(
        path=STRING, modified_ts=TIMESTAMP_NTZ, content=BINARY
    ),
    "outlet_turnover": build_schema(
        internal_mid=STRING,
        period=STRING,
        card_type=STRING,
        turnover=MONEY,
        transactions=LONG,
    ),
    "interchange_schedule": build_schema(
        card_type=STRING, industry_code=STRING, valid_from=DATE, rate=RATE
    ),
}

ACCOUNT_ROLES_SCHEMA = build_schema(
    **_ACCOUNT_FIELDS, previous_mid_type=STRING, current_mid_type=STRING
)
MANAGERS_SCHEMA = build_schema(**_MANAGER_FIELDS)
CURRENT_FEES_SCHEMA = build_schema(
    **_FEE_FIELDS, load_ts=TIMESTAMP_NTZ, **_CATEGORY_FIELDS
)
CURRENT_PNL_SCHEMA = build_schema(
    **_PNL_FIELDS, load_ts=TIMESTAMP_NTZ, streamed=BOOLEAN
)
ERROR_REPORT_SCHEMA = build_schema(
    table_name=STRING,
    error_count=LONG,
    validation_errors=STRING,
    report_ts=TIMESTAMP_NTZ,
)
MERCHANT_PERFORMANCE_SCHEMA = build_schema(
    merchant_mid=STRING,
    period=STRING,
    accounts=LONG,
    fee_total=MONEY_TOTAL,
    chargeback_total=MONEY_TOTAL,
    pnl_total=MONEY_TOTAL,
)
OUTLET_RATES_SCHEMA = build_schema(
    internal_mid=STRING,
    service_rate=RATE,
    authorisation_pence=MONEY,
    authorisation_basis=STRING,
    gateway_pence=MONEY,
    gateway_basis=STRING,
    insert_ts=TIMESTAMP_NTZ,
    update_ts=TIMESTAMP_NTZ,
)
