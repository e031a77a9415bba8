"""Table names and schemas for a lender's raw extracts."""

from typing import NamedTuple

from pyspark.sql import DataFrame

CLIENT_ID_COL = "sk_id_curr"
BUREAU_LOAN_ID_COL = "sk_id_bureau"
PREVIOUS_LOAN_ID_COL = "sk_id_prev"
LABEL_COL = "target"
ID_PREFIX = "sk_id_"

_APPLICATION_COLUMNS = {
    "name_contract_type": "string",
    "flag_own_car": "string",
    "cnt_children": "bigint",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "name_income_type": "string",
    "name_education_type": "string",
    "name_housing_type": "string",
    "occupation_type": "string",
    "organization_type": "string",
    "region_code": "string",
    "contact_channel": "string",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "own_car_age": "double",
    "cnt_fam_members": "bigint",
    "cnt_enquiries": "bigint",
    "ext_score_1": "double",
    "ext_score_2": "double",
    "ext_score_3": "double",
    "living_area": "double",
    "flag_mobile": "bigint",
}

RAW_SCHEMAS = {
    "application_train": {
        CLIENT_ID_COL: "bigint",
        LABEL_COL: "bigint",
        **_APPLICATION_COLUMNS,
    },
    "application_test": {CLIENT_ID_COL: "bigint", **_APPLICATION_COLUMNS},
    "bureau": {
        BUREAU_LOAN_ID_COL: "bigint",
        CLIENT_ID_COL: "bigint",
        "credit_state": "string",
        "credit_type": "string",
        "lender_group": "string",
        "lender_code": "string",
        "days_credit": "bigint",
        "credit_day_overdue": "bigint",
        "days_credit_enddate": "double",
        "days_enddate_fact": "double",
        "amt_credit_max_overdue": "double",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "days_credit_update": "bigint",
        "remark": "string",
    },
    "bureau_balance": {
        BUREAU_LOAN_ID_COL: "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    "previous_application": {
        PREVIOUS_LOAN_ID_COL: "bigint",
        CLIENT_ID_COL: "bigint",
        "name_contract_type": "string",
        "amt_annuity": "double",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_down_payment": "double",
        "amt_goods_price": "double",
        "weekday_appr_process_start": "string",
        "hour_appr_process_start": "bigint",
        "rate_interest": "double",
        "name_contract_status": "string",
        "days_decision": "bigint",
        "name_client_type": "string",
        "name_goods_category": "string",
        "name_companion": "string",
        "sellerplace_area": "bigint",
        "cnt_payment": "double",
    },
    "pos_cash_balance": {
        PREVIOUS_LOAN_ID_COL: "bigint",
        "months_balance": "bigint",
        "cnt_instalment": "double",
        "cnt_instalment_future": "double",
        "amt_late_fee": "double",
        "name_contract_status": "string",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
    },
    "credit_card_balance": {
        PREVIOUS_LOAN_ID_COL: "bigint",
        "months_balance": "bigint",
        "amt_balance": "double",
        "amt_credit_limit_actual": "double",
        "amt_drawings_atm": "double",
        "amt_payment_current": "double",
        "name_contract_status": "string",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
    },
    "installments_payments": {
        PREVIOUS_LOAN_ID_COL: "bigint",
        "num_instalment_version": "bigint",
        "num_instalment_number": "bigint",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
}

APPLICATION_TABLES = ("application_train", "application_test")
LOAN_TABLES = ("bureau", "previous_application")
HISTORY_TABLES = ("pos_cash_balance", "credit_card_balance", "installments_payments")

# Record schema for incoming files of new applicants.
APPLICANT_FIELDS = {
    CLIENT_ID_COL: "bigint",
    "name_contract_type": "string",
    "cnt_children": "bigint",
    "amt_income_total": "double",
    "amt_credit": "double",
    "organization_type": "string",
    "remark": "string",
    "days_birth": "bigint",
    "ext_score_2": "double",
}


class ForeignKey(NamedTuple):
    """A child table's foreign key to its parent, which may be the union of several tables."""

    key: str
    parents: tuple[str, ...]


FOREIGN_KEYS = {
    **dict.fromkeys(LOAN_TABLES, ForeignKey(CLIENT_ID_COL, APPLICATION_TABLES)),
    "bureau_balance": ForeignKey(BUREAU_LOAN_ID_COL, ("bureau",)),
    **dict.fromkeys(
        HISTORY_TABLES, ForeignKey(PREVIOUS_LOAN_ID_COL, ("previous_application",))
    ),
}


def get_id_columns(df: DataFrame) -> list[str]:
    """Return the client and loan ID columns."""
    return [name for name in df.columns if name.startswith(ID_PREFIX)]


def get_id_and_label_columns(df: DataFrame) -> list[str]:
    """Return the ID and label columns, which are never dropped, imputed or used as features."""
    return [
        name for name in df.columns if name.startswith(ID_PREFIX) or name == LABEL_COL
    ]
