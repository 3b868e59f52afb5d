"""Entity definitions for the tracked worksheets: columns, keys and change log labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

KEY = "uuid"
ACCOUNT = "account_global_legal_name"
CENTER_CODE = "cn_unique_key"


@dataclass(frozen=True)
class Entity:
    """A worksheet and its target table.

    Rows are matched across loads on ``uuid``, which need not be unique. ``primary_key``, if set,
    must be unique and non-blank in every load. ``labels`` are copied to every log row;
    ``display`` is the column that represents the row when it is inserted or deleted. Markers start
    with ``NEW_`` or ``DELETED_``, so they cannot collide with a cleaned column name.
    """

    name: str
    columns: tuple[str, ...]
    labels: tuple[str, ...]
    display: str
    new_marker: str
    deleted_marker: str
    primary_key: str | None = None

    @classmethod
    def from_declaration(cls, fields: Mapping) -> Entity:
        """Build an entity from a parsed JSON declaration."""
        try:
            return cls(
                **{
                    **fields,
                    "columns": tuple(fields["columns"]),
                    "labels": tuple(fields["labels"]),
                }
            )
        except (KeyError, TypeError) as error:
            raise ValueError(f"This does not declare an entity: {error}") from None


@dataclass(frozen=True)
class ForeignKey:
    """A column in the ``holders`` entities that references a row of ``target``. Not enforced on load."""

    column: str
    target: Entity
    holders: tuple[Entity, ...]


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Column names, labels and markers of the six worksheets, in table order.
ACCOUNTS = Entity(
    name="accounts",
    columns=_split_names("""
        uuid account_last_update_date account_nasscom_status account_nasscom_member_status
        account_data_coverage account_source account_type account_global_legal_name account_about
        account_hq_address account_hq_city account_hq_state account_hq_zip_code account_hq_country
        account_hq_region account_hq_boardline account_hq_website account_hq_linkedin_link
        account_hq_key_offerings account_key_offerings_source_link account_hq_sub_industry
        account_hq_industry account_primary_category account_primary_nature
        account_hq_forbes_2000_rank account_hq_fortune_500_rank account_hq_company_type
        account_hq_revenue account_hq_revenue_range account_hq_fy_end account_hq_revenue_year
        account_hq_revenue_source_type account_hq_revenue_source_link account_hq_employee_count
        account_hq_employee_range account_hq_employee_source_type account_hq_employee_source_link
        account_center_employees account_center_employees_range years_in_india
        account_first_center_year account_comments account_coverage
    """),
    labels=("account_global_legal_name",),
    display="account_global_legal_name",
    new_marker="NEW_ACCOUNT",
    deleted_marker="DELETED_ACCOUNT",
    primary_key="uuid",
)

CENTERS = Entity(
    name="centers",
    columns=_split_names("""
        uuid last_update_date cn_unique_key account_global_legal_name center_status center_inc_year
        announced_year announced_month center_inc_year_notes center_inc_year_updated_link
        center_timeline center_end_year center_account_website center_name center_business_segment
        center_business_sub_segment center_management_partner center_jv_status center_jv_name
        center_type center_focus center_source_link center_website center_linkedin center_address
        center_city center_state center_zip_code center_country center_country_iso2 lat lng
        center_region center_boardline center_employees center_employees_range
        center_employees_range_source_link center_services center_first_year center_comments
    """),
    labels=("cn_unique_key", "account_global_legal_name"),
    display="center_name",
    new_marker="NEW_CENTER",
    deleted_marker="DELETED_CENTER",
    primary_key="cn_unique_key",
)

FUNCTIONS = Entity(
    name="functions",
    columns=("uuid", "cn_unique_key", "function_name"),
    labels=("cn_unique_key", "function_name"),
    display="function_name",
    new_marker="NEW_FUNCTION_ROW",
    deleted_marker="DELETED_FUNCTION_ROW",
)

PROSPECTS = Entity(
    name="prospects",
    columns=_split_names("""
        uuid last_update_date account_global_legal_name center_name prospect_full_name
        prospect_first_name prospect_last_name prospect_title prospect_department prospect_level
        prospect_linkedin_url prospect_email prospect_city prospect_state prospect_country
    """),
    labels=("account_global_legal_name", "center_name", "prospect_full_name"),
    display="prospect_full_name",
    new_marker="NEW_PROSPECT_ROW",
    deleted_marker="DELETED_PROSPECT_ROW",
)

SERVICES = Entity(
    name="services",
    columns=_split_names("""
        uuid last_update_date account_global_legal_name cn_unique_key center_name center_type
        center_focus center_city primary_service focus_region service_it service_erd service_fna
        service_hr service_procurement service_sales_marketing service_customer_support
        service_others software_vendor software_in_use
    """),
    labels=("account_global_legal_name", "cn_unique_key", "center_name"),
    display="primary_service",
    new_marker="NEW_SERVICE_ROW",
    deleted_marker="DELETED_SERVICE_ROW",
)

TECH = Entity(
    name="tech",
    columns=_split_names("""
        uuid account_global_legal_name cn_unique_key software_in_use software_vendor
        software_category
    """),
    labels=("account_global_legal_name", "cn_unique_key", "software_in_use"),
    display="software_in_use",
    new_marker="NEW_TECH_ROW",
    deleted_marker="DELETED_TECH_ROW",
)

ENTITIES = (ACCOUNTS, CENTERS, FUNCTIONS, PROSPECTS, SERVICES, TECH)

FOREIGN_KEYS = (
    ForeignKey(ACCOUNT, ACCOUNTS, holders=(CENTERS, PROSPECTS, SERVICES, TECH)),
    ForeignKey(CENTER_CODE, CENTERS, holders=(FUNCTIONS, SERVICES, TECH)),
)

# Label columns of the unified log. Each entity populates its own and leaves the rest null.
LABELS = (
    "account_global_legal_name",
    "cn_unique_key",
    "center_name",
    "function_name",
    "prospect_full_name",
    "software_in_use",
)
