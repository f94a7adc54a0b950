"""Column names, status values, fill values, age bands, purchase labels and table layouts.

The values here are data, not logic: every operator takes them as keyword defaults so that a
caller with another transactions table (other statuses, other labels) can override them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sale status values that the netting rules recognise; matching is exact and case-sensitive.
STATUS_APPROVED = "SALE_APPROVED"
STATUS_CANCELED = "SALE_CANCELED"

# Text written in place of a missing destination or a missing age.
FILL_VALUE = "Não Informado"

# Age band given to a customer whose age matches no band (a missing age).
UNCLASSIFIED_BAND = "Não Classificado"

# Age bands, youngest first: (label, lowest age or None, highest age or None), bounds inclusive.
AGE_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("1-17", None, 17),
    ("18-29", 18, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-60", 50, 60),
    ("+60", 61, None),
)

# Purchase labels, one rule per row, first match wins, no default (an unmatched row gets NULL).
# (lowest total_purchases, highest total_purchases or None, net_status, is_first_purchase or
# None for "any", label)
PURCHASE_CLASS_RULES: tuple[tuple[int, int | None, int, bool | None, str], ...] = (
    (0, 0, 0, None, "Sem Compra"),
    (1, 1, 1, True, "Primeira Compra(Única)"),
    (1, 1, 0, True, "Primeira Compra(Cancelada)"),
    (1, 1, 0, False, "Compra Cancelada(Recompra)"),
    (1, 1, 1, False, "Compra Única(Recompra)"),
    (2, None, 0, False, "Compra Cancelada"),
    (2, None, 0, True, "Primeira Compra(Cancelada)"),
    (2, None, 1, True, "Primeira Compra"),
    (2, None, 1, False, "Recompra"),
)

# A leg: the tickets of one customer and booking on one sales channel to one destination.
LEG_KEYS = ("customer_id", "booking_ref", "purchase_type", "destination")

# A booking: one customer's booking reference.
BOOKING_KEYS = ("customer_id", "booking_ref")

# A purchase row of the fact table: a leg on one date and month.
PURCHASE_KEYS = (
    "customer_id",
    "booking_ref",
    "purchase_date",
    "destination",
    "purchase_month",
    "purchase_type",
)

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("booking_ref", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("purchase_month", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("purchase_type", T.StringType()),
        T.StructField("sale_status", T.StringType()),
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("signup_month", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

# Headers of the landed CSV files, mapped to engine columns, in the files' usual order.
SALES_CSV_HEADER = {
    "VendaId": "sale_id",
    "ClienteId": "customer_id",
    "Localizador": "booking_ref",
    "DataCompra": "purchase_date",
    "MesAnoCompra": "purchase_month",
    "Destino": "destination",
    "TipoCompra": "purchase_type",
    "StatusVenda": "sale_status",
}

CUSTOMERS_CSV_HEADER = {
    "ClienteId": "customer_id",
    "DataCadastro": "signup_date",
    "MesAnoCadastro": "signup_month",
    "Idade": "age",
}

# Published tables: column name and SQL type, in table order.
PURCHASES_TABLE_COLUMNS = (
    ("customer_id", "BIGINT"),
    ("booking_ref", "STRING"),
    ("purchase_date", "DATE"),
    ("destination", "STRING"),
    ("purchase_month", "STRING"),
    ("purchase_type", "STRING"),
    ("approved_tickets", "BIGINT"),
    ("canceled_tickets", "BIGINT"),
    ("purchase_class", "STRING"),
)

CUSTOMER_DIM_COLUMNS = (
    ("customer_id", "BIGINT"),
    ("signup_date", "DATE"),
    ("signup_month", "STRING"),
    ("age", "STRING"),
    ("age_band", "STRING"),
)

CLEAN_TICKETS_COLUMNS = (
    ("sale_id", "BIGINT"),
    ("customer_id", "BIGINT"),
    ("booking_ref", "STRING"),
    ("purchase_date", "DATE"),
    ("purchase_month", "STRING"),
    ("destination", "STRING"),
    ("purchase_type", "STRING"),
    ("sale_status", "STRING"),
    ("landed_at", "TIMESTAMP"),
)
DESTINATION_DIM_COLUMNS = (
    ("destination", "STRING"),
    ("main_destination", "STRING"),
    ("ticket_rows", "BIGINT"),
)

REPORT_COLUMNS = (
    "customer_id",
    "booking_ref",
    "destination",
    "purchase_date",
    "purchase_month",
    "purchase_type",
    "age_band",
    "approved_tickets",
    "canceled_tickets",
    "purchase_class",
)

DEFAULT_DATABASE = "farebook"
