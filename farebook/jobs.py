"""Runnable jobs over a folder of input tables.

Each function takes a session and the folder that holds the input tables as
`<folder>/<name>.parquet` (tickets, customer_profiles, profile_updates, landed_lines, age_bands)
and returns the job's result as a DataFrame. Jobs that publish tables write them through the
session catalog and return the rows read back.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from farebook.operators import accounts, analytics, approx, destinations, models, quality, sampling
from farebook.operators import customers as cust_ops
from farebook.operators import tickets as ticket_ops
from farebook.operators.large_accounts import large_accounts
from farebook.plans import erasure as erasure_plans
from farebook.plans import ingest as ingest_plans
from farebook.plans import purchases as purchase_plans
from farebook.plans.report import purchase_report as report_plan
from farebook.plans.report import report_as_of_purchase
from farebook.sources import landed
from farebook.plans import customers as customer_plans
from farebook.plans import refresh as refresh_plans
from farebook.plans import timeline as timeline_plans
from farebook.schema import CUSTOMER_DIM_COLUMNS, DEFAULT_DATABASE
from farebook.sources.csv_files import landed_lines_from_files
from farebook.sources.tables import publish_table, read_table, state_root
from farebook.streaming import jobs as stream_jobs


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickets")


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_profiles")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_updates")


# Version of the on-disk layout of job state (checkpoints, histories, keyed tables); a new
# layout starts from fresh folders instead of reading state written by an older one.
STATE_LAYOUT = "v6"


def job_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Folder for one job's checkpoints and outputs over one input folder, under the shared
    state root, so runs over different inputs never share state."""
    tag = hashlib.sha1(posixpath.abspath(folder).encode()).hexdigest()[:12]
    return posixpath.join(state_root(spark), "farebook", STATE_LAYOUT, job, tag)


# Cutoff separating the starting state from the newly landed tickets in the refresh jobs.
DEFAULT_CUTOFF = "2025-07-01 00:00:00"


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_ops.customer_purchase_counts(ticket_ops.booking_net_status(_tickets(spark, folder)))


# --- netting and first purchase -------------------------------------------------------------


def leg_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approved and cancelled tickets per leg."""
    return ticket_ops.leg_ticket_counts(_tickets(spark, folder))


def allocate_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket row, with its leg's counts on the leg's lowest sale id."""
    return ticket_ops.allocate_ticket_counts(_tickets(spark, folder))


def customer_ticket_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, total allocated approved and (negative) cancelled tickets."""
    return ticket_ops.customer_ticket_totals_from_legs(_tickets(spark, folder))


def ticket_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's ticket rows numbered in purchase order."""
    t = _tickets(spark, folder).select("sale_id", "customer_id", "booking_ref", "purchase_date")
    return ticket_ops.ticket_sequence(t)


def first_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the booking of the earliest ticket."""
    return ticket_ops.first_booking(_tickets(spark, folder))


def flag_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket row flagged when it belongs to the customer's first booking."""
    t = _tickets(spark, folder).select("sale_id", "customer_id", "booking_ref", "purchase_date")
    return ticket_ops.flag_first_purchase(t)


def first_purchase_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Customer, date and first-purchase flag of each ticket, sorted for inspection."""
    t = _tickets(spark, folder).select("sale_id", "customer_id", "booking_ref", "purchase_date")
    return ticket_ops.first_purchase_timeline(ticket_ops.flag_first_purchase(t))


def booking_net_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking, approved and cancelled tickets and whether the booking is valid."""
    return ticket_ops.booking_net_status(_tickets(spark, folder))


def customer_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, bookings and valid purchases over all history."""
    return _counts(spark, folder)


def attach_total_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket row with the customer's total of valid purchases."""
    t = _tickets(spark, folder)
    out = ticket_ops.attach_total_purchases(t.select("sale_id", "customer_id", "booking_ref", "sale_status"))
    return out.select("sale_id", "customer_id", "booking_ref", "total_purchases")


def distinct_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer once with its total of valid purchases."""
    return ticket_ops.distinct_customer_totals(_tickets(spark, folder))


def purchase_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket rows collapsed to purchase rows with flag, total and summed counts."""
    return purchase_plans.purchase_rollup(_tickets(spark, folder))


# --- published tables and the report --------------------------------------------------------


def build_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the labelled purchases fact and read it back."""
    return purchase_plans.build_purchases(spark, _tickets(spark, folder))


def build_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension and read it back."""
    return cust_ops.build_customer_dim(spark, _profiles(spark, folder))


def purchase_report(spark: SparkSession, folder: str, min_year: int = 2024) -> DataFrame:
    """Labelled purchases from `min_year` on, with the buyer's age band."""
    tickets = _tickets(spark, folder)
    dim = cust_ops.customer_dim(_profiles(spark, folder))
    return report_plan(purchase_plans.purchases(tickets), dim, min_year, large_accounts(tickets))


def purchase_report_point_in_time(spark: SparkSession, folder: str, min_year: int = 2024) -> DataFrame:
    """Labelled purchases from `min_year` on, with the age band that the register then held."""
    return report_as_of_purchase(
        purchase_plans.purchases(_tickets(spark, folder)), _profiles(spark, folder), _updates(spark, folder), min_year
    )


# --- data quality ---------------------------------------------------------------------------


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every column of the raw tickets and customer tables."""
    return quality.null_profile(_tickets(spark, folder), "tickets").unionByName(
        quality.null_profile(_profiles(spark, folder), "customer_profiles")
    )


def filled_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose destination or age holds the fill value after cleaning."""
    return quality.filled_value_audit(_tickets(spark, folder), _profiles(spark, folder))


def ticket_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored status with its row count and whether netting recognises it."""
    return quality.ticket_status_audit(_tickets(spark, folder))


def duplicate_ticket_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids loaded more than once."""
    return quality.duplicate_ticket_rows(_tickets(spark, folder))


def duplicate_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Customers registered more than once."""
    return quality.duplicate_customer_records(_profiles(spark, folder))


def late_ticket_audit(spark: SparkSession, folder: str, max_lag_days: int = 30) -> DataFrame:
    """Ticket rows that landed long after their purchase date."""
    return quality.late_ticket_audit(_tickets(spark, folder), max_lag_days)


def orphan_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers missing from the register."""
    return quality.orphan_tickets(_tickets(spark, folder), _profiles(spark, folder))


def customers_without_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Registered customers who never bought."""
    return quality.customers_without_tickets(_tickets(spark, folder), _profiles(spark, folder))


def multi_date_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs whose approved tickets span several dates."""
    return quality.multi_date_legs(_tickets(spark, folder))


# --- reports --------------------------------------------------------------------------------


def label_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows and ticket totals per month and label."""
    return analytics.label_mix_by_month(purchase_plans.purchases(_tickets(spark, folder)))


def label_mix_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows and buyers per age band and label, over all years."""
    tickets = _tickets(spark, folder)
    dim = cust_ops.customer_dim(_profiles(spark, folder))
    rep = report_plan(purchase_plans.purchases(tickets), dim, None, large_accounts(tickets))
    return analytics.label_mix_by_age_band(rep)


def monthly_ticket_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket rows by status and distinct bookings per month and channel."""
    return analytics.monthly_ticket_volume(_tickets(spark, folder))


def destination_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Approved and cancelled rows per destination and the cancellation share."""
    return analytics.destination_cancellation_rate(_tickets(spark, folder))


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per buying customer."""
    return analytics.customer_purchase_summary(_tickets(spark, folder), _profiles(spark, folder))


def days_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Days from registration to first ticket."""
    return analytics.days_to_first_purchase(_tickets(spark, folder), _profiles(spark, folder))


def signup_cohort_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, repeaters and repeat rate per signup month."""
    return analytics.signup_cohort_repurchase(_profiles(spark, folder), _counts(spark, folder))


def top_destinations_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """The five destinations with most approved tickets per age band, ties included."""
    return analytics.top_destinations_by_age_band(_tickets(spark, folder), cust_ops.customer_dim(_profiles(spark, folder)))


def top_customers_by_purchases(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The customers with the most valid purchases, ties at the cut included."""
    return analytics.top_customers_by_purchases(_counts(spark, folder), k)


def booking_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per number of approved seats."""
    return analytics.booking_size_distribution(_tickets(spark, folder))


def channel_mix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows, buyers and share per year and channel."""
    return analytics.channel_mix_by_year(purchase_plans.purchases(_tickets(spark, folder)))


def repurchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in days between consecutive valid bookings."""
    return analytics.repurchase_interval(_tickets(spark, folder))


def first_purchase_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who buy again, by month of first purchase and months since."""
    return analytics.first_purchase_retention(_tickets(spark, folder))


def build_destination_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every spelling of a destination with its main one, and read the table back."""
    return destinations.build_destination_dim(spark, _tickets(spark, folder))


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tickets without copies and stray spellings, and read the table back."""
    return destinations.clean_tickets(spark, _tickets(spark, folder))


def destination_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of destinations that the same customers travel to, with their lift."""
    return destinations.destination_affinity(_tickets(spark, folder))


def first_booking_destination_share(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations of customers' first bookings."""
    return analytics.first_booking_destination_share(_tickets(spark, folder))


def destination_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approved tickets per destination and year against the year before."""
    return analytics.destination_year_over_year(_tickets(spark, folder))


def age_profile_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and age range and mean per age band."""
    return analytics.age_profile_stats(cust_ops.add_age_band(_profiles(spark, folder)))


# --- landed files ---------------------------------------------------------------------------


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file with its kind, lines and data rows."""
    return landed.ingest_manifest(_lines(spark, folder))


def ingest_ticket_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticket rows parsed from the landed sales files (bad lines quarantined)."""
    return ingest_plans.ingest_ticket_files(spark, _lines(spark, folder))


def ingest_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer rows parsed from the landed customer files (bad lines quarantined)."""
    return ingest_plans.ingest_customer_files(spark, _lines(spark, folder))


def rejected_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines that ingest rejects, with the reason."""
    return ingest_plans.rejected_landed_lines(spark, _lines(spark, folder))


# --- register changes and refreshes --------------------------------------------------------


def customer_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after applying the change feed, published."""
    return customer_plans.customer_dim_upsert(spark, _profiles(spark, folder), _updates(spark, folder))


def customer_dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer change as a validity interval, published."""
    return customer_plans.customer_dim_history(spark, _updates(spark, folder))


def incremental_purchase_refresh(
    spark: SparkSession, folder: str, start_cutoff: str = DEFAULT_CUTOFF, end_cutoff: str | None = None
) -> DataFrame:
    """Purchases table brought from `start_cutoff` to `end_cutoff` (None: all tickets) by
    relabelling only the customers with newly landed tickets."""
    path = posixpath.join(job_folder(spark, "incremental_purchase_refresh", folder), "purchases")
    return refresh_plans.incremental_purchase_refresh(spark, _tickets(spark, folder), path, start_cutoff, end_cutoff)


def withdraw_ticket_load(
    spark: SparkSession, folder: str, load_start: str = "2025-12-01 00:00:00", load_end: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Purchases without the tickets that landed from `load_start` until before `load_end`."""
    load = hashlib.sha1(f"{load_start} {load_end}".encode()).hexdigest()[:12]
    path = posixpath.join(job_folder(spark, "withdraw_ticket_load", folder), load, "purchases")
    return refresh_plans.withdraw_ticket_load(spark, _tickets(spark, folder), path, load_start, load_end)


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases after the customers deleted from the register are erased from both published tables.

    Each input folder has tables of its own, which keep what earlier runs erased."""
    database = f"farebook_erasure_{posixpath.basename(job_folder(spark, 'erase_deleted_customers', folder))}"
    tables = (_tickets(spark, folder), _profiles(spark, folder), _updates(spark, folder))
    return erasure_plans.erase_deleted_customers(spark, *tables, database)


def relabel_diff(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Purchase rows added, removed, relabelled or recounted by tickets landed after `cutoff`."""
    return refresh_plans.relabel_diff(_tickets(spark, folder), cutoff)


def label_history(spark: SparkSession, folder: str, refreshes: list[str] | None = None) -> DataFrame:
    """The labels each purchase row held over successive refreshes (by default monthly)."""
    return timeline_plans.label_history(spark, _tickets(spark, folder), refreshes)


def report_export_by_month(spark: SparkSession, folder: str, min_year: int = 2024) -> DataFrame:
    """The purchase report written split by purchase month, read back."""
    out = posixpath.join(job_folder(spark, "report_export_by_month", folder), "report")
    return refresh_plans.export_report_by_month(spark, purchase_report(spark, folder, min_year), out)


def end_to_end_refresh(spark: SparkSession, folder: str, min_year: int = 2024) -> DataFrame:
    """Landed CSV lines to the purchases and customer tables and the report."""
    return refresh_plans.end_to_end_refresh(spark, _lines(spark, folder), "farebook_refresh", min_year)


def refresh_from_csv_files(
    spark: SparkSession,
    landing_folder: str,
    database: str = "farebook_refresh",
    min_year: int = 2024,
    pattern: str = "*",
) -> DataFrame:
    """The CSV files under a landing folder (sales under `compras/`, customers under `clientes/`), whatever
    their names, to the purchases and customer tables and the report."""
    lines = landed_lines_from_files(spark, landing_folder, pattern)
    return refresh_plans.end_to_end_refresh(spark, lines, database, min_year)


def resume_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales files ingested once each across runs that may stop and restart."""
    return refresh_plans.resume_file_ingest(spark, _lines(spark, folder), job_folder(spark, "resume_file_ingest", folder))


# --- streams --------------------------------------------------------------------------------


def _ticket_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_jobs.stream_table(spark, folder, "tickets")


def stream_ticket_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale id emitted once from the ticket stream."""
    return stream_jobs.stream_ticket_dedup(spark, _ticket_stream(spark, folder), job_folder(spark, "stream_ticket_dedup", folder))


def stream_late_ticket_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for tickets that arrive long after their purchase date."""
    return stream_jobs.stream_late_ticket_alerts(
        spark, _ticket_stream(spark, folder), job_folder(spark, "stream_late_ticket_alerts", folder)
    )


def stream_customer_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running approved and cancelled rows per customer."""
    return stream_jobs.stream_customer_ticket_counts(
        spark, _ticket_stream(spark, folder), job_folder(spark, "stream_customer_ticket_counts", folder)
    )


def stream_daily_landed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving rows per landing day and status."""
    return stream_jobs.stream_daily_landed_counts(
        spark, _ticket_stream(spark, folder), job_folder(spark, "stream_daily_landed_counts", folder)
    )


def stream_customer_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions of each customer's arriving rows."""
    return stream_jobs.stream_customer_activity_sessions(
        spark, _ticket_stream(spark, folder), job_folder(spark, "stream_customer_activity_sessions", folder)
    )


def stream_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension kept current from the change-feed stream, published."""
    updates = stream_jobs.stream_table(spark, folder, "profile_updates")
    current = stream_jobs.stream_profile_upsert(
        spark, _profiles(spark, folder), updates, job_folder(spark, "stream_profile_upsert", folder)
    )
    return publish_table(spark, current, DEFAULT_DATABASE, "customer_dim", CUSTOMER_DIM_COLUMNS)


def stream_purchase_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled purchases kept current from the ticket stream."""
    return stream_jobs.stream_purchase_labels(
        spark, _ticket_stream(spark, folder), job_folder(spark, "stream_purchase_labels", folder)
    )


def stream_relabel_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for earlier purchase rows whose label an arriving ticket changes."""
    return stream_jobs.stream_relabel_alerts(
        spark, _ticket_stream(spark, folder), job_folder(spark, "stream_relabel_alerts", folder)
    )


def stream_ticket_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales files parsed as they arrive."""
    lines = stream_jobs.stream_table(spark, folder, "landed_lines")
    return stream_jobs.stream_ticket_ingest(spark, lines, job_folder(spark, "stream_ticket_ingest", folder))


# --- estimates, samples and linked accounts -------------------------------------------------


def approx_distinct_buyers_by_destination_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per destination and month (within 5%)."""
    return approx.approx_distinct_buyers(_tickets(spark, folder))


def approx_leg_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of approved tickets per leg, per channel."""
    return approx.approx_leg_size_quantiles(_tickets(spark, folder))


def approx_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations carrying at least 1% of ticket rows."""
    return approx.heavy_destinations(_tickets(spark, folder))


def stratified_customer_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded 1% sample of the customer dimension within every age band."""
    return sampling.stratified_sample(cust_ops.customer_dim(_profiles(spark, folder)), fraction, seed)


def shared_booking_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customer accounts linked through shared booking references."""
    return accounts.shared_booking_accounts(spark, _tickets(spark, folder))


# --- segments and propensities ---------------------------------------------------------------


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers clustered by recency, frequency and ticket volume."""
    return models.customer_segments(_tickets(spark, folder), _profiles(spark, folder))


def repurchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each first-time buyer makes a second valid purchase."""
    return models.repurchase_propensity(_tickets(spark, folder), _profiles(spark, folder))


def cancellation_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each recent booking ends cancelled."""
    return models.cancellation_propensity(_tickets(spark, folder))


__all__ = [
    name
    for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_") and name != "job_folder"
]
