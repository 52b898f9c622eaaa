"""Flight jobs over ``flight_bookings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.flights import expectations, kpis, profiling, reports, star, validation
from quarry.session import cut_lineage, new_work_dir
from quarry.sources import audit
from quarry.sources.sinks import write_observed
from quarry.sources.tables import read_table, spread


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "flight_bookings"))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.accepted_flights(_raw(spark, data_dir))


def flight_timeline_repair(spark, data_dir):
    timed = validation.repair_timeline(_raw(spark, data_dir))
    return timed.select("record_id", timed["t_departure"].alias("departure"), timed["t_arrival"].alias("arrival"),
                        timed["t_booking"].alias("booking"), timed["t_candidate_count"].alias("candidate_count"))


def flight_row_validation(spark, data_dir):
    return validation.row_validation(_raw(spark, data_dir))


def fact_summary(spark, data_dir):
    return reports.fact_summary(_facts(spark, data_dir))


def distinct_flights(spark, data_dir):
    return reports.distinct_flights(_facts(spark, data_dir))


def flight_status_share(spark, data_dir):
    return reports.status_share(_facts(spark, data_dir))


def top_destinations(spark, data_dir):
    return reports.top_destinations(_facts(spark, data_dir))


def top_origins(spark, data_dir):
    return reports.top_origins(_facts(spark, data_dir))


def top_routes(spark, data_dir):
    return reports.top_routes(_facts(spark, data_dir))


def airline_share(spark, data_dir):
    return reports.airline_share(_facts(spark, data_dir))


def airline_punctuality(spark, data_dir):
    return reports.airline_punctuality(_facts(spark, data_dir))


def airline_delays(spark, data_dir):
    return reports.airline_delays(_facts(spark, data_dir))


def airline_cancellations(spark, data_dir):
    return reports.airline_cancellations(_facts(spark, data_dir))


def airline_revenue(spark, data_dir):
    return reports.airline_revenue(_facts(spark, data_dir))


def currency_amounts(spark, data_dir):
    return reports.currency_amounts(_facts(spark, data_dir))


def cabin_summary(spark, data_dir):
    return reports.cabin_summary(_facts(spark, data_dir))


def channel_share(spark, data_dir):
    return reports.channel_share(_facts(spark, data_dir))


def payment_share(spark, data_dir):
    return reports.payment_share(_facts(spark, data_dir))


def monthly_status_trend(spark, data_dir):
    return reports.monthly_status_trend(_facts(spark, data_dir))


def lead_time_bands(spark, data_dir):
    return reports.lead_time_bands(_facts(spark, data_dir))


def baggage_summary(spark, data_dir):
    return reports.baggage_summary(_facts(spark, data_dir))


def gender_share(spark, data_dir):
    return reports.gender_share(_facts(spark, data_dir))


def nationality_share(spark, data_dir):
    return reports.nationality_share(_facts(spark, data_dir))


def age_bands(spark, data_dir):
    return reports.age_bands(_facts(spark, data_dir))


def aircraft_summary(spark, data_dir):
    return reports.aircraft_summary(_facts(spark, data_dir))


def top_destinations_by_revenue(spark, data_dir):
    return reports.top_destinations_by_revenue(_facts(spark, data_dir))


def load_quality_summary(spark, data_dir):
    return reports.load_quality_summary(_facts(spark, data_dir))


# --- profiles of the raw text -------------------------------------------------------------

def flight_blank_profile(spark, data_dir):
    return profiling.blank_profile(_raw(spark, data_dir))


def flight_cardinality_profile(spark, data_dir):
    return profiling.cardinality_profile(_raw(spark, data_dir))


def flight_format_drift(spark, data_dir):
    return profiling.format_drift(_raw(spark, data_dir))


def flight_date_ambiguity_profile(spark, data_dir):
    return profiling.date_ambiguity_profile(_raw(spark, data_dir))


def flight_timeline_bounds(spark, data_dir):
    return profiling.timeline_bounds(_raw(spark, data_dir))


def flight_spelling_variants(spark, data_dir):
    return profiling.spelling_variants(_raw(spark, data_dir))


# --- dashboard measures ---------------------------------------------------------------------

def kpi_by_slice(spark, data_dir, filters=None):
    return kpis.kpi_by_slice(_facts(spark, data_dir), filters)


def kpi_status_rates(spark, data_dir, filters=None):
    return kpis.kpi_status_rates(_facts(spark, data_dir), filters)


def kpi_target_status(spark, data_dir):
    return kpis.kpi_target_status(_facts(spark, data_dir))


def kpi_date_drilldown(spark, data_dir, filters=None):
    return kpis.kpi_date_drilldown(_facts(spark, data_dir), filters)


# --- the star ------------------------------------------------------------------------------

def flight_calendar_dimension(spark, data_dir):
    return star.flight_calendar(_facts(spark, data_dir))


def flight_dimension_members(spark, data_dir):
    return star.extend_dimensions(spark, cut_lineage(_facts(spark, data_dir), "accepted-flights"))


def flight_constraint_checks(spark, data_dir):
    return star.constraint_violations(_facts(spark, data_dir))


def flight_etl_run(spark, data_dir, root: str | None = None):
    """One audited load of ``flight_bookings`` into a star under ``root`` (a new folder by default)."""
    return star.FlightStar(spark, root or new_work_dir(spark, "flight-star")).load(_raw(spark, data_dir))


def flight_fact_append(spark, data_dir, root: str | None = None):
    """Append the accepted rows to the fact set under ``root`` and report the load."""
    fs = star.FlightStar(spark, root or new_work_dir(spark, "flight-facts"))
    run_id = audit.next_run_id(spark, fs.audit_path)
    audit.log_event(spark, fs.audit_path, run_id, "STARTED")
    result = fs.append_facts(cut_lineage(_facts(spark, data_dir), "accepted-flights"), run_id)
    audit.log_event(spark, fs.audit_path, run_id, "SUCCEEDED", {"loaded": result["inserted"]})
    total = fs.facts().count()
    return spark.createDataFrame([(result["inserted"], result["skipped"], total)],
                                 "inserted bigint, skipped bigint, total bigint")


def flight_run_audit_summary(spark, data_dir, root: str | None = None):
    fs = star.FlightStar(spark, root or new_work_dir(spark, "flight-star"))
    if root is None:
        fs.load(_raw(spark, data_dir))
    return audit.audit_summary(fs.audit())


def flight_staging_reconcile(spark, data_dir, root: str | None = None):
    fs = star.FlightStar(spark, root or new_work_dir(spark, "flight-star"))
    if root is None:
        fs.load(_raw(spark, data_dir))
    latest = audit.audit_summary(fs.audit()).first()["latest_run_id"]
    facts = fs.facts()
    return star.staging_reconcile(fs.staging(latest), facts, facts.where(F.col("run_id") == latest))


def _loaded_star(spark: SparkSession, data_dir: str) -> star.FlightStar:
    """A new star with all of ``flight_bookings``, or an error if nothing was published."""
    return star.FlightStar(spark, new_work_dir(spark, "flight-star")).load_or_fail(_raw(spark, data_dir))


def flight_star_facts(spark, data_dir):
    """The published facts with the keys of their ten dimensions."""
    return _loaded_star(spark, data_dir).facts().select(*star.FACT_COLUMNS)


def passenger_dimension(spark, data_dir):
    """Passengers with gender, age and nationality, and what their bookings contradict."""
    return _loaded_star(spark, data_dir).passengers()


def flight_expectations(spark, data_dir):
    """Whether the batch is as expected in shares, ranges, cardinalities and NULLs."""
    return expectations.flight_expectations(validation.typed_rows(validation.validate(_raw(spark, data_dir))))


def timeline_resolution_summary(spark, data_dir):
    """What the date repair resolves, counted while the repaired rows are written."""
    rows = profiling.timeline_resolution(_raw(spark, data_dir))
    seen = write_observed(rows, new_work_dir(spark, "repaired-flights"), profiling.resolution_measures())
    columns = [f"{c} {'int' if c == 'max_candidates' else 'bigint'}" for c in seen]
    return spark.createDataFrame([tuple(seen.values())], ", ".join(columns))
