"""The flight star: calendar and member dimensions, constraint checks, the idempotent fact
append and the audited end-to-end load.

Storage under one root folder:

* ``audit`` - run events (start, success, failure with phase and error);
* ``staging/run_id=N`` - untouched raw rows of each run;
* ``quarantine/run_id=N`` - rejected raw rows with their failed rule names;
* ``dims/run_id=N`` - members of all dimensions but the calendar, added by each run;
* ``passengers/run_id=N`` - attributes of the passengers added by each run;
* ``calendar/run_id=N`` - dates added by each run;
* ``facts/run_id=N`` - facts appended by each run, with the keys of their members.

Existing members never change. Only runs with a success event are visible to readers, so a
failed run leaves the star as it was: facts and dimensions are published together or not at all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import lookup
from quarry.operators.checks import check_constraints
from quarry.operators.dimensional import append_new_facts, calendar_observed, first_attributes, missing_keys, resolve_keys
from quarry.operators.dimensional import extend_dimensions as extend_dimensions_long
from quarry.plans.flights.catalog import AIRLINES, RAW_COLUMNS, UNKNOWN_CHANNEL
from quarry.plans.flights.validation import typed_rows, validate
from quarry.sources import audit as run_audit
from quarry.sources.csv import HeaderMismatch
from quarry.sources.sinks import write_counted, write_observed
from quarry.sources.tables import path_exists

#: Columns of a cleaned booking whose values are the members of each dimension.
DIMENSIONS = {
    "airline": ["airline_code"], "airport": ["origin", "destination"], "status": ["status"],
    "channel": ["sales_channel"], "passenger": ["passenger_id"],
}
STAR_DIMENSIONS = DIMENSIONS | {
    "aircraft": ["aircraft_type"], "cabin": ["cabin_class"], "payment": ["payment_method"], "currency": ["currency"],
}
#: Keys of a fact: column -> (dimension, key).
MEMBER_KEYS = {
    "airline_code": ("airline", "airline_key"), "origin": ("airport", "origin_airport_key"),
    "destination": ("airport", "destination_airport_key"), "passenger_id": ("passenger", "passenger_key"),
    "aircraft_type": ("aircraft", "aircraft_key"), "cabin_class": ("cabin", "cabin_key"), "status": ("status", "status_key"),
    "sales_channel": ("channel", "channel_key"), "payment_method": ("payment", "payment_key"),
    "currency": ("currency", "currency_key"),
}
DATE_KEYS = {role: f"{role}_date_key" for role in ("departure", "arrival", "booking")}
FACT_COLUMNS = [
    "record_id", *DATE_KEYS.values(), *[key for _, key in MEMBER_KEYS.values()], "flight_number", "seat", "departure",
    "arrival", "booking", "duration_min", "delay_min", "ticket_price", "ticket_price_usd", "bags_total", "bags_checked",
    "record_count",
]
PASSENGER_ATTRIBUTES = ["gender", "age", "nationality"]
DIM_SCHEMA = "natural_key string, surrogate_key bigint"


def flight_calendar(facts: DataFrame) -> DataFrame:
    dates = facts.select(F.explode(F.array(F.to_date("departure"), F.to_date("arrival"),
                                           F.to_date("booking"))).alias("date"))
    return calendar_observed(dates)


def batch_members(spark: SparkSession, facts: DataFrame, dimensions: Mapping[str, list[str]] = DIMENSIONS) -> DataFrame:
    """Natural keys of a batch as (dimension, natural_key), plus the unknown channel."""
    seed = spark.createDataFrame([("channel", UNKNOWN_CHANNEL)], "dimension string, natural_key string")
    named = [F.struct(F.lit(name).alias("dimension"), F.col(c).alias("natural_key")) for name, cols in dimensions.items() for c in cols]
    return seed.unionByName(facts.select(F.inline(F.array(*named))))


def star_rows(accepted: DataFrame) -> DataFrame:
    """Cleaned bookings as they go into the star: every code in upper case, none of them NULL."""
    codes = {c: F.coalesce(F.upper(c), F.lit("")) for c in ("aircraft_type", "cabin_class")}
    return accepted.withColumns(codes)


def passenger_attributes(accepted: DataFrame) -> DataFrame:
    """Gender, age and nationality of each passenger, from the booking with the lowest record id,
    and the names of those that the passenger's bookings contradict."""
    rows = accepted.select("passenger_id", "record_id", *[F.col(f"passenger_{a}").alias(a) for a in PASSENGER_ATTRIBUTES])
    return first_attributes(rows, "passenger_id", PASSENGER_ATTRIBUTES, "record_id")


class KeysMissing(RuntimeError):
    """Facts whose members or dates are not in their dimension."""


class LoadFailed(RuntimeError):
    """A load that ended without publishing anything."""


def extend_dimensions(spark: SparkSession, facts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """All members as (dimension, natural_key, surrogate_key) after adding the batch's unseen
    natural keys; existing members keep their keys and the channel dimension always holds
    the unknown member."""
    if existing is None:
        existing = spark.createDataFrame([], "dimension string, " + DIM_SCHEMA)
    return existing.unionByName(extend_dimensions_long(existing, batch_members(spark, facts)))


def constraint_rules() -> dict[str, Column]:
    c = F.col
    cancelled = c("status") == "CANCELLED"
    nulls = c("arrival").isNull() & c("duration_min").isNull() & c("delay_min").isNull()
    return {
        "price_non_negative": (c("ticket_price") >= 0) & (c("ticket_price_usd_est") >= 0),
        "bags_checked_le_total": c("bags_checked") <= c("bags_total"),
        "airports_differ": c("origin") != c("destination"),
        "arrival_after_departure": c("arrival") >= c("departure"),
        "booking_before_departure": c("booking") <= c("departure"),
        "cancelled_nulls": cancelled == nulls,
        "duration_positive": c("duration_min") > 0,
        "delay_non_negative": c("delay_min") >= 0,
        "age_range": c("passenger_age").between(0, 120),
        "record_id_positive": c("record_id") > 0,
    }


def constraint_violations(facts: DataFrame) -> DataFrame:
    return check_constraints(facts, "record_id", constraint_rules()).select(
        F.col("record_id").cast("bigint"), "rule")


class FlightStar:
    """A flight star stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.audit_path = f"{self.root}/audit"

    def _committed(self, name: str, schema: str) -> DataFrame:
        runs = run_audit.committed_runs(run_audit.read_audit(self.spark, self.audit_path))
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema + ", run_id bigint")
        return self.spark.read.parquet(path).join(runs, "run_id", "left_semi")

    def _visible(self, name: str, run_id: int) -> DataFrame:
        """Rows of committed runs plus those written by the run under way, ``run_id``."""
        runs = run_audit.committed_runs(self.audit()).unionByName(
            self.spark.createDataFrame([(run_id,)], "run_id bigint"))
        return self.spark.read.parquet(f"{self.root}/{name}").join(runs, "run_id", "left_semi")

    def facts(self) -> DataFrame:
        return self._committed("facts", "record_id bigint")

    def dimensions(self) -> DataFrame:
        """All committed members as (dimension, natural_key, surrogate_key)."""
        return self._committed("dims", "dimension string, " + DIM_SCHEMA).select(
            "dimension", "natural_key", "surrogate_key")

    def dimension(self, name: str) -> DataFrame:
        return self.dimensions().where(F.col("dimension") == name).select("natural_key", "surrogate_key")

    def calendar(self) -> DataFrame:
        """The committed dates, one row per day seen as departure, arrival or booking."""
        return self._committed("calendar", "date_key int, date date").drop("run_id")

    def passengers(self) -> DataFrame:
        """The passenger dimension with its attributes and their conflicts."""
        stored = self._committed("passengers", "passenger_id string, gender string, age int, nationality string, conflicts array<string>")
        members = self.dimension("passenger").select(F.col("surrogate_key").alias("passenger_key"), F.col("natural_key").alias("passenger_id"))
        return members.join(stored.drop("run_id"), "passenger_id").select(
            "passenger_key", "passenger_id", *PASSENGER_ATTRIBUTES, "conflicts")

    def flights(self) -> DataFrame:
        """The facts with the natural values of their members, as the flight reports take them.
        Gender, age and nationality are those of the passenger dimension."""
        rows = self.facts().withColumn("ticket_price_usd_est", F.col("ticket_price_usd"))
        for column, (dimension, key) in MEMBER_KEYS.items():
            members = self.dimension(dimension).select(F.col("natural_key").alias(column), F.col("surrogate_key").alias(key))
            rows = rows.join(members, key)
        attributes = self.passengers().select("passenger_id", *[F.col(a).alias(f"passenger_{a}") for a in PASSENGER_ATTRIBUTES])
        return rows.join(attributes, "passenger_id").withColumn("airline_name", lookup(F.col("airline_code"), AIRLINES))

    def staging(self, run_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/staging").where(F.col("run_id") == run_id)

    def audit(self) -> DataFrame:
        return run_audit.read_audit(self.spark, self.audit_path)

    def append_facts(self, accepted: DataFrame, run_id: int) -> dict[str, int]:
        """Write facts whose record id is not loaded yet under ``run_id`` (not yet committed)."""
        existing = self.facts().select("record_id")
        new, known = append_new_facts(existing, accepted, "record_id")
        inserted = write_counted(new.withColumn("run_id", F.lit(run_id).cast("bigint")), f"{self.root}/facts",
                                 mode="append", partition_by=["run_id"])
        skipped = known.count()
        return {"inserted": inserted, "skipped": skipped}

    def _write_dimensions(self, accepted: DataFrame, run_id: int) -> None:
        """Write the members, dates and passenger attributes that are new under ``run_id``."""
        run = F.lit(run_id).cast("bigint")
        known = self.dimensions()
        new = extend_dimensions_long(known, batch_members(self.spark, accepted, STAR_DIMENSIONS), exact=True)
        write_counted(new.withColumn("run_id", run), f"{self.root}/dims", "append", ["run_id"])
        dates = flight_calendar(accepted).join(self.calendar().select("date_key"), "date_key", "left_anti")
        write_counted(dates.withColumn("run_id", run), f"{self.root}/calendar", "append", ["run_id"])
        passengers = passenger_attributes(accepted).join(
            known.where("dimension = 'passenger'").select(F.col("natural_key").alias("passenger_id")), "passenger_id", "left_anti")
        write_counted(passengers.withColumn("run_id", run), f"{self.root}/passengers", "append", ["run_id"])

    def _write_facts(self, accepted: DataFrame, run_id: int) -> int:
        """Write the facts that are not loaded yet under ``run_id`` with their keys; returns their
        number. Raises ``KeysMissing`` if any value has no member."""
        new, _ = append_new_facts(self.facts().select("record_id"), accepted, "record_id")
        members, dates = self._visible("dims", run_id), self._visible("calendar", run_id)
        roles = {column: (members.where(F.col("dimension") == dimension), key) for column, (dimension, key) in MEMBER_KEYS.items()}
        keyed = resolve_keys(new, roles)
        days = dates.select(F.col("date").alias("natural_key"), F.col("date_key").alias("surrogate_key"))
        keyed = resolve_keys(keyed.withColumns({f"{role}_date": F.to_date(role) for role in DATE_KEYS}),
                             {f"{role}_date": (days, key) for role, key in DATE_KEYS.items()})
        facts = keyed.withColumnRenamed("ticket_price_usd_est", "ticket_price_usd").withColumn("record_count", F.lit(1)).select(
            *FACT_COLUMNS, F.lit(run_id).cast("bigint").alias("run_id"))
        keys = [*DATE_KEYS.values(), *[key for _, key in MEMBER_KEYS.values()]]
        measures = {"rows": F.count(F.lit(1))} | missing_keys(keys, {"arrival_date_key": F.col("arrival").isNull()})
        seen = write_observed(facts, f"{self.root}/facts", measures, "append", ["run_id"])
        missing = {k: seen[k] for k in keys if seen[k]}
        if missing:
            raise KeysMissing(f"facts without a member: {missing}")
        return int(seen["rows"])

    def load_or_fail(self, raw: DataFrame) -> FlightStar:
        """``load`` that raises ``LoadFailed`` with the logged error unless the run was published."""
        if self.load(raw).first()["status"] != "SUCCEEDED":
            error = self.audit().where("event = 'FAILED'").agg(F.max_by(F.struct("phase", "error_type", "error_detail"), "run_id")).first()[0]
            raise LoadFailed(f"{error['phase']}: {error['error_type']}: {error['error_detail']}")
        return self

    def load(self, raw: DataFrame) -> DataFrame:
        """Run one audited load of a raw batch and return its counters row."""
        spark = self.spark
        run_id = run_audit.next_run_id(spark, self.audit_path)
        run_audit.log_event(spark, self.audit_path, run_id, "STARTED")
        phase = "header"
        counters: dict[str, int] = {}
        try:
            if list(raw.columns) != RAW_COLUMNS:
                raise HeaderMismatch(f"expected {RAW_COLUMNS}, found {raw.columns}")
            phase = "staging"
            counters["extracted"] = write_counted(raw.select(*RAW_COLUMNS).withColumn(
                "run_id", F.lit(run_id).cast("bigint")), f"{self.root}/staging", "append", ["run_id"])
            phase = "validation"
            staged = self.staging(run_id).drop("run_id")
            # validate once; every later step of the run reads the stored result
            validated_path = f"{self.root}/validated/run_id={run_id}"
            write_counted(validate(staged), validated_path)
            validated = spark.read.parquet(validated_path)
            counters["rejected"] = write_counted(
                validated.where(~F.col("accepted")).select(*RAW_COLUMNS, "failed_rules").withColumn(
                    "run_id", F.lit(run_id).cast("bigint")), f"{self.root}/quarantine", "append", ["run_id"])
            accepted = star_rows(typed_rows(validated).where("accepted").drop("failed_rules", "accepted"))
            counters["transformed"] = counters["extracted"] - counters["rejected"]
            phase = "dimensions"
            self._write_dimensions(accepted, run_id)
            phase = "facts"
            counters["loaded"] = self._write_facts(accepted, run_id)
            result = {"inserted": counters["loaded"], "skipped": counters["transformed"] - counters["loaded"]}
            run_audit.log_event(spark, self.audit_path, run_id, "SUCCEEDED", counters)
            status = "SUCCEEDED"
        except Exception as exc:
            run_audit.log_event(spark, self.audit_path, run_id, "FAILED", counters, phase, exc)
            if phase == "header":
                raise
            status, result = "FAILED", {"inserted": 0, "skipped": 0}
        row = (counters.get("extracted", 0), counters.get("transformed", 0), counters.get("rejected", 0),
               result["inserted"], result["skipped"], status)
        return spark.createDataFrame([row], "rows_read bigint, rows_accepted bigint, rows_quarantined bigint, "
                                            "facts_inserted bigint, facts_skipped bigint, status string")


def staging_reconcile(staged: DataFrame, facts_all: DataFrame, facts_of_run: DataFrame) -> DataFrame:
    """Staged ids with no fact (``staged_only``) and facts of the run with no staged row
    (``fact_only``); ids are compared as integers, and unparseable ids count as staged only."""
    from quarry.functions.parse import parse_int
    s = staged.select(F.col("record_id").alias("raw_id"), parse_int("record_id").alias("id"))
    staged_only = s.join(facts_all.select(F.col("record_id").alias("id")), "id", "left_anti").select(
        F.lit("staged_only").alias("kind"), F.col("raw_id").alias("record_id"))
    fact_only = facts_of_run.select(F.col("record_id").alias("id")).join(
        s.where(F.col("id").isNotNull()).select("id"), "id", "left_anti").select(
        F.lit("fact_only").alias("kind"), F.col("id").cast("string").alias("record_id"))
    return staged_only.unionByName(fact_only).distinct()
